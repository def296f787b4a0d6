"""Finds benchmark passages in documents by winnowing.

Every window of 13 words has a fingerprint: the smallest hash of the runs of
five words inside it. Neighbouring windows mostly share theirs, so a document
keeps about one fingerprint for five words. Equal windows have equal
fingerprints, so joining the fingerprints of documents and benchmark items
misses no shared window. Each hit is then extended to its whole window and
compared word by word. All work is done by Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

WINDOW = 13
GRAM = 5


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as a-z."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _starts(size: Column, length: int) -> Column:
    """Positions, from 1, of the runs of ``length`` in an array."""
    return F.when(size >= length, F.sequence(F.lit(1), size - length + 1)).otherwise(F.expr("cast(array() as array<int>)"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def fingerprints(words: Column, length: int, gram: int = GRAM) -> Column:
    """The fingerprint of each window of ``length`` words."""
    gram = min(gram, length)

    def grams(h: Column) -> Column:
        return F.transform(_starts(F.size(h), gram), lambda i: F.xxhash64(
            *(F.element_at(h, (i + k).cast("int")) for k in range(gram))))

    def smallest(g: Column) -> Column:
        if gram == length:
            return g
        span = length - gram + 1
        return F.transform(_starts(F.size(g), span), lambda i: F.array_min(F.slice(g, i, span)))

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _bound(grams(h), smallest))


def _windows(words: Column, length: int) -> Column:
    """start and mark of each window."""
    return _bound(words, lambda w: F.zip_with(
        _starts(F.size(w), length), fingerprints(w, length),
        lambda i, mark: F.struct(i.alias("start"), mark.alias("mark"))))


def _passage(words: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                      text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """id_col, n_words, n_hit and items of every document.

    n_hit counts the document's words that lie in a run of ``window`` words
    of some item; an item of fewer words, but not none, counts as a whole.
    items lists the ids of the items found, sorted as text. NULL and empty
    texts have no words and no hits. Document ids must be unique; an item id
    may repeat. Items with a NULL id count for n_hit only. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = saved(items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(
        F.size("words") > 0), "benchmark-words")
    # At most one length for each number of words up to the window.
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()) or [window]

    windows = None
    for length in lengths:
        own = items.where(F.least(F.size("words"), F.lit(window)) == length).select("item", F.explode(_bound(
            F.col("words"), lambda w: F.transform(_windows(w, length), lambda x: F.struct(
                x["mark"].alias("mark"), _passage(w, x["start"], length).alias("passage"))))).alias("w"))
        own = own.select("item", F.lit(length).alias("length"), "w.mark", "w.passage")
        windows = own if windows is None else windows.unionByName(own)
    # Passages that the same items share carry the same number, so a document's
    # hit is one row however many items hold the passage.
    windows = saved(windows.groupBy("length", "mark", "passage").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn(
        "holders", F.sha2(F.to_json("items"), 256)), "benchmark-windows")

    marks = saved(docs.select("id", _bound(words(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"), *(F.array_distinct(fingerprints(w, n)).alias(f"marks_{n}") for n in lengths)
    )).alias("of")).select("id", "of.*"), "document-fingerprints")
    known = windows.select("length", "mark").distinct()
    hits = None
    for length in lengths:
        own = marks.select("id", F.explode(f"marks_{length}").alias("mark")).join(
            known.where(F.col("length") == length), "mark").select("id", "length", "mark")
        hits = own if hits is None else hits.unionByName(own)
    hits = saved(hits.groupBy("id", "length").agg(F.collect_set("mark").alias("marks")), "fingerprint-hits")

    found = None
    hit_docs = docs.join(hits, "id")
    for length in lengths:
        own = hit_docs.where(F.col("length") == length).select("id", "length", F.explode(_bound(
            words(F.col("text")), lambda w: F.transform(
                F.filter(_windows(w, length), lambda x: F.array_contains("marks", x["mark"])),
                lambda x: F.struct(x["start"].alias("start"), _passage(w, x["start"], length).alias("passage"))))
        ).alias("w")).select("id", "length", "w.start", "w.passage")
        found = own if found is None else found.unionByName(own)
    found = saved(found.join(windows.select("length", "passage", "holders"), ["length", "passage"]).select(
        "id", "start", "length", "holders"), "benchmark-passages")
    covered = found.select("id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")
                           ).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    named = found.select("id", "holders").distinct().join(windows.select("holders", "items").dropDuplicates(["holders"]), "holders").groupBy(
        "id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return marks.select("id", "n_words").join(covered.join(named, "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
