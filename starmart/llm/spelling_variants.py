"""Groups the spellings of a corpus: each rare word with the common word it is likely a slip of.

Words one letter apart are found without comparing all words. Taken as a
binary vector, with one place for the first, second, ... occurrence of each
letter, a word's letters differ from those of such a neighbour in at most two
places. The places are partitioned into four parts; at least two of them are
then equal in both words. So every choice of two parts gives a signature, and
neighbours have at least one in common. One edit also leaves the first or the
last half of a word as it is, which goes into the signature too. Words with
equal signatures are joined and verified.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

#: Letters of a word, for a regular expression.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Parts of the letter vector, and how many of them one edit can touch.
PARTS, TOUCHED = 4, 2
#: Doublings that follow forms to their end: a form is at least twice as frequent as its word.
DOUBLINGS = 6


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """word and n, its number of occurrences, of all words with at least
    ``shortest`` letters and ``least`` occurrences; A-Z count as a-z."""
    found = F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{int(shortest)},}}"), F.lit(0))
    cased = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return cased.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")).agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def _signatures(words: DataFrame) -> DataFrame:
    """word, n and its letter vector, once for each signature."""
    letters = words.withColumn("letters", F.expr("array_sort(transform(sequence(1, length(word)), i -> substr(word, i, 1)))"))
    # The letter at place i of the sorted letters is occurrence i - (first place of it) of that letter.
    places = letters.withColumn("places", F.expr("transform(letters, (c, i) -> hash(c, i - array_position(letters, c)))"))
    # The whole vector, folded to 64 places.
    places = places.withColumn("vector", F.expr("aggregate(places, 0L, (v, p) -> v ^ shiftleft(1L, pmod(p, 64)))"))
    parts = places.withColumn("parts", F.array(*(
        F.xxhash64(F.expr(f"filter(places, p -> pmod(shiftright(p, 6), {PARTS}) = {k})")) for k in range(PARTS))))
    # Of two neighbours with l and l or l + 1 letters, the first or the last l / 2 letters are equal.
    length = F.length("word")
    half = parts.withColumn("half", F.explode(F.array_distinct(F.array(
        F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")))))
    ends = [F.struct(F.lit(side), F.expr(f"{side}(word, half)")) for side in ("left", "right")]
    chosen = combinations(range(PARTS), PARTS - TOUCHED)
    keys = [F.xxhash64(F.lit(i), *(F.col("parts")[k] for k in kept), "half", end)
            for i, kept in enumerate(chosen) for end in ends]
    return half.select("word", "n", "vector", F.explode(F.array(*keys)).alias("signature"))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter,
    with their counts n and other_n; each pair both ways."""
    signed = _signatures(words)
    other = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("vector").alias("other_vector"))
    near = F.expr("bit_count(vector ^ other_vector) <= 2 and word < other and levenshtein(word, other, 1) = 1")
    # A word has many signatures. Spark judges them by the size of the word table, so it might send them all to every task.
    pairs = signed.join(other.hint("merge"), "signature").where(near).select("word", "n", "other", "other_n").distinct()
    return pairs.unionByName(pairs.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of a table (word, n).

    n_near is the number of words one letter apart. The most frequent of them,
    of equals the first in code point order, is the word's form if it occurs at
    least ``times`` times as often; form_n is its count. root is the end of the
    chain of forms, or the word itself. Without a form, form and form_n are
    NULL. Words must be distinct, not NULL and have at least two letters.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    words = saved(words.select("word", F.col("n").cast("bigint").alias("n")), "word-counts")
    best = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(
        F.col("form_n") >= times * F.col("n"), F.struct(F.col("best.other").alias("form"), "form_n")).alias("of")), "word-forms")

    roots = found.where("of is not null").select("word", F.col("of.form").alias("root"))
    for _ in range(DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select(
        "word", F.col("of.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("of.form_n").alias("form_n"))
