"""Finds credentials in texts through an index of three-letter sequences.

A text can match a rule only if it holds certain trigrams: ``AKIA[A-Z0-9]+``
needs "aki" and "kia". That condition is derived from each rule's pattern as
alternatives of trigram sets. The index lists the documents of each trigram
that some rule asks for; intersecting its lists leaves the few candidates
that the pattern itself must judge. Rules whose pattern demands no trigram
read every text. All work is done by Spark SQL expressions.
"""

from __future__ import annotations

import importlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if the given group has enough characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


#: Assigned passwords and tokens, access key ids and long hexadecimal runs.
COMMON_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
#: From the first line of a private key to its last: headers, long runs of key
#: characters and one more run, since a key's last row can be short. Other text
#: between the two lines isn't a key. The last line may be missing.
_GAP = r"""(?:\\[nr]?|[\s"'>#,])"""  # between a key's rows, which may be quoted or escaped
_ROWS = rf"(?:{_GAP}*+[A-Za-z0-9+/=]{{16,}}+)"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:"
    rf"{_ROWS}*+(?:{_GAP}*+[A-Za-z0-9+/=]++)?+{_GAP}*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_ROWS}++(?:{_GAP}++[A-Za-z0-9+/=]++)?+)?+)"
)
#: Formats that issuers of keys document.
ISSUED_KEY_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = COMMON_RULES + ISSUED_KEY_RULES

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _parse(pattern: str):
    parser = getattr(re, "_parser", None) or importlib.import_module("sre_parse")
    return parser.parse(pattern)


def _walk(nodes: Iterable, states: set) -> set:
    """Extend (last two letters, trigrams so far) by what the nodes must match."""
    for op, arg in nodes:
        op = str(op)
        if op == "LITERAL":
            letter = chr(arg).lower()
            states = {((tail + letter)[-2:], grams | {tail + letter} if len(tail) == 2 else grams)
                      for tail, grams in states}
        elif op == "SUBPATTERN":
            states = _walk(arg[-1], states)
        elif op == "BRANCH":
            states = set().union(*(_walk(branch, states) for branch in arg[1]))
        elif op == "IN" and len(arg) <= 5 and all(str(o) == "LITERAL" for o, _ in arg):
            states = set().union(*(_walk([choice], states) for choice in arg))
        elif op.endswith("REPEAT") and arg[:2] == (0, 1):
            states = states | _walk(arg[2], states)
        elif op in ("AT", "ASSERT", "ASSERT_NOT"):
            continue
        else:
            if op.endswith("REPEAT") and arg[0]:
                states = _walk(arg[2], states)
            states = {("", grams) for _, grams in states}
    return states


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams, one of which any match contains
    in full; empty if the pattern demands none."""
    sets = {grams for _, grams in _walk(_parse(pattern), {("", frozenset())})}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """trigram, id: the documents that hold each trigram, A-Z taken as a-z."""
    found = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("id", F.lower("text").alias("low")).select("id", F.explode(found).alias("trigram"))


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """Leftmost matches of a rule that don't overlap, as positions in characters."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    # What lies between the matches gives their positions.
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sized = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: F.struct(
        gap.alias("gap"), F.length(match).alias("size"),
        (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.at_least).alias("valid")))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        end = begin + m["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["valid"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(sized, start, step, lambda acc: acc["spans"])).otherwise(
        F.expr(f"cast(array() as {SPANS})"))


def secrets_of(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The spans that find_secrets gives, from reading the text for every rule."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(F.expr(f"cast(array() as {SPANS})"), *(_spans(text, i, rule) for i, rule in enumerate(rules))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """id_col and spans (start, rank, kind, end) of the secrets of every document.

    Positions count characters, the end is exclusive. Spans are ordered by
    start, then by the order of the rules. NULL and empty texts have none.
    Ids must be unique, but any number may be NULL: those documents aren't in
    the index and are read for every rule. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed = [(i, rule) for i, rule in enumerate(rules) if queries[rule]]
    scanned = [(i, rule) for i, rule in enumerate(rules) if not queries[rule]]
    none = F.expr(f"cast(array() as {SPANS})")
    everywhere = F.concat(none, *(_spans(F.col("text"), i, rule) for i, rule in scanned))
    result = docs.select("id", F.when(F.col("id").isNull(), secrets_of(F.col("text"), rules)).otherwise(
        everywhere).alias("spans"))
    if indexed:
        trigrams = sorted({t for _, rule in indexed for grams in queries[rule] for t in grams})
        holds = trigram_index(docs.where("id is not null"), trigrams).groupBy("id").agg(F.collect_set("trigram").alias("held"))

        def possible(rule: Rule) -> Column:
            wanted = F.lit(False)
            for grams in queries[rule]:
                every = F.lit(True)
                for t in sorted(grams):
                    every = every & F.array_contains("held", t)
                wanted = wanted | every
            return wanted

        ranks = F.array_compact(F.array(*(F.when(possible(rule), F.lit(i)) for i, rule in indexed)))
        candidates = saved(holds.select("id", ranks.alias("ranks")).where(F.size("ranks") > 0), "secret-candidates")
        verified = docs.join(candidates, "id").select("id", F.concat(*(
            F.when(F.array_contains("ranks", i), _spans(F.col("text"), i, rule)).otherwise(none)
            for i, rule in indexed)).alias("more")).where(F.size("more") > 0)
        result = result.join(verified, "id", "left").select(
            "id", F.concat("spans", F.coalesce("more", none)).alias("spans"))
    return result.select(F.col("id").alias(id_col), F.array_sort("spans").alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of spans replaced by a mark; spans may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        fresh = (s["start"] >= acc["at"]) & (s["end"] > s["start"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))).otherwise(text)
