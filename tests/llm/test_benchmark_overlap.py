"""Benchmark hits against a search of every window."""

import random
import re

from starmart.llm.benchmark_overlap import benchmark_overlap


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_hits(spark):
    draw = random.Random(5)
    vocabulary = ["Été", "x1", "b", "c", "D", "größe", *(f"v{i}" for i in range(40))]
    items = [(i, " ".join(draw.choices(vocabulary, k=k))) for i, k in enumerate((30, 13, 14, 5, 1, 12))] + [(9, None), (10, "?!"), (2, "x")]
    text = items[0][1]
    docs = [None, "", text, text.replace(" ", ", ") + " tail " + text, " ".join(text.split()[4:17]), " ".join(text.split()[4:16]),
            items[3][1] + " " + items[5][1], *(" ".join(draw.choices(vocabulary, k=60)) for _ in range(10))]
    rows = list(enumerate(docs))
    got = benchmark_overlap(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item long"),
                            spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, id long"))
    assert {r[0]: (r[1], r[2], r[3]) for r in got.collect()} == expected(rows, items)


def test_passage_of_many_items(spark):
    draw = random.Random(6)
    shared = " ".join(draw.choices("abcdefgh", k=15))
    items = [(i, f"{shared} own{i}" if i % 3 else shared) for i in range(300)] + [(None, shared), (5, shared)]
    docs = [(1, f"x {shared} y"), (2, f"{shared} own7 {shared}"), (3, "x y")]
    got = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    want = expected(docs, items[:300])
    assert {r[0]: (r[1], r[2], r[3]) for r in got.collect()} == want
    assert len(want[1][2]) == 300


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, none).collect()] == [(1, 2, 0, [])]
    assert benchmark_overlap(docs.limit(0), none).collect() == []
