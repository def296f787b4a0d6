"""The component search against a comparison of all pairs."""

import random

import numpy as np
import pytest

from starmart.llm import tables
from starmart.llm.similar_documents import Parts, _sketches, similar_documents

SCHEMA = "doc_id bigint, text string, id bigint, part string, size int"


def expected(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        runs = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets[doc] = set(runs)
    label, links = {doc: doc for doc in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            links[a] += a != b and common > 0 and common * 100 >= percent * len(sets[a] | sets[b])
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if a < b and common and common * 100 >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {doc: (len(sets[doc]), label[doc], links[doc]) for doc in sets}


def texts():
    """Made-up word lists: copies with a few words changed, cut off or added."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \n", "one", "One", "one two", "a b c", "a b c d"]
    passage = draw.choices(words, k=30)
    for _ in range(4):
        base = draw.choices(words, k=draw.randint(40, 160))
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy[: len(copy) - draw.randint(0, 6)] + draw.choices(words, k=draw.randint(0, 4))))
    rows += [" ".join(passage + draw.choices(words, k=60)) for _ in range(10)]
    rows += rows[8:12]
    return [(i * 3 % 101, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_same_links_and_components_as_all_pairs(spark, width, percent):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 7, "x", None) for i, t in rows], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in similar_documents(docs, width=width, percent=percent).collect()}
    assert got == expected(rows, width, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_of_all_sizes_agree_in_enough_parts(percent):
    plan = Parts(percent, 600)
    for a in range(1, 400):
        for b in range(a, a * 100 // percent + 1):
            common = -(-(a + b) * percent // (100 + percent))
            differ = a + b - 2 * common
            low, high = plan.of(np.array([a, b]))
            assert high - low <= 1
            if common <= a and differ:
                tag = low + 1
                assert plan.parts[tag] - differ > plan.spare[tag], (a, b)


def test_links_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.similar_documents.BLOCK_SETS", 3)
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r[0]: tuple(r[1:]) for r in similar_documents(docs).collect()}
    assert got == expected(rows, 5, 80)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_rule_out_unlike_sets_only():
    draw = np.random.default_rng(5)
    near_kept = far_kept = 0
    for size in (1, 5, 31, 33, 60, 64, 70, 300, 1100):
        for _ in range(20):
            a = np.unique(draw.integers(0, 2**64, size, np.uint64))
            for changed in (size // 10, size // 2):
                b = np.concatenate([a[changed:], draw.integers(0, 2**64, changed, np.uint64)])
                words, at = _sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
                differ = np.bitwise_count(words[: at[1]] ^ words[at[1]:]).sum()
                assert differ <= 2 * changed
                if size >= 60:
                    possible = (len(a) + len(b) - differ) / 2 * 100 >= 80 * (len(a) + len(b) + differ) / 2
                    near_kept += possible and changed == size // 10
                    far_kept += possible and changed == size // 2
    assert near_kept == 100 and far_kept == 0


def test_shared_passages_alone_make_no_shingle_lists(spark, monkeypatch):
    """Made-up texts: half of each is the same, so they meet in parts but none are alike."""
    draw, kept = random.Random(4), {}
    words = [f"w{i}" for i in range(3000)]
    passage = draw.choices(words, k=150)
    rows = [(i, " ".join(passage + draw.choices(words, k=150))) for i in range(30)]

    def saved(df, name):
        kept[name] = tables.saved(df, name)
        return kept[name]

    monkeypatch.setattr("starmart.llm.similar_documents.saved", saved)
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == list(range(30))
    assert kept["star-pairs"].count() > 20
    assert kept["shingle-lists"].count() == kept["other-lists"].count() == 0
