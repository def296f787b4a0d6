"""Periodic runs against a search of every period, on made-up words."""

import random

import numpy as np

from starmart.llm.periodic_runs import find_runs, periodic_runs, runs_of


def every_run(words, shortest):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + q
                part = words[start: start + length]
                if length >= max(shortest, 2 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.add((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rnd = random.Random(5)
    for _ in range(1500):
        words = rnd.choices(range(rnd.choice([1, 2, 3, 6])), k=rnd.randrange(50))
        if words and rnd.random() < 0.5:
            p = rnd.randrange(1, 9)
            words = words[:9] + [words[i % p % len(words)] for i in range(40)] + words[9:]
        for shortest in (4, 5, 12):
            expected = every_run(words, shortest)
            assert runs_of(words, shortest) == expected
            assert find_runs(np.array([7 * w + 1 for w in words], np.uint64), shortest) == expected


def test_documents_of_all_kinds(spark):
    texts = [(1, "a b c " * 4 + "d", "x"), (1, "A b c " * 4, "y"), (None, "no repeats here", "z"), (2, None, ""), (3, "", ""),
             (4, " \n\t", ""), (5, "z\x0b" * 30_000, ""), (6, "x y " + "a b " * 6 + "a a a b c", "")]
    found = periodic_runs(spark.createDataFrame(texts, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == sorted([
        (1, [(0, 12, 3)], "a b c d"), (1, [(0, 12, 3)], "A b c"), (None, [], "no repeats here"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 30_000, 1)], "z"), (6, [(2, 13, 2)], "x y a b a a b c")], key=str)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
