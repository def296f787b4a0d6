"""Spelling variants against a comparison of all words, on made-up words."""

import random

from starmart.llm.spelling_variants import count_words, neighbours, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:])


def test_neighbours_match_brute_force(spark):
    rnd = random.Random(7)
    words = sorted({"".join(rnd.choices("abcé", k=rnd.randrange(2, 9))) for _ in range(500)})
    got = {(r.word, r.other) for r in neighbours(spark.createDataFrame([(w, 5) for w in words], "word string, n long")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_signatures_are_shuffled_however_small_the_word_table(spark, scratch):
    spark.range(100).selectExpr("concat('word', id) AS word", "id AS n").write.parquet(f"{scratch}/words")
    pairs = neighbours(spark.read.parquet(f"{scratch}/words"))
    assert pairs.count() > 0
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_forms_roots_and_ties(spark):
    words = [("letters", 1000), ("leters", 200), ("leterz", 40), ("letterz", 201), ("banana", 9), ("bananas", 30),
             ("cherry", 10), ("cherri", 50), ("cherra", 50), ("alone", 5)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(words, "word string, n long")).collect()}
    assert got == {
        "letters": (None, "letters", 1000, 2, None), "leters": ("letters", "letters", 200, 2, 1000),
        "leterz": ("letterz", "letterz", 40, 2, 201), "letterz": (None, "letterz", 201, 2, None),
        "banana": (None, "banana", 9, 1, None), "bananas": (None, "bananas", 30, 1, None),
        "cherry": ("cherra", "cherra", 10, 2, 50), "cherri": (None, "cherri", 50, 2, None), "cherra": (None, "cherra", 50, 2, None),
        "alone": (None, "alone", 5, 0, None)}


def test_a_long_chain_of_forms_ends_at_its_root(spark):
    words = [("a" * (4 + i), 2**i) for i in range(1, 40)]
    rows = spelling_variants(spark.createDataFrame(words, "word string, n long"), times=2).collect()
    assert {r.root for r in rows} == {"a" * 43}


def test_counts_of_all_texts(spark):
    texts = [(1, "Letters lETTERS letters, short letters× ÀBCDEF àbcdef " * 2, 1), (None, None, 2), (None, "", 3), (2, "letters" * 2, 4),
             (2, "x" * 50_000 + " letters", 5)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word long")
    assert {tuple(r) for r in count_words(docs, least=2).collect()} == {
        ("letters", 7), ("letters×", 2), ("Àbcdef", 2), ("àbcdef", 2)}
    assert spelling_variants(count_words(docs.where("false"))).count() == 0
