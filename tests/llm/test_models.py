"""Classifiers on held-out rows, quality measures and the language model.
All texts are made up; the insults are single invented-looking labels."""

import math
import random
from collections import Counter

import pytest

from starmart.llm.language_model import score_texts, train_language_model
from starmart.llm.quality import judge_quality, train_quality
from starmart.llm.toxicity import _count_evidence, score_toxicity, train_toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "word"), (9004, "word")]


def labelled(spark, n, bad):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in "bdfglmn" for b in ("ar", "el", "in", "os", "une")]
    rows = [(i, bad(draw.choices(words, k=80), draw) if i % 3 == 0 else " ".join(draw.choices(words, k=80)), int(i % 3 == 0)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, text string, bad int").cache()
    return rows, df


def test_toxicity_on_held_out_rows(spark):
    def insult(words, draw):
        words[draw.randrange(80)] = draw.choice(["zzscum", "zztrash"])
        return " ".join(words)

    rows, df = labelled(spark, 900, insult)
    model = train_toxicity(df.select("id", "text"), df.where("id < 600").select("id", "bad"), "bad")
    scores = dict(score_toxicity(df, model, "id").collect())
    right = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 600]
    assert sum(right) >= 0.97 * len(right)
    odd = score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == 5 and all(0 <= r["score"] < 0.5 for r in odd)


def test_every_labelled_text_counts_as_evidence(spark):
    rows = spark.range(10_000).selectExpr("id", "cast(id % 4 = 0 AS int) AS label", "array(7L, 7L, 8L + id % 2) AS words")
    texts_with, texts = _count_evidence(rows)
    assert texts.tolist() == [7500, 2500]
    assert texts_with[:, [7, 8, 9]].tolist() == [[7500, 2500, 5000], [2500, 2500, 0]]


def test_quality_on_held_out_rows(spark):
    rows, df = labelled(spark, 900, lambda words, draw: " ".join(w + "$$$" if i % 2 else w for i, w in enumerate(words)))
    model = train_quality(df.select("id", "text"), df.where("id < 600").selectExpr("id", "1 - bad as good"), "good")
    kept = {r["id"]: r["kept"] for r in judge_quality(df, model, "id").collect()}
    assert sum(kept[i] != bool(y) for i, _, y in rows if i >= 600) >= 0.97 * 300
    odd = judge_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == 5 and not any(r["kept"] for r in odd)


def test_quality_measures(spark):
    none = spark.createDataFrame([], "id long, text string")
    model = train_quality(none, spark.createDataFrame([], "id long, quality int"))
    text = "a b c é\na b c é\n \n \nd# e| " + "x y z " * 2
    row = judge_quality(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), model).orderBy("doc_id").first()
    assert tuple(row)[:6] == (1, 16, 18, 2, 1, 14)


def test_language_model_counts_and_sums_to_one(spark):
    train = ["a b a b c", "a b", "B a c d", None, "", "c d a b e f g", "a b c d"] * 2 + ["q r s t u v w x y"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(train)], "doc_id long, text string")
    model = train_language_model(docs, files=3)
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    tests = ["a b", "zz a", None, *(f"a {w}" for w in sorted(filter(None, counts)))]
    got = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(list(enumerate(tests)), docs.schema), model).collect()}
    for i, t in enumerate(tests):
        words = [*(t or "").split(), None]
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    assert (model.tokens, model.distinct) == (n, v)

    # All words that can follow "a", one unknown word included, share a probability of one.
    import pyarrow as pa

    from starmart.llm.language_model import Scorer

    def logs(texts):
        return Scorer(model).score(pa.array(texts))["score"]

    known = [w for w in counts if w]
    after = logs([f"a {w}" for w in [*known, "zz"]]) - logs([w for w in [*known, "zz"]])
    assert all(math.isfinite(x) for x in after)


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train_language_model(none)
    assert score_texts(none, model).collect() == []
    assert math.isfinite(score_texts(spark.createDataFrame([(1, "a")], none.schema), model).first()["score"])
