"""Each stage of the corpus pipeline takes effect and keeps clean documents.
The texts and the credential in them are made up."""

import random

import corpus_pipeline


def test_documents_without_id_are_kept_and_redacted(spark):
    rows = [(None, "clean text", 10), (None, "password=made-up-123 end", 24), (None, None, 0), (1, "clean text", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.hide_secrets(spark, corpus_pipeline.keep_one_of_similar(spark, docs, ""), "")
    rows[1] = (None, "[secret] end", 12)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows))


def test_repeated_ids_and_clashing_columns(spark, scratch):
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(7, "clean text here", 15, "a", "b"), (7, "password=made-up-123 end", 24, "a", "b"), (7, item, len(item), "a", "b"),
            (None, item, len(item), None, None), (None, "clean", 5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string, row_number string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.hide_secrets(spark, corpus_pipeline.drop_contaminated(spark, docs, scratch), scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], (7, "[secret] end", 12, "a", "b"), rows[4]], key=str)


def test_stages(spark, scratch):
    draw = random.Random(4)

    def prose():
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(120))

    texts = {i: prose() for i in range(12)}
    texts[3] = texts[2]
    texts[4] = texts[2] + " more"
    texts[5] = "short"
    texts[6] = None
    item = prose()
    texts[7] += " " + item
    texts[8] += " password=made-up-123 end"
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(got) == [0, 1, 2, 8, 9, 10, 11]
    assert got[8].endswith("[secret] end") and all(got[i] == texts[i] for i in got if i != 8)
