"""Cleans a corpus of documents in stages and cuts it into pieces.

Each stage takes what the one before it kept. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.benchmark_overlap import benchmark_overlap
from starmart.llm.quality import keep_good
from starmart.llm.sampled_pieces import decode_pieces, encode_pieces
from starmart.llm.secrets import find_secrets, redact
from starmart.llm.similar_documents import similar_documents
from starmart.llm.tables import numbered, read_table, saved


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the quality model."""
    return keep_good(docs, jobs.quality_model(spark, docs, sf_dir))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and
    all documents without an id."""
    found = similar_documents(docs, count_links=False).where("doc_id is not null")
    # Far fewer documents go than stay, so their ids seldom need a shuffle of the texts.
    others = found.groupBy("doc_id").agg(F.bool_or(F.expr("doc_id = component_id")).alias("first")).where("not first")
    return docs.join(saved(others.select("doc_id"), "later-documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    rows, row = numbered(docs, "documents-to-compare")
    found = benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"), id_col=row).where(jobs.contaminated()).select(row)
    return rows.join(saved(found, "contaminated-documents"), row, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    rows, row = numbered(docs, "documents-to-search")
    found = saved(find_secrets(rows, id_col=row).where(F.size("spans") > 0), "secret-spans")
    found = found.select(F.col(row).alias(f"{row}_found"), F.col("spans").alias(f"{row}_spans"))
    spans = F.col(f"{row}_spans")
    text = F.when(spans.isNull(), F.col("text")).otherwise(redact(F.col("text"), spans))
    hidden = rows.join(found, F.col(row) == F.col(f"{row}_found"), "left").withColumn("text", text)
    return hidden.withColumn("n_chars", F.when(spans.isNull(), F.col("n_chars")).otherwise(
        F.length("text").cast("bigint"))).select(*docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, piece_ids and the text decoded from them."""
    return decode_pieces(encode_pieces(docs, jobs.piece_model()), jobs.piece_model())


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("piece encoding", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is saved."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
