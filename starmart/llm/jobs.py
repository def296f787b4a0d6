"""Jobs of (spark, data_dir) that run the text operators on the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.benchmark_overlap import benchmark_overlap
from starmart.llm.byte_pairs import decode_texts, encode_texts
from starmart.llm.language_model import score_texts, train_language_model
from starmart.llm.quality import judge_quality, train_quality
from starmart.llm.sampled_pieces import decode_pieces, encode_pieces
from starmart.llm.secrets import COMMON_RULES, find_secrets
from starmart.llm.similar_documents import similar_documents
from starmart.llm.tables import read_table
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_files import read_token_files, token_folder, write_token_files
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.llm.web_archive import archive_folder, read_archives, write_archives


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of
    the spans of the common kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    common = [rule.kind for rule in COMMON_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *(counted(k).alias(f"n_{k}") for k in common),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(common))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of links and component of every document, linked at 0.9 similarity over three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document; a document is contaminated
    when they make up a twentieth of its words."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated():
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def _vocabulary(name: str) -> str:
    """A file of the folder of public vocabularies."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into binary token files, then read each document's
    place, length and checksum back from the files."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, _vocabulary("word_bpe_49k.json"), token_folder(docs), end_id=1)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    decoded = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def piece_model() -> str:
    return _vocabulary("piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the text decoded from it."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), piece_model())
    return decode_pieces(encoded, piece_model()).select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids", "text")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records read back from them."""
    pages = read_table(spark, data_dir, "pages")
    return read_archives(write_archives(pages, archive_folder(pages))).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def remainder(column: str, n: int):
    """Splits ids into n parts that don't depend on the order of the ids."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(remainder("doc_id", 5) != 0)
    model = train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, quality_model(spark, docs, data_dir)).drop("probability")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str):
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), "quality")
    return train_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(remainder("doc_id", 10) != 0))
    return score_texts(docs, model).select(
        "doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
