"""Bounded, reproducible samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """id, text and label (0 or 1) of at most ``rows_per_class`` documents of each class.

    Rows are taken in the order of a hash of their id. Ids and labels that are
    NULL are left out; an id that is labelled twice counts with its lower label.
    """
    known = labels.where(F.col("id").isNotNull() & F.col(label).isin(0, 1)).groupBy("id").agg(F.min(label).alias("label"))
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for value in (0, 1)]
    # The sample's size has a fixed bound.
    return docs.join(F.broadcast(parts[0].unionByName(parts[1])), "id").select("id", "text", "label")
