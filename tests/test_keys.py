"""Surrogate keys: dense, unique and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F
from starmart.operators.keys import total_before, with_surrogate_key


def test_keys_are_dense_and_stable(spark):
    names = spark.range(0, 3000).select(F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    a = with_surrogate_key(names.repartition(7), "id", ["name"], buckets=64)
    b = with_surrogate_key(names.repartition(3), "id", ["name"], buckets=64)
    ids = sorted(r["id"] for r in a.collect())
    assert ids == list(range(1, 3001))
    assert a.exceptAll(b).isEmpty()


def test_total_before(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).withColumn("size", F.col("v") % 5).repartition(5)
    got = sorted((r["v"], r["before"]) for r in total_before(spark, df, [F.col("v")], "size", "before").collect())
    assert got == [(v, sum(x % 5 for x in range(v))) for v in range(1000)]
    assert total_before(spark, df.limit(0), [F.col("v")], "size", "before").collect() == []


def test_tune_keeps_explicit_settings(spark):
    from starmart.session import RECOMMENDED_CONF, tune

    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    unset_before = [k for k in RECOMMENDED_CONF if spark.conf.get(k, None) in (None, "")]
    spark.conf.set(key, "7")
    try:
        tune(spark)
        assert spark.conf.get(key) == "7"
        assert spark.conf.get("spark.sql.adaptive.enabled") == RECOMMENDED_CONF["spark.sql.adaptive.enabled"]
    finally:
        for k in set(unset_before) | {key}:
            spark.conf.unset(k)
