"""Runs that continue from stored tables, stop and start again. All deliveries are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schema as S

from fixture_rows import seed_rows, stage_rows

T0 = dt.datetime(2025, 1, 1)


def body(*names, extra=""):
    """A delivery with one valid record for each name."""
    fields = dict.fromkeys(S.CSV_FIELDS, "") | dict.fromkeys(
        ["dex_number", "hp", "attack", "defense", "sp_attack", "sp_defense", "speed", "base_stat_total"], "50") | {
        "type_1": "Fire", "generation": "1"}
    return "\n".join([",".join(S.CSV_FIELDS), *(",".join((fields | {"name": n}).values()) for n in names)]) + extra


@pytest.fixture()
def tables(spark):
    stage = spark.createDataFrame(stage_rows(), S.STAGE_SCHEMA)
    drops = spark.createDataFrame([
        ("a.csv", T0, body("Ash", "Birch")), ("a.csv", T0, body("Ash", "Birch")), ("a.csv", T0 + dt.timedelta(days=1), body("Ash", "Cedar", "Dogwood")),
        ("a.csv", T0 + dt.timedelta(days=2), body(extra="\nbroken,record")), ("b.csv", T0 + dt.timedelta(days=3), body("Elm")),
        ("c.csv", T0, body("Fir")), ("c.csv", T0 + dt.timedelta(hours=1), body("Fir", "Gorse")),
    ], S.DROPS_SCHEMA)
    return stage, drops, spark.createDataFrame(seed_rows(), S.SEED_SCHEMA)


EXPECTED = [(1, 3, 11, 11), (2, 2, 13, 13), (3, 1, 10, 10), (4, 0, 10, 10)]


@pytest.fixture()
def large_ids(tables, scratch):
    """A folder with the input tables: staged ids beyond 2^40, and one delivery."""
    stage, drops, seed = tables
    stage.withColumn("raw_id", F.col("raw_id") + (1 << 40)).write.parquet(f"{scratch}/dex_stage.parquet")
    drops.where("file_path = 'b.csv'").write.parquet(f"{scratch}/dex_csv_drops.parquet")
    seed.write.parquet(f"{scratch}/generation_seed.parquet")
    return scratch


def test_versions_are_published_and_restored_with_large_staged_ids(spark, large_ids):
    seen = jobs.restore_previous_version(spark, large_ids).where(F.col("tabla") == S.STAGE_TABLE)
    assert sorted(tuple(r) for r in seen.collect()) == [
        (1, S.STAGE_TABLE, 1, 7), (2, S.STAGE_TABLE, 2, 8), (3, S.STAGE_TABLE, 1, 7)]


def test_successive_runs_continue_beside_large_staged_ids(spark, large_ids):
    assert sorted(tuple(r) for r in jobs.successive_refreshes(spark, large_ids).collect()) == [(1, 1, 8, 8), (2, 0, 8, 8)]
