"""Plan shapes that matter at scale: no Python in report plans, no
cartesian products, group limits before the shuffle, pruned scans."""

from __future__ import annotations

import pytest

from starmart import jobs

REPORTS = ["overall_summary", "power_by_category", "power_by_cohort", "top_ranked_per_cohort", "top_with_roles",
           "above_mean", "cohort_share", "duplicate_rows", "category_summary", "tag_cooccurrence", "band_by_cohort"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_top_k_per_group_limits_before_shuffle(spark, sf0001):
    df = jobs.top_ranked_per_cohort(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def _stage_read_schemas(df) -> list[str]:
    plan = _plan(df)
    return [line[line.index("ReadSchema"):] for line in plan.split("\n")
            if "ReadSchema" in line and "base_stat_total" in line]


def test_scan_reads_only_needed_columns(spark, sf0001):
    # A table that another test has cached would take the place of the scan.
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        (profile,) = _stage_read_schemas(jobs.blank_profile(spark, sf0001))
        assert "flavor_text" not in profile and "type_2" in profile and "hp:" not in profile
        (report,) = _stage_read_schemas(jobs.overall_summary(spark, sf0001))
        assert "flavor_text" not in report and "sprite_url" not in report
        (entity,) = _stage_read_schemas(jobs.dim_entity(spark, sf0001))
        assert "flavor_text" in entity
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_repeat_rank_shuffles_on_key_and_block(spark, sf0001):
    plan = _plan(jobs.duplicate_rows(spark, sf0001))
    assert "Exchange hashpartitioning(dex_number" in plan
    assert any("_blk" in line for line in plan.split("\n") if "Exchange hashpartitioning" in line)


def test_hot_key_ranks_match_window(spark):
    """One key holding a third of the rows, spread over many blocks."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from starmart.operators.keys import rank_in_groups

    df = spark.range(1, 30001).select(
        F.col("id").alias("raw_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"))
    ours = rank_in_groups(df, ["k"], "raw_id", "r", block=512)
    exact = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("raw_id")))
    assert ours.select("raw_id", "k", "r").exceptAll(exact).isEmpty()


def test_dimensions_are_not_forced_into_a_broadcast(spark):
    from starmart.operators.model import bridge_table

    tags = spark.createDataFrame([(1, "a", False)], "criatura_id long, nombre_habilidad string, es_oculta boolean")
    names = spark.createDataFrame([(7, "a")], "habilidad_id long, nombre_habilidad string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bridge = bridge_table(tags, names)
        assert "BroadcastHashJoin" not in _plan(bridge)
        assert [tuple(r) for r in bridge.collect()] == [(1, 7, False)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
