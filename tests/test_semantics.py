"""Edge cases of typing, exact means, digit and range checks. The staged
values are made up for the tests, including the deliberately malformed ones."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions.stats import mean2
from starmart.operators import quality as Q
from starmart.operators.typing import cohort_dimension, typed_rows

from fixture_rows import seed_rows


def _stage(spark, **columns):
    """Staging rows where only the given columns are set, one row per value."""
    n = len(next(iter(columns.values())))
    rows = []
    for i in range(n):
        rec = dict.fromkeys(S.CSV_FIELDS)
        for c, values in columns.items():
            rec[c] = values[i]
        rows.append((i + 1, *[rec[c] for c in S.CSV_FIELDS], None))
    return spark.createDataFrame(rows, S.STAGE_SCHEMA)


def test_mean_is_exact_and_rounds_half_away_from_zero(spark):
    a = spark.createDataFrame([(D("1.01"),)] * 10000 + [(D("1.00"),)] * 10001, "x decimal(6,2)")
    assert a.agg(mean2("x")).first()[0] == D("1.00")
    b = spark.createDataFrame([(2,)] + [(1,)] * 199, "x int")
    assert b.agg(mean2("x")).first()[0] == D("1.01")
    c = spark.createDataFrame([(1,), (2,)], "x int")
    assert c.agg(mean2("x")).first()[0] == D("1.50")
    assert spark.createDataFrame([(None,)], "x int").agg(mean2("x")).first()[0] is None


def test_digit_check_skips_null_and_counts_odd_spellings(spark):
    stage = _stage(spark, hp=[None, "", "-5", "7.0", " 7", "12\n", "12", "１２"])
    assert Q.non_numeric_profile(stage).first()["hp_no_numerico"] == 6


def test_range_check_reads_exact_numbers(spark):
    stage = _stage(spark, weight_kg=["-0.4", "-0", "0.0", "abc", "-00.000", " -3 "], hp=["5"] * 6)
    got = {r["raw_id"] for r in Q.out_of_range_rows(stage).collect()}
    assert got == {1, 6}
    hp = _stage(spark, hp=["0", "-0.0", "+0", "0.1", "1e3"])
    assert {r["raw_id"] for r in Q.out_of_range_rows(hp).collect()} == {1, 2, 3}


def test_fill_blank_leaves_tabs(spark):
    stage = _stage(spark, habitat=["\t", None, "   ", " x "])
    assert [r["habitat"] for r in Q.fill_blank(stage).orderBy("raw_id").collect()] == [
        "\t", S.HABITAT_FILL, S.HABITAT_FILL, " x "]


def test_typing_rules(spark):
    cohorts = cohort_dimension(spark.createDataFrame(seed_rows(), S.SEED_SCHEMA))
    base = {"dex_number": "1", "name": "A", "type_1": "Fire", "hp": "1", "attack": "0", "defense": "0",
            "sp_attack": "0", "sp_defense": "0", "speed": "0", "base_stat_total": "1", "generation": "1"}
    variants = [
        {},                                    # 1 accepted
        {"hp": "0012"},                        # 2 leading zeros are fine
        {"hp": "12\n"},                        # 3 newline is not padding
        {"hp": "2147483648"},                  # 4 beyond 32 bits
        {"height_m": "1,2"},                   # 5 comma decimal
        {"height_m": "10000"},                 # 6 too wide for decimal(6,2)
        {"height_m": "9999.994"},              # 7 rounds to 9999.99, fits
        {"generation": "10"},                  # 8 outside 1-9
        {"is_legendary": "maybe"},             # 9 unknown flag
        {"is_legendary": " YES "},             # 10 true
        {"name": "x" * 121},                   # 11 too long
        {"type_2": "Fire"},                    # 12 same type twice is allowed
        {"abilities": "a|" + "b" * 121},       # 13 ability too long
        {"name": "  "},                        # 14 blank name is missing
        {"hp": "-0"},                          # 15 zero hp
    ]
    rows = []
    for i, v in enumerate(variants):
        rec = dict.fromkeys(S.CSV_FIELDS)
        rec.update(base)
        rec.update(v)
        rows.append((i + 1, *[rec[c] for c in S.CSV_FIELDS], None))
    typed = {r["raw_id"]: r for r in typed_rows(spark.createDataFrame(rows, S.STAGE_SCHEMA), cohorts).collect()}
    accepted = {k for k, r in typed.items() if r["aceptada"]}
    assert accepted == {1, 2, 7, 10, 12}
    assert typed[2]["hp"] == 12 and typed[7]["altura_m"] == D("9999.99") and typed[10]["es_legendario"] is True
    assert typed[9]["es_legendario"] is None
    assert all((len(r["motivos"]) == 0) == r["aceptada"] for r in typed.values())


def test_duplicates_group_null_with_null(spark):
    stage = _stage(spark, dex_number=[None, None, "1"], name=[None, None, "a"])
    assert [tuple(r) for r in Q.duplicate_groups(stage).collect()] == [(None, None, 2)]
    assert [r["raw_id"] for r in Q.duplicate_rows(stage).collect()] == [2]
    assert sorted(r["raw_id"] for r in Q.first_occurrence_rows(stage).collect()) == [1, 3]


def test_duplicate_rank_across_blocks(spark):
    """A key spread over many rank blocks keeps its exact rank order."""
    from starmart.operators.keys import rank_in_groups
    from pyspark.sql import Window

    df = spark.range(1, 5001).select(F.col("id").alias("raw_id"), (F.col("id") % 3).cast("string").alias("k"))
    ours = rank_in_groups(df, ["k"], "raw_id", "r", block=64)
    window = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("raw_id")))
    assert ours.select("raw_id", "k", "r").exceptAll(window.select("raw_id", "k", "r")).isEmpty()
    assert ours.count() == 5000
