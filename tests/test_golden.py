"""Reports on the seven-row fixture against hand-computed results."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from starmart import schema as S
from starmart.operators import model as M
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators.typing import accepted, cohort_dimension, typed_rows

from fixture_rows import seed_rows, stage_rows


@pytest.fixture(scope="module")
def stage(spark):
    return spark.createDataFrame(stage_rows(), S.STAGE_SCHEMA)


@pytest.fixture(scope="module")
def cohorts(spark):
    return cohort_dimension(spark.createDataFrame(seed_rows(), S.SEED_SCHEMA))


@pytest.fixture(scope="module")
def entities(stage, cohorts):
    return M.entity_rows(accepted(typed_rows(stage, cohorts))).cache()


def test_all_seven_accepted(stage, cohorts):
    typed = typed_rows(stage, cohorts).collect()
    assert all(r["aceptada"] for r in typed)
    assert all(r["motivos"] == [] for r in typed)


def test_blank_profile(stage):
    assert tuple(Q.blank_profile(stage).first()) == (0, 0, 3, 0, 0)


def test_fill_blank_keeps_padding(stage):
    got = {r["raw_id"]: r["habitat"] for r in Q.fill_blank(stage).collect()}
    assert got[1] == "Desconocido" and got[2] == "Desconocido" and got[6] == " sea "


def test_duplicates(stage):
    assert [tuple(r) for r in Q.duplicate_groups(stage).collect()] == [("3", "Cinder", 2)]
    assert [tuple(r) for r in Q.duplicate_rows(stage).collect()] == [(4, "3", "Cinder", 2)]


def test_bridge_collapses_regular_and_hidden(entities):
    tags = R.tag_rows(entities).collect()
    assert len(tags) == 10
    row3 = [(r["nombre_habilidad"], r["es_oculta"]) for r in tags if r["criatura_id"] == 3]
    assert row3 == [("Glow", False)]


def test_overall_summary(entities):
    assert tuple(R.overall_summary(entities).first()) == (7, D("80.57"), D("80.00"), D("80.00"), D("71.43"), D("472.00"))


def test_band_distribution(entities):
    got = [tuple(r) for r in R.band_distribution(entities).collect()]
    assert got == [("Muy alto", 2, D("581.00")), ("Alto", 2, D("515.50")), ("Medio", 2, D("390.50")),
                   ("Bajo", 1, D("330.00"))]


def test_power_by_category_counts_both_roles(entities):
    got = {r[0]: tuple(r) for r in R.power_by_category(entities).collect()}
    assert got["Dragon"] == ("Dragon", 5, D("528.40"), D("90.00"), D("90.00"), D("78.00"))
    assert got["Fire"] == ("Fire", 3, D("410.33"), D("68.33"), D("68.33"), D("68.33"))
    assert got["Water"] == ("Water", 2, D("456.00"), D("77.50"), D("77.50"), D("67.50"))
    assert got["Grass"] == ("Grass", 1, D("581.00"), D("100.00"), D("100.00"), D("80.00"))


def test_power_by_cohort(entities, cohorts):
    got = [tuple(r) for r in R.power_by_cohort(entities, cohorts).collect()]
    assert got == [(2, "Generacion 2", "Region 2", 3, D("580.67"), 581, 580),
                   (1, "Generacion 1", "Region 1", 4, D("390.50"), 451, 330)]


def test_flag_classes(entities):
    got = {r[0]: tuple(r) for r in R.flag_class_summary(entities).collect()}
    assert got == {
        "Mitico": ("Mitico", 1, D("581.00"), 581), "Legendario": ("Legendario", 1, D("580.00"), 580),
        "Normal": ("Normal", 4, D("453.25"), 581), "Bebe": ("Bebe", 1, D("330.00"), 330)}


def test_single_vs_dual(entities):
    got = {r[0]: tuple(r) for r in R.single_vs_dual(entities).collect()}
    assert got == {"Un solo tipo": ("Un solo tipo", 3, D("414.00"), D("63.33")),
                   "Doble tipo": ("Doble tipo", 4, D("515.50"), D("77.50"))}


def test_above_mean(entities):
    got = [(r["nombre"], r["total_estadisticas"]) for r in R.above_mean(entities).collect()]
    assert got == [("Eddy", 581), ("Fern", 581), ("Drake", 580)]


def test_top_ranked_per_cohort_keeps_ties(entities, cohorts):
    got = [(r[0], r["nombre"], r[4]) for r in R.top_ranked_per_cohort(entities, cohorts).collect()]
    assert got == [("Generacion 1", "Cinder", 1), ("Generacion 1", "Cinder", 2), ("Generacion 1", "Brook", 3),
                   ("Generacion 1", "Aster", 4), ("Generacion 2", "Eddy", 1), ("Generacion 2", "Fern", 1),
                   ("Generacion 2", "Drake", 3)]


def test_category_ranking(entities):
    got = [(r[0], r[3]) for r in R.category_ranking(R.power_by_category(entities)).collect()]
    assert got == [("Grass", 1), ("Dragon", 2), ("Water", 3), ("Fire", 4)]


def test_top_tags(entities):
    got = [tuple(r) for r in R.top_tags(R.tag_rows(entities)).collect()]
    assert got == [("Glow", 4), ("Flow", 2), ("Mist", 2), ("Scale", 2)]


def test_size_by_band(entities):
    got = [tuple(r) for r in R.size_by_band(entities).collect()]
    assert got == [("Muy alto", 2, D("2.00"), D("125.12"), D("581.00")),
                   ("Alto", 2, D("2.25"), D("200.00"), D("515.50")),
                   ("Medio", 2, D("1.25"), D("40.25"), D("390.50")),
                   ("Bajo", 1, D("0.50"), D("8.00"), D("330.00"))]


def test_top_with_roles(entities):
    got = [(r[0], r[3]) for r in R.top_with_roles(entities).collect()]
    assert [g[0] for g in got] == [6, 7, 5, 4, 3, 2, 1]
    assert {g[0] for g in got if g[1] == S.NO_SECOND_TYPE} == {7, 2, 1}


def test_category_summary_counts_once_and_echoes_name(entities):
    assert tuple(R.category_summary(entities, "dRaGoN").first()) == (
        "dRaGoN", 4, D("88.00"), D("87.50"), D("87.50"), D("515.50"), 581)
    assert tuple(R.category_summary(entities, "Ice").first()) == ("Ice", 0, None, None, None, None, None)
    assert R.category_summary(entities, None).first()[1] == 0


def test_cohort_share(entities, cohorts):
    got = [tuple(r) for r in R.cohort_share(entities, cohorts).collect()]
    assert got == [("Generacion 1", 4, D("57.14")), ("Generacion 2", 3, D("42.86"))]


def test_empty_input(spark, cohorts):
    empty = spark.createDataFrame([], S.STAGE_SCHEMA)
    ent = M.entity_rows(accepted(typed_rows(empty, cohorts)))
    assert tuple(R.overall_summary(ent).first()) == (0, None, None, None, None, None)
    assert R.category_summary(ent).count() == 1
    assert R.cohort_share(ent, cohorts).count() == 0
    assert tuple(Q.blank_profile(empty).first()) == (0, 0, 0, 0, 0)
