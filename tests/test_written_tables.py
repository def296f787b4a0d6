"""Jobs that write tables, files or models: what they wrote, and made-up rows where noted."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schema as S
from starmart.operators.repair import repair_records, with_recovered
from starmart.operators.similar import STATS
from starmart.operators.typing import cohort_dimension
from starmart.operators.unbeaten import unbeaten_creatures
from starmart.sources.csv_files import file_deliveries, release_catalogue_files, stage_catalogue_files
from starmart.sources.tables import read_stage

from compare import diff
from fixture_rows import seed_rows, stage_rows


def stage_of(spark, **changes):
    """The made-up catalogue with some values of its first records replaced."""
    rows = [dict(zip([f.name for f in S.STAGE_SCHEMA.fields], r)) for r in stage_rows()]
    for column, values in changes.items():
        for row, value in zip(rows, values):
            row[column] = value
    return spark.createDataFrame([tuple(r.values()) for r in rows], S.STAGE_SCHEMA)


def test_quarantine_and_filled_staging_are_written(spark, sf0001, scratch):
    typed = jobs.typed_projection(spark, sf0001, scratch).collect()
    stored = spark.read.parquet(f"{scratch}/cuarentena")
    assert diff(stored.collect(), [r for r in typed if not r.aceptada]) == "" and stored.count() > 0
    filled = jobs.fill_blank(spark, sf0001, scratch)
    stored, stage = spark.read.parquet(f"{scratch}/stg_criatura_raw_rellenada"), read_stage(spark, sf0001)
    assert stored.columns == stage.columns and filled.where("trim(habitat) = '' OR habitat IS NULL").isEmpty()
    assert stored.drop("habitat").exceptAll(stage.drop("habitat")).isEmpty()


def test_fact_and_bridge_are_written_with_keys(spark, sf0001, scratch):
    entities = jobs._entities(spark, sf0001)
    assert diff(jobs.fact_build(spark, sf0001, f"{scratch}/f").collect(), jobs.M.fact_by_name(entities).collect()) == ""
    tags = jobs.R.tag_rows(entities).select("criatura_id", "nombre_habilidad", "es_oculta")
    assert diff(jobs.bridge_entity_tag(spark, sf0001, f"{scratch}/b").collect(), tags.collect()) == ""
    fact = spark.read.parquet(f"{scratch}/f/versions/*/modelo/fact_estadisticas_criatura")
    assert fact.where("tipo_1_id IS NULL OR nivel_poder_id IS NULL OR fecha_carga IS NULL").isEmpty()
    assert "habilidad_id" in spark.read.parquet(f"{scratch}/b/versions/*/modelo/puente_criatura_habilidad").columns


def test_loads_merge_into_the_current_catalogue(spark, sf0001, scratch):
    entities = jobs._entities(spark, sf0001)
    for part in (2, 0, 1, 1):
        got = jobs.H.add_to_current(spark, entities.where(F.col("criatura_id") % 3 == part), scratch)
    assert diff(got.collect(), jobs.latest_record_per_entity(spark, sf0001).collect()) == ""


def test_saved_model_scores_again(spark, sf0001, scratch):
    scores = {r.criatura_id: r.probabilidad for r in jobs.legendary_classifier(spark, sf0001, scratch).collect()}
    again = jobs.L.score_legendary(PipelineModel.load(f"{scratch}/model"), jobs._entities(spark, sf0001)).collect()
    assert scores and all(abs(scores[r.criatura_id] - r.probabilidad) < 1e-9 for r in again if r.criatura_id in scores)


def test_released_files_read_back_unchanged(spark, sf001, scratch):
    got = jobs.release_catalogue_csv(spark, sf001, scratch)
    kept = jobs.latest_record_per_entity(spark, sf001).select("raw_id")
    expected = read_stage(spark, sf001).join(kept, "raw_id", "left_semi").select(*S.CSV_FIELDS)
    assert got.count() == kept.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_released_text_keeps_every_character(spark, scratch):
    """Made-up values with everything that CSV files tend to lose."""
    odd = ['a "quoted", text', "", None, " \t padded ", "line\r\nbreaks\rand\n", '"', "é é,"]
    stage = stage_of(spark, flavor_text=odd, sprite_url=odd[::-1], dex_number=odd)
    release_catalogue_files(stage, f"{scratch}/files", records_per_file=2)
    staged, bad = stage_catalogue_files(spark, f"{scratch}/files")
    assert bad.isEmpty() and file_deliveries(spark, f"{scratch}/files").count() == 4
    assert diff(staged.select(*S.CSV_FIELDS).collect(), stage.select(*S.CSV_FIELDS).collect()) == ""
    release_catalogue_files(stage.limit(0), f"{scratch}/none")
    assert stage_catalogue_files(spark, f"{scratch}/none")[0].isEmpty()


def test_repairs_touch_only_broken_values(spark):
    """Made-up spellings, one record each."""
    stage = stage_of(spark, hp=["\t55\n", "５６", "7.0", "7.5", "n/a", "101", ""], generation=["Gen 4", "iii", "1", "1", "X", "2", "2"],
                     height_m=["1,2", "1", "1,2,3", "1", "1", "1", "1"], name=["\tAster", *["B"] * 6])
    cohorts = cohort_dimension(spark.createDataFrame(seed_rows(), S.SEED_SCHEMA))
    repairs = repair_records(stage, cohorts).cache()
    got = {r.raw_id: r for r in repairs.collect()}
    assert {i: (r.recuperada, r.campos_reparados) for i, r in got.items()} == {
        1: (True, ["hp", "height_m", "generation"]), 2: (True, ["hp", "generation"]), 3: (False, ["hp"]),
        4: (False, []), 5: (False, []), 7: (False, [])}
    assert (got[1].hp, got[1].height_m, got[1].generation, got[1].name) == ("55", "1.2", "4", "\tAster")
    assert (got[2].hp, got[2].generation, got[3].hp, got[3].height_m) == ("56", "3", "7", "1,2,3")
    again = repair_records(with_recovered(stage, repairs), cohorts)
    assert {r.raw_id for r in again.collect()} == {3, 4, 5, 7}


def test_unbeaten_creatures_match_brute_force(spark, sf001, monkeypatch):
    monkeypatch.setattr("starmart.operators.unbeaten.BLOCK", 50)
    current = jobs.K.current_entities(jobs._entities(spark, sf001), *STATS).select("criatura_id", *STATS).collect()
    draw = random.Random(5)
    made_up = [(i, *(draw.randint(1, 9) for _ in STATS)) for i in range(1500)]
    schema = "criatura_id long, " + ", ".join(f"{s} int" for s in STATS)
    for rows, got in ((list(map(tuple, current)), jobs.unbeaten_creatures(spark, sf001).select("raw_id")),
                      (made_up, unbeaten_creatures(spark.createDataFrame(made_up, schema)).select("criatura_id")),
                      ([], unbeaten_creatures(spark.createDataFrame([], schema)).select("criatura_id"))):
        stats = np.array([r[1:] for r in rows]).reshape(-1, len(STATS))
        expected = {r[0] for r in rows if not ((stats >= r[1:]).all(axis=1) & (stats > r[1:]).any(axis=1)).any()}
        assert {r[0] for r in got.collect()} == expected


def test_deliveries_are_staged_as_text(spark, sf0001):
    loaded = jobs.load_catalogue_csv(spark, sf0001).cache()
    columns = ["file_path", *S.CSV_FIELDS]
    assert diff(jobs.stage_csv(spark, sf0001).collect(), loaded.select(*columns).collect()) == ""
    rows = jobs.stamp_load(spark, sf0001).collect()
    assert sorted(r.raw_id for r in rows) == list(range(1, loaded.count() + 1)) and len({r.fecha_carga for r in rows}) == 1


def test_views_and_function_serve_a_later_session(spark, sf0001, scratch):
    got = jobs.reopen_analytics(spark, sf0001, scratch).collect()
    assert {r.nombre_tipo for r in got} == {r.nombre_tipo for r in jobs.dim_category(spark, sf0001).collect()}
    for row in got[:3]:
        assert diff([row], jobs.category_summary(spark, sf0001, row.nombre_tipo).collect()) == ""
    for view, report in zip(jobs.A.VIEWS, (jobs.power_by_category, jobs.power_by_cohort)):
        assert diff(spark.read.parquet(f"{scratch}/read/{view}").collect(), report(spark, sf0001).collect()) == ""
