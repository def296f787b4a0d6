"""Publishing: validation before anything is visible, descriptions, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.plans import pipeline as P
from starmart.sources.tables import read_seed, read_stage

from fixture_rows import seed_rows, stage_rows


def test_publish_and_rerun_give_identical_tables(spark, sf0001, scratch):
    stage, seed = read_stage(spark, sf0001), read_seed(spark, sf0001)
    first = {r["tabla"]: r["total_filas"] for r in P.build_and_publish(spark, stage, seed, scratch, with_reports=False).collect()}
    assert set(first) == set(S.MODEL_TABLES)
    assert first[S.STAGE_TABLE] == first[S.QUARANTINE_TABLE] + first[S.ENTITY_TABLE]
    assert first[S.ENTITY_TABLE] == first[S.FACT_TABLE]
    types_1 = spark.table(S.TYPE_TABLE).collect()
    bridge_1 = spark.table(S.BRIDGE_TABLE)
    bridge_1 = bridge_1.collect()
    fact_1 = sorted(spark.table(S.FACT_TABLE).collect(), key=str)
    P.build_and_publish(spark, stage, seed, scratch, with_reports=False)
    assert sorted(spark.table(S.TYPE_TABLE).collect()) == sorted(types_1)
    assert sorted(spark.table(S.BRIDGE_TABLE).collect()) == sorted(bridge_1)
    assert sorted(spark.table(S.FACT_TABLE).collect(), key=str) == fact_1
    layers = P.published_layers(spark, S.MODEL_TABLES).collect()
    assert all(r["descripcion"] for r in layers)
    assert {r["capa"] for r in layers} == {"carga", "modelo"}


def test_invalid_model_is_not_published(spark, scratch):
    stage = spark.createDataFrame(stage_rows(), S.STAGE_SCHEMA)
    seed = spark.createDataFrame(seed_rows(), S.SEED_SCHEMA)
    P.build_and_publish(spark, stage, seed, scratch, with_reports=False)
    before = sorted(spark.table(S.FACT_TABLE).drop("fecha_carga").collect())
    tables = P.build_model(spark, stage, seed)
    # Break the fact: a type id that the type dimension does not have.
    tables[S.FACT_TABLE] = tables[S.FACT_TABLE].withColumn("tipo_1_id", F.lit(999).cast("bigint"))
    _, paths = P.write_version(spark, tables, scratch)
    with pytest.raises(P.IntegrityError):
        P.validate(P.read_version(spark, paths))
    # The earlier version stays published.
    assert sorted(spark.table(S.FACT_TABLE).drop("fecha_carga").collect()) == before


def test_registered_sql_objects(spark, sf0001):
    from starmart import jobs

    objs = {r["objeto"]: r["clase"] for r in jobs.register_analytics(spark, sf0001).collect()}
    assert objs == {"vw_poder_por_tipo": "vista", "vw_poder_por_generacion": "vista", "fn_resumen_tipo": "funcion"}
    jobs.register_analytics(spark, sf0001)  # replacing is allowed
    via_sql = spark.sql("SELECT * FROM fn_resumen_tipo('Dragon')").collect()
    direct = jobs.category_summary(spark, sf0001, "Dragon").collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in direct]
    assert spark.sql("SELECT count(*) FROM vw_poder_por_tipo").first()[0] == jobs.power_by_category(spark, sf0001).count()


def test_clustered_layout_reads_back(spark, sf0001, scratch):
    tables = P.build_model(spark, read_stage(spark, sf0001), read_seed(spark, sf0001))
    paths = P.clustered_write(tables[S.FACT_TABLE], tables[S.BRIDGE_TABLE], scratch)
    fact = spark.read.parquet(paths["fact"])
    assert fact.drop("fecha_carga").exceptAll(
        tables[S.FACT_TABLE].drop("fecha_carga").select(*fact.drop("fecha_carga").columns)).isEmpty()
    assert fact.count() == tables[S.FACT_TABLE].count()
    assert spark.read.parquet(paths["bridge"]).count() == tables[S.BRIDGE_TABLE].count()
    plan = fact.where("generacion_id = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(generacion_id" in plan


def test_rebuild_gives_identical_fact(spark, sf0001):
    from starmart.sources.tables import read_seed, read_stage

    def fact():
        return P.build_model(spark, read_stage(spark, sf0001), read_seed(spark, sf0001))[S.FACT_TABLE]

    a, b = fact(), fact()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_tables_stay_readable_when_publishing_stops(spark, scratch, monkeypatch):
    stage = spark.createDataFrame(stage_rows(), S.STAGE_SCHEMA)
    seed = spark.createDataFrame(seed_rows(), S.SEED_SCHEMA)
    P.build_and_publish(spark, stage, seed, scratch, with_reports=False)
    _, paths = P.write_version(spark, P.build_model(spark, stage, seed), scratch)
    run, moved = type(spark).sql, []

    def stops(self, query, *args, **kwargs):
        if query.startswith("ALTER TABLE"):
            moved.append(query)
            if len(moved) == 3:
                raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        P.publish(spark, paths, {}, scratch)
    assert all(spark.table(name).count() > 0 for name in S.MODEL_TABLES if name != S.QUARANTINE_TABLE)


def test_every_fact_row_has_a_load_time(spark, sf0001, scratch):
    P.build_and_publish(spark, read_stage(spark, sf0001), read_seed(spark, sf0001), scratch, with_reports=False)
    assert spark.table(S.FACT_TABLE).where("fecha_carga is null").isEmpty()
