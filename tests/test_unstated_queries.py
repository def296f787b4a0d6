"""Queries whose exact output SQL cannot state (open ids, open wording,
written tables, sketches), checked against brute force and round trips."""

from __future__ import annotations

import csv
import io
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schema as S
from starmart.operators.reference_sql import _expand, _read

from compare import diff, duck

TYPED_VALUES = ["raw_id", "numero_dex", "nombre", "tipo_1", "tipo_2", "hp", "ataque", "defensa", "ataque_especial",
                "defensa_especial", "velocidad", "total_estadisticas", "altura_m", "peso_kg", "generacion_id",
                "es_legendario", "es_mitico", "es_bebe", "aceptada"]


def _shared(body: str) -> str:
    shared = "\n".join(line for line in _read("accepted_entities").splitlines() if not line.startswith("--"))
    return _expand(f"WITH {shared}\n{body}")


def test_typed_values_and_verdicts(spark, odd):
    got = jobs.typed_projection(spark, odd)
    sql = _shared("SELECT raw_id, numero_dex, s_name, s_type_1, s_type_2, hp, ataque, defensa, ataque_especial, "
                  "defensa_especial, velocidad, total_estadisticas, altura_m, peso_kg, generacion_id, es_legendario, "
                  "es_mitico, es_bebe, aceptada FROM verdicts")
    assert diff(got.select(*TYPED_VALUES).collect(), duck(odd).execute(sql).fetchall()) == ""
    assert got.where(F.col("aceptada") != (F.size("motivos") == 0)).isEmpty()


def test_dimension_names_and_dense_ids(spark, sf001):
    con = duck(sf001)
    types = jobs.dim_category(spark, sf001).collect()
    expected = {r[0] for r in con.execute(_shared("SELECT DISTINCT nombre_tipo FROM type_roles")).fetchall()}
    assert {r["nombre_tipo"] for r in types} == expected
    tags = jobs.dim_tag(spark, sf001).collect()
    expected_tags = {r[0] for r in con.execute(_shared("SELECT DISTINCT nombre_habilidad FROM entity_tags")).fetchall()}
    assert {r["nombre_habilidad"] for r in tags} == expected_tags
    keys = jobs.surrogate_keys(spark, sf001).collect()
    for dim in ("tipo", "habilidad"):
        ids = sorted(r["id"] for r in keys if r["dimension"] == dim)
        assert ids == list(range(1, len(ids) + 1))
    again = {(r["dimension"], r["nombre"], r["id"]) for r in jobs.surrogate_keys(spark, sf001).collect()}
    assert again == {(r["dimension"], r["nombre"], r["id"]) for r in keys}


def test_quarantine_total(spark, odd):
    rows = jobs.quarantine_reasons(spark, odd).collect()
    total = [r["filas"] for r in rows if r["motivo"] is None]
    typed = jobs.typed_projection(spark, odd)
    assert total == [typed.where(~F.col("aceptada")).count()]
    assert all(r["filas"] <= total[0] for r in rows)


def test_csv_load_round_trips_python_csv(spark, sf001):
    """Every delivery is well formed here, so Python's csv module (NULL for an
    empty unquoted field) must give the same records."""
    drops = duckdb.connect().execute(
        f"SELECT file_path, received_at, body FROM read_parquet('{sf001}/dex_csv_drops.parquet')").fetchall()
    latest = {}
    for path, at, body in drops:
        if path not in latest or at > latest[path][0]:
            latest[path] = (at, body)
    expected = []
    for path, (at, body) in latest.items():
        text = body[1:] if body.startswith("\ufeff") else body
        records = list(csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL))
        header = records[0]
        for n, rec in enumerate(records[1:], start=1):
            by_name = dict(zip(header, rec))
            expected.append((path, n, *[by_name[c] for c in S.CSV_FIELDS]))
    got = jobs.load_catalogue_csv(spark, sf001).select("file_path", "record_no", *S.CSV_FIELDS).collect()
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_reports_from_published_model_equal_direct(spark, sf0001, scratch):
    from starmart.plans import pipeline as P
    from starmart.operators import reports as R
    from starmart.sources.tables import read_seed, read_stage

    tables = P.build_model(spark, read_stage(spark, sf0001), read_seed(spark, sf0001))
    _, paths = P.write_version(spark, tables, scratch)
    written = P.read_version(spark, paths)
    entities, tags, lists = P.model_entities(written)
    cohorts = written[S.GENERATION_TABLE]
    pairs = [
        (R.power_by_category(entities), jobs.power_by_category(spark, sf0001)),
        (R.top_ranked_per_cohort(entities, cohorts), jobs.top_ranked_per_cohort(spark, sf0001)),
        (R.tag_power_summary(tags), jobs.tag_power_summary(spark, sf0001)),
        (R.tag_cooccurrence(lists), jobs.tag_cooccurrence(spark, sf0001)),
        (R.latest_per_key(P.with_staged_times(entities, written[S.STAGE_TABLE])),
         jobs.latest_record_per_entity(spark, sf0001)),
    ]
    for from_model, direct in pairs:
        assert diff(from_model.collect(), direct.collect()) == ""


def test_end_to_end_refresh_adds_loaded_rows_and_reruns_unchanged(spark, sf0001, scratch):
    from starmart.plans import pipeline as P
    from starmart.sources.tables import read_drops, read_seed, read_stage

    args = (read_stage(spark, sf0001), read_drops(spark, sf0001), read_seed(spark, sf0001), scratch)
    first = {r["tabla"]: r["total_filas"] for r in P.refresh(spark, *args).collect()}
    loaded = jobs.load_catalogue_csv(spark, sf0001).count()
    assert first[S.STAGE_TABLE] == read_stage(spark, sf0001).count() + loaded
    assert first[S.STAGE_TABLE] == first[S.QUARANTINE_TABLE] + first[S.ENTITY_TABLE]
    ids = spark.table(S.STAGE_TABLE).select("raw_id")
    assert ids.distinct().count() == first[S.STAGE_TABLE]
    second = {r["tabla"]: r["total_filas"] for r in P.refresh(spark, *args).collect()}
    assert second == first


def test_sketches_within_bounds(spark, sf001):
    from starmart.operators import reports as R

    ent = jobs._entities(spark, sf001)
    exact = {r[0]: r[1] for r in R.tag_rows(ent).groupBy("generacion_id").agg(
        F.count_distinct("nombre_habilidad")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_tags_per_cohort(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[g] - exact[g]) <= 0.05 * exact[g] for g in exact)
    totals = {}
    for r in R.type_contributions(ent).select("nombre_tipo", "total_estadisticas").collect():
        totals.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_total_quantiles_by_category(spark, sf001).collect():
        values = np.sort(np.array(totals[r["nombre_tipo"]]))
        n = len(values)
        for q, got in ((0.5, r["mediana"]), (0.9, r["p90"])):
            ranks = np.nonzero(values == got)[0]
            assert len(ranks) and np.min(np.abs(ranks + 1 - q * n)) <= 0.01 * n + 1


def test_tag_rank_matches_dense_power_iteration(spark, sf0001):
    ranks = {r["nombre_habilidad"]: r["puntuacion"] for r in jobs.tag_rank(spark, sf0001).collect()}
    names = sorted(ranks)
    idx = {n: i for i, n in enumerate(names)}
    W = np.zeros((len(names), len(names)))
    for r in jobs.tag_cooccurrence(spark, sf0001).collect():
        W[idx[r[0]], idx[r[1]]] += r[2]
        W[idx[r[1]], idx[r[0]]] += r[2]
    n = len(names)
    out = W.sum(axis=1)
    P = np.divide(W, out[:, None], out=np.zeros_like(W), where=out[:, None] > 0)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * (s @ P + s[out == 0].sum() / n)
    assert max(abs(ranks[k] - s[idx[k]]) for k in names) < 1e-9


def test_merging_loads_equals_recomputing(spark, sf001):
    from starmart.operators import reports as R

    ent = jobs._entities(spark, sf001)
    cut = ent.agg(F.expr("percentile_approx(criatura_id, 0.5)")).first()[0]
    current = R.latest_per_key(ent.where(F.col("criatura_id") <= cut))
    merged = R.merge_latest(current, ent.where(F.col("criatura_id") > cut))
    assert diff(merged.collect(), R.latest_per_key(ent).collect()) == ""


def test_quality_audit_tables_equal_direct_queries(spark, sf0001):
    from starmart.plans import pipeline as P
    from starmart.operators.typing import cohort_dimension, typed_rows
    from starmart.sources.tables import read_seed, read_stage

    stage = read_stage(spark, sf0001)
    tables = P.quality_tables(stage, typed_rows(stage, cohort_dimension(read_seed(spark, sf0001))))
    direct = {
        "analisis.conteo_por_capa": jobs.layer_row_counts, "analisis.auditoria_carga": jobs.load_audit,
        "analisis.nulos_clave": jobs.blank_profile, "analisis.duplicados": jobs.duplicate_groups,
        "analisis.filas_duplicadas": jobs.duplicate_rows, "analisis.no_numericos": jobs.non_numeric_profile,
        "analisis.fuera_de_rango": jobs.out_of_range_rows, "analisis.motivos_cuarentena": jobs.quarantine_reasons,
    }
    assert set(tables) == set(direct)
    for name, job in direct.items():
        assert diff(tables[name].collect(), job(spark, sf0001).collect()) == "", name
    counts = {r["tabla"]: r["total_filas"] for r in jobs.quality_audit_run(spark, sf0001).collect()}
    assert counts["carga.stg_criatura_raw_rellenada"] == stage.count()


REPORT_JOBS = {
    "analisis.resumen_general": "overall_summary", "analisis.distribucion_nivel": "band_distribution",
    "analisis.vw_poder_por_tipo": "power_by_category", "analisis.vw_poder_por_generacion": "power_by_cohort",
    "analisis.categorias_especiales": "flag_class_summary", "analisis.tipo_simple_doble": "single_vs_dual",
    "analisis.sobre_la_media": "above_mean", "analisis.top_por_generacion": "top_ranked_per_cohort",
    "analisis.ranking_tipos": "category_ranking", "analisis.top_habilidades": "top_tags",
    "analisis.tamano_por_nivel": "size_by_band", "analisis.top_con_tipos": "top_with_roles",
    "analisis.resumen_tipo": "category_summary", "analisis.porcentaje_generacion": "cohort_share",
    "analisis.tipo_por_generacion": "category_by_cohort", "analisis.nivel_por_generacion": "band_by_cohort",
    "analisis.categoria_por_generacion": "flag_class_by_cohort", "analisis.poder_por_habilidad": "tag_power_summary",
    "analisis.habilidades_ocultas": "hidden_tag_share", "analisis.pares_de_tipos": "type_pair_counts",
    "analisis.habilidades_juntas": "tag_cooccurrence", "analisis.tipo_principal_por_generacion": "cohort_category_share",
    "analisis.top_por_tipo": "top_ranked_per_category", "analisis.sobre_media_generacion": "above_cohort_mean",
    "analisis.formas_por_numero": "forms_per_number", "analisis.catalogo_vigente": "latest_record_per_entity",
}


def test_every_model_report_equals_its_direct_job(spark, sf0001, scratch):
    from starmart.plans import pipeline as P
    from starmart.sources.tables import read_seed, read_stage

    tables = P.build_model(spark, read_stage(spark, sf0001), read_seed(spark, sf0001))
    _, paths = P.write_version(spark, tables, scratch)
    written = P.read_version(spark, paths)
    entities, tags, lists = P.model_entities(written)
    stamped = P.with_staged_times(entities, written[S.STAGE_TABLE])
    reports = P.report_tables(entities, written[S.GENERATION_TABLE], tags, lists, stamped=stamped)
    assert set(reports) == set(REPORT_JOBS)
    for name, job in REPORT_JOBS.items():
        assert diff(reports[name].collect(), getattr(jobs, job)(spark, sf0001).collect()) == "", name
