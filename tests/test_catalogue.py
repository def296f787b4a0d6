"""Queries over the current catalogue against plain Python versions; made-up rows where noted."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from starmart import jobs
from starmart.operators import catalogue as K
from starmart.operators.history import KEY, VALUES, add_to_history, versions_of
from starmart.operators.similar import STATS, similar_creatures
from starmart.operators.typing import accepted


def check_nearest(creatures, found, k=5, least=1.0):
    """Compare distances with those to all others; creatures are (raw_id, *stats)."""
    got = {}
    for r in sorted(found, key=lambda r: (r.raw_id, r.puesto)):
        got.setdefault(r.raw_id, []).append((r.similar_raw_id, r.distancia))
    stats, right, total = {c[0]: c[1:] for c in creatures}, 0, 0
    assert got.keys() == (stats.keys() if len(stats) > 1 else set())
    for raw_id, near in got.items():
        expected = sorted(math.dist(stats[raw_id], s) for other, s in stats.items() if other != raw_id)[:k]
        assert len(near) == len(expected) == len({n for n, _ in near} - {raw_id})
        assert all(abs(math.dist(stats[raw_id], stats[n]) - d) < 1e-6 for n, d in near)
        assert [d for _, d in near] == sorted(d for _, d in near)
        right += sum(abs(d - e) < 1e-6 for (_, d), e in zip(near, expected))
        total += len(near)
    assert right >= least * total


def test_similar_creatures_match_brute_force(spark, sf0001, monkeypatch):
    current = K.current_entities(jobs._entities(spark, sf0001), *STATS).select("criatura_id", *STATS).collect()
    check_nearest([tuple(r) for r in current], jobs.similar_creatures(spark, sf0001).collect())
    # Made up: many equal profiles, one far away and no help from the reference set but for that one.
    rnd = random.Random(3)
    rows = [(i, *(rnd.choice([10, 11, 40]) for _ in STATS)) for i in range(300)] + [(900, *[7] * 6)] * 1 + [(1000, *[2**31 - 1] * 6)]
    monkeypatch.setattr("starmart.operators.similar.REFERENCE", 6)
    schema = "raw_id long, " + ", ".join(f"{s} int" for s in STATS)
    check_nearest(rows, similar_creatures(spark.createDataFrame(rows, schema)).collect(), least=0.98)
    few = [(1, 1, 1, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1, 1), (3, 5, 5, 5, 5, 5, 5)]
    check_nearest(few, similar_creatures(spark.createDataFrame(few, schema)).collect())


def test_similar_creatures_in_other_blocks_are_found(spark, monkeypatch):
    # Made up: dense and sparse regions, cut into many blocks.
    monkeypatch.setattr("starmart.operators.similar.BLOCK", 40)
    rnd = random.Random(5)
    rows = [(i, *(int(rnd.gauss(80, 8 if i % 3 else 60)) for _ in STATS)) for i in range(1500)]
    schema = "raw_id long, " + ", ".join(f"{s} int" for s in STATS)
    check_nearest(rows, similar_creatures(spark.createDataFrame(rows, schema)).collect())


def test_history_is_the_same_in_any_batches(spark, sf0001, scratch):
    records = accepted(jobs._typed(spark, sf0001)).select(*KEY, "raw_id", "fecha_carga", *VALUES).cache()
    whole = sorted(map(tuple, jobs.catalogue_history(spark, sf0001).collect()), key=str)
    # Later ids first, so that nearly all records of the second and third batch are late ones.
    for part in ("raw_id % 3 = 2", "raw_id % 3 = 1", "raw_id % 3 <> 2"):
        stored = add_to_history(spark, records.where(part), scratch)
    assert sorted(map(tuple, stored.collect()), key=str) == whole
    assert sum(r[-1] for r in whole) == records.count()


def test_versions_return_and_span_hours(spark):
    """One made-up creature whose values change and change back, with equal and missing load times."""
    t = dt.datetime(2025, 1, 1, 10)
    rows = [(5, None, 1), (6, None, 1), (1, t, 1), (2, t, 2), (3, t + dt.timedelta(hours=5), 2), (4, t + dt.timedelta(hours=5, minutes=1), 1)]
    seen = spark.createDataFrame(rows, "raw_id long, fecha_carga timestamp_ntz, hp int").selectExpr(
        "1 AS numero_dex", "'Ash' AS nombre", "raw_id", "fecha_carga", "struct(hp, CAST(NULL AS string) AS tipo_2) AS valores")
    got = sorted((r.version, r.raw_id, r.vigente_desde, r.vigente_hasta, r.registros) for r in versions_of(seen).collect())
    last = t + dt.timedelta(hours=5, minutes=1)
    assert got == [(1, 5, None, t, 3), (2, 2, t, last, 2), (3, 4, last, None, 1)]


def test_pages_hold_every_current_form(spark, sf0001):
    pages = jobs.catalogue_pages(spark, sf0001).collect()
    latest = {(r.numero_dex, r.nombre): r.raw_id for r in jobs.latest_record_per_entity(spark, sf0001).collect()}
    assert {(p.numero_dex, f.nombre) for p in pages for f in p.formas} == set(latest)
    assert sum(len(p.formas) for p in pages) == len(latest) and len(pages) == len({n for n, _ in latest})
    tags = {}
    for r in jobs.bridge_entity_tag(spark, sf0001).collect():
        tags.setdefault(r.criatura_id, []).append(r.nombre_habilidad)
    for page in pages:
        names = [f.nombre for f in page.formas]
        assert names == sorted(names)
        for f in page.formas:
            assert f.habilidades == sorted(tags.get(latest[page.numero_dex, f.nombre], []))


def test_catalogues_are_compared_field_by_field(spark, sf0001):
    first = K.current_records(accepted(jobs._typed(spark, sf0001)), K.VALUES, ["fecha_carga", "raw_id"]).limit(40).cache()
    names = sorted(r.nombre for r in first.select("nombre").distinct().collect())
    gone, new, changed = names[0], names[1], names[2]
    other = first.where(first.nombre != gone).selectExpr(
        *KEY, *(f"if(nombre = '{changed}', {c} + 1, {c}) AS {c}" if c == "hp" else
                f"if(nombre = '{changed}', if({c} IS NULL, 'x', NULL), {c}) AS {c}" if c == "tipo_2" else c for c in K.VALUES))
    got = K.compare_catalogues(first.where(first.nombre != new), other).collect()
    assert {r.nombre: (r.estado, r.campos_distintos) for r in got} == {n: ("igual", []) for n in names} | {
        gone: ("solo_carga", []), new: ("solo_entregas", []), changed: ("distinto", ["tipo_2", "hp"])}


def test_reconciled_deliveries_cover_both_sides(spark, sf0001):
    rows = jobs.reconcile_deliveries(spark, sf0001).collect()
    states = Counter(r.estado for r in rows)
    latest = jobs.latest_record_per_entity(spark, sf0001).count()
    assert states["solo_carga"] + states["igual"] + states["distinto"] == latest
    assert len({(r.numero_dex, r.nombre) for r in rows}) == len(rows)


def test_quarantine_trend_adds_up(spark, sf001):
    rows = jobs.quarantine_trend(spark, sf001).collect()
    total = next(r.filas for r in jobs.quarantine_reasons(spark, sf001).collect() if r.motivo is None)
    assert sum(r.filas for r in rows if r.campo is None) == total
    days = {r.dia_carga: r.filas for r in rows if r.campo is None}
    assert days.keys() == {r.dia_carga for r in jobs.load_audit(spark, sf001).collect()}
    assert all(0 < r.filas <= days[r.dia_carga] for r in rows if r.campo)
    assert {r.campo for r in rows if r.campo} <= set(jobs.S.CSV_FIELDS)
