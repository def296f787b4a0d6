"""Graph algorithms against brute force; estimates, samples and models
against their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from starmart import jobs
import pytest

from starmart.operators.graph import connected_components, page_rank


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # A long chain, a star, a loop-only node and isolated nodes.
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, j) for j in range(101, 140)] + [(200, 200), (61, 61)]
    nodes = list(range(0, 62)) + list(range(100, 140)) + [200, 300, 301]
    e = spark.createDataFrame(edges, "a long, b long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    assert got == _union_find([p for p in edges if p[0] != p[1]], nodes)


def test_page_rank_raises_without_convergence(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node int")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 5.0)], "a int, b int, w double")
    with pytest.raises(RuntimeError):
        page_rank(nodes, edges, max_iter=1)


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 1)]
    names = ["a", "b", "c", "d", "e"]
    got = {r["node"]: r["score"] for r in page_rank(
        spark.createDataFrame([(x,) for x in names], "node string"),
        spark.createDataFrame(edges, "a string, b string, w long")).collect()}
    idx = {n: i for i, n in enumerate(names)}
    W = np.zeros((5, 5))
    for a, b, w in edges:
        W[idx[a], idx[b]] += w
        W[idx[b], idx[a]] += w
    s = np.full(5, 0.2)
    for _ in range(500):
        out = W.sum(axis=1)
        flow = np.zeros(5)
        for u in range(5):
            if out[u] > 0:
                flow += s[u] * W[u] / out[u]
        dangling = s[out == 0].sum()
        s = 0.15 / 5 + 0.85 * (flow + dangling / 5)
    for n in names:
        assert abs(got[n] - s[idx[n]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_tag_components_label_by_smallest_name(spark, sf0001):
    comps = jobs.tag_components(spark, sf0001)
    tags = jobs.dim_tag(spark, sf0001)
    assert comps.count() == tags.count()
    assert comps.where(F.col("componente") > F.col("nombre_habilidad")).isEmpty()


def test_lineage_components_brute_force(spark, sf0001):
    ent = jobs.fact_build(spark, sf0001).select("criatura_id")
    got = {r["criatura_id"]: r["familia"] for r in jobs.lineage_components(spark, sf0001).collect()}
    typed = jobs._entities(spark, sf0001).select("criatura_id", "numero_dex", "cadena_evolutiva").collect()
    by_key = defaultdict(list)
    for r in typed:
        by_key[("n", r["numero_dex"])].append(r["criatura_id"])
        if r["cadena_evolutiva"] is not None:
            by_key[("c", r["cadena_evolutiva"])].append(r["criatura_id"])
    edges = [(m[0], x) for m in by_key.values() for x in m[1:]]
    assert got == _union_find(edges, [r["criatura_id"] for r in typed])
    assert len(got) == ent.count()


def test_estimates_within_bounds(spark, sf001):
    from starmart.operators import reports as R

    exact = {r["dia_carga"]: r["n"] for r in jobs.read_stage(spark, sf001).groupBy(
        F.to_date("fecha_carga").alias("dia_carga")).agg(
        F.count_distinct(F.struct("dex_number", "name")).alias("n")).collect()}
    approx = {r["dia_carga"]: r["claves_distintas"] for r in jobs.approx_distinct_keys_per_day(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    tags = R.tag_rows(jobs._entities(spark, sf001))
    b = tags.count()
    counts = {r["nombre_habilidad"]: r["count"] for r in tags.groupBy("nombre_habilidad").count().collect()}
    top = {r["nombre_habilidad"]: r["total_aprox"] for r in jobs.approx_top_tags(spark, sf001).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * b} <= set(top)
    assert all(counts[k] >= 0.009 * b and abs(v - counts[k]) <= 0.001 * b for k, v in top.items())


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = jobs.sample_per_cohort(spark, sf001)
    b = jobs.sample_per_cohort(spark, sf001)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    per_gen = {r["generacion_id"]: r["count"] for r in jobs._entities(spark, sf001).groupBy("generacion_id").count().collect()}
    kept = {r["generacion_id"]: r["count"] for r in a.groupBy("generacion_id").count().collect()}
    for g, n in per_gen.items():
        assert abs(kept.get(g, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_legendary_classifier_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = jobs.legendary_classifier(spark, sf001)
    labels = jobs._entities(spark, sf001).select("criatura_id", F.col("es_legendario").cast("double").alias("y"))
    joined = scores.join(labels, "criatura_id")
    assert joined.count() == labels.where(F.col("criatura_id") % 5 == 0).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidad", labelCol="y").evaluate(joined)
    assert auc >= 0.90


def test_clusters(spark, sf0001):
    out = jobs.stat_profile_clusters(spark, sf0001)
    assert out.select("grupo").distinct().count() == 8
    assert out.count() == jobs.fact_build(spark, sf0001).count()
