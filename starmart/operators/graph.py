"""Graph algorithms over DataFrames of edges.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is two grouped minimums and two joins, and the number of rounds
grows with the logarithm of the graph size, not with its diameter. Random
walk ranking is power iteration. Both cut their lineage every round with a
reliable checkpoint in the session's shared checkpoint folder, so a lost
executor costs one round, not the whole history.

Node ids may be any orderable type (integers or strings); a component is
labelled by its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without loops or repeats."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(low, "u")
    return _normalise(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    linked = e.join(low, e["b"] == low["u"]).select(F.col("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(linked.unionByName(centre))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """node, component: the smallest node of each node's component.

    ``edges`` has columns ``a`` and ``b``; ``nodes`` (column ``node``) adds
    nodes without edges, which form their own components.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = _normalise(edges).checkpoint(eager=True)
    size = e.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        nxt_size = nxt.count()
        # Both edge sets are distinct: equal sizes and one-sided containment
        # mean equal sets, and unequal sizes settle it without a join.
        same = nxt_size == size and nxt.exceptAll(e).isEmpty()
        e, size = nxt, nxt_size
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("node"), F.col("a").alias("component"))
    ).groupBy("node").agg(F.min("component").alias("component"))
    every = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    if nodes is not None:
        every = every.unionByName(nodes.select("node"))
    every = every.distinct()
    return every.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
              max_iter: int = 300) -> DataFrame:
    """node, score: the stationary random-walk score over a weighted,
    undirected graph.

    ``edges`` has ``a``, ``b`` and weight ``w``, each undirected edge once.
    A walker follows an edge with probability proportional to its weight and
    jumps to a uniformly chosen node with probability ``1 - damping``; from a
    node without edges it jumps uniformly. Scores sum to 1. Iterates until
    the L1 change is below ``tol``; raises if ``max_iter`` rounds don't reach it.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")).where(F.col("src") != F.col("dst"))
    out_w = directed.groupBy("src").agg(F.sum("w").alias("out_weight"))
    moves = directed.join(out_w, "src").select(
        "src", "dst", (F.col("w").cast("double") / F.col("out_weight")).alias("p")).checkpoint(eager=True)
    has_edges = out_w.select(F.col("src").alias("node"), F.lit(True).alias("linked"))
    state = nodes.join(has_edges, "node", "left").select(
        "node", F.coalesce("linked", F.lit(False)).alias("linked"), F.lit(1.0 / n).alias("score")
    ).checkpoint(eager=True)
    dangling = state.where(~F.col("linked")).agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iter):
        flow = moves.join(state.select(F.col("node").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = state.join(flow, "node", "left").select(
            "node", "linked",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        ).checkpoint(eager=True)
        stats = nxt.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("linked"), F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        state = nxt.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError("page rank did not converge")
    return state.select("node", "score")
