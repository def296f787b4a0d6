"""Key assignment and ranking that stay distributed at any scale.

A global ``row_number()`` over an unpartitioned window runs in one task, and
a window partitioned by a hot key puts that key's rows into one task. The
helpers here split the work into bounded pieces instead and stitch the
pieces together with small offset tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

# Hash buckets for dimension keys. Fixed, so the ids never depend on the
# partitioning of a run; the offset table has at most this many rows.
KEY_BUCKETS = 4096

# Width of the order-key blocks used to rank rows inside a group. A window
# partition then never holds more than this many rows, however hot the group.
RANK_BLOCK = 1 << 16


def with_surrogate_key(df: DataFrame, key: str, by: list[str], buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``key``: ids 1..n without gaps for the n distinct rows of ``df``.

    ``by`` must identify the rows. Each row goes to a hash bucket of its
    ``by`` values; rows are numbered inside their bucket in ``by`` order and
    shifted by the sizes of the buckets before it. The result depends only on
    the values, so a rerun with any partitioning gives the same ids.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in by]), F.lit(buckets))
    keyed = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in by])
    numbered = keyed.withColumn("_pos", F.row_number().over(inside))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    # At most `buckets` rows: a proven bound, safe to broadcast.
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(key, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_bucket", "_pos", "_offset"
    )


def rank_in_groups(df: DataFrame, group: list[str], order: str, name: str, block: int = RANK_BLOCK) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group by
    ascending ``order``, a unique non-NULL integer column.

    Equal to ``rank()`` (and ``row_number()``) over ``partitionBy(group)``,
    but a hot group is cut into blocks of ``order`` values: rows are numbered
    inside each (group, block) and shifted by the row counts of the group's
    earlier blocks. Group keys compare NULL-equal, as in GROUP BY.
    """
    blk = F.expr(f"`{order}` div {int(block)}")
    keyed = df.withColumn("_blk", blk)
    inside = Window.partitionBy(*group, "_blk").orderBy(order)
    local = keyed.withColumn("_pos", F.row_number().over(inside))
    counts = keyed.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"_g_{i}") for i, c in enumerate(group)],
        F.col("_blk").alias("_g_blk"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [local[c].eqNullSafe(starts[f"_g_{i}"]) for i, c in enumerate(group)]
    cond.append(local["_blk"] == starts["_g_blk"])
    joined = local.join(starts, cond, "inner")
    return joined.withColumn(name, (F.col("_before") + F.col("_pos")).cast("int")).drop(
        "_blk", "_pos", "_before", "_g_blk", *[f"_g_{i}" for i in range(len(group))]
    )


def total_before(spark: SparkSession, df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the integer column ``value`` over all rows
    before this one in the global ``order``, which must be total.

    The sorted rows are checkpointed to the shared checkpoint folder so that
    partitions and their order are fixed; each partition is then summed
    locally and shifted by the sums of the partitions before it. Only one
    sum per partition reaches the driver.
    """
    checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.withColumn("_pid", F.spark_partition_id())
    sums = {r["_pid"]: r["n"] or 0 for r in placed.groupBy("_pid").agg(F.sum(value).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(sums) + 1 if sums else 1):
        offsets.append(running)
        running += sums.get(pid, 0)
    earlier = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    return placed.withColumn(name, offset + F.coalesce(F.sum(value).over(earlier), F.lit(0))).drop("_pid")
