"""The creatures most similar to each creature, by distance of their base stats.

Creatures with equal stats share a profile, and only profiles are compared.
Space is cut into blocks of about as many profiles each. A profile is first
compared with those of its own block. The k nearest of them tell how far away
a closer one can be at most, so only the blocks within that distance are
searched as well. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, saved, ship_package

STATS = ["hp", "ataque", "defensa", "ataque_especial", "defensa_especial", "velocidad"]
#: Profiles in a block, on average.
BLOCK = 2048
#: Reference profiles for each block, chosen by hash, that tell where to cut.
REFERENCE = 32
#: Halvings of space at most, so that the reference profiles have a bounded number.
MOST_HALVINGS = 13
#: Distances that a task holds at once.
_AT_ONCE = 1 << 18

_PROFILE = ", ".join(f"{s} bigint" for s in STATS)
_NEAR = f"struct<distance: double, other: struct<{_PROFILE.replace(' ', ': ').replace(',:', ',')}>>"


class Blocks:
    """Space halved again and again, each time at the median of the reference
    profiles inside and across the stat in which they differ most."""

    def __init__(self, reference: np.ndarray, halvings: int) -> None:
        inside, low, high = [reference], [np.full(len(STATS), -np.inf)], [np.full(len(STATS), np.inf)]
        self.halvings, self.cuts = halvings, []
        for node in range(2**halvings - 1):
            rows, axis, cut = inside[node], 0, 0.0
            if len(rows):
                axis = int(np.ptp(rows, axis=0).argmax())
                cut = float(np.floor(np.median(rows[:, axis])))
            self.cuts.append((axis, cut))
            upper = rows[:, axis] > cut
            inside += [rows[~upper], rows[upper]]
            below, above = high[node].copy(), low[node].copy()
            below[axis], above[axis] = min(below[axis], cut), max(above[axis], cut)
            low += [low[node], above]
            high += [below, high[node]]
        self.low, self.high = np.array(low[-(2**halvings):]), np.array(high[-(2**halvings):])

    def of(self, profiles: np.ndarray) -> np.ndarray:
        """The block that each profile lies in."""
        node = np.zeros(len(profiles), np.int64)
        axes, cuts = (np.array(x) for x in zip(*self.cuts)) if self.cuts else (None, None)
        for _ in range(self.halvings):
            node = 2 * node + 1 + (profiles[np.arange(len(node)), axes[node]] > cuts[node])
        return node - (2**self.halvings - 1)

    def within(self, profiles: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a profile and a block no farther from it than its reach, a squared distance."""
        for at, squares in _in_turns(profiles, len(self.low), lambda x, k: np.maximum(
                np.maximum(self.low[:, k] - x, x - self.high[:, k]), 0)):
            rows, blocks = np.nonzero(squares <= reach[at: at + len(squares), None])
            yield rows + at, blocks


def _in_turns(profiles: np.ndarray, width: int, gap) -> Iterator[tuple[int, np.ndarray]]:
    """Sums of squares of ``gap`` over all stats, for a few profiles at a time."""
    step = max(1, _AT_ONCE // max(1, width))
    for at in range(0, len(profiles), step):
        yield at, sum(gap(profiles[at: at + step, k, None], k) ** 2 for k in range(len(STATS)))


def _numbers(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table.column(s).to_numpy() for s in STATS], 1).astype(np.float64)


def _columns(profiles: np.ndarray) -> list[pa.Array]:
    return [pa.array(profiles[:, k].astype(np.int64)) for k in range(len(STATS))]


def _near(squares: np.ndarray, others: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(np.sqrt(squares)), pa.StructArray.from_arrays(_columns(others), STATS)], ["distance", "other"])


def nearest_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """The distinct rows of ``STATS`` with their k nearest others as ``near`` (fewer if there are fewer)."""
    spark = profiles.sparkSession
    ship_package(spark)
    halvings = min(MOST_HALVINGS, max(0, int(np.ceil(np.log2(max(1, profiles.count()) / BLOCK)))))
    reference = profiles.orderBy(F.xxhash64(*STATS)).limit(REFERENCE * 2**halvings).toArrow()
    blocks = spark.sparkContext.broadcast(Blocks(_numbers(reference), halvings))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks.value.of(_numbers(batch)))], names=[*STATS, "block"])

    def compare_inside(group: pa.Table) -> pa.Table:
        points = _numbers(group)
        most, reach, counts, parts = min(k, len(points) - 1), [], [], []
        for at, squares in _in_turns(points, len(points), lambda x, j: x - points[:, j]):
            own = np.arange(len(squares))
            squares[own, own + at] = np.inf
            # Of equally near profiles all are kept, so that the choice doesn't depend on the blocks.
            last = np.partition(squares, most - 1, axis=1)[:, most - 1] if most else np.full(len(squares), -1.0)
            rows, others = np.nonzero(squares <= last[:, None])
            counts.append(np.bincount(rows, minlength=len(squares)))
            parts.append((others, squares[rows, others]))
            reach.append(last if most == k else np.full(len(squares), np.inf))
        others, squares = (np.concatenate(x) for x in zip(*parts))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        near = pa.ListArray.from_arrays(pa.array(offsets), _near(squares, points[others]))
        return pa.Table.from_arrays([*_columns(points), group.column("block"), pa.array(np.concatenate(reach)), near],
                                    names=[*STATS, "block", "reach", "near"])

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, reach, own = _numbers(batch), batch.column("reach").to_numpy(), batch.column("block").to_numpy()
            for rows, others in blocks.value.within(points, reach):
                rows, others = rows[others != own[rows]], others[others != own[rows]]
                yield pa.RecordBatch.from_arrays([*_columns(points[rows]), pa.array(others), pa.array(reach[rows])], names=[*STATS, "block", "reach"])

    def compare_across(seekers: pa.Table, group: pa.Table) -> pa.Table:
        from_, points, reach = _numbers(seekers), _numbers(group), seekers.column("reach").to_numpy()
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at, squares in _in_turns(from_, len(points), lambda x, j: x - points[:, j]):
            rows, others = np.nonzero(squares <= reach[at: at + len(squares), None])
            parts.append((rows + at, others, squares[rows, others]))
        rows, others, squares = (np.concatenate(x) for x in zip(*parts))
        return pa.Table.from_arrays([*_columns(from_[rows]), _near(squares, points[others])], names=[*STATS, "n"])

    placed = saved(profiles.select(*(F.col(s).cast("bigint").alias(s) for s in STATS)).mapInArrow(
        place, f"{_PROFILE}, block bigint"), "profile-blocks")
    inside = saved(placed.groupBy("block").applyInArrow(
        compare_inside, f"{_PROFILE}, block bigint, reach double, near array<{_NEAR}>"), "near-inside")
    seekers = inside.select(*STATS, "block", "reach").mapInArrow(seek, f"{_PROFILE}, block bigint, reach double")
    across = seekers.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(compare_across, f"{_PROFILE}, n {_NEAR}")
    found = inside.select(*STATS, F.explode_outer("near").alias("n")).unionByName(across)
    return found.groupBy(*STATS).agg(F.slice(F.array_sort(F.collect_list("n")), 1, k).alias("near"))


def similar_creatures(creatures: DataFrame, k: int = 5) -> DataFrame:
    """raw_id, puesto, similar_raw_id and distancia of the k creatures nearest to each one.

    ``creatures`` has a unique raw_id and the six stats, none of them NULL.
    """
    checkpoint_dir(creatures.sparkSession)
    creatures = creatures.select("raw_id", *(F.col(s).cast("bigint").alias(s) for s in STATS))
    first = Window.partitionBy(*STATS).orderBy("raw_id")
    # One member more than needed, since a creature isn't similar to itself.
    members = creatures.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1).groupBy(*STATS).agg(
        F.array_sort(F.collect_list("raw_id")).alias("members")).checkpoint()
    near = nearest_profiles(members.select(*STATS), k)
    found = near.select(F.struct(*STATS).alias("profile"), F.explode("near").alias("n")).select(
        "profile", "n.distance", *(F.col(f"n.other.{s}").alias(s) for s in STATS)).join(members, STATS).groupBy("profile").agg(
        F.flatten(F.collect_list(F.transform("members", lambda m: F.struct(F.col("distance"), m.alias("id"))))).alias("others"))
    own = F.transform("members", lambda m: F.struct(F.lit(0.0).alias("distance"), m.alias("id")))
    choices = members.withColumn("profile", F.struct(*STATS)).join(found, "profile", "left").select(
        *STATS, F.slice(F.array_sort(F.concat(own, F.coalesce("others", F.array().cast("array<struct<distance:double,id:bigint>>")))),
                        1, k + 1).alias("choices"))
    best = creatures.join(choices, STATS).select(
        "raw_id", F.slice(F.filter("choices", lambda c: c["id"] != F.col("raw_id")), 1, k).alias("best"))
    return best.select("raw_id", F.posexplode("best")).select(
        "raw_id", (F.col("pos") + 1).alias("puesto"), F.col("col.id").alias("similar_raw_id"), F.col("col.distance").alias("distancia"))
