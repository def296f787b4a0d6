"""The creatures that no other one beats in all six base stats.

One creature beats another if it is at least as high in every stat and higher
in one. Creatures with equal stats share a profile, and only profiles are
compared. Each task first drops what other profiles of the same batch beat;
the rest is dealt anew for as long as that halves it. What is left is dealt
into blocks, and each block is compared with every other, so no task ever
holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.similar import STATS
from starmart.session import checkpoint_dir, ship_package

#: Profiles in a block, on average.
BLOCK = 4096
#: Profiles that all others of a batch are compared with at once.
_AT_ONCE = 256


def beaten(profiles: np.ndarray) -> np.ndarray:
    """Which of these distinct profiles are beaten by another one of them."""
    found, totals = np.zeros(len(profiles), bool), profiles.sum(axis=1)
    # The strongest come first, since they beat most of the others.
    order = np.argsort(-totals)
    for at in range(0, len(order), _AT_ONCE):
        strong = order[at: at + _AT_ONCE]
        # Beating is transitive, so those that are beaten themselves aren't needed.
        strong, left = strong[~found[strong]], np.flatnonzero(~found)
        wins = totals[strong][None, :] > totals[left][:, None]
        for stat in profiles.T:
            wins &= stat[strong][None, :] >= stat[left][:, None]
        found[left] = wins.any(axis=1)
    return found


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([rows.column(s).to_numpy(zero_copy_only=False).astype(np.int64) for s in STATS], axis=1)


def _drop_beaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.filter(pa.array(~beaten(_matrix(batch))))


def _beaten_rows(table: pa.Table) -> pa.Table:
    return table.select(STATS).filter(pa.array(beaten(_matrix(table))))


def unbeaten_profiles(profiles: DataFrame) -> DataFrame:
    """Those rows of ``STATS`` that no other row beats; rows are distinct and without NULL."""
    checkpoint_dir(profiles.sparkSession)
    ship_package(profiles.sparkSession)
    schema = ", ".join(f"{s} int" for s in STATS)
    left = profiles.select(*(F.col(s).cast("int") for s in STATS)).mapInArrow(_drop_beaten, schema).checkpoint()
    before, n = None, left.count()
    while n > BLOCK and (before is None or n <= before / 2):
        before = n
        left = left.repartition(-(-n // BLOCK), F.xxhash64(F.lit(n), *STATS)).mapInArrow(_drop_beaten, schema).checkpoint()
        n = left.count()
    blocks = max(1, -(-n // BLOCK))
    dealt = left.withColumn("block", F.pmod(F.xxhash64(*STATS), F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    lost = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(
        _beaten_rows, schema)
    return left.join(lost.distinct(), STATS, "left_anti")


def unbeaten_creatures(creatures: DataFrame) -> DataFrame:
    """The rows of ``creatures``, all columns kept, that no other one beats in ``STATS`` (never NULL)."""
    return creatures.join(unbeaten_profiles(creatures.select(*STATS).distinct()), STATS, "left_semi")
