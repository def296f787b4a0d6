"""Exact decimal aggregates.

Spark's avg of a decimal rounds to a few extra places and then round() rounds
again, and an average of doubles misplaces ties. These helpers divide an exact
decimal sum by the count instead, then round half away from zero once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEAN_TYPE = T.DecimalType(12, 2)
SHARE_TYPE = T.DecimalType(5, 2)


def exact_sum(c: str | Column) -> Column:
    """Exact sum as decimal(22, 2): ints and decimals with two places sum exactly."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.cast(T.DecimalType(12, 2)))


def mean2(c: str | Column) -> Column:
    """Exact mean rounded half away from zero to two places, as decimal(12,2).

    NULLs are skipped; the result is NULL when there is no value.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.round(exact_sum(x) / F.count(x), 2).cast(MEAN_TYPE)


def share2(part: Column, whole: Column) -> Column:
    """100 * part / whole, exact, rounded half away from zero to two places."""
    return F.round(
        part.cast(T.DecimalType(20, 0)) * F.lit(100) / whole.cast(T.DecimalType(20, 0)), 2
    ).cast(SHARE_TYPE)
