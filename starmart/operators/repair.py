"""Recovers rejected records whose values are right but written in an unusual form.

Only values that break a rule are rewritten, and a rewritten value counts only
if it keeps the rules. The staged text itself never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.trends import columns_at_fault
from starmart.operators.typing import rejected, typed_rows

ROMAN = ["I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX"]
_INTEGERS = {staged for staged, _ in S.INT_FIELDS}
_DECIMALS = {staged for staged, *_ in S.DECIMAL_FIELDS}


def usual_form(column: str) -> Column:
    """The value of a staged column in the form that typing reads."""
    # (?U) lets \s stand for all white space of Unicode.
    value = F.regexp_replace(column, r"(?U)\A\s+|\s+\z", "")
    value = F.translate(value, "０１２３４５６７８９", "0123456789")
    if column in _DECIMALS:
        value = F.regexp_replace(value, r"\A([^,]*),([^,]*)\z", "$1.$2")
    if column in _INTEGERS:
        value = F.regexp_replace(value, r"\A(-?[0-9]+)\.0+\z", "$1")
    if column == "generation":
        value = F.regexp_replace(value, r"(?i)\Agen\s+", "")
        numbers = F.create_map(*(F.lit(x) for i, r in enumerate(ROMAN, 1) for x in (r, str(i))))
        value = F.coalesce(numbers[F.upper(value)], value)
    return value


def repair_records(stage: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every rejected record of staging: raw_id, recuperada (no value breaks a
    rule any more), campos_reparados (its repaired columns in table order),
    and all staged columns with the repairs in place."""
    faults = rejected(typed_rows(stage, cohorts)).select("raw_id", columns_at_fault().alias("faults"))
    rows = stage.join(faults, "raw_id")
    tried = rows.select("raw_id", "fecha_carga", *(
        F.when(F.array_contains("faults", c), usual_form(c)).otherwise(F.col(c)).alias(c) for c in S.CSV_FIELDS))
    still = typed_rows(tried, cohorts).select("raw_id", columns_at_fault().alias("still"))
    both = rows.join(still, "raw_id")
    better = {c: F.array_contains("faults", c) & ~F.array_contains("still", c) & ~usual_form(c).eqNullSafe(F.col(c))
              for c in S.CSV_FIELDS}
    return both.select(
        "raw_id", (F.size("still") == 0).alias("recuperada"),
        F.array_compact(F.array(*(F.when(ok, F.lit(c)) for c, ok in better.items()))).alias("campos_reparados"),
        *(F.when(ok, usual_form(c)).otherwise(F.col(c)).alias(c) for c, ok in better.items()), "fecha_carga")


def with_recovered(stage: DataFrame, repairs: DataFrame) -> DataFrame:
    """Staging with the recovered records of ``repairs`` in place of the staged ones."""
    recovered = repairs.where("recuperada").select(*stage.columns)
    return stage.join(recovered.select("raw_id"), "raw_id", "left_anti").select(*stage.columns).unionByName(recovered)
