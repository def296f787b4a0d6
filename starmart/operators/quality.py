"""Profiling and cleaning of the staging table, dirty rows included.

Counters are single-pass aggregates with ``count_if``; duplicate detection
groups with partial aggregation, and the per-occurrence rank of a repeated
key is computed in bounded blocks (see ``keys.rank_in_groups``) so that a
key holding a third of all rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions.text import (
    is_blank,
    is_not_plain_digits,
    number_at_most_zero,
    number_below_zero,
)
from starmart.operators.keys import rank_in_groups

DUPLICATE_KEY = ["dex_number", "name"]


def layer_row_counts(typed: DataFrame) -> DataFrame:
    """Rows of staging, entity dimension and fact, from one pass over the
    typed records (entities and facts are the accepted records)."""
    counts = typed.agg(
        F.count(F.lit(1)).alias("stg"),
        F.count_if(F.col("aceptada")).alias("ok"),
    )
    return counts.select(
        F.inline(F.array(
            F.struct(F.lit(S.STAGE_TABLE).alias("tabla"), F.col("stg").alias("total_filas")),
            F.struct(F.lit(S.ENTITY_TABLE).alias("tabla"), F.col("ok").alias("total_filas")),
            F.struct(F.lit(S.FACT_TABLE).alias("tabla"), F.col("ok").alias("total_filas")),
        ))
    )


def load_audit(stage: DataFrame) -> DataFrame:
    """Staged rows per load day (no time zone) and its year, by day."""
    ts = F.col("fecha_carga")
    return (
        stage.groupBy(F.to_date(ts).alias("dia_carga"), F.year(ts).alias("anio_carga"))
        .agg(F.count(F.lit(1)).alias("registros_cargados"))
        .orderBy(F.col("dia_carga").asc_nulls_last())
    )


def blank_profile(stage: DataFrame) -> DataFrame:
    """One row counting NULL-or-blank values of five key fields."""
    return stage.agg(
        F.count_if(is_blank("name")).alias("nulos_nombre"),
        F.count_if(is_blank("type_1")).alias("nulos_tipo_1"),
        F.count_if(is_blank("type_2")).alias("nulos_tipo_2_no_error"),
        F.count_if(is_blank("generation")).alias("nulos_generacion"),
        F.count_if(is_blank("base_stat_total")).alias("nulos_total_estadisticas"),
    )


def fill_blank(stage: DataFrame, column: str = "habitat", value: str = S.HABITAT_FILL) -> DataFrame:
    """Staging with a NULL-or-blank ``column`` replaced by ``value``; every
    other value, padding included, unchanged. Idempotent."""
    return stage.withColumn(column, F.when(is_blank(column), F.lit(value)).otherwise(F.col(column)))


def duplicate_groups(stage: DataFrame, keys: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Exact key values occurring more than once (NULL equal to NULL)."""
    return (
        stage.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_repeticiones"))
        .where(F.col("total_repeticiones") > 1)
        .orderBy(F.col("total_repeticiones").desc(), F.col(keys[-1]).asc_nulls_last(), *keys[:-1])
    )


def duplicate_rows(stage: DataFrame, keys: list[str] = DUPLICATE_KEY, order: str = "raw_id") -> DataFrame:
    """Every occurrence of a key after its first by ``order``, with its rank."""
    ranked = rank_in_groups(stage.select(order, *keys), keys, order, "ranking_repeticion")
    return ranked.where(F.col("ranking_repeticion") > 1).select(order, *keys, "ranking_repeticion")


def first_occurrence_rows(stage: DataFrame, keys: list[str] = DUPLICATE_KEY, order: str = "raw_id") -> DataFrame:
    """One row per exact key: the one with the smallest ``order``."""
    return stage.groupBy(*keys).agg(F.min(order).alias(order)).select(order, *keys)


def non_numeric_profile(stage: DataFrame) -> DataFrame:
    """One row counting stat values not written as plain ASCII digits."""
    return stage.agg(
        F.count_if(is_not_plain_digits("hp")).alias("hp_no_numerico"),
        F.count_if(is_not_plain_digits("attack")).alias("ataque_no_numerico"),
        F.count_if(is_not_plain_digits("defense")).alias("defensa_no_numerico"),
        F.count_if(is_not_plain_digits("base_stat_total")).alias("total_no_numerico"),
    )


def out_of_range_rows(stage: DataFrame) -> DataFrame:
    """Rows whose stats, height or weight read as impossible numbers,
    returned as their original text. Unknown values select nothing."""
    checks = [
        number_at_most_zero("hp"),
        number_below_zero("attack"),
        number_below_zero("defense"),
        number_at_most_zero("base_stat_total"),
        number_below_zero("height_m"),
        number_below_zero("weight_kg"),
    ]
    hit = F.lit(False)
    for c in checks:
        hit = hit | F.coalesce(c, F.lit(False))
    return stage.where(hit).select(
        "raw_id", "name", "hp", "attack", "defense", "base_stat_total", "height_m", "weight_kg"
    )


def stat_total_mismatch(entities: DataFrame) -> DataFrame:
    """Accepted entities whose stated total is not the sum of their six
    stats, with the difference. The model keeps the stated total; this
    report shows where it disagrees."""
    stats = ["hp", "ataque", "defensa", "ataque_especial", "defensa_especial", "velocidad"]
    six = F.lit(0).cast("bigint")
    for c in stats:
        six = six + F.col(c).cast("bigint")
    return entities.where(six != F.col("total_estadisticas")).select(
        "criatura_id", "nombre", "total_estadisticas", six.alias("suma_estadisticas"),
        (F.col("total_estadisticas") - six).alias("diferencia"),
    )


def stage_field_profile(stage: DataFrame, columns: list[str] = S.CSV_FIELDS) -> DataFrame:
    """Per staged text column: NULL values, blank values (spaces only, not
    NULL), values that are plain digits, and values longer than 120
    characters after stripping.

    One aggregate computes every counter in a single pass; only its one-row
    result is unpivoted into a row per column, never the data itself.
    """
    counters = []
    for c in columns:
        counters += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulos"),
            F.count_if(F.col(c).isNotNull() & (F.trim(c) == "")).alias(f"{c}__vacios"),
            F.count_if(F.col(c).rlike(r"\A[0-9]+\z")).alias(f"{c}__digitos"),
            F.count_if(F.length(F.trim(c)) > 120).alias(f"{c}__largos"),
        ]
    wide = stage.agg(*counters)
    rows = F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"{c}__nulos").alias("nulos"), F.col(f"{c}__vacios").alias("vacios"),
                 F.col(f"{c}__digitos").alias("digitos"), F.col(f"{c}__largos").alias("largos"))
        for c in columns
    ])
    return wide.select(F.inline(rows))
