"""The current catalogue: one record per creature, its pages, lines and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.stats import share2
from starmart.operators.model import band_of
from starmart.operators.typing import TYPED_COLUMNS

KEY = ["numero_dex", "nombre"]
#: Typed values of a record besides its key.
VALUES = [c for c in TYPED_COLUMNS if c not in ("raw_id", *KEY, "aceptada", "motivos")]


def current_records(records: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """``KEY`` and ``columns`` of the last record of each creature by ``order``, NULL first."""
    last = F.max_by(F.struct(*columns), F.struct(*order))
    return records.groupBy(*KEY).agg(last.alias("last")).select(*KEY, "last.*")


def current_entities(entities: DataFrame, *columns: str) -> DataFrame:
    """The entity of each creature's latest load; of equals, the one with the largest id."""
    return current_records(entities, ["criatura_id", *columns], ["fecha_carga", "criatura_id"])


def evolution_lines(entities: DataFrame) -> DataFrame:
    """Weakest and strongest creature of each evolution line, and the gain between them."""
    current = current_entities(entities, "cadena_evolutiva", "total_estadisticas").where("cadena_evolutiva is not null")
    total = F.col("total_estadisticas")
    lines = current.groupBy(F.col("cadena_evolutiva").alias("cadena")).agg(
        F.count("*").alias("total_criaturas"), F.min(F.struct(total.alias("t"), "criatura_id", "nombre")).alias("weak"),
        F.min(F.struct((-total).alias("t"), "criatura_id", "nombre")).alias("strong"))
    return lines.select(
        "cadena", "total_criaturas", F.col("weak.nombre").alias("nombre_debil"), F.col("weak.t").alias("total_debil"),
        F.col("strong.nombre").alias("nombre_fuerte"), (-F.col("strong.t")).alias("total_fuerte"),
        (-F.col("strong.t") - F.col("weak.t")).alias("ganancia"))


def catalogue_pages(entities: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One page per catalogue number with its current forms, by name.

    ``descriptions`` has criatura_id and texto_descriptivo of every entity."""
    current = current_entities(entities, "tipo_1", "tipo_2", "generacion_id", "total_estadisticas", "nombre_nivel", "habilidades", "oculta")
    listed = F.array_sort(F.array_distinct(F.array_compact(F.concat("habilidades", F.array("oculta")))))
    forms = current.join(descriptions, "criatura_id").select("numero_dex", F.struct(
        "nombre", "tipo_1", "tipo_2", "generacion_id", "total_estadisticas", "nombre_nivel", listed.alias("habilidades"),
        "texto_descriptivo").alias("form"))
    return forms.groupBy("numero_dex").agg(F.array_sort(F.collect_list("form")).alias("formas"))


def conform_names(entities: DataFrame, tags: DataFrame) -> DataFrame:
    """Every spelling of a type or ability with its holders and the most used
    spelling of the same name, whatever its case and outer white space."""
    types = entities.select(F.lit("tipo").alias("clase"), F.explode(
        F.array_distinct(F.array_compact(F.array("tipo_1", "tipo_2")))).alias("grafia"))
    spellings = types.unionByName(tags.select(F.lit("habilidad").alias("clase"), F.col("nombre_habilidad").alias("grafia")))
    spellings = spellings.groupBy("clase", "grafia").agg(F.count("*").alias("total_criaturas"))
    # (?U) lets \s stand for all white space of Unicode.
    spellings = spellings.withColumn("name", F.lower(F.regexp_replace("grafia", r"(?U)\A\s+|\s+\z", "")))
    common = spellings.groupBy("clase", "name").agg(
        F.min(F.struct((-F.col("total_criaturas")).alias("n"), "grafia")).alias("best"))
    return spellings.join(common, ["clase", "name"]).select(
        "clase", "grafia", "total_criaturas", F.col("best.grafia").alias("nombre_comun"))


def ability_by_band(tags: DataFrame) -> DataFrame:
    """Holders of each ability per power band, and the band's share of them."""
    counts = tags.groupBy("nombre_habilidad", band_of(F.col("total_estadisticas")).alias("nombre_nivel")).agg(
        F.count("*").alias("total_criaturas"))
    holders = tags.groupBy("nombre_habilidad").agg(F.count("*").alias("holders"))
    return counts.join(holders, "nombre_habilidad").select(
        "nombre_habilidad", "nombre_nivel", "total_criaturas", share2(F.col("total_criaturas"), F.col("holders")).alias("porcentaje"))


def compare_catalogues(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every creature of two catalogues, with the typed values that differ.

    Both have ``KEY`` and ``VALUES``, one row per creature, keys never NULL."""
    left = staged.select(*KEY, F.struct(*VALUES).alias("a"))
    right = delivered.select(*KEY, F.struct(*VALUES).alias("b"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in VALUES)))
    both = left.join(right, KEY, "full").withColumn("differing", differing)
    state = F.when(F.col("b").isNull(), "solo_carga").when(F.col("a").isNull(), "solo_entregas").when(
        F.size("differing") == 0, "igual").otherwise("distinto")
    return both.select(*KEY, state.alias("estado"), "differing").select(
        *KEY, "estado", F.when(F.col("estado") == "distinto", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("campos_distintos"))
