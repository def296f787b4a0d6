"""Star-schema construction from typed, accepted records.

Entities are 1:1 with accepted staged records, so the entity dimension and
the fact table grow with the data. The type and ability dimensions are joined
by name without a hint: Spark broadcasts them while their measured size
allows it, and splits skewed keys of a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.operators.keys import with_surrogate_key

ENTITY_COLUMNS = [
    "criatura_id", "raw_id_origen", "numero_dex", "nombre", "es_legendario",
    "es_mitico", "es_bebe", "color", "forma", "grupo_huevo", "habitat",
    "ritmo_crecimiento", "genero", "texto_descriptivo", "url_sprite",
]

MEASURES = [
    "hp", "ataque", "defensa", "ataque_especial", "defensa_especial",
    "velocidad", "total_estadisticas", "altura_m", "peso_kg",
]


def band_table(spark: SparkSession, bands=S.BANDS) -> DataFrame:
    """Band dimension: nivel_poder_id, nombre_nivel, stat_min, stat_max."""
    check_bands(bands)
    return spark.createDataFrame(
        [(int(i), n, int(lo), int(hi)) for i, n, lo, hi in bands],
        "nivel_poder_id bigint, nombre_nivel string, stat_min int, stat_max int",
    )


def check_bands(bands) -> None:
    """Bands must not overlap: an overlap would give a total two bands."""
    ordered = sorted(bands, key=lambda b: b[2])
    for (_, a, _, hi), (_, b, lo, _) in zip(ordered, ordered[1:]):
        if lo <= hi:
            raise ValueError(f"bands {a!r} and {b!r} overlap")


def band_of(total: Column, bands=S.BANDS, field: int = 1) -> Column:
    """The band containing ``total`` (bounds inclusive), as a CASE expression.

    ``field`` 0 gives the band id, 1 its name. The band list is a small
    parameter, so the range join becomes a codegen'd expression per row.
    """
    check_bands(bands)
    out = None
    for band in bands:
        cond = total.between(band[2], band[3])
        value = F.lit(band[field])
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def band_assign(entities: DataFrame, bands=S.BANDS) -> DataFrame:
    """criatura_id, total_estadisticas and the name of its power band."""
    return entities.select(
        "criatura_id", "total_estadisticas",
        band_of(F.col("total_estadisticas"), bands, 1).alias("nombre_nivel"),
    )


def entity_rows(accepted: DataFrame, bands=S.BANDS) -> DataFrame:
    """Accepted records as entities, with names resolved: the common input of
    every report. One row per accepted record; criatura_id is its raw_id."""
    return accepted.select(
        F.col("raw_id").alias("criatura_id"),
        "numero_dex", "nombre", "tipo_1", "tipo_2", "generacion_id",
        band_of(F.col("total_estadisticas"), bands, 1).alias("nombre_nivel"),
        *MEASURES,
        "es_legendario", "es_mitico", "es_bebe",
        "habilidades", "oculta", "cadena_evolutiva", "fecha_carga",
    )


def entity_dimension(accepted: DataFrame) -> DataFrame:
    """One descriptive row per accepted record, with lineage to the staged id."""
    return accepted.select(
        F.col("raw_id").alias("criatura_id"),
        F.col("raw_id").alias("raw_id_origen"),
        "numero_dex", "nombre", "es_legendario", "es_mitico", "es_bebe",
        "color", "forma", "grupo_huevo", "habitat", "ritmo_crecimiento",
        "genero", "texto_descriptivo", "url_sprite",
    )


def category_names(accepted: DataFrame) -> DataFrame:
    """Distinct type names used in either role, compared exactly."""
    names = accepted.select(F.explode(F.array("tipo_1", "tipo_2")).alias("nombre_tipo"))
    return names.where(F.col("nombre_tipo").isNotNull()).distinct()


def category_dimension(accepted: DataFrame) -> DataFrame:
    """Type dimension: tipo_id, nombre_tipo."""
    return with_surrogate_key(category_names(accepted), "tipo_id", ["nombre_tipo"]).select(
        "tipo_id", "nombre_tipo"
    )


def tag_names(accepted: DataFrame) -> DataFrame:
    """Distinct ability names, regular or hidden, compared exactly."""
    listed = F.concat("habilidades", F.when(F.col("oculta").isNotNull(), F.array("oculta")).otherwise(F.array()))
    return accepted.select(F.explode(listed).alias("nombre_habilidad")).distinct()


def tag_dimension(accepted: DataFrame) -> DataFrame:
    """Ability dimension: habilidad_id, nombre_habilidad."""
    return with_surrogate_key(tag_names(accepted), "habilidad_id", ["nombre_habilidad"]).select(
        "habilidad_id", "nombre_habilidad"
    )


def entity_tags(accepted: DataFrame) -> DataFrame:
    """Bridge by name: criatura_id, nombre_habilidad, es_oculta (one row per
    entity and ability, worked out inside each record with no shuffle)."""
    from starmart.operators.reports import tag_rows

    return tag_rows(entity_rows(accepted)).select("criatura_id", "nombre_habilidad", "es_oculta")


def bridge_table(tags_by_name: DataFrame, tag_dim: DataFrame) -> DataFrame:
    """Stored bridge: criatura_id, habilidad_id, es_oculta."""
    joined = tags_by_name.join(tag_dim, "nombre_habilidad")
    return joined.select("criatura_id", "habilidad_id", "es_oculta")


def fact_by_name(entities: DataFrame) -> DataFrame:
    """Fact rows with type, generation and band shown by name."""
    return entities.select(
        "criatura_id", "tipo_1", "tipo_2", "generacion_id", "nombre_nivel",
        "hp", "ataque", "defensa", "ataque_especial", "defensa_especial",
        "velocidad", "total_estadisticas", "altura_m", "peso_kg",
    )


def fact_with_names(fact: DataFrame, types: DataFrame, bands: DataFrame) -> DataFrame:
    """The stored fact with the names of its types and its band besides their ids."""
    t1 = types.select(F.col("tipo_id").alias("tipo_1_id"), F.col("nombre_tipo").alias("tipo_1"))
    t2 = types.select(F.col("tipo_id").alias("tipo_2_id"), F.col("nombre_tipo").alias("tipo_2"))
    named = fact.join(t1, "tipo_1_id").join(t2, "tipo_2_id", "left")
    return named.join(F.broadcast(bands.select("nivel_poder_id", "nombre_nivel")), "nivel_poder_id")


def fact_table(entities: DataFrame, type_dim: DataFrame, loaded_at, bands=S.BANDS) -> DataFrame:
    """Stored fact: estadistica_id, criatura_id, the four foreign keys, nine
    measures and the load time (the staged one, or else ``loaded_at``). The type dimension is joined twice, the
    secondary role as a left join because tipo_2 may be NULL."""
    t1 = type_dim.select(F.col("nombre_tipo").alias("_t1"), F.col("tipo_id").alias("tipo_1_id"))
    t2 = type_dim.select(F.col("nombre_tipo").alias("_t2"), F.col("tipo_id").alias("tipo_2_id"))
    f = entities.join(t1, entities["tipo_1"] == t1["_t1"])
    f = f.join(t2, f["tipo_2"] == t2["_t2"], "left")
    stamp = F.coalesce("fecha_carga", F.lit(loaded_at).cast(T.TimestampNTZType()))
    return f.select(
        F.col("criatura_id").alias("estadistica_id"),
        "criatura_id", "tipo_1_id", "tipo_2_id", "generacion_id",
        band_of(F.col("total_estadisticas"), bands, 0).cast("bigint").alias("nivel_poder_id"),
        *MEASURES,
        stamp.alias("fecha_carga"),
    )
