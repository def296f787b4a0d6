"""Analytical reports over the entity rows of the model.

Every report takes entity rows with names resolved (see
``model.entity_rows``) and, where it names generations, the generation
dimension. Aggregations are partial before the shuffle, so a hot type or
generation costs one row per task, not one task for all its rows. Lookups
joined after aggregation are the generation dimension (at most nine rows,
broadcast) or the aggregate itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions.stats import mean2, share2


def _order_desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def overall_summary(entities: DataFrame) -> DataFrame:
    """One row: entity count and exact means of hp, attack, defense, speed and total."""
    return entities.agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("hp").alias("media_hp"),
        mean2("ataque").alias("media_ataque"),
        mean2("defensa").alias("media_defensa"),
        mean2("velocidad").alias("media_velocidad"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
    )


def band_distribution(entities: DataFrame) -> DataFrame:
    """Entity count and mean total per power band, by mean descending."""
    return (
        entities.groupBy("nombre_nivel")
        .agg(F.count(F.lit(1)).alias("total_criaturas"), mean2("total_estadisticas").alias("media_total_estadisticas"))
        .orderBy(_order_desc_nulls_last("media_total_estadisticas"), "nombre_nivel")
    )


def type_contributions(entities: DataFrame, distinct_roles: bool = False) -> DataFrame:
    """One row per (entity, type role): tipo_1, plus tipo_2 when present.

    With ``distinct_roles`` an entity whose two types are equal contributes
    once; otherwise it contributes under each role. The stacking is a
    per-row generator, not a union of two scans.
    """
    roles = F.array("tipo_1", "tipo_2")
    if distinct_roles:
        roles = F.array_distinct(roles)
    return entities.withColumn("nombre_tipo", F.explode(roles)).where(F.col("nombre_tipo").isNotNull())


def power_by_category(entities: DataFrame) -> DataFrame:
    """Mean power per type, each entity counted under both of its types."""
    return (
        type_contributions(entities)
        .groupBy("nombre_tipo")
        .agg(
            F.count(F.lit(1)).alias("total_criaturas"),
            mean2("total_estadisticas").alias("media_total_estadisticas"),
            mean2("ataque").alias("media_ataque"),
            mean2("defensa").alias("media_defensa"),
            mean2("velocidad").alias("media_velocidad"),
        )
        .orderBy(_order_desc_nulls_last("media_total_estadisticas"), "nombre_tipo")
    )


def power_by_cohort(entities: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count, mean, highest and lowest total per generation, with name and region."""
    agg = entities.groupBy("generacion_id").agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
        F.max("total_estadisticas").alias("max_total_estadisticas"),
        F.min("total_estadisticas").alias("min_total_estadisticas"),
    )
    return (
        agg.join(F.broadcast(cohorts), "generacion_id")
        .select(
            "generacion_id", "nombre_generacion", "region_principal", "total_criaturas",
            "media_total_estadisticas", "max_total_estadisticas", "min_total_estadisticas",
        )
        .orderBy(_order_desc_nulls_last("media_total_estadisticas"), "generacion_id")
    )


def flag_class(flags=S.FLAG_CLASSES, default: str = S.FLAG_CLASS_DEFAULT) -> Column:
    """Class of an entity by its first true flag, in the given precedence."""
    out = None
    for column, label in flags:
        out = F.when(F.col(column), F.lit(label)) if out is None else out.when(F.col(column), F.lit(label))
    return out.otherwise(F.lit(default))


def flag_class_summary(entities: DataFrame) -> DataFrame:
    """Legendary, mythical, baby and normal entities by count, mean and highest total."""
    return (
        entities.groupBy(flag_class().alias("categoria_criatura"))
        .agg(
            F.count(F.lit(1)).alias("total_criaturas"),
            mean2("total_estadisticas").alias("media_total_estadisticas"),
            F.max("total_estadisticas").alias("max_total_estadisticas"),
        )
        .orderBy(_order_desc_nulls_last("media_total_estadisticas"), "categoria_criatura")
    )


def single_vs_dual(entities: DataFrame) -> DataFrame:
    """Single-type against dual-type entities: count, mean total, mean speed."""
    cls = F.when(F.col("tipo_2").isNull(), F.lit(S.SINGLE_TYPE_LABEL)).otherwise(F.lit(S.DUAL_TYPE_LABEL))
    return entities.groupBy(cls.alias("clase_tipo")).agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
        mean2("velocidad").alias("media_velocidad"),
    )


def above_mean(entities: DataFrame) -> DataFrame:
    """Entities strictly above the unrounded mean total of all entities.

    Totals are integers, so ``total > sum / n`` exactly when
    ``total > floor(sum / n)``: one exact integral threshold, computed once
    as a scalar subquery over an exact decimal sum.
    """
    threshold = entities.agg(_floor_mean("total_estadisticas")).scalar()
    return (
        entities.where(F.col("total_estadisticas") > threshold)
        .select("criatura_id", "nombre", "total_estadisticas")
        .orderBy(F.col("total_estadisticas").desc(), "nombre", "criatura_id")
    )


def _floor_mean(c: str) -> Column:
    """floor(sum / count) of an integer column, exact; NULL without rows."""
    return F.expr(f"sum(cast(`{c}` AS DECIMAL(38,0))) div nullif(count(`{c}`), 0)")


def top_ranked(entities: DataFrame, by: str, k: int, rank_name: str) -> DataFrame:
    """Entities ranked by total (descending, ties share a rank) within ``by``,
    keeping ranks up to ``k``. Spark plans the rank filter as a group limit
    before the shuffle, so a hot group sends only its leaders."""
    w = Window.partitionBy(by).orderBy(F.col("total_estadisticas").desc())
    return entities.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def top_ranked_per_cohort(entities: DataFrame, cohorts: DataFrame, k: int = 5) -> DataFrame:
    """The k strongest entities of each generation, ties kept."""
    ranked = top_ranked(entities, "generacion_id", k, "ranking_en_generacion")
    return (
        ranked.join(F.broadcast(cohorts), "generacion_id")
        .select("nombre_generacion", "criatura_id", "nombre", "total_estadisticas", "ranking_en_generacion")
        .orderBy("nombre_generacion", "ranking_en_generacion", "nombre", "criatura_id")
    )


def top_ranked_per_category(entities: DataFrame, k: int = 5) -> DataFrame:
    """The k strongest entities of each type in either role (once if both), ties kept."""
    ranked = top_ranked(type_contributions(entities, distinct_roles=True), "nombre_tipo", k, "ranking_en_tipo")
    return ranked.select("nombre_tipo", "criatura_id", "nombre", "total_estadisticas", "ranking_en_tipo").orderBy(
        "nombre_tipo", "ranking_en_tipo", "nombre", "criatura_id"
    )


def category_ranking(by_category: DataFrame) -> DataFrame:
    """Rank the per-type summary by its rounded mean total, ties sharing a rank.

    The window runs over the aggregated rows, one per type.
    """
    w = Window.orderBy(F.col("media_total_estadisticas").desc())
    return (
        by_category.select("nombre_tipo", "total_criaturas", "media_total_estadisticas")
        .withColumn("ranking_tipo", F.rank().over(w))
        .orderBy("ranking_tipo", "nombre_tipo")
    )


def tag_counts(tags: DataFrame) -> DataFrame:
    return tags.groupBy("nombre_habilidad").agg(F.count(F.lit(1)).alias("total_criaturas_con_habilidad"))


def top_tags(tags: DataFrame, k: int = 20) -> DataFrame:
    """The k abilities held by most entities; ties by name in code point order."""
    return tag_counts(tags).orderBy(F.col("total_criaturas_con_habilidad").desc(), "nombre_habilidad").limit(k)


def size_by_band(entities: DataFrame) -> DataFrame:
    """Mean height, weight and total per power band (height and weight over
    their non-NULL values only), by mean total descending."""
    return (
        entities.groupBy("nombre_nivel")
        .agg(
            F.count(F.lit(1)).alias("total_criaturas"),
            mean2("altura_m").alias("altura_media_m"),
            mean2("peso_kg").alias("peso_medio_kg"),
            mean2("total_estadisticas").alias("media_total_estadisticas"),
        )
        .orderBy(_order_desc_nulls_last("media_total_estadisticas"), "nombre_nivel")
    )


def top_with_roles(entities: DataFrame, k: int = 50) -> DataFrame:
    """The k strongest entities with both type names; a missing second type
    is labelled. Planned as a top-k without a full sort."""
    return (
        entities.select(
            "criatura_id", "nombre",
            F.col("tipo_1").alias("tipo_principal"),
            F.coalesce("tipo_2", F.lit(S.NO_SECOND_TYPE)).alias("tipo_secundario"),
            "total_estadisticas",
        )
        .orderBy(F.col("total_estadisticas").desc(), "nombre", "criatura_id")
        .limit(k)
    )


def category_summary(entities: DataFrame, name: str | None = "Dragon") -> DataFrame:
    """One summary row for a type in either role, matched case-insensitively.

    The entity counts once even when both roles match. The either-role match
    is a filter on the entity rows, so no join is needed. Always one row:
    no match gives count 0 and NULL measures.
    """
    p = F.lower(F.lit(name).cast("string"))
    match = (F.lower("tipo_1") == p) | (F.lower("tipo_2") == p)
    return entities.where(F.coalesce(match, F.lit(False))).agg(
        F.lit(name).cast("string").alias("nombre_tipo"),
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("hp").alias("media_hp"),
        mean2("ataque").alias("media_ataque"),
        mean2("defensa").alias("media_defensa"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
        F.max("total_estadisticas").alias("max_total_estadisticas"),
    )


def cohort_share(entities: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Each generation's share of all entities, rounded separately."""
    per = entities.groupBy("generacion_id").agg(F.count(F.lit(1)).alias("total_generacion"))
    whole = F.sum("total_generacion").over(Window.partitionBy())
    return (
        per.join(F.broadcast(cohorts), "generacion_id")
        .select(
            "nombre_generacion", "total_generacion",
            share2(F.col("total_generacion"), whole).alias("porcentaje_sobre_total"),
        )
        .orderBy(F.col("porcentaje_sobre_total").desc(), "nombre_generacion")
    )


def category_by_cohort(entities: DataFrame) -> DataFrame:
    """Mean power per (generation, type), each entity under both its types."""
    return type_contributions(entities).groupBy("generacion_id", "nombre_tipo").agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
    )


def _share_within(counts: DataFrame, within: str, count_col: str, out: str) -> DataFrame:
    whole = F.sum(count_col).over(Window.partitionBy(within))
    return counts.withColumn(out, share2(F.col(count_col), whole))


def band_by_cohort(entities: DataFrame) -> DataFrame:
    """Band distribution within each generation with each band's share."""
    counts = entities.groupBy("generacion_id", "nombre_nivel").agg(F.count(F.lit(1)).alias("total_criaturas"))
    return _share_within(counts, "generacion_id", "total_criaturas", "porcentaje")


def flag_class_by_cohort(entities: DataFrame) -> DataFrame:
    """Flag classes within each generation: count, mean and highest total."""
    return entities.groupBy("generacion_id", flag_class().alias("categoria_criatura")).agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
        F.max("total_estadisticas").alias("max_total_estadisticas"),
    )


def cohort_category_share(entities: DataFrame) -> DataFrame:
    """Each primary type's share of its generation's entities."""
    counts = entities.groupBy("generacion_id", "tipo_1").agg(F.count(F.lit(1)).alias("total_criaturas"))
    return _share_within(counts, "generacion_id", "total_criaturas", "porcentaje")


def type_pair_counts(entities: DataFrame) -> DataFrame:
    """Count and mean total per ordered (primary, secondary) type pair."""
    return entities.groupBy(
        F.col("tipo_1").alias("tipo_principal"),
        F.coalesce("tipo_2", F.lit(S.NO_SECOND_TYPE)).alias("tipo_secundario"),
    ).agg(F.count(F.lit(1)).alias("total_criaturas"), mean2("total_estadisticas").alias("media_total_estadisticas"))


def above_cohort_mean(entities: DataFrame) -> DataFrame:
    """Entities strictly above the unrounded mean total of their generation.

    As in ``above_mean`` the comparison uses the exact integral threshold
    floor(sum / n) per generation. That table has one row per generation, at
    most nine by the model's rules, so it is broadcast back to the entities.
    """
    thresholds = entities.groupBy("generacion_id").agg(_floor_mean("total_estadisticas").alias("_floor"))
    joined = entities.join(F.broadcast(thresholds), "generacion_id")
    return joined.where(F.col("total_estadisticas") > F.col("_floor")).select(
        "criatura_id", "generacion_id", "nombre", "total_estadisticas"
    )


def forms_per_number(entities: DataFrame) -> DataFrame:
    """Distinct names (forms) and entities per catalogue number."""
    forms = entities.groupBy("numero_dex", "nombre").agg(F.count(F.lit(1)).alias("_n"))
    return (
        forms.groupBy("numero_dex")
        .agg(F.count(F.lit(1)).alias("formas"), F.sum("_n").alias("total_criaturas"))
        .orderBy(F.col("total_criaturas").desc(), "numero_dex")
    )


# Per-ability reports. They read tag rows: one row per entity and ability
# with criatura_id, nombre_habilidad, es_oculta, generacion_id and
# total_estadisticas, built either inside each entity row (``tag_rows``) or
# from a published bridge.

def _listed(entities: DataFrame) -> Column:
    hidden = F.when(F.col("oculta").isNotNull(), F.array("oculta")).otherwise(F.array().cast("array<string>"))
    return F.concat("habilidades", hidden)


#: What the ability reports read of an entity.
TAG_COLUMNS = ["criatura_id", "habilidades", "oculta", "generacion_id", "total_estadisticas"]


def tag_rows(entities: DataFrame) -> DataFrame:
    """Each entity's distinct abilities, regular or hidden, with its total and
    generation; es_oculta marks an ability that is only hidden. Built inside
    each row, with no join or shuffle."""
    regular = F.array_distinct("habilidades")
    only_hidden = F.when(
        F.col("oculta").isNotNull() & ~F.array_contains(regular, F.col("oculta")),
        F.array(F.struct(F.col("oculta").alias("n"), F.lit(True).alias("h"))),
    ).otherwise(F.array().cast("array<struct<n:string,h:boolean>>"))
    pairs = F.concat(F.transform(regular, lambda x: F.struct(x.alias("n"), F.lit(False).alias("h"))), only_hidden)
    return entities.select(
        "criatura_id", "generacion_id", "total_estadisticas", F.explode(pairs).alias("p")
    ).select(
        "criatura_id", F.col("p.n").alias("nombre_habilidad"), F.col("p.h").alias("es_oculta"),
        "generacion_id", "total_estadisticas",
    )


def tag_power_summary(tags: DataFrame) -> DataFrame:
    """Per ability: holders, their exact mean total and the highest total."""
    return tags.groupBy("nombre_habilidad").agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
        F.max("total_estadisticas").alias("max_total_estadisticas"),
    )


def hidden_tag_share(tags: DataFrame) -> DataFrame:
    """Per ability: bridge rows, those only hidden, and their share."""
    agg = tags.groupBy("nombre_habilidad").agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        F.count_if(F.col("es_oculta")).alias("ocultas"),
    )
    return agg.withColumn("porcentaje_oculta", share2(F.col("ocultas"), F.col("total_criaturas")))


def tag_lists(entities: DataFrame) -> DataFrame:
    """criatura_id and the sorted distinct abilities of each entity row."""
    return entities.select("criatura_id", F.array_sort(F.array_distinct(_listed(entities))).alias("names"))


def tag_lists_from_rows(tags: DataFrame) -> DataFrame:
    """The same lists regrouped from tag rows (one small group per entity)."""
    return tags.groupBy("criatura_id").agg(F.array_sort(F.collect_set("nombre_habilidad")).alias("names"))


def tag_pairs(lists: DataFrame) -> DataFrame:
    """One row per entity and unordered pair of different abilities it holds.

    Pairs are formed inside each entity's own ability list, which is bounded
    by the record, never across a group of records.
    """
    names = F.col("names")
    pairs = F.flatten(
        F.transform(
            names,
            lambda a, i: F.transform(
                F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
    return lists.select("criatura_id", F.explode(pairs).alias("p")).select(
        "criatura_id", F.col("p.a").alias("habilidad_a"), F.col("p.b").alias("habilidad_b")
    )


def tag_cooccurrence(lists: DataFrame) -> DataFrame:
    """Pairs of different abilities held together, with the number of holders."""
    return tag_pairs(lists).groupBy("habilidad_a", "habilidad_b").agg(F.count(F.lit(1)).alias("total_criaturas"))


def latest_per_key(entities: DataFrame) -> DataFrame:
    """Current catalogue: per (numero_dex, nombre) the record with the latest
    load time (NULL earliest), ties to the larger raw_id.

    A max over a struct is associative, so merging a new batch into the
    current table with ``merge_latest`` equals recomputing from all batches.
    """
    return _latest(entities.select(
        "numero_dex", "nombre", F.col("criatura_id").alias("raw_id"), "fecha_carga", "tipo_1", "total_estadisticas"
    ))


def _latest(rows: DataFrame) -> DataFrame:
    order = F.struct(
        F.col("fecha_carga").isNotNull().alias("_has"),
        F.col("fecha_carga").alias("_ts"),
        F.col("raw_id").alias("_id"),
    )
    best = F.max_by(F.struct("raw_id", "fecha_carga", "tipo_1", "total_estadisticas"), order)
    return rows.groupBy("numero_dex", "nombre").agg(best.alias("w")).select(
        "numero_dex", "nombre", "w.raw_id", "w.fecha_carga", "w.tipo_1", "w.total_estadisticas"
    )


def merge_latest(current: DataFrame, batch_entities: DataFrame) -> DataFrame:
    """Merge a new batch of entity rows into the current catalogue table."""
    incoming = batch_entities.select(
        "numero_dex", "nombre", F.col("criatura_id").alias("raw_id"), "fecha_carga", "tipo_1", "total_estadisticas"
    )
    return _latest(current.unionByName(incoming))


def generation_load_trend(entities: DataFrame) -> DataFrame:
    """Entities and exact mean total per generation and load month (the
    first day of the month of fecha_carga; NULL stamps form their own month)."""
    month = F.trunc(F.to_date("fecha_carga"), "month")
    return entities.groupBy("generacion_id", month.alias("mes_carga")).agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
    )


def type_pair_ranking(entities: DataFrame) -> DataFrame:
    """Rank the (primary, secondary) type pairs by their rounded mean total,
    ties sharing a rank; the window runs over the aggregated pairs."""
    w = Window.orderBy(F.col("media_total_estadisticas").desc())
    return type_pair_counts(entities).withColumn("ranking_par", F.rank().over(w)).orderBy(
        "ranking_par", "tipo_principal", "tipo_secundario")
