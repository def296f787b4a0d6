"""Whole jobs: build the model, validate it, publish it, run the reports.

A run writes every table of a new version below its output folder, checks
the written tables, and only then publishes them as one (see ``versions``).
A rerun on the same input writes identical tables, because every key and load
time is derived from the data alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import constraints as C
from starmart.operators import model as M
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators.typing import cohort_dimension, typed_projection, typed_rows, value_rules
from starmart.plans.versions import publish
from starmart.session import saved, small_shuffled_parts

class IntegrityError(RuntimeError):
    """Raised when a built model breaks a declared constraint."""


def build_model(spark: SparkSession, stage: DataFrame, seed: DataFrame,
                loaded_at: dt.datetime | None = None, held: list[DataFrame] | None = None,
                read_as: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every table of the raw and model layers, as lazy DataFrames.

    The typed records feed six tables, so they are persisted once instead of
    rescanning staging for each. ``held`` receives the persisted frames, for
    the caller to release once the tables are written. ``loaded_at`` is the
    load time of fact rows whose record has none. With ``read_as``, the model
    is built from these records, while staging keeps the text of ``stage``.
    """
    cohorts = cohort_dimension(seed)
    typed = typed_rows(stage if read_as is None else read_as, cohorts).persist(StorageLevel.MEMORY_AND_DISK)
    ok = typed.where("aceptada")
    entities = M.entity_rows(ok)
    types = M.category_dimension(ok).persist(StorageLevel.MEMORY_AND_DISK)
    tags = M.tag_dimension(ok).persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held += [typed, types, tags]
    return {
        S.STAGE_TABLE: stage.select(*[f.name for f in S.STAGE_SCHEMA.fields]),
        S.QUARANTINE_TABLE: typed_projection(typed.where(~F.col("aceptada"))),
        S.ENTITY_TABLE: M.entity_dimension(ok),
        S.TYPE_TABLE: types,
        S.GENERATION_TABLE: cohorts,
        S.BAND_TABLE: M.band_table(spark),
        S.ABILITY_TABLE: tags,
        S.FACT_TABLE: M.fact_table(entities, types, loaded_at),
        S.BRIDGE_TABLE: M.bridge_table(M.entity_tags(ok), tags),
    }


#: Primary keys and unique columns of staging and the model.
UNIQUE_KEYS = [
    (S.STAGE_TABLE, ["raw_id"]),
    (S.ENTITY_TABLE, ["criatura_id"]), (S.ENTITY_TABLE, ["raw_id_origen"]),
    (S.TYPE_TABLE, ["tipo_id"]), (S.TYPE_TABLE, ["nombre_tipo"]),
    (S.GENERATION_TABLE, ["generacion_id"]), (S.GENERATION_TABLE, ["nombre_generacion"]),
    (S.BAND_TABLE, ["nivel_poder_id"]), (S.BAND_TABLE, ["nombre_nivel"]),
    (S.ABILITY_TABLE, ["habilidad_id"]), (S.ABILITY_TABLE, ["nombre_habilidad"]),
    (S.FACT_TABLE, ["estadistica_id"]), (S.FACT_TABLE, ["criatura_id"]),
    (S.BRIDGE_TABLE, ["criatura_id", "habilidad_id"]),
]


def repeated_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of every declared key in the given tables."""
    return C.check_unique([(name, t[name], columns) for name, columns in UNIQUE_KEYS])


def model_violations(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every declared constraint of the model tables, as violation frames."""
    ent, fact, bridge = t[S.ENTITY_TABLE], t[S.FACT_TABLE], t[S.BRIDGE_TABLE]
    types, gens, bands, tags = t[S.TYPE_TABLE], t[S.GENERATION_TABLE], t[S.BAND_TABLE], t[S.ABILITY_TABLE]
    fact_required = ["estadistica_id", "criatura_id", "tipo_1_id", "generacion_id", "nivel_poder_id",
                     "hp", "ataque", "defensa", "ataque_especial", "defensa_especial", "velocidad",
                     "total_estadisticas", "fecha_carga"]
    entity_required = ["criatura_id", "raw_id_origen", "numero_dex", "nombre", "es_legendario", "es_mitico", "es_bebe"]
    fact_rules = [(n, r) for n, r in value_rules() if n != "numero_dex"]
    width_rules = [(c, F.length(c) > n) for c, n in
                   [("nombre", 120), ("color", 50), ("forma", 80), ("grupo_huevo", 200), ("habitat", 80),
                    ("ritmo_crecimiento", 80), ("genero", 120)]]
    return {
        "not_null_fact": C.not_null_violations(fact, "estadistica_id", fact_required),
        "not_null_entity": C.not_null_violations(ent, "criatura_id", entity_required),
        "not_null_bridge": C.not_null_violations(bridge, "criatura_id", ["habilidad_id", "es_oculta"]),
        "unique": repeated_keys(t),
        "fk_fact_tipo_1": C.foreign_key_violations(fact, "tipo_1_id", types, "tipo_id"),
        "fk_fact_tipo_2": C.foreign_key_violations(fact, "tipo_2_id", types, "tipo_id"),
        "fk_fact_generacion": C.foreign_key_violations(fact, "generacion_id", F.broadcast(gens), "generacion_id"),
        "fk_fact_nivel": C.foreign_key_violations(fact, "nivel_poder_id", F.broadcast(bands), "nivel_poder_id"),
        "fk_fact_criatura": C.foreign_key_violations(fact, "criatura_id", ent, "criatura_id"),
        "fk_bridge_criatura": C.foreign_key_violations(bridge, "criatura_id", ent, "criatura_id"),
        "fk_bridge_habilidad": C.foreign_key_violations(bridge, "habilidad_id", tags, "habilidad_id"),
        "predicate_fact": C.predicate_violations(fact, "fact", F.col("estadistica_id"), fact_rules),
        "predicate_entity": C.predicate_violations(ent, "entity", F.col("criatura_id"),
                                                   [("numero_dex", F.col("numero_dex") > 0)]),
        "predicate_generacion": C.predicate_violations(gens, "generation", F.col("generacion_id"), [
            ("generacion_id", F.col("generacion_id").between(S.GENERATION_MIN, S.GENERATION_MAX))]),
        "predicate_bands": C.predicate_violations(bands, "bands", F.col("nivel_poder_id"), [
            ("stat_min", F.col("stat_min") >= 0), ("stat_max", F.col("stat_max") > F.col("stat_min"))]),
        "width_entity": C.predicate_violations(ent, "entity", F.col("criatura_id"),
                                               [(c, ~r) for c, r in width_rules]),
        "width_dims": C.predicate_violations(types, "tipo", F.col("tipo_id"), [
            ("nombre_tipo", F.length("nombre_tipo") <= 50)]).unionByName(
            C.predicate_violations(tags, "habilidad", F.col("habilidad_id"), [
                ("nombre_habilidad", F.length("nombre_habilidad") <= S.ABILITY_LIMIT)])),
    }


def validate(tables: dict[str, DataFrame]) -> None:
    """Raise IntegrityError naming every check with violations.

    All checks run as one job: each violation frame becomes (check, detail)
    rows, and one grouped count returns a row per failing check with its
    number of violations and one example.
    """
    checks = None
    for name, v in model_violations(tables).items():
        rows = v.select(F.lit(name).alias("check"), F.to_json(F.struct(*v.columns)).alias("detail"))
        checks = rows if checks is None else checks.unionByName(rows)
    with small_shuffled_parts(checks.sparkSession):
        failed = checks.groupBy("check").agg(
            F.count(F.lit(1)).alias("violations"), F.min("detail").alias("example")).collect()
    if failed:
        summary = {r["check"]: (r["violations"], r["example"]) for r in failed}
        raise IntegrityError(f"model breaks {sorted(summary)}: {summary}")


def _table_dir(version_dir: str, name: str) -> str:
    layer, table = name.split(".")
    return f"{version_dir}/{layer}/{table}"


def write_version(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> tuple[str, dict[str, str]]:
    """Write every table into a new version folder below ``out``; nothing is
    published yet. Returns the folder and the path of each table."""
    version_dir = f"{out.rstrip('/')}/versions/{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    paths = {}
    for name, df in tables.items():
        path = _table_dir(version_dir, name)
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return version_dir, paths


def read_version(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """tabla, total_filas for catalog tables read back by name."""
    out = None
    for name in names:
        c = spark.table(name).agg(F.count(F.lit(1)).alias("total_filas")).select(
            F.lit(name).alias("tabla"), "total_filas")
        out = c if out is None else out.unionByName(c)
    return out


def report_tables(entities: DataFrame, cohorts: DataFrame, tag_rows: DataFrame, tag_lists: DataFrame,
                  category: str = "Dragon", stamped: DataFrame | None = None) -> dict[str, DataFrame]:
    """The two summaries and twelve questions, plus the per-generation and
    per-ability reports, keyed by their analysis-layer table names."""
    by_cat = R.power_by_category(entities)
    return {
        "analisis.resumen_general": R.overall_summary(entities),
        "analisis.distribucion_nivel": R.band_distribution(entities),
        "analisis.vw_poder_por_tipo": by_cat,
        "analisis.vw_poder_por_generacion": R.power_by_cohort(entities, cohorts),
        "analisis.categorias_especiales": R.flag_class_summary(entities),
        "analisis.tipo_simple_doble": R.single_vs_dual(entities),
        "analisis.sobre_la_media": R.above_mean(entities),
        "analisis.top_por_generacion": R.top_ranked_per_cohort(entities, cohorts),
        "analisis.ranking_tipos": R.category_ranking(by_cat),
        "analisis.top_habilidades": R.top_tags(tag_rows),
        "analisis.tamano_por_nivel": R.size_by_band(entities),
        "analisis.top_con_tipos": R.top_with_roles(entities),
        "analisis.resumen_tipo": R.category_summary(entities, category),
        "analisis.porcentaje_generacion": R.cohort_share(entities, cohorts),
        "analisis.tipo_por_generacion": R.category_by_cohort(entities),
        "analisis.nivel_por_generacion": R.band_by_cohort(entities),
        "analisis.categoria_por_generacion": R.flag_class_by_cohort(entities),
        "analisis.poder_por_habilidad": R.tag_power_summary(tag_rows),
        "analisis.habilidades_ocultas": R.hidden_tag_share(tag_rows),
        "analisis.pares_de_tipos": R.type_pair_counts(entities),
        "analisis.habilidades_juntas": R.tag_cooccurrence(tag_lists),
        "analisis.tipo_principal_por_generacion": R.cohort_category_share(entities),
        "analisis.top_por_tipo": R.top_ranked_per_category(entities),
        "analisis.sobre_media_generacion": R.above_cohort_mean(entities),
        "analisis.formas_por_numero": R.forms_per_number(entities),
        "analisis.catalogo_vigente": R.latest_per_key(stamped if stamped is not None else entities),
    }


def quality_tables(stage: DataFrame, typed: DataFrame) -> dict[str, DataFrame]:
    """The data-quality script over staging, keyed by analysis table names."""
    return {
        "analisis.conteo_por_capa": Q.layer_row_counts(typed),
        "analisis.auditoria_carga": Q.load_audit(stage),
        "analisis.nulos_clave": Q.blank_profile(stage),
        "analisis.duplicados": Q.duplicate_groups(stage),
        "analisis.filas_duplicadas": Q.duplicate_rows(stage),
        "analisis.no_numericos": Q.non_numeric_profile(stage),
        "analisis.fuera_de_rango": Q.out_of_range_rows(stage),
        "analisis.motivos_cuarentena": C.quarantine_reasons(typed),
    }


def model_entities(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entity rows, tag rows and tag lists rebuilt from published model tables.

    The fact joins its small dimensions (types, bands) and the entity dimension, which is as large as the fact, on its
    unique key. The bridge joins the ability dimension and the fact. The
    entity rows carry the fact's own load stamp; ``with_staged_times`` adds
    each record's staged load time where a report needs it.
    """
    fact, ent = t[S.FACT_TABLE], t[S.ENTITY_TABLE]
    f = M.fact_with_names(fact, t[S.TYPE_TABLE], t[S.BAND_TABLE])
    attrs = ent.select("criatura_id", "numero_dex", "nombre", "es_legendario", "es_mitico", "es_bebe")
    entities = f.join(attrs, "criatura_id").select(
        "criatura_id", "numero_dex", "nombre", "tipo_1", "tipo_2", "generacion_id", "nombre_nivel",
        *M.MEASURES, "es_legendario", "es_mitico", "es_bebe", "fecha_carga",
    )
    names = t[S.ABILITY_TABLE]
    tags = t[S.BRIDGE_TABLE].join(names, "habilidad_id").join(
        fact.select("criatura_id", "generacion_id", "total_estadisticas"), "criatura_id"
    ).select("criatura_id", "nombre_habilidad", "es_oculta", "generacion_id", "total_estadisticas")
    # Every report reads some of these rows, so the joins are made once.
    entities, tags = saved(entities, "report-entities"), saved(tags, "report-abilities")
    return entities, tags, R.tag_lists_from_rows(tags)


def with_staged_times(entities: DataFrame, stage: DataFrame) -> DataFrame:
    """Entity rows with fecha_carga replaced by their staged record's load
    time (a join on the unique staged id)."""
    times = stage.select(F.col("raw_id").alias("criatura_id"), "fecha_carga")
    return entities.drop("fecha_carga").join(times, "criatura_id")


def last_load(stage: DataFrame) -> dt.datetime | None:
    return stage.agg(F.max("fecha_carga")).first()[0]


def write_tables(spark: SparkSession, stage: DataFrame, seed: DataFrame, names: list[str], out: str) -> dict[str, DataFrame]:
    """Build and write only the given tables of the model, and read them back."""
    held: list[DataFrame] = []
    tables = build_model(spark, stage, seed, last_load(stage) or dt.datetime.now(), held)
    _, paths = write_version(spark, {name: tables[name] for name in names}, out)
    for df in held:
        df.unpersist()
    return read_version(spark, paths)


def build_and_publish(spark: SparkSession, stage: DataFrame, seed: DataFrame, out: str,
                      loaded_at: dt.datetime | None = None, with_reports: bool = True,
                      read_as: DataFrame | None = None) -> DataFrame:
    """Build, write, validate and publish the three layers; returns the
    published tables with their row counts read back by name.

    Fact rows keep their record's load time. Those without one get the latest
    time in staging or, if staging has none at all, ``loaded_at`` or the time
    of this run. So a rerun on the same staging gives identical tables.
    ``read_as`` is passed to ``build_model``."""
    held: list[DataFrame] = []
    tables = build_model(spark, stage, seed, last_load(stage) or loaded_at or dt.datetime.now(), held, read_as)
    version_dir, paths = write_version(spark, tables, out)
    for df in held:
        df.unpersist()
    written = read_version(spark, paths)
    validate(written)
    descriptions = dict(S.TABLE_DESCRIPTIONS)
    if with_reports:
        entities, tag_rows_, tag_lists_ = model_entities(written)
        cohorts = written[S.GENERATION_TABLE]
        stamped = with_staged_times(entities, written[S.STAGE_TABLE])
        reports = report_tables(entities, cohorts, tag_rows_, tag_lists_, stamped=stamped)
        typed = typed_rows(written[S.STAGE_TABLE], cohorts)
        reports.update(quality_tables(written[S.STAGE_TABLE], typed))
        for name, df in reports.items():
            path = _table_dir(version_dir, name)
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
            descriptions[name] = f"Report {name.split('.')[1].replace('_', ' ')} over the published model."
    publish(spark, paths, descriptions, out)
    return row_counts(spark, list(paths))


def published_layers(spark: SparkSession, names: list[str]) -> DataFrame:
    """tabla, capa, total_filas, descripcion of published tables, read by name."""
    rows = []
    for name in names:
        info = spark.catalog.getTable(name)
        rows.append(spark.table(name).agg(F.count(F.lit(1)).alias("total_filas")).select(
            F.lit(name).alias("tabla"), F.lit(name.split(".")[0]).alias("capa"), "total_filas",
            F.lit(info.description or "").alias("descripcion")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def clustered_write(fact: DataFrame, bridge: DataFrame, out: str, partitions: int | None = None) -> dict[str, str]:
    """Lay out the fact for filters on generation and primary type, and the
    bridge for filters on ability.

    The fact is range-partitioned on (generation, primary type, entity) so that
    a hot generation or type spreads over many tasks, sorted within each task, and
    written in one folder per generation: a filter on generation prunes
    folders and one on primary type skips row groups by their statistics.
    The bridge is range-partitioned and sorted by ability, then entity.
    """
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fact_path, bridge_path = f"{out}/fact", f"{out}/bridge"
    (fact.repartitionByRange(n, "generacion_id", "tipo_1_id", "criatura_id")
     .sortWithinPartitions("generacion_id", "tipo_1_id")
     .write.mode("errorifexists").partitionBy("generacion_id").parquet(fact_path))
    (bridge.repartitionByRange(n, "habilidad_id", "criatura_id")
     .sortWithinPartitions("habilidad_id", "criatura_id")
     .write.mode("errorifexists").parquet(bridge_path))
    return {"fact": fact_path, "bridge": bridge_path}


def register_analytics(spark: SparkSession, entities: DataFrame, cohorts: DataFrame,
                       source_view: str = "vw_criaturas_modelo") -> DataFrame:
    """Expose the per-type and per-generation views and the per-type summary
    function to SQL users, replacing earlier definitions."""
    entities.createOrReplaceTempView(source_view)
    R.power_by_category(entities).createOrReplaceTempView("vw_poder_por_tipo")
    R.power_by_cohort(entities, cohorts).createOrReplaceTempView("vw_poder_por_generacion")
    spark.sql(CATEGORY_SUMMARY_FUNCTION.format(source=source_view))
    return spark.createDataFrame(
        [("vw_poder_por_tipo", "vista"), ("vw_poder_por_generacion", "vista"), ("fn_resumen_tipo", "funcion")],
        "objeto string, clase string",
    )


# SQL table function: one summary row for a type in either role, matched
# case-insensitively; the argument is echoed as given.
CATEGORY_SUMMARY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_resumen_tipo(p STRING)
RETURNS TABLE (
  nombre_tipo STRING, total_criaturas BIGINT, media_hp DECIMAL(12,2), media_ataque DECIMAL(12,2),
  media_defensa DECIMAL(12,2), media_total_estadisticas DECIMAL(12,2), max_total_estadisticas INT)
RETURN SELECT p, n, mh, ma, md, mt, mx FROM (
  SELECT count(*) AS n,
         CAST(round(sum(CAST(hp AS DECIMAL(12,2))) / count(hp), 2) AS DECIMAL(12,2)) AS mh,
         CAST(round(sum(CAST(ataque AS DECIMAL(12,2))) / count(ataque), 2) AS DECIMAL(12,2)) AS ma,
         CAST(round(sum(CAST(defensa AS DECIMAL(12,2))) / count(defensa), 2) AS DECIMAL(12,2)) AS md,
         CAST(round(sum(CAST(total_estadisticas AS DECIMAL(12,2))) / count(total_estadisticas), 2)
              AS DECIMAL(12,2)) AS mt,
         max(total_estadisticas) AS mx
  FROM {source}
  WHERE coalesce(lower(tipo_1) = lower(p) OR lower(tipo_2) = lower(p), false))
"""


#: Raw ids of records loaded from deliveries begin at a multiple of this, beyond all staged ids.
LOADED_IDS = 1 << 40


def loaded_staging(spark: SparkSession, stage: DataFrame, landing: str) -> DataFrame:
    """Staged records and the loaded records of the deliveries in force at ``landing``."""
    from starmart.sources.csv_drops import read_loaded

    columns = [f.name for f in S.STAGE_SCHEMA.fields]
    return stage.select(*columns).unionByName(read_loaded(spark, landing).select(*columns))


def load_beside(spark: SparkSession, stage: DataFrame, drops: DataFrame, landing: str, run_time: dt.datetime | None = None,
                **how) -> None:
    """Load new deliveries into ``landing``, with raw ids from the first multiple
    of ``LOADED_IDS`` beyond the staged ones on, so that staging can grow beside
    them. Should it ever grow into them, the model's checks find the repeated ids."""
    from starmart.sources.csv_drops import load_drops

    last_staged = max(0, stage.agg(F.max("raw_id")).first()[0] or 0)
    first_id = (last_staged // LOADED_IDS + 1) * LOADED_IDS
    load_drops(spark, drops, landing, loaded_at=run_time or dt.datetime.now(), first_id=first_id, **how)


def refresh(spark: SparkSession, stage: DataFrame, drops: DataFrame, seed: DataFrame, out: str,
            run_time: dt.datetime | None = None) -> DataFrame:
    """Single entry point: load new CSV deliveries, rebuild, validate and
    publish the model and refresh every report.

    New records land in ``out/landing`` (see ``csv_drops.load_drops``); a
    restart resumes without loading a file twice, and a rerun with no new
    deliveries republishes the same tables. Nothing is published unless every
    check passes.
    """
    landing = f"{out.rstrip('/')}/landing"
    load_beside(spark, stage, drops, landing, run_time)
    counts = build_and_publish(spark, loaded_staging(spark, stage, landing), seed, out, loaded_at=run_time)
    return counts.where(F.col("tabla").isin(S.MODEL_TABLES))
