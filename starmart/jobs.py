"""Catalogue jobs: each takes a session and the folder holding the input
tables (``dex_stage``, ``generation_seed``, ``dex_csv_drops`` as Parquet)
and returns the result as a DataFrame.

These bind the generic operators to the catalogue's tables. Jobs that write
tables (publishing, clustered layout, streaming, loading) put them below the
session's shared checkpoint folder and return what they read back. Those with
a ``target`` write below that folder instead, if it is given.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import catalogue as K
from starmart.operators import constraints as C
from starmart.operators import estimates as E
from starmart.operators import graph as G
from starmart.operators import learning as L
from starmart.operators import history as H
from starmart.operators import model as M
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators import trends as D
from starmart.operators.keys import with_surrogate_key
from starmart.operators.repair import repair_records, with_recovered
from starmart.operators.similar import STATS
from starmart.operators.similar import similar_creatures as similar_creatures_of
from starmart.operators.typing import accepted, cohort_dimension, rejected, typed_rows
from starmart.operators.typing import typed_projection as _typed_projection
from starmart.operators.unbeaten import unbeaten_creatures as unbeaten_creatures_of
from starmart.plans import analytics as A
from starmart.plans import pipeline as P
from starmart.plans import versions as V
from starmart.plans.refreshes import next_run, run_log
from starmart.session import saved, scratch_path, small_shuffled_parts
from starmart.sources.csv_drops import latest_deliveries, load_drops, parse_deliveries, read_loaded
from starmart.sources.csv_drops import quarantine_by_file as quarantine_by_file_at
from starmart.sources.csv_files import file_deliveries, release_catalogue_files, stage_deliveries
from starmart.sources.tables import read_drops, read_seed, read_stage
from starmart.streaming import incremental as ST


def _cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_dimension(read_seed(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_rows(read_stage(spark, data_dir), _cohorts(spark, data_dir))


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.entity_rows(accepted(_typed(spark, data_dir)))


def _saved_entities(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of the entities, typed once for jobs that read them several times."""
    return saved(_entities(spark, data_dir).select(*columns), "entities")


# Typing and the model.

def _quarantined(spark: SparkSession, typed: DataFrame, target: str | None) -> DataFrame:
    """Write the rejected records with their reasons to a quarantine table and read it back."""
    path = f"{target or scratch_path(spark, 'typed')}/cuarentena"
    _typed_projection(rejected(typed)).write.parquet(path)
    return spark.read.parquet(path)


def typed_projection(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every staged record with typed values; those rejected come from the quarantine table written here."""
    typed = _typed(spark, data_dir)
    return _typed_projection(accepted(typed)).unionByName(_quarantined(spark, typed, target))


def dim_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.entity_dimension(accepted(_typed(spark, data_dir)))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.category_dimension(accepted(_typed(spark, data_dir)))


def dim_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohorts(spark, data_dir)


def band_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.band_assign(_entities(spark, data_dir))


def dim_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tag_dimension(accepted(_typed(spark, data_dir)))


def bridge_entity_tag(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the bridge and the ability dimension, and show the stored pairs by name."""
    t = P.write_tables(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), [S.ABILITY_TABLE, S.BRIDGE_TABLE],
                       target or scratch_path(spark, "bridge"))
    return t[S.BRIDGE_TABLE].join(t[S.ABILITY_TABLE], "habilidad_id").select("criatura_id", "nombre_habilidad", "es_oculta")


def fact_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the fact with its keys and load times, and show the stored rows by name."""
    t = P.write_tables(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), [S.TYPE_TABLE, S.BAND_TABLE, S.FACT_TABLE],
                       target or scratch_path(spark, "fact"))
    return M.fact_by_name(M.fact_with_names(t[S.FACT_TABLE], t[S.TYPE_TABLE], t[S.BAND_TABLE]))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = accepted(_typed(spark, data_dir))
    types = with_surrogate_key(M.category_names(ok), "id", ["nombre_tipo"]).select(
        F.lit("tipo").alias("dimension"), F.col("nombre_tipo").alias("nombre"), "id"
    )
    tags = with_surrogate_key(M.tag_names(ok), "id", ["nombre_habilidad"]).select(
        F.lit("habilidad").alias("dimension"), F.col("nombre_habilidad").alias("nombre"), "id"
    )
    return types.unionByName(tags)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.apply_defaults(read_stage(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table and count its records by reason."""
    return C.quarantine_reasons(_quarantined(spark, _typed(spark, data_dir), target))


def repair_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite rejected values that are only written in an unusual form, and
    publish the model with the records that this recovers."""
    out = target or scratch_path(spark, "repaired")
    stage = read_stage(spark, data_dir)
    repair_records(stage, _cohorts(spark, data_dir)).write.parquet(f"{out}/repairs")
    repairs = spark.read.parquet(f"{out}/repairs")
    P.build_and_publish(spark, stage, read_seed(spark, data_dir), out, with_reports=False, read_as=with_recovered(stage, repairs))
    return repairs.select("raw_id", "recuperada", "campos_reparados")


# Constraint checks.

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_not_null(_typed(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the model, then look for repeated values of every declared key of
    staging and the written tables; each check reads only its key's columns."""
    stage = read_stage(spark, data_dir)
    written = P.write_tables(spark, stage, read_seed(spark, data_dir),
                             [name for name in S.MODEL_TABLES if name != S.STAGE_TABLE], target or scratch_path(spark, "keys"))
    with small_shuffled_parts(spark):
        return saved(P.repeated_keys(written | {S.STAGE_TABLE: stage}), "repeated-keys")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_foreign_key(_typed(spark, data_dir), _cohorts(spark, data_dir))


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_predicate(_typed(spark, data_dir), read_seed(spark, data_dir), M.band_table(spark))


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_width(read_stage(spark, data_dir), read_seed(spark, data_dir))


# Profiling of staging.

def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.layer_row_counts(_typed(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_audit(read_stage(spark, data_dir))


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.blank_profile(read_stage(spark, data_dir))


def fill_blank(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write staging with blank habitats filled as a new table, and read that."""
    path = f"{target or scratch_path(spark, 'filled')}/stg_criatura_raw_rellenada"
    Q.fill_blank(read_stage(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("raw_id", "habitat")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_groups(read_stage(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(read_stage(spark, data_dir))


def first_occurrence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.first_occurrence_rows(read_stage(spark, data_dir))


def non_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.non_numeric_profile(read_stage(spark, data_dir))


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.out_of_range_rows(read_stage(spark, data_dir))


# Reports.

def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.overall_summary(_entities(spark, data_dir))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.band_distribution(_entities(spark, data_dir))


def power_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.power_by_category(_entities(spark, data_dir))


def power_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.power_by_cohort(_entities(spark, data_dir), _cohorts(spark, data_dir))


def flag_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flag_class_summary(_entities(spark, data_dir))


def single_vs_dual(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.single_vs_dual(_entities(spark, data_dir))


def above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.above_mean(_entities(spark, data_dir))


def top_ranked_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_ranked_per_cohort(_entities(spark, data_dir), _cohorts(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_ranking(R.power_by_category(_entities(spark, data_dir)))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_tags(R.tag_rows(_entities(spark, data_dir)))


def size_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.size_by_band(_entities(spark, data_dir))


def top_with_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_with_roles(_entities(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str, name: str | None = "Dragon") -> DataFrame:
    return R.category_summary(_entities(spark, data_dir), name)


def cohort_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_share(_entities(spark, data_dir), _cohorts(spark, data_dir))


def category_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_by_cohort(_entities(spark, data_dir))


def band_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.band_by_cohort(_entities(spark, data_dir))


def flag_class_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flag_class_by_cohort(_entities(spark, data_dir))


def tag_power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tag_power_summary(R.tag_rows(_entities(spark, data_dir)))


def hidden_tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hidden_tag_share(R.tag_rows(_entities(spark, data_dir)))


def type_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.type_pair_counts(_entities(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tag_cooccurrence(R.tag_lists(_entities(spark, data_dir)))


def cohort_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_category_share(_entities(spark, data_dir))


def top_ranked_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_ranked_per_category(_entities(spark, data_dir))


def above_cohort_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.above_cohort_mean(_entities(spark, data_dir))


def latest_record_per_entity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the staged records into the current catalogue at ``target``, new if there is none."""
    return H.add_to_current(spark, _entities(spark, data_dir), target or scratch_path(spark, "current"))


def unbeaten_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures of the current catalogue that no other one beats in all six base stats."""
    current = K.current_entities(_entities(spark, data_dir), *STATS)
    return unbeaten_creatures_of(current).select(F.col("criatura_id").alias("raw_id"), *K.KEY, *STATS)


def release_catalogue_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the current catalogue as CSV files to ``target``/files, and load these like deliveries."""
    out, stage = target or scratch_path(spark, "release"), read_stage(spark, data_dir)
    current = R.latest_per_key(_entities(spark, data_dir)).select("raw_id")
    release_catalogue_files(stage.join(current, "raw_id", "left_semi"), f"{out}/files")
    load_drops(spark, file_deliveries(spark, f"{out}/files"), f"{out}/loaded")
    return read_loaded(spark, f"{out}/loaded").select(*S.CSV_FIELDS)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each creature's values with the time it was valid."""
    return H.add_to_history(spark, accepted(_typed(spark, data_dir)), scratch_path(spark, "history"))


def similar_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five creatures with the most similar base stats to each one of the current catalogue."""
    current = K.current_entities(_entities(spark, data_dir), *STATS)
    return similar_creatures_of(current.withColumnRenamed("criatura_id", "raw_id"))


def evolution_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.evolution_lines(_entities(spark, data_dir))


def catalogue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested page per catalogue number to the analysis layer and read them back."""
    descriptions = dim_entity(spark, data_dir).select("criatura_id", "texto_descriptivo")
    path = scratch_path(spark, "pages") + "/analisis/paginas_catalogo"
    K.catalogue_pages(_entities(spark, data_dir), descriptions).write.parquet(path)
    return spark.read.parquet(path)


def conform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    entities = _entities(spark, data_dir)
    return K.conform_names(entities, R.tag_rows(entities))


def ability_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.ability_by_band(R.tag_rows(_entities(spark, data_dir)))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into a fresh folder and compare their creatures with the staged ones."""
    target = scratch_path(spark, "reconciled")
    load_drops(spark, read_drops(spark, data_dir), target)
    # Raw ids of loaded records follow the time, path and position of their delivery.
    delivered = accepted(typed_rows(read_loaded(spark, target), _cohorts(spark, data_dir)))
    return K.compare_catalogues(K.current_records(accepted(_typed(spark, data_dir)), K.VALUES, ["fecha_carga", "raw_id"]),
                                K.current_records(delivered, K.VALUES, ["raw_id"]))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.measure_correlations(_entities(spark, data_dir))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.load_drift(_entities(spark, data_dir))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.quarantine_trend(_typed(spark, data_dir))


def forms_per_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.forms_per_number(_entities(spark, data_dir))


# Loading CSV deliveries.

def stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of each path's latest delivery as text, with their file."""
    records = parse_deliveries(latest_deliveries(read_drops(spark, data_dir)))
    return records.where("valido").select("file_path", *S.CSV_FIELDS)


def stamp_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same records as staging rows: numbered by file and position, with this run's load time."""
    staged, _ = stage_deliveries(spark, latest_deliveries(read_drops(spark, data_dir)))
    return staged.select("raw_id", *S.CSV_FIELDS, "fecha_carga")


def load_catalogue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file once into a fresh staging folder and read it back."""
    target = scratch_path(spark, "staging")
    load_drops(spark, read_drops(spark, data_dir), target)
    return read_loaded(spark, target)


# Whole jobs that publish tables.

def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the raw and model layers; row counts read back."""
    out = scratch_path(spark, "model")
    counts = P.build_and_publish(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), out,
                                 with_reports=False)
    return counts


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three layers with descriptions and read each table back by name."""
    out = scratch_path(spark, "layers")
    counts = P.build_and_publish(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), out)
    names = [r["tabla"] for r in counts.select("tabla").collect()]
    return P.published_layers(spark, names)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries, rebuild, validate and publish everything."""
    out = scratch_path(spark, "refresh")
    return P.refresh(spark, read_stage(spark, data_dir), read_drops(spark, data_dir),
                     read_seed(spark, data_dir), out)


def successive_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the deliveries of every path one after the other, in one run each,
    until a run finds nothing new; returns the log of the runs."""
    out = scratch_path(spark, "refreshes")
    stage, drops, seed = read_stage(spark, data_dir), read_drops(spark, data_dir), read_seed(spark, data_dir)
    while next_run(spark, stage, drops, seed, out)["rutas_tomadas"]:
        pass
    return run_log(spark, out)


def restore_previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged catalogue, then the one with all deliveries, then the
    first again from its stored tables; returns what readers get after each step."""
    out = scratch_path(spark, "versions")
    stage, seed = read_stage(spark, data_dir), read_seed(spark, data_dir)
    seen = []

    def look() -> None:
        step = len(seen) // len(S.MODEL_TABLES) + 1
        counts = {r["tabla"]: r["total_filas"] for r in P.row_counts(spark, S.MODEL_TABLES).collect()}
        seen.extend((step, name, V.version_read_by(spark, out, name), counts[name]) for name in S.MODEL_TABLES)

    P.build_and_publish(spark, stage, seed, out, with_reports=False)
    look()
    P.load_beside(spark, stage, read_drops(spark, data_dir), f"{out}/landing")
    P.build_and_publish(spark, P.loaded_staging(spark, stage, f"{out}/landing"), seed, out, with_reports=False)
    look()
    V.restore(spark, out, 1)
    look()
    return spark.createDataFrame(seen, "paso int, tabla string, version int, total_filas bigint")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact and bridge in their clustered layouts; fact rows per generation read back."""
    out = scratch_path(spark, "clustered")
    tables = P.write_tables(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), [S.FACT_TABLE, S.BRIDGE_TABLE], out)
    paths = P.clustered_write(tables[S.FACT_TABLE], tables[S.BRIDGE_TABLE], f"{out}/clustered")
    fact = spark.read.parquet(paths["fact"])
    return fact.groupBy("generacion_id").agg(F.count(F.lit(1)).alias("filas"))


def register_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and the per-type summary function."""
    return P.register_analytics(spark, _entities(spark, data_dir), _cohorts(spark, data_dir))


def reopen_analytics(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the model with its views and type function, then use them from a
    later session: save both views, and the function's row for every type."""
    out = target or scratch_path(spark, "analytics")
    P.build_and_publish(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), out, with_reports=False)
    A.publish_analytics(spark)
    later = spark.newSession()
    for view in A.VIEWS:
        later.table(f"{A.SCHEMA}.{view}").write.parquet(f"{out}/read/{view}")
    A.summaries_of_all_types(later).write.parquet(f"{out}/read/fn_resumen_tipo")
    return spark.read.parquet(f"{out}/read/fn_resumen_tipo")


def quality_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data-quality script on staging, writing each result as a table."""
    out = scratch_path(spark, "quality")
    stage = read_stage(spark, data_dir)
    typed = typed_rows(stage, _cohorts(spark, data_dir))
    tables = P.quality_tables(stage, typed)
    tables["carga.stg_criatura_raw_rellenada"] = Q.fill_blank(stage)
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out}/{name.replace('.', '/')}"
        df.write.mode("errorifexists").parquet(paths[name])
    return _counts_of(spark, paths)


def analysis_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model, then run every report over the written model tables."""
    out = scratch_path(spark, "analysis")
    written = P.write_tables(spark, read_stage(spark, data_dir), read_seed(spark, data_dir), S.MODEL_TABLES, out)
    entities, tag_rows_, tag_lists_ = P.model_entities(written)
    stamped = P.with_staged_times(entities, written[S.STAGE_TABLE])
    reports = P.report_tables(entities, written[S.GENERATION_TABLE], tag_rows_, tag_lists_, stamped=stamped)
    report_paths = {}
    for name, df in reports.items():
        report_paths[name] = f"{out}/reports/{name.replace('.', '/')}"
        df.write.mode("errorifexists").parquet(report_paths[name])
    return _counts_of(spark, report_paths)


def _counts_of(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    out = None
    for name, path in paths.items():
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("total_filas")).select(
            F.lit(name).alias("tabla"), "total_filas")
        out = c if out is None else out.unionByName(c)
    return out


# Streaming: each job streams the table, runs to the end of what has
# arrived and returns the final state read from its sink.

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-load-audit")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    ST.run_aggregation(ST.load_audit_stream(stream), sink, ckpt)
    return ST.current_state(spark, sink, ["dia_carga", "anio_carga"], ["registros_cargados"],
                            "dia_carga date, anio_carga int, registros_cargados bigint")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-quality")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    ST.run_aggregation(ST.quality_counts_stream(stream), sink, ckpt)
    cols = ["filas", "nulos_nombre", "nulos_tipo_1", "nulos_generacion", "hp_no_numerico", "total_no_numerico"]
    return ST.current_state(spark, sink, [], cols, ", ".join(f"{c} bigint" for c in cols))


def stream_category_power(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-category-power")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    ST.run_aggregation(ST.category_power_stream(stream, _cohorts(spark, data_dir)), sink, ckpt)
    values = ["total_criaturas", "media_total_estadisticas", "media_ataque", "media_defensa", "media_velocidad"]
    return ST.current_state(spark, sink, ["nombre_tipo"], values,
                            "nombre_tipo string, total_criaturas bigint, media_total_estadisticas decimal(12,2), "
                            "media_ataque decimal(12,2), media_defensa decimal(12,2), media_velocidad decimal(12,2)")


def stream_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-duplicates")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    ST.run_aggregation(ST.duplicate_counts_stream(stream), sink, ckpt)
    state = ST.current_state(spark, sink, ["dex_number", "name"], ["total_repeticiones"],
                             "dex_number string, name string, total_repeticiones bigint")
    return state.where(F.col("total_repeticiones") > 1)


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-first-seen")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    keys = ["dex_number", "name"]
    ST.run_batches(stream, ST.first_seen_writer(sink, keys), ckpt)
    return ST.read_first_seen(spark, sink, keys)


def stream_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-hourly")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    ST.run_aggregation(ST.hourly_loads_stream(stream), sink, ckpt)
    return ST.current_state(spark, sink, ["ventana_inicio"], ["filas"], "ventana_inicio timestamp_ntz, filas bigint")


def stream_daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-daily-bands")
    stream = ST.stage_stream(spark, data_dir, "dex_stage.parquet")
    ST.run_aggregation(ST.daily_band_counts_stream(stream, _cohorts(spark, data_dir)), sink, ckpt)
    return ST.current_state(spark, sink, ["dia_carga", "nombre_nivel"], ["total_criaturas"],
                            "dia_carga date, nombre_nivel string, total_criaturas bigint")


def stream_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_run(spark, "stream-ingest")
    stream = ST.drops_stream(spark, data_dir, "dex_csv_drops.parquet")
    ST.run_batches(stream, ST.ingest_writer(sink), ckpt)
    return ST.read_ingested(spark, sink)


# Graphs, estimates, samples and models.

def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abilities grouped into families linked by entities holding both.

    Each entity links its abilities as a star from its smallest one, which
    connects them all with one edge per ability instead of every pair.
    """
    ent = _saved_entities(spark, data_dir, *R.TAG_COLUMNS)
    lists = R.tag_lists(ent).where(F.size("names") > 1)
    edges = lists.select(
        F.col("names")[0].alias("a"),
        F.explode(F.slice("names", F.lit(2), F.size("names") - 1)).alias("b"),
    )
    nodes = R.tag_rows(ent).select(F.col("nombre_habilidad").alias("node"))
    cc = G.connected_components(edges, nodes)
    return cc.select(F.col("node").alias("nombre_habilidad"), F.col("component").alias("componente"))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities grouped into families sharing a catalogue number or an
    evolution chain, each labelled by its smallest criatura_id.

    Every entity links to the smallest entity of its number and of its
    chain: two edges per entity, however large a family is.
    """
    ent = _saved_entities(spark, data_dir, "criatura_id", "numero_dex", "cadena_evolutiva")
    by_number = ent.groupBy("numero_dex").agg(F.min("criatura_id").alias("b"))
    by_chain = ent.where(F.col("cadena_evolutiva").isNotNull()).groupBy("cadena_evolutiva").agg(
        F.min("criatura_id").alias("b"))
    e1 = ent.join(by_number, "numero_dex").select(F.col("criatura_id").alias("a"), "b")
    e2 = ent.where(F.col("cadena_evolutiva").isNotNull()).join(by_chain, "cadena_evolutiva").select(
        F.col("criatura_id").alias("a"), "b")
    cc = G.connected_components(e1.unionByName(e2), ent.select(F.col("criatura_id").alias("node")))
    return cc.select(F.col("node").alias("criatura_id"), F.col("component").alias("familia"))


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk importance of each ability over the co-occurrence graph."""
    ent = _saved_entities(spark, data_dir, *R.TAG_COLUMNS)
    pairs = R.tag_cooccurrence(R.tag_lists(ent)).select(
        F.col("habilidad_a").alias("a"), F.col("habilidad_b").alias("b"), F.col("total_criaturas").alias("w"))
    nodes = R.tag_rows(ent).select(F.col("nombre_habilidad").alias("node"))
    ranks = G.page_rank(nodes, pairs)
    return ranks.select(F.col("node").alias("nombre_habilidad"), F.col("score").alias("puntuacion"))


def approx_distinct_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_keys_per_day(read_stage(spark, data_dir), ["dex_number", "name"])


def approx_distinct_tags_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_tags_per_cohort(R.tag_rows(_entities(spark, data_dir)))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.frequent_tags(R.tag_rows(_entities(spark, data_dir)), 0.01)


def approx_total_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_quantiles(R.type_contributions(_entities(spark, data_dir)), "nombre_tipo", "total_estadisticas")


SAMPLE_SEED = 20240101


def sample_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of entities; every generation at the same rate."""
    ent = _entities(spark, data_dir)
    return E.bernoulli_sample(ent, "criatura_id", 0.01, SAMPLE_SEED).select(
        "criatura_id", "generacion_id", "nombre", "total_estadisticas")


def stat_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight k-means clusters of the standardised six-stat profiles."""
    return L.stat_profile_clusters(_saved_entities(spark, data_dir, "criatura_id", *L.SIX_STATS), k=8)


def legendary_classifier(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Train on entities whose raw_id is not a multiple of 5, save the model to
    ``target``/model, and score the held-out ones with the saved model."""
    ent = _saved_entities(spark, data_dir, *L.LEGENDARY_COLUMNS)
    held_out = F.col("criatura_id") % 5 == 0
    path = f"{target or scratch_path(spark, 'legendary')}/model"
    L.train_legendary(ent, held_out).write().save(path)
    return L.score_legendary(PipelineModel.load(path), ent.where(held_out))


def stat_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted entities whose stated total differs from the sum of their six stats."""
    return Q.stat_total_mismatch(_entities(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into a fresh folder and count rejected records per file and reason."""
    target = scratch_path(spark, "staging")
    load_drops(spark, read_drops(spark, data_dir), target)
    return quarantine_by_file_at(spark, target)


def stage_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank, plain-digit and over-long counts for every staged text column."""
    return Q.stage_field_profile(read_stage(spark, data_dir))


def generation_load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities and mean total per generation and load month."""
    return R.generation_load_trend(_entities(spark, data_dir))


def type_pair_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type pairs ranked by rounded mean total."""
    return R.type_pair_ranking(_entities(spark, data_dir))
