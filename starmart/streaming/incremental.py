"""Structured Streaming versions of the staging reports.

Staged records arrive as Parquet files read by a file stream; CSV deliveries
arrive the same way. Aggregating queries keep their running state in Spark's
state store and emit changed groups each micro-batch (update mode). Every
micro-batch is written by ``foreachBatch`` into a new
``batch=<id>/attempt=<uuid>`` folder; a batch replayed after a failure
writes the same rows again under a new attempt, and readers count each
batch once, so the sink is exactly-once without deleting anything. The current result is, per key, the row of the latest
batch that changed it.

All runs use ``Trigger.AvailableNow``: they process what has arrived, in as
many micro-batches as the source limits allow, and stop. Progress lives in
the checkpoint folder, so a rerun or a restart resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart import schema as S
from starmart.functions.stats import mean2
from starmart.functions.text import is_blank, is_not_plain_digits
from starmart.operators.model import entity_rows
from starmart.operators.reports import type_contributions
from starmart.operators.typing import accepted, typed_rows


def _files(reader: DataStreamReader, per_batch: int | None) -> DataStreamReader:
    """A batch takes all waiting files unless the caller sets a limit."""
    return reader if per_batch is None else reader.option("maxFilesPerTrigger", per_batch)


def stage_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Staged records as a stream of the Parquet files in ``folder`` whose
    names match ``pattern``, oldest files first."""
    return _files(spark.readStream.schema(S.STAGE_SCHEMA).option("pathGlobFilter", pattern), files_per_batch).parquet(folder)


def drops_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """CSV deliveries as a stream of the Parquet files in ``folder`` whose
    names match ``pattern``, oldest files first."""
    return _files(spark.readStream.schema(S.DROPS_SCHEMA).option("pathGlobFilter", pattern), files_per_batch).parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Run a stream over everything available, one ``write_batch`` per micro-batch."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def attempt_path(sink: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``."""
    return f"{sink}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to a new attempt folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(attempt_path(sink, batch_id))
    return write


def run_aggregation(aggregated: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode into a batch-folder sink."""
    run_batches(aggregated, batch_writer(sink), checkpoint, output_mode="update")


def current_state(spark: SparkSession, sink: str, keys: list[str], values: list[str],
                  empty_schema: str) -> DataFrame:
    """Per key (NULL equal to NULL), the values written by the latest batch."""
    if not _exists(spark, sink):
        return spark.createDataFrame([], empty_schema)
    log = spark.read.parquet(sink)
    latest = F.max_by(F.struct(*values), F.col("batch"))
    if keys:
        state = log.groupBy(*keys).agg(latest.alias("v"))
    else:
        state = log.agg(latest.alias("v"))
    return state.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# The staging reports, kept current.

def load_audit_stream(stage: DataFrame) -> DataFrame:
    ts = F.col("fecha_carga")
    return stage.groupBy(F.to_date(ts).alias("dia_carga"), F.year(ts).alias("anio_carga")).agg(
        F.count(F.lit(1)).alias("registros_cargados"))


def quality_counts_stream(stage: DataFrame) -> DataFrame:
    return stage.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(is_blank("name")).alias("nulos_nombre"),
        F.count_if(is_blank("type_1")).alias("nulos_tipo_1"),
        F.count_if(is_blank("generation")).alias("nulos_generacion"),
        F.count_if(is_not_plain_digits("hp")).alias("hp_no_numerico"),
        F.count_if(is_not_plain_digits("base_stat_total")).alias("total_no_numerico"),
    )


def category_power_stream(stage: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per-type power over accepted records; the generation dimension is a
    static table of at most nine rows joined to the stream by broadcast."""
    entities = entity_rows(accepted(typed_rows(stage, cohorts)))
    return type_contributions(entities).groupBy("nombre_tipo").agg(
        F.count(F.lit(1)).alias("total_criaturas"),
        mean2("total_estadisticas").alias("media_total_estadisticas"),
        mean2("ataque").alias("media_ataque"),
        mean2("defensa").alias("media_defensa"),
        mean2("velocidad").alias("media_velocidad"),
    )


def duplicate_counts_stream(stage: DataFrame) -> DataFrame:
    return stage.groupBy("dex_number", "name").agg(F.count(F.lit(1)).alias("total_repeticiones"))


def hourly_loads_stream(stage: DataFrame) -> DataFrame:
    """Rows per aligned one-hour window of load time. No watermark: a late
    row, however old, still updates its own window."""
    return (
        stage.where(F.col("fecha_carga").isNotNull())
        .groupBy(F.window("fecha_carga", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .select(F.col("w.start").alias("ventana_inicio"), "filas")
    )


def daily_band_counts_stream(stage: DataFrame, cohorts: DataFrame) -> DataFrame:
    entities = entity_rows(accepted(typed_rows(stage, cohorts)))
    return entities.groupBy(F.to_date("fecha_carga").alias("dia_carga"), "nombre_nivel").agg(
        F.count(F.lit(1)).alias("total_criaturas"))


def first_seen_writer(sink: str, keys: list[str], order: str = "raw_id") -> Callable[[DataFrame, int], None]:
    """foreachBatch function emitting each key once, at its first row.

    Within a micro-batch the smallest ``order`` per key is found with a
    partial aggregate; keys already emitted by earlier batches (the sink
    itself is the seen-key state) are removed with a NULL-safe anti join.
    Replaying a batch rewrites only its own folder and ignores it as state.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        firsts = df.groupBy(*keys).agg(F.min(order).alias(order))
        if _exists(spark, sink):
            seen = spark.read.parquet(sink).where(F.col("batch") < batch_id).select(
                *[F.col(k).alias(f"_s_{k}") for k in keys])
            cond = [firsts[k].eqNullSafe(seen[f"_s_{k}"]) for k in keys]
            firsts = firsts.join(seen, cond, "left_anti")
        firsts.select(order, *keys).write.mode("errorifexists").parquet(attempt_path(sink, batch_id))
    return write


def read_first_seen(spark: SparkSession, sink: str, keys: list[str], order: str = "raw_id") -> DataFrame:
    if not _exists(spark, sink):
        return spark.createDataFrame([], f"{order} bigint, " + ", ".join(f"{k} string" for k in keys))
    # A replayed batch repeats its rows under another attempt.
    return spark.read.parquet(sink).select(order, *keys).distinct()


def ingest_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function loading CSV deliveries.

    Per micro-batch: keep the latest delivery of each path, drop deliveries
    already taken by earlier batches (same path and time), split the files
    into records and write the good and the malformed ones to their batch
    folders. The list of taken deliveries, one small row for each, is written
    last. A later delivery of a path supersedes it when read back.
    """
    from starmart.sources.csv_drops import latest_deliveries, parse_deliveries

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        latest = latest_deliveries(df)
        taken_path = f"{sink}/taken"
        if _exists(spark, taken_path):
            taken = spark.read.parquet(taken_path).where(F.col("batch") < batch_id).select(
                F.col("file_path").alias("_p"), F.col("received_at").alias("_t"))
            latest = latest.join(taken, (latest["file_path"] == taken["_p"]) & (latest["received_at"] == taken["_t"]),
                                 "left_anti")
        records = parse_deliveries(latest).persist()
        records.where("valido").drop("valido", "motivo").write.mode("errorifexists").parquet(
            attempt_path(f"{sink}/records", batch_id))
        records.where(~F.col("valido")).select("file_path", "received_at", "record_no", "motivo").write.mode(
            "errorifexists").parquet(attempt_path(f"{sink}/quarantine", batch_id))
        latest.select("file_path", "received_at").write.mode("errorifexists").parquet(attempt_path(taken_path, batch_id))
        records.unpersist()
    return write


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """Records of the latest delivery of each path, one row per (path, record).
    A latest delivery without a valid record leaves none."""
    cols = ["file_path", "record_no", *S.CSV_FIELDS]
    path = f"{sink}/records"
    if not _exists(spark, f"{sink}/taken"):
        return spark.createDataFrame([], "file_path string, record_no int, " + ", ".join(
            f"{c} string" for c in S.CSV_FIELDS))
    rows = spark.read.parquet(path)
    newest = spark.read.parquet(f"{sink}/taken").groupBy("file_path").agg(F.max("received_at").alias("received_at"))
    # Copies of one delivery taken in different batches give identical rows.
    return rows.join(newest, ["file_path", "received_at"]).select(*cols).distinct()
