"""The history of each creature: its versions, and when each was valid.

Records of a creature, in order of load time, form a new version whenever a
typed value changes. The most common creature may hold a large share of all
records, so no window spans a whole creature: records are compared within the
hour of their load, and the hours are stitched with one row for each hour.

The history is stored with the observations it was made from. A further load,
late records included, recomputes the creatures it touches and keeps the rest.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.reports import latest_per_key, merge_latest
from starmart.sources.shared_files import file_names, read_file, write_file

KEY = ["numero_dex", "nombre"]
VALUES = ["tipo_1", "tipo_2", "hp", "ataque", "defensa", "ataque_especial", "defensa_especial", "velocidad",
          "total_estadisticas", "altura_m", "peso_kg", "generacion_id", "es_legendario", "es_mitico", "es_bebe"]
HISTORY_COLUMNS = [*KEY, "version", "raw_id", "vigente_desde", "vigente_hasta", "registros"]


def observations(accepted: DataFrame) -> DataFrame:
    """What the history needs of accepted typed records."""
    return accepted.select(*KEY, "raw_id", "fecha_carga", F.struct(*VALUES).alias("valores"))


def versions_of(seen: DataFrame) -> DataFrame:
    """One row for each version of each creature in a table of observations."""
    # Records without a load time come first, in an hour of their own.
    rows = seen.withColumn("at", F.struct("fecha_carga", "raw_id")).withColumn(
        "hour", F.coalesce(F.date_trunc("hour", F.col("fecha_carga").cast("timestamp")).cast("timestamp_ntz"),
                           F.lit("0001-01-01").cast("timestamp_ntz")))
    hour, hours = [*KEY, "hour"], Window.partitionBy(*KEY).orderBy("hour")
    earlier, later = hours.rowsBetween(Window.unboundedPreceding, -1), hours.rowsBetween(1, Window.unboundedFollowing)

    inside = Window.partitionBy(*hour).orderBy("at")
    rows = rows.select(*hour, "at", "valores", F.row_number().over(inside).alias("place"), F.lag("valores").over(inside).alias("previous"))
    per_hour = rows.groupBy(*hour).agg(F.count("*").alias("n"), F.max_by("valores", "at").alias("last"))
    per_hour = per_hour.select(
        *hour, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.lag("last").over(hours).alias("before_hour"),
        F.sum("n").over(Window.partitionBy(*KEY)).alias("total"))
    # An observation always has values, so only a creature's first one has no previous ones.
    starts = rows.join(per_hour, hour).withColumn(
        "previous", F.when(F.col("place") == 1, F.col("before_hour")).otherwise(F.col("previous"))).where(
        ~F.col("valores").eqNullSafe(F.col("previous"))).select(
        *hour, "at", "total", (F.col("before") + F.col("place")).alias("place"))

    # The same once more for the starts: their numbers, and the start that follows each.
    following = F.struct("place", F.col("at.fecha_carga").alias("since"))
    inside = Window.partitionBy(*hour).orderBy("place")
    numbered = starts.select("*", F.row_number().over(inside).alias("number"), F.lead(following).over(inside).alias("next"))
    per_hour = starts.groupBy(*hour).agg(F.count("*").alias("n"), F.min(following).alias("first")).select(
        *hour, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"), F.min("first").over(later).alias("later"))
    ended = numbered.join(per_hour, hour).withColumn("next", F.coalesce("next", "later"))
    return ended.select(
        *KEY, (F.col("versions_before") + F.col("number")).cast("int").alias("version"), F.col("at.raw_id").alias("raw_id"),
        F.col("at.fecha_carga").alias("vigente_desde"), F.col("next.since").alias("vigente_hasta"),
        (F.coalesce("next.place", F.col("total") + 1) - F.col("place")).alias("registros"))


def add_to_current(spark: SparkSession, entities: DataFrame, out: str) -> DataFrame:
    """Merge a load of entities into the current catalogue stored below ``out``; returns it.

    Each call writes a new table and then a record naming it, so a call that
    stops midway changes nothing, and one that is repeated gives the same rows.
    """
    steps = file_names(spark, f"{out}/steps")
    current = latest_per_key(entities)
    if steps:
        current = merge_latest(spark.read.parquet(read_file(spark, f"{out}/steps/{steps[-1]}")), entities)
    path = f"{out}/tables/{len(steps) + 1:06d}-{uuid.uuid4().hex}"
    current.write.parquet(path)
    write_file(spark, f"{out}/steps/{len(steps) + 1:06d}", path)
    return spark.read.parquet(path)


def add_to_history(spark: SparkSession, accepted: DataFrame, out: str) -> DataFrame:
    """Add accepted typed records to the history stored below ``out``; returns all of it.

    Records may come in any batches and any order; one that is stored already
    changes nothing. Each call writes new tables and a record naming them
    last, so a call that stops midway changes nothing either.
    """
    out = out.rstrip("/")
    steps = file_names(spark, f"{out}/steps")
    state = json.loads(read_file(spark, f"{out}/steps/{steps[-1]}")) if steps else {"observations": []}
    batch = observations(accepted)
    if steps:
        batch = batch.join(spark.read.parquet(*state["observations"]).select("raw_id"), "raw_id", "left_anti")
    folder = f"{out}/tables/{len(steps) + 1:06d}-{uuid.uuid4().hex}"
    batch.select(*KEY, "raw_id", "fecha_carga", "valores").write.parquet(f"{folder}/observations")
    state["observations"].append(f"{folder}/observations")
    every = spark.read.parquet(*state["observations"])
    if steps:
        touched = spark.read.parquet(f"{folder}/observations").select(*KEY).distinct()
        kept = spark.read.parquet(state["history"]).join(touched, KEY, "left_anti")
        history = kept.unionByName(versions_of(every.join(touched, KEY, "left_semi")))
    else:
        history = versions_of(every)
    state["history"] = f"{folder}/history"
    history.select(*HISTORY_COLUMNS).write.parquet(state["history"])
    write_file(spark, f"{out}/steps/{len(steps) + 1:06d}.json", json.dumps(state))
    return spark.read.parquet(state["history"])
