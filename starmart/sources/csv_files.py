"""Catalogue CSV files in folders on shared storage.

Files are read as deliveries, so they pass through the same exact reader as
deliveries held in a table: line breaks inside quotes stay as they are, NULL
and '' stay apart, and a bad record doesn't stop its file. Released files have
the layout of the deliveries, so the loader reads them back unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.session import checkpoint_dir
from starmart.sources.csv_drops import number_records, parse_deliveries

#: Records in a released file, on average. A task reads a file whole.
RECORDS_PER_FILE = 20_000


def file_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` as deliveries: file_path, received_at (when the
    file was written) and body."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"), F.col("value").alias("body"))


def stage_catalogue_files(spark: SparkSession, path: str, loaded_at: dt.datetime | None = None,
                          first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """(staged, rejected): staged rows numbered from ``first_id`` by file and
    position, stamped with the load time; rejected rows with their file,
    position and reason."""
    return stage_deliveries(spark, file_deliveries(spark, path), loaded_at, first_id)


def stage_deliveries(spark: SparkSession, deliveries: DataFrame, loaded_at: dt.datetime | None = None,
                     first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """As ``stage_catalogue_files``, for deliveries held in a table, one per path."""
    # Splitting is the expensive step: run it once for both results.
    records = parse_deliveries(deliveries).persist(StorageLevel.MEMORY_AND_DISK)
    staged = number_records(spark, records.where("valido"), first_id, loaded_at or dt.datetime.now())
    return staged, records.where("not valido").select("file_path", "record_no", "motivo")


def csv_record(columns: list[str]) -> Column:
    """A row as CSV text: every value in double quotes, inner quotes doubled,
    and NULL as an empty field without quotes."""
    quote = F.lit('"')
    return F.concat_ws(",", *(
        F.coalesce(F.concat(quote, F.replace(F.col(c), quote, F.lit('""')), quote), F.lit("")) for c in columns))


def release_catalogue_files(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write staged records (raw_id and the 31 text fields) as CSV files below
    ``path``, each with a header line; without records, one file with just that."""
    spark = records.sparkSession
    checkpoint_dir(spark)
    lines = records.select("raw_id", csv_record(S.CSV_FIELDS).alias("value")).checkpoint()
    files = max(1, -(-lines.count() // records_per_file))
    headers = spark.range(files).select(
        F.col("id").alias("file"), F.lit(None).cast("bigint").alias("raw_id"), F.lit(",".join(S.CSV_FIELDS)).alias("value"))
    lines = lines.withColumn("file", F.pmod(F.xxhash64("raw_id"), F.lit(files)))
    # A header has no raw_id, so it sorts before the records of its file.
    ordered = headers.unionByName(lines).repartition(files, "file").sortWithinPartitions("file", "raw_id")
    ordered.select("file", "value").write.partitionBy("file").option("maxRecordsPerFile", 0).text(path, lineSep="\n")
