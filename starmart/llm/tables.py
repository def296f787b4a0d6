"""Reading and saving tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


#: Spark removes a query's shuffle files as soon as the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    A lost executor then costs its running tasks only, and Spark plans the
    next joins by the measured size of the table. Shuffle files of the write
    aren't needed afterwards and are freed at once.
    """
    conf, path = df.sparkSession.conf, scratch_path(df.sparkSession, name)
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The rows, saved with a number of their own, and the name of that new
    column: an id for operators where the table's own may repeat or be NULL."""
    row = "row_number"
    while row.lower() in map(str.lower, df.columns):
        row += "_"
    return saved(df.withColumn(row, F.monotonically_increasing_id()), name), row
