"""Readers for the catalogue's input tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged catalogue records: raw_id, the 31 text fields and fecha_carga."""
    return spark.read.schema(S.STAGE_SCHEMA).parquet(table_path(data_dir, "dex_stage"))


def read_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation lookup: generacion_id, nombre_generacion, region_principal."""
    return spark.read.parquet(table_path(data_dir, "generation_seed"))


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files: file_path, received_at, body."""
    return spark.read.parquet(table_path(data_dir, "dex_csv_drops"))
