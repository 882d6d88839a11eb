"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.schemas import FLIGHT_COLUMN_NAMES


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, data_dir: str, name: str = "flights") -> DataFrame:
    """Flight rows with the 38 columns in download order."""
    return table(spark, data_dir, name).select(*FLIGHT_COLUMN_NAMES)


def flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later delivery of flight rows."""
    return flights(spark, data_dir, "flight_updates")


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier dimension (id string, val string)."""
    return table(spark, data_dir, "carrier_lookup").select("id", "val")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension (id, val)."""
    return table(spark, data_dir, "airport_lookup").select("id", "val")


def kv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value text lines (source_file, line_no, line)."""
    return table(spark, data_dir, "flight_kv_lines").select("source_file", "line_no", "line")
