"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from ontime.schemas import FLIGHT_SCHEMA

KV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source watches a folder or a glob; a glob also lets it
    watch a single dataset that sits beside others in one folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _reader(spark: SparkSession, schema: T.StructType, files_per_batch: int | None) -> DataStreamReader:
    """A reader whose micro-batches take all files that have landed, or at
    most ``files_per_batch`` of them."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def flight_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Flight rows from Parquet files landing in ``source`` (a folder or glob)."""
    return _reader(spark, FLIGHT_SCHEMA, files_per_batch).parquet(source)


def kv_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Key/value lines (source_file, line_no, line) from landing Parquet files.

    The lines of a text file may come in several files that land in line order.
    """
    return _reader(spark, KV_LINE_SCHEMA, files_per_batch).parquet(source)
