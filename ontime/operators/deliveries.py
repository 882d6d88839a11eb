"""An archive of every delivered flight and the stored report kept from it.

Each load is a partition of the archive and is never rewritten.  A small
ledger names the loads in order, so a delivery loaded again takes the place
of its earlier load as soon as it is noted there.  The report then follows
month by month; a load stopped before that is caught up with by the next one.
One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ontime.operators.loads import read_report_table
from ontime.operators.report import route_month_report
from ontime.schemas import FLIGHT_COLUMN_NAMES, FLIGHT_SCHEMA
from ontime.sources import snapshots
from ontime.sources.tables import PARTITION_COLUMNS
from ontime.workspace import path_exists

LEDGER = "number int, delivery string, load string"


def _ledger(spark: SparkSession, path: str) -> list:
    """The noted loads, oldest first: one row per load."""
    return sorted(spark.read.schema(LEDGER).parquet(path).collect()) if path_exists(spark, path) else []


def _note(spark: SparkSession, path: str, row: tuple) -> None:
    spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").parquet(path)


def _changed_months(archived: DataFrame, before: str | None, after: str) -> DataFrame:
    """The (year, month) whose flights differ between two loads of a delivery."""
    # Hashes skip NULLs, so the NULL flags tell apart which column is missing.
    row_hash = F.xxhash64(*FLIGHT_COLUMN_NAMES, *[F.col(c).isNull() for c in FLIGHT_COLUMN_NAMES])
    digests = archived.where(F.col("load").isin([x for x in (before, after) if x])).groupBy("load", *PARTITION_COLUMNS).agg(
        F.struct(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(20,0)"))).alias("digest")
    )
    compared = digests.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("loads"), F.min("digest").alias("low"), F.max("digest").alias("high")
    )
    return compared.where("loads < 2 or low != high").select(*PARTITION_COLUMNS)


def load_delivery(
    spark: SparkSession, flights: DataFrame, delivery: str, carriers: DataFrame, airports: DataFrame, archive: str, report: str
) -> None:
    """Add ``flights`` to the archive as ``delivery``, in place of what was
    loaded under that name before, and bring the stored report up to date.

    Only months whose flights changed are rewritten, from all deliveries.
    """
    loads, refreshed = _ledger(spark, f"{archive}/_loads"), _ledger(spark, f"{archive}/_refreshed")
    load = uuid.uuid4().hex
    flights.select(*FLIGHT_COLUMN_NAMES).write.partitionBy("year").parquet(f"{archive}/flights/load={load}")
    _note(spark, f"{archive}/_loads", (len(loads) + 1, delivery, load))
    loads = _ledger(spark, f"{archive}/_loads")

    archived = spark.read.schema(StructType([*FLIGHT_SCHEMA, StructField("load", StringType())])).parquet(f"{archive}/flights")
    current, months = {}, None
    for noted in loads:
        if noted.number > len(refreshed):
            changed = _changed_months(archived, current.get(noted.delivery), noted.load)
            months = changed if months is None else months.union(changed)
        current[noted.delivery] = noted.load
    # At most one row per calendar month.  Flights without a year aren't reported.
    changed = months.where("year is not null").distinct().collect()
    months = spark.createDataFrame(changed, "year int, month int")
    same_month = [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in PARTITION_COLUMNS]
    years = sorted({row.year for row in changed})
    touched = archived.where(F.col("load").isin(list(current.values())) & F.col("year").isin(years)).alias("f").join(F.broadcast(months).alias("m"), same_month, "left_semi")
    # Months left without flights have no new files and leave the report.
    touched_months = [snapshots.partition_name(PARTITION_COLUMNS, row) for row in changed]
    written = snapshots.add_files(route_month_report(touched.select(*FLIGHT_COLUMN_NAMES), carriers, airports), report, PARTITION_COLUMNS)
    snapshots.change(spark, report, touched_months, lambda _: written)
    for noted in loads[len(refreshed) :]:
        _note(spark, f"{archive}/_refreshed", tuple(noted))


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """The report that :func:`load_delivery` keeps."""
    return read_report_table(spark, report)
