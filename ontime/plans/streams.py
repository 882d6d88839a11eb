"""Streaming jobs over the tables of a data folder, run until they have
caught up with everything that has landed, then read back.

Each job keeps its checkpoint and output tables in a fresh folder under
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators.joins import lookup
from ontime.operators.loads import load_period, read_report_table
from ontime.plans import inputs
from ontime.streaming import jobs
from ontime.streaming.sources import as_glob, flight_stream, kv_line_stream
from ontime.workspace import new_folder

KV_STREAM_COLUMNS = [
    "source_file",
    "record_no",
    "year",
    "month",
    "fl_date",
    "op_unique_carrier",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay_new",
    "arr_delay_new",
    "cancelled",
    "diverted",
    "air_time",
]


def _table_glob(data_dir: str, name: str) -> str:
    return as_glob(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_kv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value lines streamed into a typed flight table."""
    run = new_folder(spark, "stream-kv-ingest")
    lines = kv_line_stream(spark, _table_glob(data_dir, "flight_kv_lines"))
    jobs.kv_ingest_stream(lines, f"{run}/flights", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/flights").select(*KV_STREAM_COLUMNS)


def stream_route_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route-month report kept current as flights arrive."""
    run = new_folder(spark, "stream-report")
    jobs.report_stream(
        flight_stream(spark, _table_glob(data_dir, "flights")),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
        f"{run}/report",
        f"{run}/checkpoint",
    )
    return read_report_table(spark, f"{run}/report")


def stream_kv_route_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving key/value text all the way to the stored report."""
    run = new_folder(spark, "stream-kv-report")
    jobs.kv_report_stream(
        kv_line_stream(spark, _table_glob(data_dir, "flight_kv_lines")),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
        f"{run}/flights",
        f"{run}/report",
        f"{run}/checkpoint",
    )
    return read_report_table(spark, f"{run}/report")


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier-days with 5%+ of 20+ scheduled flights cancelled."""
    run = new_folder(spark, "stream-alerts")
    jobs.cancellation_alert_stream(flight_stream(spark, _table_glob(data_dir, "flights")), f"{run}/counts", f"{run}/checkpoint")
    alerts = jobs.cancellation_alerts(spark, f"{run}/counts")
    return lookup(alerts, inputs.carriers(spark, data_dir), "op_unique_carrier", "airline")


def stream_flight_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous validation counters per stored year and month."""
    run = new_folder(spark, "stream-quality")
    jobs.quality_monitor_streams(flight_stream(spark, _table_glob(data_dir, "flights")), f"{run}/tables", f"{run}/checkpoint")
    return jobs.quality_monitor_result(spark, f"{run}/tables")


def stream_upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report of flights, then merge the report of each arriving
    micro-batch of the later delivery into it by key."""
    run = new_folder(spark, "stream-upsert")
    carriers, airports = inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    load_period(spark, inputs.flights(spark, data_dir), carriers, airports, f"{run}/report")
    updates = flight_stream(spark, _table_glob(data_dir, "flight_updates"))
    jobs.report_stream(updates, carriers, airports, f"{run}/report", f"{run}/checkpoint")
    return read_report_table(spark, f"{run}/report")


def daily_delays_with_watermark(
    spark: SparkSession, landing: str, run: str, allowed_lateness: str = "3 days"
) -> DataFrame:
    """Daily late arrivals per origin from flight files landing in ``landing``,
    each day closed after ``allowed_lateness``.  ``run`` holds the table and
    the progress, so a later call goes on with the files landed since."""
    jobs.daily_late_arrivals_stream(flight_stream(spark, landing), f"{run}/daily", f"{run}/checkpoint", allowed_lateness)
    return spark.read.parquet(f"{run}/daily").select(
        "fl_date", F.col("origin_airport_id").cast("int"), "arrivals", "late_arrivals"
    )
