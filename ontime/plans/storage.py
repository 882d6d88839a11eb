"""Jobs over the stored route-month table: create, replace, upsert,
backfill, change log and the route trend read from the store.

Each job stores its table in a fresh folder under the session's
checkpoint folder and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import deliveries, history, loads, report, trends
from ontime.operators.cleaning import keep_valid
from ontime.operators.stats import row_count
from ontime.plans import inputs
from ontime.schemas import REPORT_KEY, REPORT_SCHEMA
from ontime.sources.tables import describe_table, upsert, write_table
from ontime.workspace import new_folder


def _report(spark: SparkSession, data_dir: str, table: str = "flights") -> DataFrame:
    return report.route_month_report(
        inputs.flights(spark, data_dir, table), inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    )


def write_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report of flights, then replace it with that of the updates."""
    path = new_folder(spark, "report-table")
    write_table(_report(spark, data_dir), path)
    write_table(_report(spark, data_dir, "flight_updates"), path)
    return loads.read_report_table(spark, path)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates' report into the flights' report by key, in memory."""
    return upsert(_report(spark, data_dir), _report(spark, data_dir, "flight_updates"), REPORT_KEY)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the stored table from flights, then merge the updates into it."""
    path = new_folder(spark, "report-table")
    fl, cr, ap = inputs.flights(spark, data_dir), inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    loads.load_period(spark, fl, cr, ap, path)
    loads.load_period(spark, inputs.flight_updates(spark, data_dir), cr, ap, path)
    return loads.read_report_table(spark, path)


def report_from_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flights, then the updates, and keep the stored report from
    all of them, so that late flights add to a month's figures."""
    folder = new_folder(spark, "deliveries")
    cr, ap = inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    for name in ("flights", "flight_updates"):
        deliveries.load_delivery(spark, inputs.flights(spark, data_dir, name), name, cr, ap, f"{folder}/archive", f"{folder}/report")
    return deliveries.read_report(spark, f"{folder}/report")


def report_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report of flights, then that of the updates, and return every
    state of every row with the loads that wrote and replaced it."""
    path = new_folder(spark, "report-history")
    for name in ("flights", "flight_updates"):
        history.load_report(spark, path, _report(spark, data_dir, name))
    return history.history(spark, path)


def report_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the stored report after a create, an upsert and a full
    replace, compared with the declared ones."""
    path = new_folder(spark, "report-table")
    cr, ap = inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    write_table(_report(spark, data_dir), path)
    created = describe_table(spark, path, REPORT_SCHEMA, "create")
    loads.load_period(spark, inputs.flight_updates(spark, data_dir), cr, ap, path)
    upserted = describe_table(spark, path, REPORT_SCHEMA, "upsert")
    write_table(_report(spark, data_dir, "flight_updates"), path)
    return created.union(upserted).union(describe_table(spark, path, REPORT_SCHEMA, "replace"))


def report_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored table after both loads."""
    return row_count(incremental_load(spark, data_dir))


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the updates insert or overwrite, with old and new values."""
    return loads.change_log(_report(spark, data_dir), _report(spark, data_dir, "flight_updates"))


def yearly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights year by year, then the updates."""
    path = new_folder(spark, "report-table")
    cr, ap = inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    loads.backfill_by_year(spark, inputs.flights(spark, data_dir), cr, ap, path, run="first")
    loads.load_period(spark, inputs.flight_updates(spark, data_dir), cr, ap, path)
    return loads.read_report_table(spark, path)


def late_update_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of the later batch that the store already holds."""
    return loads.late_months(
        keep_valid(inputs.flight_updates(spark, data_dir)), keep_valid(inputs.flights(spark, data_dir))
    )


def route_trend(
    spark: SparkSession, data_dir: str, carrier: str = "AA", origin: int = 12892, dest: int = 12478
) -> DataFrame:
    """Monthly delay and traffic of one route from the stored table, raw and
    scaled to 0..1 (the hub route by default)."""
    path = new_folder(spark, "report-table")
    write_table(_report(spark, data_dir), path)
    stored = loads.read_report_table(spark, path)
    series = trends.trend(trends.filter_route(stored, carrier, origin, dest))
    return series.select(
        F.col("month_no").alias("row_no"),
        "year",
        "month",
        "year_month",
        "avg_arr_delay",
        "flight_count",
        "avg_arr_delay_norm",
        "flight_count_norm",
    )
