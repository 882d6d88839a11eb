"""Route-month report jobs and the views derived directly from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import report as rep
from ontime.plans import inputs
from ontime.sources.files import read_flights_csv, read_lookup


def route_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the route-month report of all flights."""
    return rep.route_month_report(
        inputs.flights(spark, data_dir), inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    )


def route_month_report_from_files(spark: SparkSession, flights: str, carriers: str, airports: str) -> DataFrame:
    """The report straight from headerless CSV files: monthly flight files and
    both lookups, in folders or single files."""
    return rep.route_month_report(
        read_flights_csv(spark, flights, quoted_breaks=True),
        read_lookup(spark, carriers, "string", quoted_breaks=True),
        read_lookup(spark, airports, quoted_breaks=True),
    )


def route_month_report_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with row-by-row Python cleaning (slow baseline)."""
    return rep.route_month_report(
        inputs.flights(spark, data_dir),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
        engine="udf",
    )


def route_month_report_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with every lookup joined as a broadcast hash join."""
    return rep.route_month_report(
        inputs.flights(spark, data_dir),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
        strategy="broadcast",
    )


def route_month_report_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with every lookup joined as a sort-merge join."""
    return rep.route_month_report(
        inputs.flights(spark, data_dir),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
        strategy="merge",
    )


def route_month_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report computed in two branches matched by plain key equality."""
    return rep.route_month_report_legacy(
        inputs.flights(spark, data_dir), inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    )


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_month_report(spark, data_dir)


def carrier_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per carrier, least first: the hot keys of the report."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    counts = _report(spark, data_dir).groupBy("op_unique_carrier").count()
    # One row per carrier: a global window over a table bounded by the
    # number of carriers.
    w = Window.orderBy(F.col("count").asc(), F.col("op_unique_carrier").asc_nulls_first())
    return counts.select(F.row_number().over(w).cast("int").alias("row_no"), "op_unique_carrier", "count")


def busy_route_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with more than 100 flights."""
    from ontime.operators.stats import busy_routes

    return busy_routes(_report(spark, data_dir), 100)


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten report rows in key order, numbered."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ontime.operators.trends import preview
    from ontime.schemas import REPORT_COLUMNS, REPORT_KEY

    top = preview(_report(spark, data_dir), 10, REPORT_KEY)
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in REPORT_KEY])
    return top.select(F.row_number().over(w).cast("int").alias("row_no"), *REPORT_COLUMNS)


def report_sorted_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report in one global key order, numbered 1..n.

    The sort is range-partitioned; row numbers are the per-partition
    offsets (from a small per-partition count) plus the position within
    the partition, so no task ever holds the whole report.
    """
    from ontime.operators.ordering import number_sorted
    from ontime.schemas import REPORT_KEY

    rep_rows = _report(spark, data_dir).select(*REPORT_KEY, "flight_count")
    return number_sorted(rep_rows, REPORT_KEY, group=3)


def delay_bounds_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of monthly mean delay and flight count per carrier route."""
    from pyspark.sql import functions as F

    return (
        _report(spark, data_dir)
        .groupBy("op_unique_carrier", "origin_airport_id", "dest_airport_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.min("avg_arr_delay").alias("min_avg_arr_delay"),
            F.max("avg_arr_delay").alias("max_avg_arr_delay"),
            F.min("flight_count").alias("min_flight_count"),
            F.max("flight_count").alias("max_flight_count"),
        )
    )


ROUTE = ["op_unique_carrier", "origin_airport_id", "dest_airport_id"]


def trend_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled monthly trend of every carrier route, each by its own bounds."""
    from ontime.operators.trends import trend

    return trend(_report(spark, data_dir), ROUTE).select(
        *ROUTE,
        "year",
        "month",
        "month_no",
        "year_month",
        "avg_arr_delay",
        "flight_count",
        "avg_arr_delay_norm",
        "flight_count_norm",
    )


def top_delayed_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten carrier routes with the highest mean delay in each month."""
    from pyspark.sql import functions as F

    from ontime.operators.ranking import top_small

    ranked = top_small(_report(spark, data_dir), ["year", "month"], [F.col("avg_arr_delay").desc()], 10, "route_rank")
    return ranked.select(
        "year",
        "month",
        *ROUTE,
        "route_rank",
        "avg_arr_delay",
        "flight_count",
        "airline",
        "origin_airport",
        "dest_airport",
    )


def month_over_month_route_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each route's delay and traffic against its previous month."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rep_rows = _report(spark, data_dir).where(F.col("month").isNotNull())
    w = Window.partitionBy(*ROUTE).orderBy("year", "month")
    return rep_rows.select(
        *ROUTE,
        "year",
        "month",
        "avg_arr_delay",
        "flight_count",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("month").over(w).alias("prev_month"),
        (F.col("avg_arr_delay") - F.lag("avg_arr_delay").over(w)).alias("delay_change"),
        (F.col("flight_count") - F.lag("flight_count").over(w)).alias("count_change"),
    )
