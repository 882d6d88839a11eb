"""Analyses of the flights table: cleaning outputs, delay and cancellation
rates, traffic, rankings, approximate statistics and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import cleaning, delays, ranking
from ontime.plans import inputs
from ontime.schemas import CLEAN_COLUMNS, REPORT_KEY
from ontime.workspace import new_folder


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_valid(inputs.flights(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_flights(inputs.flights(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 cleaned columns the report is computed from."""
    return _clean(spark, data_dir)


def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows dropped by cleaning, with the first failing rule, written
    as a quarantine table beside the clean rows."""
    folder = new_folder(spark, "cleaned-flights")
    _clean(spark, data_dir).write.parquet(f"{folder}/clean")
    cleaning.flight_rejects(inputs.flights(spark, data_dir)).write.parquet(f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/rejects")


def flight_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight with its arrival-delay rank in its route-month."""
    ranked = ranking.rank_within(_clean(spark, data_dir), REPORT_KEY, "arr_delay_new", name="delay_rank")
    return ranked.select(*CLEAN_COLUMNS, "delay_rank")


def worst_flights_per_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights tied for the largest arrival delay of their route-month."""
    return ranking.top_within(_clean(spark, data_dir), REPORT_KEY, "arr_delay_new", k=1).select(*CLEAN_COLUMNS)


def carrier_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics per carrier and month across all routes."""
    return delays.carrier_month_stats(_clean(spark, data_dir), inputs.carriers(spark, data_dir))


def delay_rate_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per weekday."""
    return delays.late_rate_by_weekday(_valid(spark, data_dir))


def delay_rate_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per calendar month."""
    return delays.late_rate_by_month_of_year(_valid(spark, data_dir))


def delay_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per year and quarter."""
    return delays.late_rate_by_quarter(_valid(spark, data_dir))


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty days with the highest late share."""
    return delays.worst_days(_valid(spark, data_dir), 20)


def yearly_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each carrier's mean arrival delay."""
    return delays.yearly_delay_change(_clean(spark, data_dir), inputs.carriers(spark, data_dir)).select(
        "op_unique_carrier", "year", "flight_count", "avg_arr_delay", "prev_year", "change", "airline"
    )


def carrier_late_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked per year by late-arrival share."""
    return delays.carrier_late_ranking(_valid(spark, data_dir), inputs.carriers(spark, data_dir))


def recovery_after_late_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes recovered in the air after a late departure."""
    return delays.recovery_after_late_departure(_valid(spark, data_dir), inputs.carriers(spark, data_dir)).select(
        "op_unique_carrier", "year", "late_departures", "avg_recovered", "recovered_share", "airline"
    )


def cancellation_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation and diversion rates per carrier and month."""
    return delays.cancellation_rate_by_carrier_month(_valid(spark, data_dir), inputs.carriers(spark, data_dir)).select(
        "year", "month", "op_unique_carrier", "scheduled", "cancelled", "diverted", "cancel_rate", "divert_rate", "airline"
    )


def cancellation_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per year and cause code."""
    return delays.cancellation_by_cause(_valid(spark, data_dir)).select(
        "year", "cancellation_code", "cancellations", "share"
    )


def delay_by_distance_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and mean delay per distance band."""
    return delays.delay_by_distance_group(_valid(spark, data_dir)).select(
        "distance_group", "flights", "late_share", "avg_arr_delay", "avg_distance"
    )


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by cause per carrier and month."""
    return delays.delay_cause_breakdown(_valid(spark, data_dir), inputs.carriers(spark, data_dir)).select(
        "year",
        "month",
        "op_unique_carrier",
        "delayed_flights",
        "carrier_min",
        "weather_min",
        "nas_min",
        "security_min",
        "late_aircraft_min",
        "total_min",
        "airline",
    )


def airport_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure punctuality per origin airport and month."""
    return delays.airport_departure_delays(_valid(spark, data_dir), inputs.airports(spark, data_dir)).select(
        "origin_airport_id", "year", "month", "departures", "avg_dep_delay", "late_share", "airport"
    )


def airport_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival punctuality per destination airport and month."""
    return delays.airport_arrival_delays(_valid(spark, data_dir), inputs.airports(spark, data_dir)).select(
        "dest_airport_id", "year", "month", "arrivals", "avg_arr_delay", "late_share", "airport"
    )


def diversion_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversion share per directed airport pair."""
    return delays.diversion_rate_by_route(_valid(spark, data_dir), inputs.airports(spark, data_dir)).select(
        "origin_airport_id", "dest_airport_id", "operated", "diverted", "divert_rate", "origin_airport", "dest_airport"
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest directed airport pairs."""
    return delays.busiest_routes(_valid(spark, data_dir), inputs.airports(spark, data_dir), 20).select(
        "origin_airport_id", "dest_airport_id", "flights", "busy_rank", "origin_airport", "dest_airport"
    )


def tail_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, distance and air time per aircraft and month."""
    return delays.tail_monthly_utilization(_valid(spark, data_dir)).select(
        "tail_num", "year", "month", "flights", "total_distance", "total_air_time", "carriers", "active_days"
    )


def carrier_hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest origin of each carrier per year and its share."""
    return delays.carrier_hub_concentration(_valid(spark, data_dir), inputs.airports(spark, data_dir)).select(
        "op_unique_carrier", "year", "departures", "hub_airport_id", "hub_departures", "hub_share", "hub_airport"
    )


def rolling_12_month_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month rolling mean arrival delay per carrier."""
    return delays.rolling_carrier_delay(_clean(spark, data_dir), inputs.carriers(spark, data_dir), 12).select(
        "op_unique_carrier", "year", "month", "window_flights", "rolling_avg_arr_delay", "airline"
    )


def lookup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and ids used by flights that the lookups do not name."""
    return delays.lookup_coverage_gaps(
        _valid(spark, data_dir), inputs.carriers(spark, data_dir), inputs.airports(spark, data_dir)
    )


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quantiles per carrier route and year."""
    return delays.approx_route_delay_quantiles(_valid(spark, data_dir))


def approx_distinct_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct aircraft per carrier and year."""
    return delays.approx_distinct_tails(_valid(spark, data_dir))


def delay_regression_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-carrier line predicting arrival delay from departure delay."""
    return delays.delay_regression_by_carrier(_valid(spark, data_dir), inputs.carriers(spark, data_dir)).select(
        "op_unique_carrier", "n", "slope", "intercept", "r2", "airline"
    )


def network_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide monthly volume and punctuality figures."""
    return delays.network_month_summary(_valid(spark, data_dir))


def route_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When carriers opened, suspended, resumed and dropped their routes."""
    return delays.service_periods(cleaning.clean_flights(inputs.flights(spark, data_dir)))


def rescued_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected flights that can be reported once their gaps are filled; the
    others stay in a quarantine table as they came."""
    folder = new_folder(spark, "rejects")
    repaired = cleaning.repaired_rejects(inputs.flights(spark, data_dir))
    repaired.withColumn("rescued", cleaning.rescued(repaired)).write.parquet(f"{folder}/repaired")
    rows = spark.read.parquet(f"{folder}/repaired")
    rows.where("not rescued").select("stored.*").write.parquet(f"{folder}/quarantine")
    return rows.where("rescued").drop("rescued", "stored")
