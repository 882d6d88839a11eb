"""Validation jobs over the raw flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import quality
from ontime.plans import inputs

DUPLICATE_ID_COLUMNS = [
    "year",
    "month",
    "fl_date",
    "op_unique_carrier",
    "tail_num",
    "op_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "arr_delay_new",
]


def flight_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures and exact repeats per stored year and month."""
    return quality.quality_summary(inputs.flights(spark, data_dir))


def duplicate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows(inputs.flights(spark, data_dir), DUPLICATE_ID_COLUMNS)


def delay_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency of clamped delays, flags, causes and cancellation codes."""
    return quality.delay_consistency(inputs.flights(spark, data_dir))


def calendar_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency of the stored calendar columns with the flight date."""
    return quality.calendar_consistency(inputs.flights(spark, data_dir))
