"""Analyses of the timetable feed ``flight_legs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import legs
from ontime.plans import inputs


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to fly: cancellations and lateness by scheduled hour of departure."""
    return legs.delay_by_departure_hour(inputs.table(spark, data_dir, "flight_legs"), inputs.airports(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late flights that held up the same aircraft's next flights."""
    return legs.delay_chains(inputs.table(spark, data_dir, "flight_legs"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an onward flight is missed because the first one came in late."""
    return legs.missed_connections(inputs.table(spark, data_dir, "flight_legs"), inputs.airports(spark, data_dir))


def stands_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stands each airport needs, by the peak of every day."""
    return legs.stands_needed(inputs.table(spark, data_dir, "flight_legs"), inputs.airports(spark, data_dir))


def delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a leg arrives late, as the timetable alone tells it."""
    return legs.late_arrival_chance(inputs.table(spark, data_dir, "flight_legs"))
