"""Loading route-month reports into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.operators.joins import join_on_keys
from ontime.operators.report import route_month_report
from ontime.schemas import REPORT_COLUMNS, REPORT_KEY, REPORT_SCHEMA
from ontime.sources.tables import read_table, upsert_table
from ontime.workspace import new_folder, path_exists


def load_period(
    spark: SparkSession, flights: DataFrame, carriers: DataFrame, airports: DataFrame, path: str
) -> None:
    """Compute the report of ``flights`` and merge it into the table at ``path``."""
    report = route_month_report(flights, carriers, airports)
    upsert_table(spark, report, path, REPORT_KEY, REPORT_SCHEMA)


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored report, columns in report order; no rows if none was stored."""
    return read_table(spark, path, REPORT_SCHEMA, REPORT_COLUMNS)


_PROGRESS_SCHEMA = T.StructType([T.StructField("year", T.IntegerType(), False)])


def loaded_years(spark: SparkSession, path: str, run: str) -> set[int]:
    """Years that the backfill named ``run`` has committed to ``path``."""
    marker = f"{path.rstrip('/')}/_backfill_{run}"
    if not path_exists(spark, marker):
        return set()
    return {r.year for r in spark.read.schema(_PROGRESS_SCHEMA).parquet(marker).collect()}


def backfill_by_year(
    spark: SparkSession, flights: DataFrame, carriers: DataFrame, airports: DataFrame, path: str, run: str
) -> list[int]:
    """Load ``flights`` one stored year at a time, oldest first.

    The report is computed once and staged; each year is then a separate
    upsert that rewrites only that year's months.  Committed years are noted
    under the name ``run`` inside the table folder (ignored by Parquet
    readers), so calling again with the same name after a stop goes on with
    the next year, while a new name loads every year again, as corrected
    flights need.  Returns the years loaded now.
    """
    done = loaded_years(spark, path, run)
    left = flights.where(F.col("year").isNotNull() & ~F.col("year").isin(sorted(done))) if done else flights.where("year is not null")
    staged = new_folder(spark, "backfill")
    route_month_report(left, carriers, airports).write.partitionBy("year").parquet(staged)
    report = spark.read.schema(REPORT_SCHEMA).parquet(staged).select(*REPORT_COLUMNS)
    # One value per calendar year: a bounded list.
    years = sorted(r.year for r in report.select("year").distinct().collect())
    for year in years:
        upsert_table(spark, report.where(F.col("year") == year), path, REPORT_KEY, REPORT_SCHEMA)
        spark.createDataFrame([(year,)], _PROGRESS_SCHEMA).write.mode("append").parquet(f"{path.rstrip('/')}/_backfill_{run}")
    return years


def change_log(old: DataFrame, new: DataFrame) -> DataFrame:
    """What loading ``new`` over ``old`` does: per new row, 'insert' or
    'update' with the old and new flight count and mean delay."""
    o = old.select(
        *REPORT_KEY,
        F.col("flight_count").alias("old_flight_count"),
        F.col("avg_arr_delay").alias("old_avg_arr_delay"),
        F.lit(True).alias("__matched"),
    )
    j = join_on_keys(new, o, REPORT_KEY, how="left", null_safe=True)
    return j.select(
        *REPORT_KEY,
        F.when(F.col("__matched"), "update").otherwise("insert").alias("action"),
        "old_flight_count",
        F.col("flight_count").alias("new_flight_count"),
        "old_avg_arr_delay",
        F.col("avg_arr_delay").alias("new_avg_arr_delay"),
    )


def late_months(valid_updates: DataFrame, valid_stored: DataFrame) -> DataFrame:
    """Months of a later batch and how many rows the store already has for them."""
    upd = valid_updates.groupBy("year", "month").agg(F.count(F.lit(1)).alias("update_rows"))
    stored = valid_stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("stored_rows"))
    j = join_on_keys(upd, stored, ["year", "month"], how="left", null_safe=True)
    return j.select(
        "year",
        "month",
        "update_rows",
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        (F.coalesce(F.col("stored_rows"), F.lit(0)) > 0).alias("late"),
    )
