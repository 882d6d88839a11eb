"""Trend series: route filters, min-max scaling and ordering.

Scaling bounds come from a grouped aggregate joined back on the series
key, so every series is scaled on the executors; no rows are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.dates import year_month_label
from ontime.functions.numeric import safe_ratio


def filter_route(df: DataFrame, carrier: str, origin: int, dest: int) -> DataFrame:
    """Rows of one carrier and directed route (carrier text compared exactly)."""
    return df.where(
        (F.col("op_unique_carrier") == F.lit(carrier))
        & (F.col("origin_airport_id") == F.lit(origin))
        & (F.col("dest_airport_id") == F.lit(dest))
    )


def chronological(df: DataFrame) -> DataFrame:
    """Order by numeric year, then month, NULLs first; never by the label."""
    return df.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort on ``keys``, NULLs first (range-partitioned)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-n, planned as
    TakeOrderedAndProject: each task keeps n rows, the driver merges)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in order_by]).limit(n)


def normalize(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``<c>_norm`` = (c - min) / (max - min) for each column, with the
    bounds taken per ``by`` group (globally when empty).  A constant series
    gives NULL instead of dividing by zero."""
    bounds = {f"__{side}_{c}": f(c) for c in columns for side, f in (("min", F.min), ("max", F.max))}
    if by:
        out = df.withColumns({name: value.over(Window.partitionBy(*by)) for name, value in bounds.items()})
    else:
        # One row of bounds.
        out = df.crossJoin(F.broadcast(df.agg(*[value.alias(name) for name, value in bounds.items()])))
    scaled = {f"{c}_norm": safe_ratio(F.col(c) - F.col(f"__min_{c}"), F.col(f"__max_{c}") - F.col(f"__min_{c}")) for c in columns}
    return out.withColumns(scaled).drop(*bounds)


def trend(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly mean delay and flight count, raw and scaled, per ``by`` series,
    with ``year_month`` labels and ``month_no`` numbering each series."""
    by = list(by)
    df = report.select(*by, "year", "month", "avg_arr_delay", "flight_count").withColumn(
        "year_month", year_month_label("year", "month")
    )
    df = normalize(df, ["avg_arr_delay", "flight_count"], by)
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("month_no", F.row_number().over(w).cast("int"))
