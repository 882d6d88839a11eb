"""Validation of raw flight rows: rule failures, exact repeats and the
consistency of derived columns.

Each check is one aggregate pass that produces every counter at once; the
per-check rows are then made with ``inline`` over an array of structs, so
all checks always appear, also with zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.dates import parse_flight_date
from ontime.schemas import FLIGHT_COLUMN_NAMES


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _bad(c: str) -> Column:
    """NULL or NaN: a value that cannot be compared."""
    return F.col(c).isNull() | F.isnan(c)


def row_digest() -> list[Column]:
    """Two 64-bit hashes that stand for all columns of a flight row.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0, as when grouping.
    Hashes skip NULLs, so a mask of them is hashed too.  Among a billion rows,
    two different ones agree in both hashes with a chance of 1 in 10^20.
    """
    nulls = sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(FLIGHT_COLUMN_NAMES)), F.lit(0))
    return [F.xxhash64(F.lit(seed), nulls, *FLIGHT_COLUMN_NAMES).alias(f"digest{seed}") for seed in (1, 2)]


def duplicate_rows(flights: DataFrame, identifying: list[str]) -> DataFrame:
    """Full rows delivered more than once, with their identifying columns.

    Only these columns and the row's digest are shuffled, not all 38.
    """
    rows = flights.select(*identifying, *row_digest())
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).select(*identifying, "copies")


def checked_rows(flights: DataFrame) -> DataFrame:
    """One row per distinct full row: its stored year and month, its digest,
    which rules it fails, and ``copies``, its number of occurrences."""
    parsed = F.col("__parsed")
    rules = {
        "missing_year": F.col("year").isNull(),
        "missing_origin": F.col("origin_airport_id").isNull(),
        "missing_dest": F.col("dest_airport_id").isNull(),
        "missing_date": F.col("fl_date").isNull(),
        "bad_date": F.col("fl_date").isNotNull() & parsed.isNull(),
        "nan_arr_delay": F.coalesce(F.isnan("arr_delay_new"), F.lit(False)),
    }
    kept = ~(rules["missing_year"] | rules["missing_origin"] | rules["missing_dest"]) & parsed.isNotNull()
    rows = flights.withColumn("__parsed", parse_flight_date("fl_date")).select(
        "year", "month", *row_digest(), *[rule.alias(name) for name, rule in rules.items()], kept.alias("kept")
    )
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def summary_of(checked: DataFrame) -> DataFrame:
    """Per stored (year, month): rows, rule failures, exact repeats and kept
    rows, from the distinct rows of :func:`checked_rows`."""

    def rows(rule: str) -> Column:
        return F.sum(F.when(F.col(rule), F.col("copies")).otherwise(0)).cast("long").alias(rule)

    failures = ["missing_year", "missing_origin", "missing_dest", "missing_date", "bad_date", "nan_arr_delay"]
    return checked.groupBy("year", "month").agg(
        F.sum("copies").cast("long").alias("rows"),
        *[rows(rule) for rule in failures],
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        rows("kept"),
    )


def quality_summary(flights: DataFrame) -> DataFrame:
    """The summary of :func:`summary_of` for a table of flights."""
    return summary_of(checked_rows(flights))


def _checks(rows: list[tuple[str, Column, Column]], name_col: str, a: str, b: str) -> list[Column]:
    return [
        F.struct(F.lit(name).alias(name_col), _count_if(applies).alias(a), _count_if(applies & fails).alias(b))
        for name, applies, fails in rows
    ]


def delay_consistency(flights: DataFrame) -> DataFrame:
    """Do clamped delays, 15-minute flags, cause minutes and cancellation
    codes agree with the raw delays?  One row per check."""

    def clamp(raw: str, new: str) -> Column:
        return _bad(raw) | _bad(new) | (F.col(new) != F.greatest(F.col(raw), F.lit(0.0)))

    def flag(raw: str, fl: str) -> Column:
        expected = F.when(F.col(raw) >= 15, 1.0).otherwise(0.0)
        return _bad(raw) | _bad(fl) | (F.col(fl) != expected)

    causes = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
    total = None
    for c in causes:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        total = v if total is None else total + v
    cause_fail = _bad("arr_delay") | F.isnan(total) | (total != F.col("arr_delay").cast("double"))
    checks = [
        ("dep_clamp", F.col("dep_delay").isNotNull(), clamp("dep_delay", "dep_delay_new")),
        ("arr_clamp", F.col("arr_delay").isNotNull(), clamp("arr_delay", "arr_delay_new")),
        ("dep_flag", F.col("dep_delay").isNotNull(), flag("dep_delay", "dep_del15")),
        ("arr_flag", F.col("arr_delay").isNotNull(), flag("arr_delay", "arr_del15")),
        ("cause_sum", F.col("arr_delay") >= 15, cause_fail),
        ("cancel_code", F.col("cancelled") == 1, F.col("cancellation_code").isNull()),
    ]
    one = flights.agg(F.array(*_checks(checks, "check_name", "checked", "violations")).alias("c"))
    return one.select(F.inline("c"))


def calendar_consistency(flights: DataFrame) -> DataFrame:
    """Do the stored calendar columns agree with the parsed flight date?"""
    d = parse_flight_date("fl_date")
    df = flights.withColumn("__d", d).where(F.col("__d").isNotNull())
    derived = {
        "year": F.year("__d"),
        "quarter": F.quarter("__d"),
        "month": F.month("__d"),
        "day_of_month": F.dayofmonth("__d"),
        "day_of_week": F.weekday("__d") + 1,
    }
    checks = [
        (name, F.lit(True), F.col(name).isNull() | (F.col(name) != expr)) for name, expr in derived.items()
    ]
    one = df.agg(F.array(*_checks(checks, "field", "checked", "mismatches")).alias("c"))
    return one.select(F.inline("c"))
