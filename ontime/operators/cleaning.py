"""Cleaning of raw flight rows: projection, required fields, date parsing,
defaults and the quarantine of dropped rows.

The native path uses built-in expressions only, so predicates reach the
Parquet scan and stay inside whole-stage code generation.  The ``udf``
engine cleans with row-by-row Python functions instead, kept as a slow
baseline to measure the native path against.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.functions.dates import parse_flight_date
from ontime.functions.numeric import zero_if_missing
from ontime.schemas import CLEAN_COLUMNS, REQUIRED_COLUMNS

# Name of the parsed flight date added by keep_valid().
FLIGHT_DATE = "flight_date"


def project_flights(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Keep only the columns the report needs (column pruning at the scan)."""
    return df.select(*columns)


def with_parsed_date(df: DataFrame, source: str = "fl_date", target: str = "fl_date") -> DataFrame:
    """Replace (or add) a DATE parsed from the flight date text."""
    return df.withColumn(target, parse_flight_date(source))


def with_date_once(df: DataFrame, source: str = "fl_date", target: str = "fl_date") -> DataFrame:
    """Add the parsed date as ``target`` and keep only rows where it parses.

    A filter on a computed column is pushed below the projection that
    computes it, so Spark would parse every date twice: once to filter and
    once to project.  Producing the date through a one-element ``explode``
    keeps the filter above the generator, so each date is parsed once.
    """
    cols = [c for c in df.columns if c != target]
    return df.select(*cols, F.explode(F.array(parse_flight_date(source))).alias(target)).where(
        F.col(target).isNotNull()
    )


def valid_row(date_col: str = FLIGHT_DATE) -> Column:
    """Predicate of the cleaning filter on a frame that carries a parsed date."""
    return (
        F.col("year").isNotNull()
        & F.col("origin_airport_id").isNotNull()
        & F.col("dest_airport_id").isNotNull()
        & F.col(date_col).isNotNull()
    )


def keep_valid(flights: DataFrame) -> DataFrame:
    """Raw flight rows that pass the cleaning filter, all columns kept as
    stored, plus ``flight_date``: the parsed date."""
    present = flights.where(
        F.col("year").isNotNull() & F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull()
    )
    return with_date_once(present, "fl_date", FLIGHT_DATE)


def completed_flights(df: DataFrame) -> DataFrame:
    """Flights that operated and arrived: not cancelled or diverted, with a
    real (non-NULL, non-NaN) arrival delay."""
    arr = F.col("arr_delay_new")
    return df.where(
        (F.col("cancelled") == 0)
        & (F.col("diverted") == 0)
        & arr.isNotNull()
        & ~F.isnan(arr)
    )


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, engine: str = "native"
) -> DataFrame:
    """Drop rows where any required column is NULL."""
    if engine == "udf":
        return df.where(_all_present_udf()(*[F.col(c) for c in required]))
    return df.na.drop(how="any", subset=list(required))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float] | None = None, engine: str = "native"
) -> DataFrame:
    """Give missing measures a default (arr_delay_new -> 0 by default).

    The native engine also replaces NaN; the UDF engine replaces only NULL.
    """
    defaults = dict(defaults or {"arr_delay_new": 0.0})
    cols = []
    for name in df.columns:
        if name in defaults:
            dtype = df.schema[name].dataType.simpleString()
            if engine == "udf":
                cols.append(_replace_null_udf()(F.col(name), F.lit(float(defaults[name]))).cast(dtype).alias(name))
            else:
                cols.append(
                    F.when(F.col(name).isNull() | F.isnan(name), F.lit(defaults[name]))
                    .otherwise(F.col(name))
                    .cast(dtype)
                    .alias(name)
                )
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def clean_flights(flights: DataFrame, engine: str = "native") -> DataFrame:
    """The 11 cleaned columns the report is computed from.

    Rows need year, both airport ids and a flight date that parses exactly;
    ``fl_date`` becomes a DATE and a missing or NaN arr_delay_new becomes 0.
    Repeated rows stay repeated; NULL month or carrier stay NULL.
    """
    df = project_flights(flights)
    if engine == "udf":
        df = df.withColumn("fl_date", parse_flight_date("fl_date"))
        df = drop_incomplete(df, REQUIRED_COLUMNS, engine=engine)
    else:
        df = with_date_once(drop_incomplete(df, ["year", "origin_airport_id", "dest_airport_id"]), "fl_date", "fl_date")
    return fill_defaults(df, {"arr_delay_new": 0.0}, engine=engine).select(*CLEAN_COLUMNS)


def arrival_delay_or_zero(c: str = "arr_delay_new") -> Column:
    """arr_delay_new with NULL or NaN read as 0, as a DOUBLE."""
    return zero_if_missing(c, "double")


REJECT_REASONS = ["missing_year", "missing_origin", "missing_dest", "missing_date", "bad_date"]


def flight_rejects(flights: DataFrame) -> DataFrame:
    """Rows the cleaning step drops, each with the first reason that applies."""
    parsed = parse_flight_date("fl_date")
    reason = (
        F.when(F.col("year").isNull(), "missing_year")
        .when(F.col("origin_airport_id").isNull(), "missing_origin")
        .when(F.col("dest_airport_id").isNull(), "missing_dest")
        .when(F.col("fl_date").isNull(), "missing_date")
        .when(parsed.isNull(), "bad_date")
    )
    # The reason is produced through a one-element explode so the filter
    # below does not evaluate (and parse) it a second time.
    return flights.select(
        F.explode(F.array(reason)).alias("reason"),
        "year",
        "month",
        "fl_date",
        "op_unique_carrier",
        "origin_airport_id",
        "dest_airport_id",
    ).where(F.col("reason").isNotNull())


def _airport(end: str) -> Column:
    """An airport id is its version id without the last two digits."""
    return F.floor(F.col(f"{end}_airport_seq_id") / 100).cast("int")


def repaired_rejects(flights: DataFrame) -> DataFrame:
    """Every row that cleaning drops, with a missing year, date or airport
    rebuilt from the row's other columns.

    Returns the cleaned columns, ``repaired`` (the names of the rebuilt ones)
    and ``stored`` (the row as it came).  What can't be rebuilt is NULL; a row
    that has year, date and both airports now is rescued.
    """
    rows = flights.withColumn("stored", F.struct(*flights.columns)).withColumn("parsed", parse_flight_date("fl_date"))
    old = {"year": F.col("year"), "fl_date": F.col("parsed"), **{c: F.col(c) for c in ("origin_airport_id", "dest_airport_id")}}
    calendar = F.expr("try_cast(format_string('%04d-%02d-%02d', year, month, day_of_month) as date)")
    new = {"year": F.year("parsed"), "fl_date": calendar, "origin_airport_id": _airport("origin"), "dest_airport_id": _airport("dest")}
    complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in old.values()])
    rebuilt = F.array_compact(F.array(*[F.when(old[c].isNull() & new[c].isNotNull(), c) for c in old]))
    values = {c: F.coalesce(old[c], new[c]).alias(c) if c in old else F.col(c) for c in CLEAN_COLUMNS}
    repaired = rows.where(~complete).select(*values.values(), rebuilt.alias("repaired"), "stored")
    return fill_defaults(repaired, {"arr_delay_new": 0.0})


def rescued(repaired: DataFrame) -> Column:
    """Whether a row of :func:`repaired_rejects` can be reported now."""
    return reduce(lambda a, b: a & b, [repaired[c].isNotNull() for c in REQUIRED_COLUMNS])


# Row-by-row user functions of the slow baseline.  They are built inside
# the factories so that they are shipped to the Python workers by value and
# need no installed package there; building them lazily also means that
# importing this module starts no Python worker.


def _replace_null_udf():
    def replace_null(value, default):
        return default if value is None else value

    return F.udf(replace_null, T.FloatType(), useArrow=True)


def _all_present_udf():
    def all_present(*values):
        return all(v is not None for v in values)

    return F.udf(all_present, T.BooleanType(), useArrow=True)
