"""The route-month report: nine delay statistics per year, month, carrier
and directed route, with the airline and both airport names attached.

Plan shape (native engine): one Parquet scan with the cleaning predicates
pushed into it, one partial + final hash aggregate on the report key, then
three broadcast lookups of size-checked dimensions.  Aggregating before
the lookups means the joins see one row per route-month, not per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.numeric import round2
from ontime.operators.cleaning import clean_flights
from ontime.operators.joins import is_small, join_on_keys, lookup
from ontime.operators.stats import route_month_stats
from ontime.schemas import REPORT_COLUMNS, REPORT_KEY


def add_names(
    df: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    strategy: str = "auto",
) -> DataFrame:
    """Attach ``airline``, ``origin_airport`` and ``dest_airport``.

    The airport dimension is joined twice, in two roles; no lookup id column
    is left behind.  Unknown ids give NULL names.
    """
    # Size-check each dimension once, then join it in every role.
    carrier_way = _resolve(carriers, strategy)
    airport_way = _resolve(airports, strategy)
    out = lookup(df, carriers, "op_unique_carrier", "airline", carrier_way)
    out = lookup(out, airports, "origin_airport_id", "origin_airport", airport_way)
    return lookup(out, airports, "dest_airport_id", "dest_airport", airport_way)


def _resolve(dim: DataFrame, strategy: str) -> str:
    if strategy != "auto":
        return strategy
    return "broadcast" if is_small(dim) else "none"


def route_month_report(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    engine: str = "native",
    strategy: str = "auto",
) -> DataFrame:
    """Raw flights to the 17-column route-month report.

    ``engine="udf"`` cleans with row-by-row Python functions (the slow
    baseline; NaN arrival delays then stay NaN).  ``strategy`` picks how the
    three lookups are joined: ``auto`` (broadcast after a size check),
    ``broadcast``, ``merge`` (sort-merge) or ``shuffle_hash``.
    """
    stats = route_month_stats(clean_flights(flights, engine=engine), REPORT_KEY)
    return add_names(stats, carriers, airports, strategy).select(*REPORT_COLUMNS)


def route_month_report_legacy(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """The report computed in two branches matched by plain key equality.

    One branch finds the worst delay of each group, the other the remaining
    statistics; they are matched back with plain equality, so groups whose
    month or carrier is NULL keep their worst delay but lose every other
    statistic.  Prefer :func:`route_month_report`, which keeps them.
    """
    clean = clean_flights(flights)
    worst = route_month_stats(clean, REPORT_KEY, ["max_arr_delay", "max_arr_delay_fl_date"])
    rest = route_month_stats(
        clean,
        REPORT_KEY,
        [
            "avg_arr_delay",
            "med_arr_delay",
            "avg_time_recovered",
            "nr_diverted",
            "avg_airtime",
            "flight_count",
            "nr_cancelled",
        ],
    )
    joined = join_on_keys(worst, rest, REPORT_KEY, how="left", null_safe=False)
    return add_names(joined, carriers, airports).select(*REPORT_COLUMNS)
