"""Grouped statistics of cleaned flights.

All measures of the route-month report come from one scan of the flights,
partially aggregated on each task to one row per (group, delay value)
before the first shuffle, so a hot key such as the hub route sends only a
few small rows per task across the network.  Every aggregate buffer is
fixed-width, so Spark plans code-generated hash aggregates throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.numeric import round2
from ontime.schemas import REPORT_KEY

# Order of the measures in the report.
MEASURES = [
    "max_arr_delay",
    "max_arr_delay_fl_date",
    "avg_arr_delay",
    "med_arr_delay",
    "avg_time_recovered",
    "nr_diverted",
    "avg_airtime",
    "flight_count",
    "nr_cancelled",
]


# What the counts of one (group, delay value) hold, and how they add up.
COUNTS = {
    "n": F.sum,
    "first_date": F.min,
    "n_dep": F.sum,
    "s_dep": F.sum,
    "s_div": F.sum,
    "s_canc": F.sum,
    "s_air": F.sum,
    "n_air": F.sum,
}


def value_counts(clean: DataFrame, keys: Sequence[str] = REPORT_KEY, arr: str = "arr_delay_new", date: str = "fl_date") -> DataFrame:
    """One row per group and arrival delay value (``arr``) with the counts and
    sums that every measure needs.

    All buffers are fixed-width, so this is a code-generated hash aggregate,
    partially aggregated before the shuffle.
    """
    dep, air = F.col("dep_delay_new").cast("double"), F.col("air_time").cast("double")
    return clean.groupBy(*keys, F.col(arr).cast("double").alias("arr")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(date).alias("first_date"),
        F.count(dep).alias("n_dep"),
        F.sum(dep).alias("s_dep"),
        F.sum(F.col("diverted").cast("double")).alias("s_div"),
        F.sum(F.col("cancelled").cast("double")).alias("s_canc"),
        F.sum(air).alias("s_air"),
        F.count(air).alias("n_air"),
    )


def added_counts(one: DataFrame, other: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """The value counts of two sets of flights together."""
    return one.unionByName(other).groupBy(*keys, "arr").agg(*[add(c).alias(c) for c, add in COUNTS.items()])


def route_month_stats(
    clean: DataFrame,
    keys: Sequence[str] = REPORT_KEY,
    measures: Sequence[str] | None = None,
    arr: str = "arr_delay_new",
    date: str = "fl_date",
) -> DataFrame:
    """Group clean flights on ``keys`` and compute the named measures.

    The flights are aggregated once to :func:`value_counts`, from which
    :func:`stats_of_counts` takes all measures.
    """
    return stats_of_counts(value_counts(clean, keys, arr, date), keys, measures)


def stats_of_counts(counts: DataFrame, keys: Sequence[str] = REPORT_KEY, measures: Sequence[str] | None = None) -> DataFrame:
    """The named measures of each group from its value counts.

    ``measures`` defaults to all nine of :data:`MEASURES`; NULL keys form
    their own groups.  A running count over each group's distinct delay
    values gives the exact median (the value at rank ceil(n/2)), and
    a final aggregate on the same partitioning gives every measure:

    * max delay and its earliest date: the largest value row and its first date;
    * means: sums over value rows divided by counts;
    * recovered minutes: (sum dep - sum arr over rows with a departure delay) / count.

    The window sorts only distinct delay values of one group (bounded by the
    value domain, not by the group's flights), so a hot route does not put
    its flights into one sorting task.  NaN delays sort above every number.
    """
    wanted = list(measures or MEASURES)
    unknown = set(wanted) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    keys = list(keys)
    if "med_arr_delay" in wanted:
        ordered = Window.partitionBy(*keys).orderBy(F.col("arr").asc()).rowsBetween(Window.unboundedPreceding, 0)
        whole = Window.partitionBy(*keys)
        counts = counts.withColumn("up_to", F.sum("n").over(ordered)).withColumn("total", F.sum("n").over(whole))
    x = F.col("arr")
    n_dep = F.sum("n_dep")
    arr_with_dep = F.sum(F.when(F.col("n_dep") > 0, x * F.col("n_dep")).otherwise(F.lit(0.0)))
    exprs = {
        "max_arr_delay": round2(F.max(x)),
        "max_arr_delay_fl_date": F.max_by("first_date", x),
        "avg_arr_delay": round2(F.sum(x * F.col("n")) / F.sum("n")),
        "med_arr_delay": round2(F.min(F.when(F.col("up_to") >= F.ceil(F.col("total") / 2), x))),
        "avg_time_recovered": round2(F.when(n_dep > 0, (F.sum("s_dep") - arr_with_dep) / n_dep)),
        "nr_diverted": F.sum("s_div"),
        "avg_airtime": round2(F.when(F.sum("n_air") > 0, F.sum("s_air") / F.sum("n_air"))),
        "flight_count": F.sum("n").cast("long"),
        "nr_cancelled": F.sum("s_canc"),
    }
    return counts.groupBy(*keys).agg(*[exprs[m].alias(m) for m in wanted])


def key_frequency(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct key value (a skew profile), least frequent first."""
    keys = list(keys)
    return df.groupBy(*keys).count().orderBy(F.col("count").asc(), *[F.col(k).asc_nulls_first() for k in keys])


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def column_bounds(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of each column, globally or per ``by`` group."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*by).agg(*aggs)


def busy_routes(report: DataFrame, more_than: int = 100) -> DataFrame:
    """Report rows with more than ``more_than`` flights (a HAVING filter)."""
    return report.where(F.col("flight_count") > more_than)


def late_rate_stats(completed: DataFrame, keys: Sequence[str], late_threshold: float = 15.0) -> DataFrame:
    """Completed flights, late flights (arr_delay_new >= threshold), their
    share and the unrounded mean arrival delay per group."""
    arr = F.col("arr_delay_new").cast("double")
    return (
        completed.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(arr >= late_threshold, 1)).alias("late_flights"),
            F.avg(arr).alias("avg_arr_delay"),
        )
        .withColumn("late_share", F.col("late_flights") / F.col("flights"))
    )
