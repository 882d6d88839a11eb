"""Delay, cancellation and traffic analyses of valid flight rows.

Each function takes flight rows that passed the cleaning filter (see
:func:`ontime.operators.cleaning.keep_valid`, which adds the parsed
``flight_date``) and returns one grouped table.  Groups are built with
partially aggregated ``groupBy``; the only windows run over already
aggregated, small tables (days of the calendar, carriers of a year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.numeric import round2
from ontime.operators.cleaning import FLIGHT_DATE, completed_flights
from ontime.operators.joins import hinted, lookup
from ontime.operators.ranking import rank_small, top_small
from ontime.operators.stats import late_rate_stats, route_month_stats

LATE_MINUTES = 15.0


def _rate_columns(keys):
    return [*keys, "flights", "late_flights", "late_share", "avg_arr_delay"]


def late_rate_by_weekday(valid: DataFrame) -> DataFrame:
    """Late-arrival share per day of the week of the parsed date (Monday = 1)."""
    df = completed_flights(valid).withColumn("day_of_week", (F.weekday(FLIGHT_DATE) + 1).cast("int"))
    return late_rate_stats(df, ["day_of_week"], LATE_MINUTES).select(*_rate_columns(["day_of_week"]))


def late_rate_by_month_of_year(valid: DataFrame) -> DataFrame:
    """Late-arrival share per calendar month, all years pooled."""
    df = completed_flights(valid).withColumn("month_of_year", F.month(FLIGHT_DATE).cast("int"))
    return late_rate_stats(df, ["month_of_year"], LATE_MINUTES).select(*_rate_columns(["month_of_year"]))


def late_rate_by_quarter(valid: DataFrame) -> DataFrame:
    """Late-arrival share per year and quarter of the parsed date."""
    df = completed_flights(valid).select(
        F.year(FLIGHT_DATE).cast("int").alias("year"),
        F.quarter(FLIGHT_DATE).cast("int").alias("quarter"),
        "arr_delay_new",
    )
    return late_rate_stats(df, ["year", "quarter"], LATE_MINUTES).select(*_rate_columns(["year", "quarter"]))


def worst_days(valid: DataFrame, top: int = 20) -> DataFrame:
    """Calendar days with the highest late share; ties at the cut kept.

    The ranking window runs over one row per calendar day, a table bounded
    by the calendar, not by the number of flights.
    """
    days = late_rate_stats(
        completed_flights(valid).withColumn("fl_date", F.col(FLIGHT_DATE)), ["fl_date"], LATE_MINUTES
    )
    return top_small(days, [], [F.col("late_share").desc()], top, "day_rank").select(
        "fl_date", "flights", "late_flights", "late_share", "day_rank"
    )


def carrier_late_ranking(valid: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carriers ranked each year by the share of completed flights arriving late."""
    df = completed_flights(valid).where(F.col("op_unique_carrier").isNotNull())
    stats = late_rate_stats(df, ["year", "op_unique_carrier"], LATE_MINUTES)
    ranked = rank_small(stats, ["year"], [F.col("late_share").desc()], "late_rank")
    return lookup(ranked, carriers, "op_unique_carrier", "airline").select(
        "year", "op_unique_carrier", "flights", "late_flights", "late_share", "late_rank", "airline"
    )


def recovery_after_late_departure(valid: DataFrame, carriers: DataFrame) -> DataFrame:
    """Minutes made up in the air by completed flights that left 15+ minutes late."""
    dep = F.col("dep_delay_new").cast("double")
    arr = F.col("arr_delay_new").cast("double")
    df = completed_flights(valid).where(dep >= LATE_MINUTES)
    stats = df.groupBy("op_unique_carrier", "year").agg(
        F.count(F.lit(1)).alias("late_departures"),
        F.avg(dep - arr).alias("avg_recovered"),
        F.avg(F.when(arr < LATE_MINUTES, 1.0).otherwise(0.0)).alias("recovered_share"),
    )
    return lookup(stats, carriers, "op_unique_carrier", "airline")


def cancellation_rate_by_carrier_month(valid: DataFrame, carriers: DataFrame) -> DataFrame:
    """Scheduled, cancelled and diverted flights and their rates per carrier-month."""
    stats = valid.groupBy("year", "month", "op_unique_carrier").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled"),
        F.count(F.when(F.col("diverted") == 1, 1)).alias("diverted"),
    )
    stats = stats.withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled")).withColumn(
        "divert_rate", F.col("diverted") / F.col("scheduled")
    )
    return lookup(stats, carriers, "op_unique_carrier", "airline")


def cancellation_by_cause(valid: DataFrame) -> DataFrame:
    """Cancellations per year and cause code with each code's share of the year.

    The share divides by a per-year total computed by a window over the
    (year, code) aggregate, a handful of rows per year.
    """
    counts = (
        valid.where(F.col("cancelled") == 1)
        .groupBy("year", "cancellation_code")
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    total = F.sum("cancellations").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("cancellations") / total)


def delay_by_distance_group(valid: DataFrame) -> DataFrame:
    """Late share, mean delay and mean distance per distance band."""
    arr = F.col("arr_delay_new").cast("double")
    return (
        completed_flights(valid)
        .groupBy("distance_group")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(F.when(arr >= LATE_MINUTES, 1.0).otherwise(0.0)).alias("late_share"),
            F.avg(arr).alias("avg_arr_delay"),
            F.avg(F.col("distance").cast("double")).alias("avg_distance"),
        )
    )


CAUSES = [
    ("carrier_delay", "carrier_min"),
    ("weather_delay", "weather_min"),
    ("nas_delay", "nas_min"),
    ("security_delay", "security_min"),
    ("late_aircraft_delay", "late_aircraft_min"),
]


def delay_cause_breakdown(valid: DataFrame, carriers: DataFrame) -> DataFrame:
    """Arrival-delay minutes by cause per carrier and month."""
    any_cause = None
    for c, _ in CAUSES:
        any_cause = F.col(c).isNotNull() if any_cause is None else any_cause | F.col(c).isNotNull()
    aggs = [F.count(F.when(any_cause, 1)).alias("delayed_flights")]
    aggs += [F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(out) for c, out in CAUSES]
    stats = valid.groupBy("year", "month", "op_unique_carrier").agg(*aggs)
    total = None
    for _, out in CAUSES:
        total = F.col(out) if total is None else total + F.col(out)
    stats = stats.withColumn("total_min", total)
    return lookup(stats, carriers, "op_unique_carrier", "airline")


def airport_departure_delays(valid: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, mean departure delay and late share per origin and month."""
    dep = F.col("dep_delay_new").cast("double")
    stats = (
        valid.where((F.col("cancelled") == 0) & dep.isNotNull() & ~F.isnan(dep))
        .groupBy("origin_airport_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.avg(dep).alias("avg_dep_delay"),
            F.avg(F.when(dep >= LATE_MINUTES, 1.0).otherwise(0.0)).alias("late_share"),
        )
    )
    return lookup(stats, airports, "origin_airport_id", "airport")


def airport_arrival_delays(valid: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals, mean arrival delay and late share per destination and month."""
    arr = F.col("arr_delay_new").cast("double")
    stats = (
        completed_flights(valid)
        .groupBy("dest_airport_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.avg(arr).alias("avg_arr_delay"),
            F.avg(F.when(arr >= LATE_MINUTES, 1.0).otherwise(0.0)).alias("late_share"),
        )
    )
    return lookup(stats, airports, "dest_airport_id", "airport")


def diversion_rate_by_route(valid: DataFrame, airports: DataFrame) -> DataFrame:
    """Share of operated flights diverted per directed airport pair."""
    stats = (
        valid.where(F.col("cancelled") == 0)
        .groupBy("origin_airport_id", "dest_airport_id")
        .agg(
            F.count(F.lit(1)).alias("operated"),
            F.count(F.when(F.col("diverted") == 1, 1)).alias("diverted"),
        )
        .withColumn("divert_rate", F.col("diverted") / F.col("operated"))
    )
    out = lookup(stats, airports, "origin_airport_id", "origin_airport")
    return lookup(out, airports, "dest_airport_id", "dest_airport")


def busiest_routes(valid: DataFrame, airports: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` directed airport pairs by flights, ties at the cut kept."""
    pairs = valid.groupBy("origin_airport_id", "dest_airport_id").agg(F.count(F.lit(1)).alias("flights"))
    ranked = top_small(pairs, [], [F.col("flights").desc()], top, "busy_rank")
    out = lookup(ranked, airports, "origin_airport_id", "origin_airport")
    return lookup(out, airports, "dest_airport_id", "dest_airport")


def tail_monthly_utilization(valid: DataFrame) -> DataFrame:
    """Operated flights, distance, air time, carriers and active days per
    aircraft and month."""
    return (
        valid.where((F.col("cancelled") == 0) & F.col("tail_num").isNotNull())
        .groupBy("tail_num", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(F.col("distance").cast("double")).alias("total_distance"),
            F.sum(F.col("air_time").cast("double")).alias("total_air_time"),
            F.countDistinct("op_unique_carrier").alias("carriers"),
            F.countDistinct(FLIGHT_DATE).alias("active_days"),
        )
    )


def carrier_hub_concentration(valid: DataFrame, airports: DataFrame) -> DataFrame:
    """Each carrier's busiest origin per year and its share of departures.

    Two partially aggregated groupBys: per (carrier, year, origin), then per
    (carrier, year) keeping the arg-max origin (smallest id on a tie).
    """
    per_origin = (
        valid.where(F.col("op_unique_carrier").isNotNull())
        .groupBy("op_unique_carrier", "year", "origin_airport_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("origin_airport_id")).alias("neg_id"), F.col("origin_airport_id")))
    hubs = per_origin.groupBy("op_unique_carrier", "year").agg(
        F.sum("n").alias("departures"), best.alias("__hub")
    )
    hubs = hubs.select(
        "op_unique_carrier",
        "year",
        "departures",
        F.col("__hub.origin_airport_id").alias("hub_airport_id"),
        F.col("__hub.n").alias("hub_departures"),
    ).withColumn("hub_share", F.col("hub_departures") / F.col("departures"))
    return lookup(hubs, airports, "hub_airport_id", "hub_airport")


def yearly_delay_change(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each carrier's rounded mean arrival delay per year and its change
    against the carrier's previous year present.  The window runs over one
    row per carrier-year."""
    yearly = clean.groupBy("op_unique_carrier", "year").agg(
        F.count(F.lit(1)).alias("flight_count"),
        round2(F.avg(F.col("arr_delay_new").cast("double"))).alias("avg_arr_delay"),
    )
    w = Window.partitionBy("op_unique_carrier").orderBy("year")
    out = yearly.withColumn("prev_year", F.lag("year").over(w)).withColumn(
        "change", F.col("avg_arr_delay") - F.lag("avg_arr_delay").over(w)
    )
    return lookup(out, carriers, "op_unique_carrier", "airline")


def rolling_carrier_delay(clean: DataFrame, carriers: DataFrame, months: int = 12) -> DataFrame:
    """Each carrier's flight-weighted mean arrival delay over the ``months``
    calendar months ending with each month it flew.

    Sums and counts are first aggregated per carrier-month; the range
    window then runs over at most one row per calendar month per carrier.
    """
    arr = F.col("arr_delay_new").cast("double")
    monthly = (
        clean.where(F.col("month").isNotNull() & F.col("op_unique_carrier").isNotNull())
        .groupBy("op_unique_carrier", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(arr).alias("s"))
        .withColumn("__m", F.col("year") * 12 + F.col("month") - 1)
    )
    w = Window.partitionBy("op_unique_carrier").orderBy("__m").rangeBetween(-(months - 1), 0)
    out = monthly.select(
        "op_unique_carrier",
        "year",
        "month",
        F.sum("n").over(w).alias("window_flights"),
        round2(F.sum("s").over(w) / F.sum("n").over(w)).alias("rolling_avg_arr_delay"),
    )
    return lookup(out, carriers, "op_unique_carrier", "airline")


def carrier_month_stats(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """The nine report statistics per carrier and month, all routes pooled."""
    stats = route_month_stats(clean, ["year", "month", "op_unique_carrier"])
    return lookup(stats, carriers, "op_unique_carrier", "airline")


def lookup_coverage_gaps(valid: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier codes and airport ids used by valid flights that the lookups
    do not name, with the number of flights using each.

    Usage is aggregated first (one row per code or id), and the anti-join
    runs against the small aggregate, not against the flights.
    """
    carrier_use = (
        valid.where(F.col("op_unique_carrier").isNotNull())
        .groupBy(F.col("op_unique_carrier").alias("id"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    carrier_gaps = carrier_use.join(hinted(carriers.select("id"), "auto"), "id", "left_anti").select(
        F.lit("carrier").alias("kind"), "id", "flights"
    )
    # A flight using the same id at both ends counts once for it.
    ends = valid.select(
        F.array_distinct(F.array(F.col("origin_airport_id"), F.col("dest_airport_id"))).alias("ids")
    ).select(F.explode("ids").alias("airport_id"))
    airport_use = ends.groupBy("airport_id").agg(F.count(F.lit(1)).alias("flights"))
    known = airports.select(F.col("id").alias("__known"))
    airport_gaps = (
        airport_use.join(hinted(known, "auto"), F.col("airport_id") == F.col("__known"), "left_anti")
        .select(F.lit("airport").alias("kind"), F.col("airport_id").cast("string").alias("id"), "flights")
    )
    return carrier_gaps.unionByName(airport_gaps)


def approx_route_delay_quantiles(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per carrier route and
    year from mergeable quantile sketches (rank error about 1/accuracy)."""
    arr = F.col("arr_delay_new").cast("double")
    q = F.percentile_approx(arr, [0.5, 0.9, 0.99], accuracy)
    return (
        completed_flights(valid)
        .groupBy("op_unique_carrier", "origin_airport_id", "dest_airport_id", "year")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("__q"))
        .select(
            "op_unique_carrier",
            "origin_airport_id",
            "dest_airport_id",
            "year",
            "flights",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def approx_distinct_tails(valid: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per carrier and year."""
    return (
        valid.where(
            (F.col("cancelled") == 0) & F.col("op_unique_carrier").isNotNull() & F.col("tail_num").isNotNull()
        )
        .groupBy("op_unique_carrier", "year")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.approx_count_distinct("tail_num", rsd).cast("double").alias("distinct_tails"),
        )
    )


def delay_regression_by_carrier(valid: DataFrame, carriers: DataFrame) -> DataFrame:
    """Least-squares line arr_delay = intercept + slope * dep_delay per carrier.

    Built from mergeable moments (n, sums, covariance terms), so each
    carrier's fit is one partially aggregated group.
    """
    x = F.col("dep_delay").cast("double")
    y = F.col("arr_delay").cast("double")
    df = valid.where(
        (F.col("cancelled") == 0)
        & (F.col("diverted") == 0)
        & x.isNotNull()
        & ~F.isnan(x)
        & y.isNotNull()
        & ~F.isnan(y)
        & F.col("op_unique_carrier").isNotNull()
    )
    m = df.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("sxy"),
        F.var_pop(x).alias("sxx"),
        F.var_pop(y).alias("syy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    out = m.select(
        "op_unique_carrier",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )
    return lookup(out, carriers, "op_unique_carrier", "airline")




def network_month_summary(valid: DataFrame) -> DataFrame:
    """One row per stored year and month: scheduled flights, active
    carriers, directed routes and airports, and the cancellation,
    diversion and late-arrival rates of the whole network.

    Distinct counts of routes and airports are taken from one row per
    (month, route) aggregate, so the flights are shuffled once.
    """
    arr = F.col("arr_delay_new")
    done = (F.col("cancelled") == 0) & (F.col("diverted") == 0) & arr.isNotNull() & ~F.isnan(arr)
    per_route = valid.groupBy("year", "month", "op_unique_carrier", "origin_airport_id", "dest_airport_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("c"),
        F.count(F.when(F.col("diverted") == 1, 1)).alias("d"),
        F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(done & (arr >= LATE_MINUTES), 1)).alias("late"),
    )
    ends = per_route.select(
        "year", "month", F.explode(F.array("origin_airport_id", "dest_airport_id")).alias("airport_id")
    ).distinct()
    airports = ends.groupBy("year", "month").agg(F.count(F.lit(1)).alias("airports"))
    summary = per_route.groupBy("year", "month").agg(
        F.sum("n").alias("flights"),
        F.countDistinct("op_unique_carrier").alias("carriers"),
        F.countDistinct("origin_airport_id", "dest_airport_id").alias("routes"),
        (F.sum("c") / F.sum("n")).alias("cancel_rate"),
        (F.sum("d") / F.sum("n")).alias("divert_rate"),
        F.try_divide(F.sum("late"), F.sum("completed")).alias("late_share"),
    )
    from ontime.operators.joins import join_on_keys

    return join_on_keys(summary, airports, ["year", "month"], how="left", null_safe=True).select(
        "year", "month", "flights", "carriers", "routes", "airports", "cancel_rate", "divert_rate", "late_share"
    )


def service_periods(clean: DataFrame) -> DataFrame:
    """When each carrier served each directed route: one row per unbroken run
    of calendar months with operated flights.

    ``months_suspended`` counts the months since the route's previous period
    and ``ongoing`` marks periods that last to the latest month of all.  Months
    follow from the flight date, whatever year and month are stored.
    """
    route = ["op_unique_carrier", "origin_airport_id", "dest_airport_id"]
    served = clean.where("cancelled = 0 and op_unique_carrier is not null")
    # One row per route and month, so the windows are as long as the calendar.
    months = served.groupBy(*route, F.trunc("fl_date", "MM").alias("month")).agg(F.count(F.lit(1)).alias("flights"))
    number = F.year("month") * 12 + F.month("month")
    by_month = Window.partitionBy(*route).orderBy("month")
    runs = months.withColumn("number", number).withColumn("run", F.col("number") - F.row_number().over(by_month))
    periods = runs.groupBy(*route, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.sum("flights").alias("flights"), F.min("number").alias("first"), F.max("number").alias("last")
    )
    pause = F.col("first") - F.lag("last").over(Window.partitionBy(*route).orderBy("first")) - 1
    latest = months.agg(F.max("month").alias("latest"))
    return periods.withColumn("months_suspended", pause.cast("int")).crossJoin(F.broadcast(latest)).select(
        *route, "first_month", "last_month", "flights", "months_suspended", (F.col("last_month") == F.col("latest")).alias("ongoing")
    )
