"""Analyses of the timetable feed: scheduled legs of aircraft with their delays.

Scheduled times carry no time zone; all of them are on one network clock.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.operators.joins import lookup

LATE_MINUTES = 15
SHORTEST_TURN = 30  # minutes that an aircraft or a traveller needs on the ground


def clock_seconds(time: Column) -> Column:
    """Seconds since 1970 on the clock that ``time`` is read from, whatever
    the session's time zone."""
    return F.unix_date(time.cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def delay_by_departure_hour(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Cancellations and lateness by scheduled hour of departure, per origin
    airport and, with a NULL airport, for the whole network."""
    flown = ~F.coalesce("cancelled", F.lit(False))
    arrived = flown & F.col("arr_delay").isNotNull()
    sums = {
        "legs": F.lit(1),
        "cancelled_legs": F.col("cancelled").cast("int"),
        "departed": (flown & F.col("dep_delay").isNotNull()).cast("int"),
        "dep_minutes": F.when(flown, F.greatest("dep_delay", F.lit(0))),
        "arrived": arrived.cast("int"),
        "arr_minutes": F.when(arrived, F.greatest("arr_delay", F.lit(0))),
        "late": (arrived & (F.col("arr_delay") >= LATE_MINUTES)).cast("int"),
    }
    per_airport = legs.groupBy("origin_airport_id", F.hour("sched_dep").alias("hour")).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()]
    )
    # The network's rows are summed from the few rows per airport and hour.
    both = per_airport.groupingSets(
        [["origin_airport_id", "hour"], ["hour"]], "origin_airport_id", "hour"
    ).agg(*[F.sum(name).alias(name) for name in sums])
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return lookup(
        both.select(
            "origin_airport_id",
            "hour",
            "legs",
            share("cancelled_legs", "legs").alias("cancelled_share"),
            share("dep_minutes", "departed").alias("avg_dep_delay"),
            "arrived",
            share("arr_minutes", "arrived").alias("avg_arr_delay"),
            share("late", "arrived").alias("late_share"),
        ),
        airports,
        "origin_airport_id",
        "origin_airport",
    )


def delay_chains(legs: DataFrame) -> DataFrame:
    """Late flights that held up the same aircraft's next flights.

    A leg is held up if the aircraft's leg before it came in late, left it less
    than ``SHORTEST_TURN`` minutes before the scheduled departure, and it left
    late itself.  One row per leg that started such a run.
    """
    in_order = Window.partitionBy("tail_num").orderBy("sched_dep", "leg_id")
    before = lambda name: F.lag(name).over(in_order)
    times = legs.where("not cancelled and tail_num is not null").select(
        "tail_num", "leg_id", "sched_dep", "origin_airport_id", "dest_airport_id", "dep_delay", "arr_delay",
        clock_seconds(F.col("sched_dep")).alias("leaves"),
        (clock_seconds(F.col("sched_arr")) + F.col("arr_delay") * 60).alias("came_in"),
    )
    held_up = (
        (before("dest_airport_id") == F.col("origin_airport_id"))
        & (before("arr_delay") >= LATE_MINUTES)
        & (before("came_in") > F.col("leaves") - SHORTEST_TURN * 60)
        & (F.col("dep_delay") >= LATE_MINUTES)
    )
    marked = times.withColumn("held_up", F.coalesce(held_up, F.lit(False)))
    root = F.last(F.when(~F.col("held_up"), F.col("leg_id")), ignorenulls=True).over(in_order)
    # The aircraft is part of the key, so its legs stay where the window put them.
    return (
        marked.withColumn("root_leg_id", root)
        .groupBy("tail_num", "root_leg_id")
        .agg(
            F.max(F.when(~F.col("held_up"), F.col("arr_delay"))).alias("root_arr_delay"),
            F.count_if("held_up").alias("held_up_legs"),
            F.sum(F.when(F.col("held_up"), F.col("dep_delay"))).alias("held_up_minutes"),
            F.max(F.struct("sched_dep", "leg_id")).alias("last"),
        )
        .where("held_up_legs > 0")
        .select("root_leg_id", "tail_num", "root_arr_delay", "held_up_legs", "held_up_minutes", F.col("last.leg_id").alias("last_leg_id"))
    )


def missed_connections(legs: DataFrame, airports: DataFrame, shortest: int = 45, longest: int = 240) -> DataFrame:
    """Connections between two legs of one carrier and how many were missed,
    per connecting airport and carrier.

    An onward leg departs ``shortest`` to ``longest`` minutes after the inbound
    leg's arrival, both as scheduled, and doesn't go back.  Legs meet by hour,
    so a hub's legs are spread over the hours, and each meets only those that
    leave within its window.
    """
    flown = legs.where("not cancelled")
    hour = lambda seconds: F.floor(seconds / 3600)
    lands, leaves = clock_seconds(F.col("sched_arr")), clock_seconds(F.col("sched_dep"))
    inbound = flown.where("arr_delay is not null").select(
        "op_unique_carrier",
        F.col("dest_airport_id").alias("airport_id"),
        F.col("origin_airport_id").alias("came_from"),
        lands.alias("lands"),
        (lands + F.col("arr_delay") * 60).alias("landed"),
        F.explode(F.sequence(hour(lands + shortest * 60), hour(lands + longest * 60))).alias("hour"),
    )
    onward = flown.where("dep_delay is not null").select(
        "op_unique_carrier",
        F.col("origin_airport_id").alias("airport_id"),
        F.col("dest_airport_id").alias("goes_to"),
        leaves.alias("leaves"),
        (leaves + F.col("dep_delay") * 60).alias("left_at"),
        hour(leaves).alias("hour"),
    )
    pairs = inbound.join(onward, ["op_unique_carrier", "airport_id", "hour"]).where(
        (F.col("came_from") != F.col("goes_to")) & (F.col("leaves") - F.col("lands")).between(shortest * 60, longest * 60)
    )
    counted = pairs.groupBy("airport_id", "op_unique_carrier").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("left_at") - F.col("landed") < SHORTEST_TURN * 60).alias("missed"),
    )
    return lookup(counted.withColumn("missed_share", F.col("missed") / F.col("connections")), airports, "airport_id", "airport")


TIMETABLE_FEATURES = ["hour", "weekday", "op_unique_carrier", "origin_airport_id", "dest_airport_id"]


def late_arrival_chance(legs: DataFrame) -> DataFrame:
    """(leg_id, late, p_late) for the legs of the latest fifth of all dates,
    predicted from the timetable by a model of the earlier ones.

    With fewer than five dates there is nothing to hold out and no row.
    """
    day = F.col("sched_dep").cast("date")
    known = legs.where("not cancelled and arr_delay is not null").select(
        "leg_id",
        (F.col("arr_delay") >= LATE_MINUTES).alias("late"),
        (F.col("arr_delay") >= LATE_MINUTES).cast("double").alias("label"),
        day.alias("day"),
        F.hour("sched_dep").cast("string").alias("hour"),
        F.weekday(day).cast("string").alias("weekday"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in TIMETABLE_FEATURES[2:]],
    )
    # One value per calendar day: a bounded list.
    days = sorted(row.day for row in known.select("day").distinct().collect())
    held_out = days[len(days) - len(days) // 5 :]
    if not held_out:
        return known.where("false").select("leg_id", "late", F.lit(None).cast("double").alias("p_late"))
    hasher = FeatureHasher(inputCols=TIMETABLE_FEATURES, outputCol="features", numFeatures=1 << 14)
    model = LogisticRegression(regParam=0.02, maxIter=50, standardization=False)
    # Each pass of the fit reads its rows from memory, in parts of even size.
    train = known.where(F.col("day") < held_out[0]).select(*TIMETABLE_FEATURES, "label")
    fitted = Pipeline(stages=[hasher, model]).fit(train.hint("rebalance"))
    scored = fitted.transform(known.where(F.col("day") >= held_out[0]))
    return scored.select("leg_id", "late", vector_to_array("probability")[1].alias("p_late"))


def stands_needed(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """The most aircraft that stand at each airport at once, per calendar day.

    An aircraft stands from its actual arrival to its actual departure from the
    same airport, overnight too.  ``peak_at`` is the earliest moment of the
    day's peak.  One that leaves as another arrives frees its stand for it.
    """
    flown = legs.where("not cancelled and tail_num is not null")
    by_tail = Window.partitionBy("tail_num").orderBy("sched_dep", "leg_id")
    following = F.lead(F.struct("origin_airport_id", F.expr("timestampadd(MINUTE, dep_delay, sched_dep)").alias("leaves"))).over(by_tail)
    stays = flown.select(
        F.col("dest_airport_id").alias("airport_id"), F.expr("timestampadd(MINUTE, arr_delay, sched_arr)").alias("comes"), following.alias("next")
    ).where("next.origin_airport_id = airport_id and next.leaves > comes")
    # A stay that ends at midnight doesn't touch the day after.
    days = F.expr("explode(sequence(cast(comes as date), cast(next.leaves - interval 1 microsecond as date)))")
    touched = stays.select("airport_id", "comes", "next.leaves", days.alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    moves = F.array(
        F.struct(F.greatest("comes", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("change")),
    )
    changes = touched.select("airport_id", "day", F.inline(moves)).where(F.col("at").cast("date") == F.col("day"))
    # One row per moment, so a window orders a day's moments at one airport.
    moments = changes.groupBy("airport_id", "day", "at").agg(F.sum("change").alias("change"))
    standing = F.sum("change").over(Window.partitionBy("airport_id", "day").orderBy("at"))
    peaks = moments.withColumn("standing", standing).groupBy("airport_id", "day").agg(
        F.max("standing").alias("peak"), F.min_by("at", F.struct(-F.col("standing"), "at")).alias("peak_at")
    )
    return lookup(peaks, airports, "airport_id", "airport")
