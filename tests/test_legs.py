"""The timetable classifier against the late share per hour of departure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ontime.operators.legs import late_arrival_chance
from ontime.plans import inputs


def area(scored, score):
    """The chance that a late leg scores higher than another, ties half."""
    late, other = scored[scored.late][score].to_numpy(), scored[~scored.late][score].to_numpy()
    return (late[:, None] > other).mean() + (late[:, None] == other).mean() / 2


def test_timetable_classifier_matches_the_hourly_share(spark, data_root):
    legs = inputs.table(spark, f"{data_root}/sf0.01", "flight_legs")
    scored = late_arrival_chance(legs)
    known = legs.where("not cancelled and arr_delay is not null").withColumn("hour", F.hour("sched_dep"))
    share = known.join(scored, "leg_id", "left_anti").groupBy("hour").agg(F.avg((F.col("arr_delay") >= 15).cast("int")).alias("share"))
    both = scored.join(known, "leg_id").join(share, "hour", "left").fillna(0.0).select("late", "p_late", "share").toPandas()
    assert area(both, "p_late") > area(both, "share") - both.late.sum() ** -0.5


@pytest.mark.parametrize("days,held_out", [(0, 0), (4, 0), (5, 1), (11, 2)])
def test_latest_fifth_of_dates_is_held_out(spark, days, held_out):
    # Made-up legs: two a day, one of them late.
    legs = spark.range(2 * days).select(
        F.col("id").alias("leg_id"), F.lit("XA").alias("op_unique_carrier"), F.lit(1).alias("origin_airport_id"), F.lit(2).alias("dest_airport_id"),
        F.expr("timestamp_ntz'2022-01-01 08:00:00' + make_dt_interval(cast(id div 2 as int))").alias("sched_dep"),
        (F.col("id") % 2 * 30).cast("int").alias("arr_delay"), F.lit(False).alias("cancelled"),
    )
    assert sorted(r.leg_id for r in late_arrival_chance(legs).collect()) == list(range(2 * (days - held_out), 2 * days))
