"""Hand-worked report, legacy join and trend values on a tiny input that
covers ties, NULL keys, a missing arrival delay, the median and unknown ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ontime.operators.joins import hinted, is_small
from ontime.operators.report import route_month_report, route_month_report_legacy
from ontime.operators.trends import filter_route, trend
from ontime.schemas import FLIGHT_COLUMN_NAMES, REPORT_COLUMNS

# Made-up flights for the test: year, month, fl_date, carrier, origin, dest,
# dep_delay_new, arr_delay_new, cancelled, diverted, air_time.
ROWS = [
    (2022, 1, "1/3/2022 12:00:00 AM", "AA", 1, 2, 10.0, 30.0, 0.0, 0.0, 100.0),
    (2022, 1, "1/2/2022 12:00:00 AM", "AA", 1, 2, 45.0, 30.0, 0.0, 0.0, 110.0),
    (2022, 1, "1/4/2022 12:00:00 AM", "AA", 1, 2, None, None, 1.0, 0.0, None),
    (2022, 1, "1/5/2022 12:00:00 AM", "AA", 1, 2, 21.0, None, 0.0, 1.0, None),
    (2022, 2, "2/1/2022 12:00:00 AM", "AA", 1, 2, 0.0, 5.0, 0.0, 0.0, 90.0),
    (2022, 10, "10/9/2022 12:00:00 AM", "AA", 1, 2, 50.0, 40.0, 0.0, 0.0, 95.0),
    (2022, 10, "10/1/2022 12:00:00 AM", "AA", 1, 2, 0.0, 10.0, 0.0, 0.0, 96.0),
    (2022, 1, "1/6/2022 12:00:00 AM", "ZZ", 1, 9, None, None, 1.0, 0.0, None),
    (2022, 1, "1/7/2022 12:00:00 AM", None, 1, 2, 7.0, 7.0, 0.0, 0.0, 80.0),
    (2022, 1, "not a date", "AA", 1, 2, 999.0, 999.0, 0.0, 0.0, 100.0),
    (2022, 1, "1/8/2022 12:00:00 AM", "AA", None, 2, 999.0, 999.0, 0.0, 0.0, 100.0),
]
COLS = [
    "year",
    "month",
    "fl_date",
    "op_unique_carrier",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay_new",
    "arr_delay_new",
    "cancelled",
    "diverted",
    "air_time",
]
D = dt.date

EXPECTED = {
    (2022, 1, "AA", 1, 2): (30.0, D(2022, 1, 2), 15.0, 0.0, 5.33, 1.0, 105.0, 4, 1.0, "Alder Air", "North", "South"),
    (2022, 2, "AA", 1, 2): (5.0, D(2022, 2, 1), 5.0, 5.0, -5.0, 0.0, 90.0, 1, 0.0, "Alder Air", "North", "South"),
    (2022, 10, "AA", 1, 2): (40.0, D(2022, 10, 9), 25.0, 10.0, 0.0, 0.0, 95.5, 2, 0.0, "Alder Air", "North", "South"),
    (2022, 1, "ZZ", 1, 9): (0.0, D(2022, 1, 6), 0.0, 0.0, None, 0.0, None, 1, 1.0, None, "North", None),
    (2022, 1, None, 1, 2): (7.0, D(2022, 1, 7), 7.0, 7.0, 0.0, 0.0, 80.0, 1, 0.0, None, "North", "South"),
}


@pytest.fixture(scope="module")
def frames(spark):
    schema = dict(
        year="int", month="int", fl_date="string", op_unique_carrier="string", origin_airport_id="int",
        dest_airport_id="int", dep_delay_new="float", arr_delay_new="float", cancelled="float",
        diverted="float", air_time="float",
    )
    ddl = ", ".join(f"{c} {schema[c]}" for c in COLS)
    small = spark.createDataFrame(ROWS, ddl)
    flights = small.select(
        *[F.col(c) if c in COLS else F.lit(None).alias(c) for c in FLIGHT_COLUMN_NAMES]
    )
    carriers = spark.createDataFrame([("AA", "Alder Air")], "id string, val string")
    airports = spark.createDataFrame([(1, "North"), (2, "South")], "id int, val string")
    return flights, carriers, airports


def _by_key(df):
    return {tuple(r[:5]): tuple(r[5:]) for r in df.select(*REPORT_COLUMNS).collect()}


def test_report_matches_hand_worked_values(frames):
    got = _by_key(route_month_report(*frames))
    assert got == EXPECTED


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "shuffle_hash", "none"])
def test_join_strategy_does_not_change_values(frames, strategy):
    assert _by_key(route_month_report(*frames, strategy=strategy)) == EXPECTED


def test_too_large_a_side_is_not_broadcast(spark, scratch):
    lookup = spark.createDataFrame(spark.sparkContext.parallelize([(1, "a"), (2, "b")]), "id int, val string")
    assert is_small(lookup) and not is_small(lookup, max_rows=1)
    with pytest.raises(ValueError):
        hinted(lookup, "broadcast", max_rows=1)
    lookup.write.parquet(f"{scratch}/lookup")
    stored = spark.read.parquet(f"{scratch}/lookup")
    assert is_small(stored) and not is_small(stored, max_bytes=10)


def test_udf_cleaning_equals_native_without_nan(frames):
    assert _by_key(route_month_report(*frames, engine="udf")) == EXPECTED


def test_legacy_report_loses_statistics_of_null_carrier_groups(frames):
    got = _by_key(route_month_report_legacy(*frames))
    null_row = got[(2022, 1, None, 1, 2)]
    assert null_row[0] == 7.0
    assert null_row[2:9] == (None,) * 7
    assert got[(2022, 1, "AA", 1, 2)] == EXPECTED[(2022, 1, "AA", 1, 2)]


def test_route_trend_scales_each_series(frames):
    report = route_month_report(*frames)
    rows = (
        trend(filter_route(report, "AA", 1, 2))
        .orderBy("month_no")
        .select("year_month", "avg_arr_delay", "flight_count", "avg_arr_delay_norm", "flight_count_norm")
        .collect()
    )
    assert [tuple(r) for r in rows] == [
        ("2022-1", 15.0, 4, 0.5, 1.0),
        ("2022-2", 5.0, 1, 0.0, 0.0),
        ("2022-10", 25.0, 2, 1.0, pytest.approx(1 / 3)),
    ]


def test_unknown_route_gives_empty_trend_with_columns(frames):
    out = trend(filter_route(route_month_report(*frames), "QQ", 7, 8))
    assert out.count() == 0
    assert "avg_arr_delay_norm" in out.columns


def test_constant_series_scales_to_null(spark):
    df = spark.createDataFrame([(2022, 1, 5.0, 3), (2022, 2, 5.0, 3)], "year int, month int, avg_arr_delay double, flight_count long")
    rows = trend(df).collect()
    assert all(r.avg_arr_delay_norm is None and r.flight_count_norm is None for r in rows)


def test_nan_arrival_delay_is_zero_natively_and_nan_through_udf(spark, frames):
    _, carriers, airports = frames
    flights = spark.createDataFrame(
        [(2022, 1, "1/3/2022 12:00:00 AM", "AA", 1, 2, 1.0, float("nan"), 0.0, 0.0, 10.0)],
        ", ".join(f"{c} {t}" for c, t in zip(COLS, ["int", "int", "string", "string", "int", "int", "float", "float", "float", "float", "float"])),
    )
    flights = flights.select(*[F.col(c) if c in COLS else F.lit(None).alias(c) for c in FLIGHT_COLUMN_NAMES])
    native = route_month_report(flights, carriers, airports).first()
    udf = route_month_report(flights, carriers, airports, engine="udf").first()
    assert native.max_arr_delay == 0.0 and native.avg_arr_delay == 0.0
    assert udf.max_arr_delay != udf.max_arr_delay  # NaN
    assert udf.avg_arr_delay != udf.avg_arr_delay
