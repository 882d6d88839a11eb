"""Exact repeats are found by digest, in one table or over many batches."""

from __future__ import annotations

from ontime.operators import quality
from ontime.schemas import FLIGHT_COLUMN_NAMES, FLIGHT_SCHEMA


def flight(**values):
    return tuple((dict.fromkeys(FLIGHT_COLUMN_NAMES) | {"year": 2020, "month": 1, "fl_date": "1/2/2020 12:00:00 AM"} | values).values())


def test_rows_repeat_only_if_all_columns_agree(spark):
    rows = [
        *[flight(dep_delay=5.0)] * 2,
        flight(air_time=5.0),  # the same value in another column
        flight(air_time=float("nan"), distance=-0.0),
        flight(air_time=float("nan"), distance=0.0),
        flight(tail_num=""),
        flight(),
    ]
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert [r.copies for r in quality.duplicate_rows(flights, ["year"]).collect()] == [2, 2]
    summary = quality.quality_summary(flights).first()
    assert (summary.rows, summary.repeated_rows, summary.missing_origin, summary.kept) == (7, 2, 7, 0)
    columns = [f.name for f in FLIGHT_SCHEMA]
    plan = quality.duplicate_rows(flights, ["year"])._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert sum(f"{c}#" in grouped for c in columns) == 1
