"""The stored report table: create, upsert laws, rejection and file reuse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.operators import loads
from ontime.operators.report import route_month_report
from ontime.plans import inputs
from ontime.schemas import REPORT_COLUMNS, REPORT_KEY, REPORT_SCHEMA
from ontime.sources.tables import DuplicateKeyError, upsert, upsert_table, write_table


def _rows(df):
    return sorted((tuple(r) for r in df.select(*REPORT_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = f"{data_root}/sf0.001"
    return inputs.flights(spark, d), inputs.carriers(spark, d), inputs.airports(spark, d)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_reload_is_idempotent_and_keeps_null_carrier_rows(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/t"
    loads.load_period(spark, flights, carriers, airports, path)
    first = _rows(loads.read_report_table(spark, path))
    loads.load_period(spark, flights, carriers, airports, path)
    again = _rows(loads.read_report_table(spark, path))
    assert first == again
    assert any(r[2] is None for r in again)


def test_year_by_year_equals_one_load_and_other_months_untouched(spark, tables, scratch):
    flights, carriers, airports = tables
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    loads.load_period(spark, flights, carriers, airports, whole)
    years = sorted(r.year for r in flights.where("year is not null").select("year").distinct().collect())
    loads.load_period(spark, flights.where(F.col("year") != years[0]), carriers, airports, parts)
    before = _files(parts)
    loads.load_period(spark, flights.where(F.col("year") == years[0]), carriers, airports, parts)
    after = _files(parts)
    assert _rows(loads.read_report_table(spark, whole)) == _rows(loads.read_report_table(spark, parts))
    kept = {p: t for p, t in before.items() if f"year={years[0]}" not in p}
    assert all(after.get(p) == t for p, t in kept.items())


def test_bad_load_is_repaired_by_good_reload(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/t"
    loads.load_period(spark, flights, carriers, airports, path)
    good = _rows(loads.read_report_table(spark, path))
    year = flights.where("year is not null").agg(F.min("year")).first()[0]
    bad = flights.where(F.col("year") == year).withColumn("arr_delay_new", F.col("arr_delay_new") + 100)
    loads.load_period(spark, bad, carriers, airports, path)
    assert _rows(loads.read_report_table(spark, path)) != good
    loads.load_period(spark, flights.where(F.col("year") == year), carriers, airports, path)
    assert _rows(loads.read_report_table(spark, path)) == good


def test_empty_batch_changes_nothing(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/t"
    loads.load_period(spark, flights, carriers, airports, path)
    before = _files(path)
    loads.load_period(spark, flights.limit(0), carriers, airports, path)
    assert _files(path) == before


def test_duplicate_key_rejected_before_any_write(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/t"
    report = route_month_report(flights, carriers, airports)
    doubled = report.unionByName(report.limit(1))
    with pytest.raises(DuplicateKeyError):
        upsert_table(spark, doubled, path, REPORT_KEY, REPORT_SCHEMA)
    assert not os.path.exists(path)
    with pytest.raises(DuplicateKeyError):
        upsert(report, doubled, REPORT_KEY)


def test_missing_key_in_touched_month_is_kept(spark, scratch):
    schema = "year int, month int, op_unique_carrier string, origin_airport_id int, dest_airport_id int, v long"
    old = spark.createDataFrame([(2022, 1, "AA", 1, 2, 1), (2022, 1, "AA", 1, 3, 2), (2022, 1, None, 1, 2, 3)], schema)
    new = spark.createDataFrame([(2022, 1, "AA", 1, 2, 10), (2022, 1, None, 1, 2, 30), (2022, 2, "AA", 1, 2, 5)], schema)
    got = sorted((tuple(r) for r in upsert(old, new, REPORT_KEY).collect()), key=str)
    want = [(2022, 1, "AA", 1, 2, 10), (2022, 1, "AA", 1, 3, 2), (2022, 1, None, 1, 2, 30), (2022, 2, "AA", 1, 2, 5)]
    assert got == sorted(want, key=str)


def test_write_table_replaces_and_registers_name(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/named"
    report = route_month_report(flights, carriers, airports)
    write_table(report, path, name="ontime_test_report")
    assert spark.table("ontime_test_report").count() == report.count()
    write_table(report.limit(3), path, name="ontime_test_report")
    assert loads.read_report_table(spark, path).count() == 3
    spark.sql("DROP TABLE IF EXISTS ontime_test_report")


def test_backfill_resumes_after_a_stop(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/bf"
    years = sorted(r.year for r in flights.where("year is not null").select("year").distinct().collect())
    first = loads.backfill_by_year(spark, flights.where(F.col("year") == years[0]), carriers, airports, path, run="a")
    assert first == [years[0]]
    rest = loads.backfill_by_year(spark, flights, carriers, airports, path, run="a")
    assert rest == years[1:]
    whole = f"{scratch}/whole"
    loads.load_period(spark, flights, carriers, airports, whole)
    assert _rows(loads.read_report_table(spark, path)) == _rows(loads.read_report_table(spark, whole))


def test_new_backfill_loads_corrected_flights(spark, tables, scratch):
    flights, carriers, airports = tables
    path = f"{scratch}/corrected"
    loads.backfill_by_year(spark, flights, carriers, airports, path, run="a")
    late = flights.withColumn("arr_delay_new", F.col("arr_delay_new") + 1)
    loads.backfill_by_year(spark, late, carriers, airports, path, run="b")
    whole = f"{scratch}/corrected-whole"
    loads.load_period(spark, late, carriers, airports, whole)
    assert _rows(loads.read_report_table(spark, path)) == _rows(loads.read_report_table(spark, whole))
