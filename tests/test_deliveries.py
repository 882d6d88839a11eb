"""The report kept from an archive of deliveries."""

from __future__ import annotations

import pytest

from ontime.operators import deliveries
from ontime.operators.report import route_month_report
from ontime.plans import inputs, storage
from ontime.schemas import REPORT_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.select(*REPORT_COLUMNS).collect()), key=str)


@pytest.fixture()
def loader(spark, small_dir, scratch):
    carriers, airports = inputs.carriers(spark, small_dir), inputs.airports(spark, small_dir)

    def load(flights, name):
        deliveries.load_delivery(spark, flights, name, carriers, airports, f"{scratch}/archive", f"{scratch}/report")
        return rows(deliveries.read_report(spark, f"{scratch}/report"))

    return load, lambda flights: rows(route_month_report(flights, carriers, airports))


def test_corrected_delivery_replaces_its_earlier_rows(spark, small_dir, loader):
    load, want = loader
    flights, updates = inputs.flights(spark, small_dir), inputs.flight_updates(spark, small_dir)
    load(updates, "later")
    assert load(flights, "first") == want(flights.union(updates))
    corrected = flights.where("year != 2020 and month != 3")
    assert load(corrected, "first") == want(corrected.union(updates))


def test_stopped_refresh_is_caught_up_with(spark, small_dir, loader, monkeypatch):
    load, want = loader
    flights, updates = inputs.flights(spark, small_dir), inputs.flight_updates(spark, small_dir)
    load(flights, "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "route_month_report", lambda *_: 1 / 0)
        load(updates, "later")
    assert load(updates, "later") == want(flights.union(updates))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_columns_are_as_declared(spark, data_root, folder):
    checked = storage.report_schema_check(spark, f"{data_root}/{folder}").collect()
    assert [(r.load, r.position) for r in checked] == [(x, i) for x in ("create", "upsert", "replace") for i in range(1, 18)]
    assert all(r.matches for r in checked) and all(r.row_count >= r.filled_count for r in checked)
