"""Laws of the report's load history."""

from __future__ import annotations

import pytest

from ontime.operators import history
from ontime.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from ontime.sources.tables import DuplicateKeyError


def report(spark, *rows):
    """Rows given by month, carrier and mean delay."""
    full = [(2022, m, c, 1, 2, 5.0, None, d, 0.0, 0.0, 0.0, None, 3, 0.0, None, "A", "B") for m, c, d in rows]
    return spark.createDataFrame(full, REPORT_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.select("month", "op_unique_carrier", "avg_arr_delay").collect()), key=str)


def test_states_of_four_loads(spark, scratch):
    path = f"{scratch}/history"
    first, second = [(1, "AA", 1.0), (1, None, float("nan")), (2, "BB", 2.0)], [(1, "AA", 9.0), (1, None, float("nan")), (3, "CC", 3.0)]
    assert history.load_report(spark, path, report(spark, *first)) == 1
    assert history.load_report(spark, path, report(spark, *second)) == 2
    after_second = [(1, "AA", 9.0), (1, None, float("nan")), (2, "BB", 2.0), (3, "CC", 3.0)]
    states = history.history(spark, path)
    assert states.columns == ["from_load", "to_load", *REPORT_COLUMNS]
    spans = sorted(((r.month, r.op_unique_carrier, r.from_load, r.to_load) for r in states.collect()), key=str)
    assert spans == sorted([(1, "AA", 1, 2), (1, "AA", 2, None), (1, None, 1, None), (2, "BB", 1, None), (3, "CC", 2, None)], key=str)

    # The latest load again changes no row.
    history.load_report(spark, path, report(spark, *second))
    assert sorted(map(str, history.history(spark, path).collect())) == sorted(map(str, states.collect()))
    # Undoing loads is a load of its own and forgets nothing.
    assert history.restore_report(spark, path, 1) == 4
    states = history.history(spark, path)
    for load, want in enumerate([[], first, after_second, after_second, first]):
        assert str(rows(history.as_of(states, load))) == str(sorted(want, key=str)), load
    assert history.restore_report(spark, path, 0) == 5 and history.as_of(history.history(spark, path), 5).isEmpty()


def test_rejected_load_changes_nothing(spark, scratch):
    path = f"{scratch}/history"
    history.load_report(spark, path, report(spark, (1, "AA", 1.0)))
    with pytest.raises(DuplicateKeyError):
        history.load_report(spark, path, report(spark, (1, "AA", 2.0), (1, "AA", 3.0)))
    assert rows(history.history(spark, path)) == [(1, "AA", 1.0)]
