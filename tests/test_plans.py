"""Physical plans: pushdown, one shuffle for the report, the requested join
algorithms, no Python in the native path, and distributed ranking."""

from __future__ import annotations

from ontime.operators import ranking
from ontime.operators.ordering import number_sorted
from ontime.operators.report import route_month_report
from ontime.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark, d):
    return inputs.flights(spark, d), inputs.carriers(spark, d), inputs.airports(spark, d)


def test_native_report_plan(spark, small_dir):
    df = route_month_report(*_frames(spark, small_dir))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    # No Python, no object or sort aggregates: code-generated hash aggregates only.
    for slow in ("Python", "ArrowEval", "ObjectHashAggregate", "SortAggregate"):
        assert slow not in formatted
    # One scan of the flights, pruned to the report's columns, and two
    # shuffles: the partially aggregated (group, delay) rows, then the small
    # per-group table for the median's running count.
    flight_scans = [b for b in formatted.split("Scan parquet")[1:] if "flights.parquet" in b.split("ReadSchema")[0]]
    assert len(flight_scans) == 1
    schema = flight_scans[0].split("ReadSchema: ")[1].split("\n")[0]
    assert "tail_num" not in schema and "fl_date" in schema
    assert formatted.count("Exchange (") + formatted.count("Exchange\n") >= 1
    assert formatted.count("hashpartitioning(") == 2
    # Each flight date is parsed once (the filter sits above the generator).
    assert formatted.count("gettimestamp(fl_date") == 1


def test_join_strategies_are_planned(spark, small_dir):
    bhj = _plan(route_month_report(*_frames(spark, small_dir), strategy="broadcast"))
    smj = _plan(route_month_report(*_frames(spark, small_dir), strategy="merge"))
    assert bhj.count("BroadcastHashJoin") >= 3
    assert smj.count("SortMergeJoin") >= 3


def test_udf_engine_runs_python(spark, small_dir):
    plan = _plan(route_month_report(*_frames(spark, small_dir), engine="udf"))
    assert "ArrowEvalPython" in plan or "BatchEvalPython" in plan


def test_rank_within_matches_sql_rank_with_ties(spark):
    df = spark.createDataFrame(
        [("a", 5.0), ("a", 5.0), ("a", 3.0), ("a", 9.0), ("b", 1.0), (None, 2.0), (None, 2.0)], "k string, v double"
    )
    got = sorted((r.k or "", r.v, r.rank) for r in ranking.rank_within(df, ["k"], "v").collect())
    assert got == sorted([("a", 5.0, 2), ("a", 5.0, 2), ("a", 3.0, 4), ("a", 9.0, 1), ("b", 1.0, 1), ("", 2.0, 1), ("", 2.0, 1)])
    top = sorted((r.k or "", r.v) for r in ranking.top_within(df, ["k"], "v").collect())
    assert top == [("", 2.0), ("", 2.0), ("a", 9.0), ("b", 1.0)]


def test_number_sorted_is_a_global_order_however_rows_are_partitioned(spark):
    df = spark.range(0, 5000).selectExpr(
        "nullif(cast(id % 7 as int), 3) as a", "cast((id * 7919) % 5000 as int) as b", "id * 2 as extra"
    ).repartition(13)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_sorted(df, ["a", "b"], group=1).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted(((r.a, r.b, r.extra) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.a, r.b, r.extra) for r in sorted(got, key=lambda r: r.row_no)] == want
    assert sorted(r.row_no for r in got) == list(range(1, 5001))
