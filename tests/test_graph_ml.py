"""Network algorithms against brute force on small made-up graphs, and the
learning jobs against held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ontime.operators import graph
from ontime.operators import models as learning
from ontime.plans import models


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src int, dst int, w double")


def _brute_pagerank(rows, d=0.85):
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in rows:
        m[idx[s], idx[t]] += w
    out = m.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        contrib = (r[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        r = (1 - d) / n + d * (contrib + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # Node 4 has no outgoing flights (a dangling node).
    rows = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0), (1, 3, 1.0)]
    got = {r.node: r.rank for r in graph.pagerank(_edges(spark, rows)).collect()}
    want = _brute_pagerank(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_ignore_direction(spark):
    rows = [(1, 2, 1.0), (3, 2, 1.0), (7, 8, 1.0), (9, 9, 1.0)]
    got = {r.node: r.component for r in graph.connected_components(_edges(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 9}


def test_a_chain_of_thousands_is_one_component(spark):
    chain = spark.range(3000).selectExpr("(id * 7 + 5) % 3001 as src", "(id * 7 + 12) % 3001 as dst")
    found = graph.connected_components(chain)
    assert found.count() == 3001
    assert [r.component for r in found.select("component").distinct().collect()] == [0]


def test_components_of_few_edges_are_kept_in_one_file(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = graph.connected_components(spark.range(100).selectExpr("id as src", "id + 1 as dst"))
        assert found.rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset(setting)
    assert {r.component for r in found.collect()} == {0}


def test_bfs_levels_per_graph(spark):
    links = spark.createDataFrame(
        [(1, 10, 11), (1, 11, 12), (1, 10, 12), (1, 12, 13), (2, 11, 10), (2, 10, 14)], "g int, src int, dst int"
    )
    sources = spark.createDataFrame([(1, 10), (2, 10)], "g int, node int")
    got = sorted(tuple(r) for r in graph.bfs_levels(links, sources).collect())
    assert got == [(1, 10, 0), (1, 11, 1), (1, 12, 1), (1, 13, 2), (2, 10, 0), (2, 14, 1)]


def test_departure_classifier_beats_chance_on_held_out_dates(spark, data_root):
    scored = models.late_after_departure(spark, f"{data_root}/sf0.01").select("late", "late_probability").toPandas()
    assert len(scored) > 100
    pos = scored[scored.late == 1].late_probability.to_numpy()
    neg = scored[scored.late == 0].late_probability.to_numpy()
    # Area under the ROC curve from pairwise comparisons.
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.75
    full = models.late_after_departure(spark, f"{data_root}/sf0.01").select("late", "predicted_late").toPandas()
    accuracy = (full.late == full.predicted_late).mean()
    majority = max(full.late.mean(), 1 - full.late.mean())
    assert accuracy > majority


def test_clusters_cover_every_route(spark, small_dir):
    from ontime.operators.cleaning import clean_flights
    from ontime.plans import inputs

    out = models.route_delay_clusters(spark, small_dir)
    routes = clean_flights(inputs.flights(spark, small_dir)).where(F.col("month").between(1, 12))
    n_routes = routes.select("op_unique_carrier", "origin_airport_id", "dest_airport_id").distinct().count()
    assert out.count() == n_routes
    assert out.where(F.col("cluster").isNull()).count() == 0


def test_sampled_estimate_intervals_cover_most_true_means(spark, data_root):
    from ontime.operators.cleaning import clean_flights
    from ontime.plans import inputs

    d = f"{data_root}/sf0.1"
    est = models.sampled_carrier_delay_estimate(spark, d).where("sampled_flights >= 20")
    truth = (
        clean_flights(inputs.flights(spark, d))
        .groupBy("op_unique_carrier", "year", "month")
        .agg(F.avg(F.col("arr_delay_new").cast("double")).alias("true_mean"))
    )
    j = est.join(truth, ["op_unique_carrier", "year", "month"])
    covered = j.select(F.avg(((F.col("true_mean") >= F.col("ci_low")) & (F.col("true_mean") <= F.col("ci_high"))).cast("double"))).first()[0]
    if j.count() == 0:
        pytest.skip("no group large enough at this scale")
    assert covered > 0.8


def test_classifier_trains_on_even_parts_of_one_large_file(spark, monkeypatch):
    row = "'AA' op_unique_carrier, string(id % 50) origin_airport_id, '2' dest_airport_id, '1' month, '3' day_of_week, double(id) distance, double(id % 90) dep_delay_new, double(id % 2) label"
    flights = spark.range(0, 20_000, 1, 1).selectExpr(*row.split(", "))
    monkeypatch.setattr(learning.Pipeline, "fit", lambda self, train: train.rdd.glom().map(len).collect())
    sizes = [f"spark.sql.adaptive.{name}" for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    for size in sizes:
        spark.conf.set(size, "32k")
    try:
        parts = learning.train_delay_classifier(flights)
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert sum(parts) == 20_000 and max(parts) < 10_000
