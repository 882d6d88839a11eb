"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from ontime.plans import analysis

VALID = """
    SELECT * FROM read_parquet('{d}/flights.parquet')
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
"""


def test_route_delay_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = analysis.approx_route_delay_quantiles(spark, d).toPandas()
    values = duckdb.sql(
        f"""SELECT op_unique_carrier, origin_airport_id, dest_airport_id, year,
                   list(CAST(arr_delay_new AS DOUBLE) ORDER BY arr_delay_new) AS v
            FROM ({VALID.format(d=d)})
            WHERE cancelled = 0 AND diverted = 0 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)
            GROUP BY ALL"""
    ).df()
    key = ["op_unique_carrier", "origin_airport_id", "dest_airport_id", "year"]
    merged = got.merge(values, on=key, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for row in merged.itertuples(index=False):
        v = np.asarray(row.v)
        n = len(v)
        assert row.flights == n
        for q, col in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = np.searchsorted(v, col, side="left") + 1
            hi = np.searchsorted(v, col, side="right")
            target = math.ceil(q * n)
            assert hi >= lo, "value not in the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_tails_within_ten_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = analysis.approx_distinct_tails(spark, d).toPandas()
    exact = duckdb.sql(
        f"""SELECT op_unique_carrier, year, count(*) AS n, count(DISTINCT tail_num) AS tails
            FROM ({VALID.format(d=d)})
            WHERE cancelled = 0 AND op_unique_carrier IS NOT NULL AND tail_num IS NOT NULL
            GROUP BY ALL"""
    ).df()
    merged = got.merge(exact, on=["op_unique_carrier", "year"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.flights == merged.n).all()
    assert ((merged.distinct_tails - merged.tails).abs() <= 0.1 * merged.tails).all()
