"""Exact top-k inner-product search with a vector-approximation file."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.workspace import checkpoint_root

CELL = 2  # whole numbers in a quantised cell
CANDIDATE_BLOCK = 32_768
QUERY_BLOCK = 2_048


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x) as whole numbers.
    Vectors that are null, empty or hold a null or non-finite component go."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors["vec_id"].isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", bad)
    return vectors.where(usable).select(
        vectors["vec_id"].cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector"),
    )


def blocks(vectors: DataFrame, width: int, rows: int, divisor: int) -> DataFrame:
    """(ids, cells): up to ``rows`` vectors in one row, each component given
    by the number of its cell of ``divisor`` whole numbers."""

    def pack(ids: list[np.ndarray], cells: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"ids": pa.array([np.concatenate(ids).tobytes()], pa.binary()), "cells": pa.array([np.concatenate(cells).tobytes()], pa.binary())}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells, held = [], [], 0
        for batch in batches:
            vector = batch.column("vector")
            matrix = np.zeros((len(batch), width), np.int64)
            sizes = np.diff(vector.offsets.to_numpy())
            matrix[np.arange(width) < sizes[:, None]] = vector.flatten().to_numpy()
            ids.append(batch.column("vec_id").to_numpy())
            cells.append((matrix // divisor).astype(np.float32))
            held += len(batch)
            if held >= rows:
                yield pack(ids, cells)
                ids, cells, held = [], [], 0
        if held:
            yield pack(ids, cells)

    return vectors.mapInArrow(run, "ids binary, cells binary")


def score(a: Column, b: Column) -> Column:
    """The inner product over the components that both vectors have."""
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0).cast("long")))
    return F.aggregate(products, F.lit(0).cast("long"), lambda x, y: x + y)


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner
    products of every row for which ``is_query`` holds, against all others.

    First each block of queries scans the quantised cells of every block of
    rows, which bound each score from below and above.  Rows whose upper bound
    is under the block's kth lower bound can't be among the best.  Exact
    vectors are then read in the order of their bounds: the best ``2 * k`` of
    each query, then every row whose upper bound still reaches the kth exact
    score, after which the result is certain.

    Ties go to the smaller vec_id.  Fewer than ``k`` other rows give fewer
    results.  Vectors of unequal length are compared over their common
    components.  Repeated vec_ids count as one row, the smallest vector; other
    columns are ignored and an empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    whole = whole_vectors(vectors, scale).groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    queries = whole.where(is_query)
    n_blocks = math.ceil(queries.count() / QUERY_BLOCK)
    query_blocks = blocks(queries.repartition(max(n_blocks, 1), "vec_id"), width, QUERY_BLOCK, 1)
    # The stated queries meet every row block by block.
    pairs = blocks(whole, width, CANDIDATE_BLOCK, CELL).crossJoin(query_blocks.toDF("query_ids", "queries"))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, cells, query_ids, queries = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in enumerate((np.int64, np.float32) * 2))
                middle = cells.reshape(-1, width) * CELL + (CELL - 1) / 2
                for start in range(0, len(query_ids), 256):
                    q_ids = query_ids[start : start + 256]
                    q = queries.reshape(-1, width)[start : start + 256]
                    near = q @ middle.T
                    # Half a cell in every component, and room for rounding.
                    slack = np.abs(q).sum(1) * (CELL - 1) / 2 + 1e-4 * np.abs(near).max(initial=0) + 1e-3
                    near[q_ids[:, None] == ids] = -np.inf
                    kth = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
                    a, b = np.nonzero((near >= (kth - 2 * slack)[:, None]) & (near > -np.inf))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "query_id": pa.array(q_ids[a]),
                            "vec_id": pa.array(ids[b]),
                            "upper": pa.array((near[a, b] + slack[a]).astype(np.float64)),
                            "lower": pa.array((near[a, b] - slack[a]).astype(np.float64)),
                        }
                    )

    by_query = Window.partitionBy("query_id")
    bounded = pairs.mapInArrow(bound, "query_id long, vec_id long, upper double, lower double")
    ranked = bounded.withColumn("place", F.row_number().over(by_query.orderBy(F.desc("lower"), "vec_id")))
    kth_lower = F.max(F.when(F.col("place") == k, F.col("lower"))).over(by_query)
    open_ = ranked.withColumn("least", kth_lower).where("least is null or upper >= least").select("query_id", "vec_id", "upper", "place").checkpoint()
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    exact = lambda rows: rows.join(whole, "vec_id").join(asked, "query_id").select("query_id", "vec_id", score(F.col("query"), F.col("vector")).alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = exact(open_.where(F.col("place") <= 2 * k)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank").checkpoint()
    certain = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("kth"))
    rest = open_.where(F.col("place") > 2 * k).join(certain, "query_id").where("kth is null or upper >= kth")
    return (
        first.union(exact(rest))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
