"""Per-group ranking and top-k without sorting whole groups in one task.

A window partitioned by the group key sends every row of a group to one
task; with a hub route holding a large share of all flights that task
would sort a large share of the data.  Instead the rank is computed on
pre-aggregated (group, value) counts, whose size per group is bounded by
the number of distinct values, and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.operators.joins import join_on_keys


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1 + the number of rows of the same group whose
    ``order_by`` value is strictly larger (smaller when ascending).

    Equal values share a rank and the next rank skips (1, 1, 3), as SQL
    ``rank()``.  NULL keys form their own groups.  Rows whose ``order_by``
    is NULL rank after all values.
    """
    keys = list(keys)
    value = "__rank_value"
    counts = df.groupBy(*keys, F.col(order_by).alias(value)).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *keys,
        value,
        (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(name),
    )
    tagged = df.withColumn(value, F.col(order_by))
    return join_on_keys(tagged, ranks, keys + [value], how="inner", null_safe=True).drop(value)


def top_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int = 1,
    descending: bool = True,
    rank_name: str | None = None,
) -> DataFrame:
    """Rows ranked ``k`` or better within their group; ties at the cut kept.

    For k = 1 the group maximum is found with a partially aggregated
    groupBy and joined back, so no group is ever sorted.
    """
    keys = list(keys)
    if k == 1 and rank_name is None:
        best = df.groupBy(*keys).agg(
            (F.max if descending else F.min)(order_by).alias("__best")
        )
        return join_on_keys(
            df.withColumn("__best", F.col(order_by)), best, keys + ["__best"], how="left_semi", null_safe=True
        ).drop("__best")
    ranked = rank_within(df, keys, order_by, descending, rank_name or "__rank")
    kept = ranked.where(F.col(rank_name or "__rank") <= k)
    return kept if rank_name else kept.drop("__rank")


def rank_small(df: DataFrame, partition_by: Sequence[str], order_cols, name: str) -> DataFrame:
    """SQL ``rank()`` over a frame whose partitions are known to be small
    (report rows per month, carriers per year, days of the calendar)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_cols) if partition_by else Window.orderBy(*order_cols)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_small(df: DataFrame, partition_by: Sequence[str], order_cols, k: int, name: str) -> DataFrame:
    """Rows with rank <= k over small partitions; the filter on rank lets
    Spark plan a per-task group limit before the final window."""
    return rank_small(df, partition_by, order_cols, name).where(F.col(name) <= k)
