"""Global order positions without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.operators.joins import join_on_keys
from ontime.workspace import checkpoint_root


def number_sorted(df: DataFrame, keys: Sequence[str], group: int, name: str = "row_no") -> DataFrame:
    """Add ``name``, the 1-based position in the global order on ``keys``
    (ascending, NULLs first).

    Rows are numbered within each value of the first ``group`` keys, and each
    such group starts where those before it end.  Positions depend on the keys
    alone, not on how rows lie in partitions.  Choose ``group`` so that the
    groups are few enough to order in one task and small enough to sort in
    one each.  The keys must be unique.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    order = [F.col(k).asc_nulls_first() for k in keys]
    first = list(keys[:group])
    before = Window.orderBy(*order[:group]).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*first).agg(F.count(F.lit(1)).alias("__n")).select(
        *first, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
    )
    place = F.row_number().over(Window.partitionBy(*first).orderBy(*order[group:]))
    numbered = join_on_keys(rows.withColumn("__place", place), starts, first, how="left", null_safe=True)
    return numbered.select((F.col("__start") + F.col("__place")).alias(name), *df.columns)
