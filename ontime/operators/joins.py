"""Joins: name lookups against the dimension tables and key joins.

Dimension tables (airports, carriers) are broadcast only after their row
count is checked against a bound; above it the join falls back to a
shuffle join, which adaptive execution may still convert at run time.
Statistics tables grow with the data and are never broadcast blindly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table broadcast by the "auto" strategy.  A broadcast table is
# copied to every executor, so both its estimated size and its row count
# are bounded.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000

# Spark gives a table without known size, such as one made in memory, the
# largest number there is.  No real table holds an exabyte.
UNKNOWN_BYTES = 1 << 60

STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash", "none")


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes and column
    widths, the figure Spark's own broadcast decision uses), or None if it has none."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < UNKNOWN_BYTES else None


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven small enough to broadcast.

    The plan-time size estimate decides without running anything.  With no
    estimate at most max_rows + 1 rows are read.
    """
    size = estimated_bytes(df)
    if size is None:
        return df.limit(max_rows + 1).count() <= max_rows
    return size <= max_bytes


def hinted(df: DataFrame, strategy: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Apply a join strategy to the side of a join that should be built.

    ``auto`` broadcasts only a side proven small by :func:`is_small`;
    ``broadcast`` insists on it and raises an error for a larger side; ``merge`` asks for a sort-merge join;
    ``shuffle_hash`` for a shuffled hash join; ``none`` leaves the choice to
    the optimizer.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "auto":
        return F.broadcast(df) if is_small(df, max_rows) else df
    if strategy == "broadcast":
        if not is_small(df, max_rows):
            raise ValueError("the side to broadcast is larger than the limit")
        return F.broadcast(df)
    if strategy == "none":
        return df
    return df.hint(strategy)


def as_role(dim: DataFrame, name: str, id_alias: str) -> DataFrame:
    """Rename a dimension's (id, val) to a role, e.g. (__origin_id, origin_airport)."""
    return dim.select(F.col("id").alias(id_alias), F.col("val").alias(name))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    name: str,
    strategy: str = "auto",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a dimension's ``val`` onto ``df`` as column ``name``.

    An id with no entry gives NULL.  The dimension's id column is dropped, so
    the same dimension can be joined in several roles (origin, destination)
    without ambiguous columns.
    """
    id_alias = f"__{name}_id"
    side = hinted(as_role(dim, name, id_alias), strategy, max_rows)
    return df.join(side, F.col(key) == F.col(id_alias), "left").drop(id_alias)


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    """Equality on every key; NULL matches NULL when ``null_safe``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    strategy: str = "none",
) -> DataFrame:
    """Join two frames on a composite key, keeping one copy of the key.

    With ``null_safe=False`` a NULL key never matches, as SQL equality does.
    The key columns come from the left side for left, inner and semi joins.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    r = hinted(r, strategy)
    cond = None
    for k in keys:
        lc, rc = left[k], F.col(f"__r_{k}")
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])
