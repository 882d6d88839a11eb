"""The stored route-month table: create, replace, read and keyed upsert.

The table is Parquet partitioned by (year, month).  Because the report key
contains both partition columns, an upsert touches exactly the months of the
incoming rows: those months are read, merged with the updates and written as
new files; the files of every other month stay as they are.  Each change is a
new version of the table (see :mod:`ontime.sources.snapshots`), so readers see
all of it or nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.operators.joins import join_on_keys
from ontime.sources import snapshots
from ontime.workspace import new_folder, remove_own_folder

PARTITION_COLUMNS = ["year", "month"]


class DuplicateKeyError(ValueError):
    """An update batch holds the same key more than once."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError if two rows share a key (NULL equal to NULL)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"repeated key in batch: {dup[0].asDict()}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    name: str | None = None,
) -> None:
    """Create or fully replace the table at ``path``, partitioned by
    ``partition_by``; optionally register the rows in the catalog as ``name``,
    which stands for them until it is written again.
    """
    spark = df.sparkSession
    written = snapshots.add_files(df, path, partition_by)
    snapshots.change(spark, path, None, lambda _: written)
    if name and written:
        # A new table has all its partitions in the folder of one load.
        load = next(iter(written.values()))
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path.rstrip('/')}/data/load={load}'")
        spark.catalog.recoverPartitions(name)
    elif name:
        df.limit(0).write.mode("overwrite").saveAsTable(name)


def read_table(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], version: int | None = None) -> DataFrame:
    """Read the table, or an earlier version of it, with its declared types
    and the column order.  A table that was never written has no rows."""
    return snapshots.read(spark, path, schema, snapshots.version(spark, path, version).loads).select(*columns)


def describe_table(
    spark: SparkSession, path: str, schema: T.StructType, load: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """The columns that the files at ``path`` hold, one row each with its type,
    how many rows fill it, and whether ``schema`` declares it so.

    Partition columns come first, as the table's readers see them.  A table
    without any row has no files to tell its columns; they are as declared.
    """
    loads = snapshots.version(spark, path).loads
    table = snapshots.read(spark, path, None if loads else schema, loads)
    names = [*partition_by, *[c for c in table.columns if c not in partition_by]]
    types = dict(table.dtypes)
    declared = [(f.name, f.dataType.simpleString()) for f in schema]
    filled = [F.count(F.col(f"`{c}`")).alias(f"filled_{i}") for i, c in enumerate(names)]
    n, *counts = table.agg(F.count(F.lit(1)).alias("n"), *filled).first()
    rows = [
        (load, i + 1, c, types[c], n, counts[i], i < len(declared) and declared[i] == (c, types[c])) for i, c in enumerate(names)
    ]
    columns = "load string, position int, column_name string, data_type string, row_count long, filled_count long, matches boolean"
    return spark.createDataFrame(rows, columns)


def upsert(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str], null_safe: bool = True, check: bool = True
) -> DataFrame:
    """Replace rows of ``existing`` whose key matches an update, insert new
    keys, keep the rest.  ``null_safe`` lets NULL match NULL.  Raises
    DuplicateKeyError when ``updates`` repeats a key (unless the caller
    already checked and passes ``check=False``)."""
    if check:
        assert_unique(updates, keys)
    kept = join_on_keys(existing, updates.select(*keys), keys, how="left_anti", null_safe=null_safe)
    return kept.unionByName(updates.select(*existing.columns))


def upsert_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: T.StructType,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> None:
    """Merge ``df`` into the table at ``path`` by ``keys``, creating it if absent.

    The incoming rows are computed once and staged under the checkpoint
    folder; the key check and the merge read the staged copy.  Only the months
    present in ``df`` are rewritten.  An empty batch and one with a repeated
    key, which is an error, change nothing.
    """
    staging = new_folder(spark, "upsert-staging")
    try:
        touched = snapshots.add_files(df.select(*schema.names), staging, partition_by)
        updates = snapshots.read(spark, staging, schema, touched)
        assert_unique(updates, keys)

        def merge(table: snapshots.Version) -> dict[str, str] | None:
            current = snapshots.read(spark, path, schema, {p: load for p, load in table.loads.items() if p in touched})
            return snapshots.add_files(upsert(current, updates, keys, check=False), path, partition_by) or None

        snapshots.change(spark, path, list(touched), merge)
    finally:
        remove_own_folder(spark, staging)
