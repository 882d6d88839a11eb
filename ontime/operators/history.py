"""Every state of the stored report, load by load.

Each row of the history is a row of the report as some load wrote it, with the
load that replaced or removed it.  The history is a versioned table whose
version numbers are the numbers of the loads, so a load takes effect whole or
not at all, and of two loads at once the later one builds on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.operators.joins import join_on_keys
from ontime.schemas import REPORT_COLUMNS, REPORT_KEY, REPORT_SCHEMA
from ontime.sources import snapshots
from ontime.sources.tables import PARTITION_COLUMNS, assert_unique
from ontime.workspace import new_folder, remove_own_folder

HISTORY_SCHEMA = T.StructType([T.StructField("from_load", T.IntegerType()), T.StructField("to_load", T.IntegerType()), *REPORT_SCHEMA])


def history(spark: SparkSession, path: str) -> DataFrame:
    """All states: (from_load, to_load) and the report's columns."""
    return snapshots.read(spark, path, HISTORY_SCHEMA, snapshots.version(spark, path).loads)


def as_of(states: DataFrame, load: int) -> DataFrame:
    """The report as it stood after a load; it had no rows before the first."""
    held = (F.col("from_load") <= load) & (F.col("to_load").isNull() | (F.col("to_load") > load))
    return states.where(held).select(*REPORT_COLUMNS)


def changed(states: DataFrame, report: DataFrame, load: int, complete: bool) -> DataFrame:
    """The states after ``load`` brings ``report``.

    A row equal to the stored one starts no new state.  If the report is
    ``complete``, stored rows that it lacks are removed, else they stay.
    """
    lasting = states.where("to_load is null").select(*REPORT_KEY, F.struct(*REPORT_COLUMNS).alias("old"), "from_load")
    coming = report.select(*REPORT_KEY, F.struct(*REPORT_COLUMNS).alias("new"))
    pairs = join_on_keys(lasting, coming, REPORT_KEY, how="full", null_safe=True)
    same = F.col("old").eqNullSafe(F.col("new"))
    stays = same if complete else same | F.col("new").isNull()
    state = lambda start, end, row: F.struct(start.cast("int").alias("from_load"), end.cast("int").alias("to_load"), row.alias("row"))
    old = F.when(F.col("old").isNotNull(), state(F.col("from_load"), F.when(~stays, load), F.col("old")))
    new = F.when(F.col("new").isNotNull() & ~same, state(F.lit(load), F.lit(None), F.col("new")))
    after = pairs.select(F.explode(F.filter(F.array(old, new), lambda s: s.isNotNull())).alias("state"))
    return states.where("to_load is not null").unionByName(after.select("state.from_load", "state.to_load", "state.row.*"))


def _load(spark: SparkSession, path: str, report: DataFrame, complete: bool) -> int:
    staging = new_folder(spark, "history-staging")
    try:
        staged = snapshots.add_files(report.select(*REPORT_COLUMNS), staging, PARTITION_COLUMNS)
        rows = snapshots.read(spark, staging, REPORT_SCHEMA, staged)
        assert_unique(rows, REPORT_KEY)

        def rewrite(table: snapshots.Version) -> dict[str, str]:
            loads = table.loads if complete else {p: load for p, load in table.loads.items() if p in staged}
            states = snapshots.read(spark, path, HISTORY_SCHEMA, loads)
            kept = {p: load for p, load in table.loads.items() if p not in loads}
            return kept | snapshots.add_files(changed(states, rows, table.number + 1, complete), path, PARTITION_COLUMNS)

        # Load numbers are part of the rows, so a load that another one
        # overtakes is always made anew.
        return snapshots.change(spark, path, None, rewrite).number
    finally:
        remove_own_folder(spark, staging)


def load_report(spark: SparkSession, path: str, report: DataFrame) -> int:
    """Merge a report into the stored one by key; returns the load's number.

    Loading the same report again changes no row.  A report with a repeated
    key is an error and changes nothing.
    """
    return _load(spark, path, report, complete=False)


def restore_report(spark: SparkSession, path: str, load: int) -> int:
    """Bring the report back to how it stood after ``load`` (0: no rows).

    This is a new load, so the states between are kept.  Returns its number.
    """
    return _load(spark, path, as_of(history(spark, path), load), complete=True)
