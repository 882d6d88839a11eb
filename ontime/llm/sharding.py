"""Cutting a table into shards of near-equal bytes by histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.workspace import checkpoint_root

PROBES = 32
SPAN = 1 << 62


def splitters(keyed: DataFrame, shards: int, tolerance: float) -> np.ndarray:
    """Keys that cut ``keyed`` (key, size) into ``shards`` ranges of near-equal bytes.

    In every round all partitions count the bytes between the probes, which
    are spread over the interval known to hold each splitter; the interval
    then shrinks to the two probes around the wanted byte.  Stops when each
    splitter is within ``tolerance`` of a shard's bytes or its interval is a
    single key.  The driver holds ``PROBES`` numbers for each shard.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = total * np.arange(1, shards) / shards
    low, high = np.zeros(shards - 1, np.int64), np.full(shards - 1, SPAN, np.int64)
    best = high.copy()
    while total:
        steps = (high - low) // (PROBES + 1) + 1
        probes = np.unique(np.minimum(low[:, None] + steps[:, None] * np.arange(PROBES + 2), high[:, None]))

        def histogram(batches: Iterator[pa.RecordBatch], probes: np.ndarray = probes) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(probes) + 1)
            for batch in batches:
                keys, sizes = batch.column("key").to_numpy(), batch.column("size").to_numpy()
                found += np.bincount(np.searchsorted(probes, keys, "right"), sizes, len(found))
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"at": pa.array(at), "bytes": pa.array(found[at].astype(np.int64))})

        counts = np.zeros(len(probes) + 1)
        for at, size in keyed.mapInArrow(histogram, "at long, bytes long").groupBy("at").agg(F.sum("bytes")).collect():
            counts[at] = size
        below = np.cumsum(counts)[:-1]  # bytes of keys under each probe
        right = np.clip(np.searchsorted(below, wanted), 1, len(probes) - 1)
        low, high = probes[right - 1], probes[right]
        nearer = wanted - below[right - 1] < below[right] - wanted
        best = np.where(nearer, low, high)
        off = np.abs(np.where(nearer, below[right - 1], below[right]) - wanted)
        if np.all((off <= tolerance * total / shards) | (high - low <= 1)):
            break
    return np.maximum.accumulate(best)


def whole_texts(keyed: DataFrame, cuts: np.ndarray, most: float) -> np.ndarray:
    """``cuts`` moved to the nearer edge of the equal texts that they part,
    unless those hold over ``most`` bytes."""
    text = F.shiftright("key", 24)
    part = sum((F.when(F.col("key") >= F.lit(int(c)), 1).otherwise(0) for c in cuts), F.lit(0))
    parted: dict[int, dict[int, int]] = {}
    # A few rows for each cut.
    found = keyed.where(text.isin([int(c) >> 24 for c in cuts])).groupBy(text, part).agg(F.sum("size")).collect()
    for at, side, size in found:
        parted.setdefault(at, {})[side] = size
    moved = cuts.copy()
    for i, cut in enumerate(cuts):
        sides = parted.get(int(cut) >> 24, {})
        total, before = sum(sides.values()), sum(size for side, size in sides.items() if side <= i)
        if 0 < before < total <= most:
            moved[i] = ((int(cut) >> 24) + (2 * before >= total)) << 24
    return np.maximum.accumulate(moved)


def shard(docs: DataFrame, shards: int = 40, tolerance: float = 0.001) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16 for the record.
    Rows are sorted by a key whose high bits hash the text and whose low bits
    hash the doc_id: equal texts stand together, in one shard unless they
    fill over a quarter of one, and even a text that a third of all rows
    share can be cut.  ``slot`` numbers a shard's rows from 0 without gaps.
    Equal rows with equal ids may swap slots; other columns are ignored; an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(docs["text"], F.lit(""))
    group = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 26), 24)
    member = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], F.lit("member")), 40)
    keyed = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        group.bitwiseOR(member).alias("key"),
    ).checkpoint()
    bounds = splitters(keyed.select("key", "size"), shards, tolerance)
    total = keyed.agg(F.sum("size")).first()[0] or 0
    bounds = whole_texts(keyed, bounds, total / shards / 4)
    # Rows are numbered in small runs of keys, also within one text, and
    # each run starts where the runs before it in its shard end.
    placed = keyed.select(
        "*",
        sum((F.when(F.col("key") >= F.lit(int(b)), 1).otherwise(0) for b in bounds), F.lit(0)).alias("shard"),
        F.shiftright("key", 52).bitwiseXOR(F.shiftleft(F.shiftright("key", 20).bitwiseAND(F.lit(15)), 10)).alias("run"),
    )
    runs = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "doc_id")) - 1
    return placed.withColumn("place", place).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot")
    )
