"""Passages that occur more than once, found by relative Lempel-Ziv parsing.

Every text is parsed into factors, each a stretch around one anchor.  An anchor
is the run of a few words with the lowest hash among those in a window, so
equal windows have the same one wherever they stand.  The anchors index the
factors of the whole corpus as reference blocks: a factor can only be found
again in blocks with its anchor.  If these are all alike, the factor is a copy
from end to end.  Where they differ, copies end inside the factor, and its
windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.bpe import text_slices
from ontime.llm.near_dedup import mixed, word_hashes
from ontime.workspace import new_folder

ANCHOR = 8  # words


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from hashes of runs half as long."""
    if len(words) < length:
        return words[:0]
    out, covered, runs, size = None, 0, words, 1
    while True:
        if length & size:
            part = runs[covered : covered + len(words) - length + 1]
            out = part if out is None else mixed(out * np.uint64(3) + part)
            covered += size
        if covered == length:
            return out
        runs = mixed(runs[:-size] * np.uint64(3) + runs[size:])
        size *= 2


def lowest_in(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first of the lowest of every ``width`` neighbours is."""
    at = np.arange(len(values))
    size = 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        size += step
    return at


class Windows:
    """The windows of some texts, each ``length`` words of one text."""

    def __init__(self, texts: list[bytes], length: int):
        words = [t.split() for t in texts]
        size = np.fromiter(map(len, words), np.int64, len(words))
        known = word_hashes()
        hashes = np.fromiter((known[w] for text in words for w in text), np.uint64, size.sum())
        first = np.cumsum(size) - size
        text = np.repeat(np.arange(len(texts)), size)
        whole = text[: max(len(text) - length + 1, 0)] == text[length - 1 :]
        self.hash = run_hashes(hashes, length)[whole]
        at = np.flatnonzero(whole)
        self.text = text[at]
        self.start = at - first[self.text]
        width = min(ANCHOR, length)
        runs = run_hashes(hashes, width)
        lowest = lowest_in(runs, length - width + 1)[at] if len(at) else at
        # A factor is all windows with one anchor.
        self.factor = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]][: len(at)])
        self.anchor = runs[lowest[self.factor]]

    def factors(self) -> dict[str, np.ndarray]:
        """Each factor's text, first window, number of windows, anchor and digest."""
        size = np.diff(np.r_[self.factor, len(self.hash)])
        place = np.arange(len(self.hash)) - np.repeat(self.factor, size)
        digest = np.add.reduceat(mixed(self.hash + place.astype(np.uint64)), self.factor) if len(size) else self.hash
        return {"text": self.text[self.factor], "start": self.start[self.factor], "windows": size, "anchor": self.anchor, "block": digest}

    def in_spans(self, owner: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Numbers of the windows in spans of them, each given by its text,
        first window and size."""
        first = np.searchsorted(self.text, owner) + start
        return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


SPANS = "array<struct<start: int, windows: int>>"


def spans_of(batch: pa.RecordBatch, start: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window and size of each span in some rows of a batch."""
    spans = batch.column("spans").slice(start, rows)
    flat = spans.flatten()
    owner = np.repeat(np.arange(rows), spans.value_lengths().to_numpy(zero_copy_only=False))
    return owner, *(flat.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))


def parse(docs: DataFrame, length: int) -> DataFrame:
    """The factors of every text: (doc_id, text_hash, start, windows, anchor, block)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                found = Windows(texts, length).factors()
                of = pa.array(found["text"] + start)
                columns = [found["start"].astype(np.int32), found["windows"].astype(np.int32), *(found[c].view(np.int64) for c in ("anchor", "block"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("text_hash").take(of), *map(pa.array, columns)],
                    ["doc_id", "text_hash", "start", "windows", "anchor", "block"],
                )

    return docs.mapInArrow(run, "doc_id long, text_hash long, start int, windows int, anchor long, block long")


def windows_in(docs: DataFrame, length: int) -> DataFrame:
    """Each window in the ``spans`` of every text: (doc_id, text_hash, start, windows = 1, window)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                windows = Windows(texts, length)
                at = windows.in_spans(*spans_of(batch, start, len(texts)))
                of = pa.array(windows.text[at] + start)
                columns = [windows.start[at].astype(np.int32), np.ones(len(at), np.int32), windows.hash[at].view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("text_hash").take(of), *map(pa.array, columns)],
                    ["doc_id", "text_hash", "start", "windows", "window"],
                )

    return docs.mapInArrow(run, "doc_id long, text_hash long, start int, windows int, window long")


def without(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the words of its ``spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                words = [t.split() for t in texts]
                size = np.fromiter(map(len, words), np.int64, len(words))
                first = np.r_[0, np.cumsum(size + 1)]
                owner, begin, windows = spans_of(batch, start, len(texts))
                depth = np.zeros(first[-1] + 1, np.int64)
                np.add.at(depth, first[owner] + begin, 1)
                np.add.at(depth, first[owner] + begin + windows + length - 1, -1)
                copied = np.cumsum(depth) > 0
                removed = np.zeros(len(texts), np.int64)
                for i in np.unique(owner).tolist():
                    keep = ~copied[first[i] : first[i] + size[i]]
                    removed[i] = size[i] - keep.sum()
                    words[i] = [words[i][k] for k in np.flatnonzero(keep).tolist()]
                kept = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(size), pa.array(removed), kept],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows, computed once and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    ``kept`` is the text without each word that lies in a window of ``length``
    words found anywhere else too, in the same text or in another one; its
    words have one space between them.  All copies go, the first included.
    Words are what white space separates, and case matters.

    A null or empty text has no words.  Repeated rows are copies of each other
    and rows with one doc_id are texts of their own; a null doc_id is like any
    other.  Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).withColumn("text_hash", F.xxhash64("text"))
    folder = new_folder(docs.sparkSession, "repeats")
    factors = stored(parse(texts, length), f"{folder}/factors")
    index = factors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), (F.min("block") == F.max("block")).alias("alike"))
    place = ["doc_id", "text_hash", "start", "windows"]
    block = F.when(~F.col("alike"), F.col("block")).alias("block")
    found = stored(factors.join(index.where("times > 1"), "anchor").select(*place, "alike", block), f"{folder}/found")

    def with_spans(spans: DataFrame, how: str) -> DataFrame:
        by_text = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
        joined = texts.join(by_text, texts["doc_id"].eqNullSafe(by_text["id"]) & (texts["text_hash"] == by_text["hash"]), how)
        return joined.select("doc_id", "text", "text_hash", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))

    # Where blocks with one anchor differ, those that recur are copies as well,
    # and the windows of one of each kind are compared.
    unsure = found.where("not alike")
    kinds = unsure.groupBy("block").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*place)).alias("one"))
    whole = unsure.join(kinds.where("times > 1"), "block", "left_semi").select(*place).union(found.where("alike").select(*place))
    windows = stored(windows_in(with_spans(kinds.select("one.*"), "inner"), length), f"{folder}/windows")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    copied = windows.join(again, "window", "left_semi").select(*place).union(whole)
    # Rows that share id and text have the same spans.
    return without(with_spans(copied.distinct(), "left"), length)
