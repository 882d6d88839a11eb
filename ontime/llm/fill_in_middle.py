"""Texts rearranged so that a model learns to fill in their middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.bpe import text_slices
from ontime.llm.bpe_codec import WHITE, WINDOW, cut_points

CHUNK_BITS = 8  # chunks of 256 bytes on average
BEFORE_TEXT = ord("\n")  # what the first byte of a text is thought to follow
MARKS = ("<P>", "<S>", "<M>")

# Whether a unit starts at a byte, given the byte before it.
UNITS = {
    "characters": lambda before, byte: (byte & 0xC0) != 0x80,
    "words": lambda before, byte: WHITE[before] & ~WHITE[byte],
    "lines": lambda before, byte: before == ord("\n"),
}


class ChunkCounts:
    """How many units start in a chunk of text, remembered by its bytes.

    A chunk's summary is the number of units that start after its first byte,
    and its first and last byte, which tell whether one starts where it meets
    its neighbours.  The table holds the chunks used last, ``most`` bytes of
    them at least and twice that at most.
    """

    def __init__(self, unit: str, most: int = 16 << 20):
        self.starts, self.most, self.held = UNITS[unit], most, 0
        self.recent: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}

    def count(self, chunks: list[bytes]) -> np.ndarray:
        """How many units start in each of some chunks that stand end to end.
        The first one starts a text."""
        fresh = []
        for chunk in set(chunks):
            if chunk in self.recent:
                continue
            if (known := self.older.get(chunk)) is None:
                fresh.append(chunk)
            else:
                self.recent[chunk] = known
            self.held += len(chunk)
        if fresh:
            data, size = np.frombuffer(b"".join(fresh), np.uint8), np.fromiter(map(len, fresh), np.int64, len(fresh))
            first = np.cumsum(size) - size
            starts = np.r_[False, self.starts(data[:-1], data[1:])].astype(np.int64)
            starts[first] = 0
            summary = (np.add.reduceat(starts, first) << 16) + (data[first].astype(np.int64) << 8) + data[first + size - 1]
            self.recent.update(zip(fresh, summary.tolist()))
        summary = np.fromiter(map(self.recent.__getitem__, chunks), np.int64, len(chunks))
        if self.held > self.most:
            self.older, self.recent, self.held = self.recent, {}, 0
        before = np.r_[BEFORE_TEXT, summary[:-1] & 0xFF]
        return (summary >> 16) + self.starts(before, (summary >> 8) & 0xFF)


@lru_cache(maxsize=3)
def chunk_counts(unit: str) -> ChunkCounts:
    """One table for all tasks of a Python worker."""
    return ChunkCounts(unit)


class Measured:
    """A text cut into chunks, with the units counted by chunk."""

    def __init__(self, text: bytes, unit: str):
        cuts = cut_points(np.frombuffer(text, np.uint8), CHUNK_BITS) if len(text) > WINDOW else []
        self.edges = np.unique(np.r_[0, cuts, len(text)]).astype(np.int64)
        edges = self.edges.tolist()
        self.text, self.unit = text, unit
        self.up_to = np.r_[0, np.cumsum(chunk_counts(unit).count([text[a:b] for a, b in zip(edges, edges[1:])]))]
        self.units = int(self.up_to[-1])

    def offset(self, units: int) -> int:
        """The byte at which the text's first ``units`` units end."""
        if units in (0, self.units):
            return len(self.text) if units else 0
        chunk = int(np.searchsorted(self.up_to, units, "right")) - 1
        start, end = self.edges[chunk : chunk + 2].tolist()
        before = self.text[start - 1] if start else BEFORE_TEXT
        data = np.frombuffer(bytes([before]) + self.text[start:end], np.uint8)
        return start + int(np.flatnonzero(self.starts(data))[units - self.up_to[chunk]])

    def starts(self, data: np.ndarray) -> np.ndarray:
        return UNITS[self.unit](data[:-1], data[1:])


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))


def fill_in_middle(
    docs: DataFrame, unit: str = "characters", percent: int = 90, suffix_first: int = 20, seed: int = 1, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """(doc_id, n, form, prefix_units, middle_units, output) for every row.

    Each text of ``n`` units (characters, words or lines) is cut at two random
    places between units.  ``percent`` of the texts are rearranged, and of
    those ``suffix_first`` percent begin with their suffix:

    * psm: mark, prefix, mark, suffix, mark, middle
    * spm: mark, suffix, mark, prefix, mark, middle
    * plain: the text as it is

    ``marks`` stand before prefix, suffix and middle.  The cuts and the form
    depend on ``seed`` and doc_id only, so rows with one id get the same ones
    and a null id is like any other.  Null and empty texts and texts that hold
    a mark stay plain and have no prefix or middle.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; expected one of {tuple(UNITS)}")
    check_marks(marks)
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def arrange(text: bytes, doc_id: int | None) -> tuple:
        measured = Measured(text, unit) if text else None
        n = measured.units if text else 0
        one, two, chance, order = draws(doc_id, seed)
        if not text or chance % 100 >= percent or any(m in text for m in (before_prefix, before_suffix, before_middle)):
            return n, "plain", None, None, text
        low, high = sorted((one % (n + 1), two % (n + 1)))
        a, b = measured.offset(low), measured.offset(high)
        prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
        form, start = ("spm", suffix + prefix) if order % 100 < suffix_first else ("psm", prefix + suffix)
        return n, form, low, high - low, start + before_middle + text[a:b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                ids = batch.column("doc_id").slice(start, len(texts))
                n, form, prefix, middle, output = zip(*map(arrange, texts, ids.to_pylist()))
                count = lambda values: pa.array(values, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, count(n), pa.array(form), count(prefix), count(middle), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
                )

    schema = "doc_id long, n long, form string, prefix_units long, middle_units long, output string"
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(run, schema)


def check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must be found again wherever they stand: none may lie in
    another, nor end as one begins."""
    for i, a in enumerate(marks):
        for j, b in enumerate(marks):
            if not a or (i != j and a in b) or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                raise ValueError(f"marks {marks} can't be told apart")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    before_prefix, before_suffix, before_middle = map(F.lit, marks)
    start, middle = F.split_part(output, before_middle, F.lit(1)), F.split_part(output, before_middle, F.lit(2))
    after = lambda mark, end: F.split_part(F.split_part(start, mark, F.lit(2)), end, F.lit(1))
    rebuilt = F.concat(after(before_prefix, before_suffix), middle, after(before_suffix, before_prefix))
    return F.when(form == "plain", output).otherwise(rebuilt)
