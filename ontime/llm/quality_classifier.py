"""A quality classifier from compressed sizes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.workspace import checkpoint_root

PIECE = 2_048  # bytes compressed at a time, so that long texts weigh like short ones
DICTIONARY = 65_536
LEVEL = 3


def dictionary(texts: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the texts have in common; their last bytes as
    they are if there are too few to train one."""
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(pieces)[-DICTIONARY:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class SizeDifference:
    """How many bytes less of a text's byte the good dictionary leaves."""

    def __init__(self, good: zstandard.ZstdCompressionDict, bad: zstandard.ZstdCompressionDict):
        bare = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.good, self.bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=d, **bare) for d in (good, bad))

    def __call__(self, text: bytes) -> float:
        pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
        gain = sum(len(self.bad.compress(p)) - len(self.good.compress(p)) for p in pieces)
        return gain / max(len(text), 1)


def calibrate(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ``x`` to the chance of
    ``good``, by Newton steps on the weighted, lightly penalised likelihood."""
    features, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (p - good)) + 1e-4 * w
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def sampled(docs: DataFrame, labels: DataFrame, sample: int, longest: int) -> tuple[dict[int, int], dict[int, list[bytes]]]:
    """How many texts have each label, and up to ``sample`` texts of each:
    those with the lowest hash of the doc_id among texts of up to ``longest``
    characters.  Only these texts are fetched; all else is done on ids."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    sizes = docs.where("text is not null").select("doc_id", (F.length("text") <= longest).alias("usable"))
    ids = sizes.join(known, "doc_id").groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("times"), F.max("usable").alias("usable"))
    rows = ids.withColumn("place", F.xxhash64("doc_id")).checkpoint()
    counts = {r.label: r for r in rows.groupBy("label").agg(F.sum("times").alias("all"), F.count_if("usable").alias("usable")).collect()}
    chosen = None
    for label in (0, 1):
        ids = rows.where((F.col("label") == label) & F.col("usable"))
        if label in counts and counts[label].usable > 4 * sample:
            # About twice as many as needed, so that few rows are sorted.
            ids = ids.where(F.col("place") < int(2**65 * sample / counts[label].usable) - 2**63)
        ids = ids.select("doc_id", "label", "place").orderBy("place", "doc_id").limit(sample)
        chosen = ids if chosen is None else chosen.union(ids)
    # At most 2 * sample ids.
    fetched = docs.where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    fetched = fetched.groupBy("label", "place", "doc_id").agg(F.min("text").alias("text")).collect()
    texts = {label: [r.text.encode() for r in sorted(fetched, key=lambda r: (r.place, r.doc_id)) if r.label == label] for label in (0, 1)}
    return {label: r["all"] for label, r in counts.items()}, texts


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2_000, longest: int = 20_000) -> Callable[[Column], Column]:
    """A function from a text column to the chance (0 to 1) of label 1.

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  The fit uses
    the texts that :func:`sampled` chooses, at most ``sample`` of each label;
    every other one of them trains the dictionary, the rest calibrate the
    score, weighted by how frequent the labels are among all texts.  Null texts
    and labels take no part, and rows that repeat a doc_id count for the
    frequency but are learned from once.  With one label only, the score is
    that label; with none it is 0.5.  Null and empty texts score what the curve
    gives for no difference, and long ones are read in pieces of ``PIECE`` bytes.
    """
    frequent, texts = sampled(docs, labels, sample, longest)
    if min(map(len, texts.values())) < 2:
        constant = frequent.get(1, 0) / sum(frequent.values()) if frequent else 0.5
        return lambda text: F.lit(float(constant))
    trained = {label: dictionary(rows[::2]) for label, rows in texts.items()}
    measure = SizeDifference(trained[1], trained[0])
    held = [(measure(t), label, frequent[label] / len(rows[1::2])) for label, rows in texts.items() for t in rows[1::2]]
    x, y, weight = (np.array(v, float) for v in zip(*held))
    spread = x.std() or 1.0
    slope, offset = calibrate(x / spread, y, weight / weight.sum() * len(x))
    packed = {label: (d.as_bytes(), zstandard.DICT_TYPE_AUTO) for label, d in trained.items()}

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        measure = SizeDifference(*(zstandard.ZstdCompressionDict(data, dict_type=kind) for data, kind in (packed[1], packed[0])))
        x = np.array([measure(t.as_py() or b"") for t in column.cast(pa.binary())], float) / spread
        return pa.array(1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30))), pa.float64())

    return lambda text: score(text)
