"""Encoding texts to token ids and back, reusing the chunks texts share."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ontime.llm.bpe import text_slices, word_encoder

WINDOW = 16
# One pseudo-random number for each byte, from a fixed multiplicative rule.
GEAR = ((np.arange(1, 257, dtype=np.uint64) * 0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def cut_points(data: np.ndarray, bits: int) -> np.ndarray:
    """Where a rolling hash of the last ``WINDOW`` bytes ends in ``bits``
    zero bits: the same places in a passage wherever it stands."""
    h = GEAR[data]
    step = 1
    while step < WINDOW:
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
        step *= 2
    # The top bits depend on the whole window, the low ones on its end only.
    return np.flatnonzero((h >> np.uint32(WINDOW - bits)) & np.uint32((1 << bits) - 1) == 0) + 1


def parts(text: bytes, bits: int = 8) -> list[bytes]:
    """Chunks and their joins, end to end.

    A cut may fall inside a word, which spoils the tokens on both sides.
    The join that is encoded anew grows from the cut to the nearest white
    space on either side, where tokens always break, so that its ids and
    those of the chunks beside it agree with the whole text's.
    """
    data = np.frombuffer(text, np.uint8)
    cuts = cut_points(data, bits) if len(data) > WINDOW else data[:0]
    if not len(cuts):
        return [text]
    white = np.r_[-1, np.flatnonzero(WHITE[data]), len(data)]
    after = np.searchsorted(white, cuts)
    edges = np.unique(np.r_[0, white[after - 1] + 1, white[after], len(data)]).tolist()
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def encode(docs: DataFrame, tokenizer_json: str, remember: int = 10_000) -> DataFrame:
    """(doc_id, ids) for every row: the text's token ids as little-endian
    unsigned 32-bit integers, equal to those the tokenizer gives.

    Each chunk is encoded once in a task and found again by its bytes, for
    up to ``remember`` chunks.  A null or empty text has no ids; repeated
    rows and null doc_ids each give a row; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = word_encoder(spec.value), {}
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                rows = [parts(t) for t in texts]
                wanted = {p for row in rows for p in row}
                if len(known) + len(wanted) > remember:
                    known = {p: known[p] for p in wanted & known.keys()}
                fresh = {p: p.split() for p in wanted - known.keys()}
                encoder.learn(w for words in fresh.values() for w in words)
                of = encoder.words
                known |= {p: b"".join([of[w] for w in words]) for p, words in fresh.items()}
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(start, len(texts)),
                        "ids": pa.array([b"".join([known[p] for p in row]) for row in rows], pa.binary()),
                    }
                )

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, text): the text the tokenizer decodes the ids to, which
    is its tokens with one space between them (no ids: an empty text)."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = json.loads(spec.value)
        tokens = {i: t for t, i in tokenizer["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        for batch in batches:
            for start in range(0, len(batch), 500):
                ids = batch.column("ids").slice(start, 500)
                text = [" ".join([tokens[i] for i in np.frombuffer(x.as_py(), "<u4").tolist()]) for x in ids]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(start, 500), "ids": ids, "text": pa.array(text, pa.string())}
                )

    return encoded.mapInArrow(run, "doc_id long, ids binary, text string")
