"""Token counts of whole texts, without running a tokenizer over each text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ontime.llm.bpe import text_slices, word_encoder


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    Words new to a task are merged together in ragged arrays
    (:meth:`WordEncoder.merge`) and a text's count is the sum over its
    words, so the scan needs no shuffle and its memory is bounded by the
    words it remembers.  Special strings inside a text count as one token.
    A null or empty text has 0 bytes and 0 tokens; repeated rows and null
    ids each give a row; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec.value)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for _, texts in text_slices(batch, "text"):
                words = [t.split() for t in texts]
                encoder.learn(w for row in words for w in row)
                ids = encoder.words
                n_bytes += map(len, texts)
                n_tokens += [sum([len(ids[w]) for w in row]) // 4 for row in words]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(n_bytes, pa.int64()),
                    "n_tokens": pa.array(n_tokens, pa.int64()),
                    "over_limit": pa.array([n > limit for n in n_tokens], pa.bool_()),
                }
            )

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
