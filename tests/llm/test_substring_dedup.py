"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ontime.llm.substring_dedup import lowest_in, remove_repeats, run_hashes


def expected(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(t or "").encode().split() for _, t in rows]
    times = Counter(tuple(w[i : i + length]) for w in texts for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, texts):
        gone = {k for i in range(len(w) - length + 1) if times[tuple(w[i : i + length])] > 1 for k in range(i, i + length)}
        out.append((doc_id, len(w), len(gone), b" ".join(w[k] for k in range(len(w)) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [5, 35])
def test_repeats_equal_a_count_of_windows(spark, docs, no_docs, length):
    rnd = random.Random(length)
    fresh = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    passage, page = fresh(60), fresh(200)
    texts = [fresh(rnd.randint(0, 50)) + passage[rnd.randint(0, 20) : rnd.randint(35, 60)] + fresh(rnd.randint(0, 50)) for _ in range(30)]
    for _ in range(20):  # near copies, a word or two changed
        copy = list(page)
        for _ in range(rnd.randint(0, 2)):
            copy[rnd.randrange(200)] = "new"
        texts.append(copy)
    texts += [passage * 3, page[:length], page[: length - 1], ["ha"] * 90, ["a", "b"] * 60, fresh(3000) + page]
    made = spark.createDataFrame([(100 + i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(made)
    got = sorted(map(tuple, remove_repeats(rows, length).collect()), key=str)
    assert got == expected([tuple(r) for r in rows.collect()], length)
    assert remove_repeats(docs, length).columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert remove_repeats(no_docs, length).isEmpty()


def test_hashes_and_minima_of_runs():
    random_numbers = np.random.default_rng(1)
    # Three words, given by their 64-bit hashes.
    words = random_numbers.integers(0, 2**64, 3, np.uint64)[random_numbers.integers(0, 3, 400)]
    for length in (1, 2, 3, 8, 35):
        hashes = run_hashes(words, length)
        runs = [tuple(words[i : i + length].tolist()) for i in range(len(words) - length + 1)]
        assert len(hashes) == len(runs) and len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))
        assert lowest_in(words, length).tolist() == [i + int(np.argmin(words[i : i + length])) for i in range(len(words) - length + 1)]
