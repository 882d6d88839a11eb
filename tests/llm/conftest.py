"""Small made-up documents with odd rows, for all operators."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, features string, mix string"


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rnd = random.Random(5)
    words = ["the", "of", "and", "Über", "don't", "ha", "naïve", "漢字", "x1", "<|endoftext|>", "end.", "éa", "ΑΣ", "it's", "in"]
    plain = [" ".join(rnd.choices(words, k=rnd.randint(60, 120))) for _ in range(12)]
    near = plain[0].split()
    near[7] = "changed"
    odd = [None, "", " \n\t", "word", "a\x1cb c \x0b d", "aaaa" * 900, "long text. " * 5000, "#$%& " * 60]
    return [*plain, plain[0], plain[0].upper(), " ".join(near), *odd]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, one row twice, a row without an id, and extra columns named
    like those that operators make."""
    rows = [(i, t, ("en", "xx", None)[i % 3], ("b", "a", None)[i % 3], 0, "k", "s", "f", "m") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "en", "a", 0, "k", "s", "f", "m")], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where(F.lit(False))
