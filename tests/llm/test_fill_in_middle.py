"""Texts cut in three, against slices of the text itself."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ontime.llm.fill_in_middle import ChunkCounts, Measured, check_marks, fill_in_middle, restored


def arranged(doc_id, text) -> tuple:
    """The same cuts by slicing characters."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_equal_slices_of_characters(spark, docs, no_docs):
    odd = [(100 + i, t) for i, t in enumerate(["a<M>b" * 40, "<P", "<", "é" * 700, "漢字\n" * 900, "<<S><", "\x00\x00"])]
    many = [(1000 + i, "Zeile über 漢字. " * (i % 90)) for i in range(200)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([*odd, *many], "doc_id long, text string"))
    made = fill_in_middle(rows)
    got = [tuple(r) for r in made.collect()]
    assert sorted(got, key=str) == sorted([arranged(*r) for r in rows.collect()], key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = made.select("doc_id", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((str(d), t) for d, t in back) == sorted((str(r.doc_id), r.text or "") for r in rows.collect())
    assert fill_in_middle(docs).columns == made.columns and fill_in_middle(no_docs).isEmpty()


@pytest.mark.parametrize("unit, pattern", [("characters", "(?s)."), ("words", r"(?a)(?<![^\s])\S"), ("lines", r"(?m)^(?!\Z)")])
def test_units_are_found_across_chunks(unit, pattern):
    for text in ("  éin Wort\nund  noch\n\neins " * 60, "x", " ", "one\n", "漢" * 2000):
        data, starts = text.encode(), [len(text[: m.start()].encode()) for m in re.finditer(pattern, text)]
        measured = Measured(data, unit)
        assert measured.units == len(starts)
        assert [measured.offset(i) for i in range(1, len(starts))] == starts[1:]


def test_remembered_chunks_are_bounded():
    counts = ChunkCounts("characters", most=1000)
    for i in range(500):
        assert counts.count([f"chunk {i} é".encode(), b"\xa9 shared"]).tolist() == [len(f"chunk {i} é"), 7]
        assert sum(map(len, [*counts.recent, *counts.older])) < 2100


def test_marks_that_cannot_be_told_apart_are_refused():
    check_marks(("<fim_prefix>", "<fim_suffix>", "<fim_middle>"))
    for marks in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            check_marks(marks)
