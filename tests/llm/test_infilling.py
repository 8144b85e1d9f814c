"""Texts cut at line ends, rearranged and put together again."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrolake.llm.infilling import RankIndex, fill_in_middle, line_ends, restore_text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3000) | st.just(1), max_size=200), st.integers(1, 200))
def test_index_gives_every_offset(lengths, max_error):
    offsets = np.concatenate([[0], np.cumsum(np.array(lengths, dtype=np.int64))])
    index = RankIndex(offsets, max_error)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert abs(index._rest.astype(int)).max() <= max_error


def test_even_lines_need_few_segments():
    rng = np.random.default_rng(1)
    even = np.cumsum(rng.integers(70, 81, 50_000))
    assert RankIndex(even).n_segments < 500
    assert RankIndex(np.arange(100_000) * 17).n_segments == 1


@given(st.text("ab\n\r é", max_size=30))
def test_line_ends(text):
    lengths = [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text)]
    assert line_ends(text).tolist() == [sum(lengths[:i]) for i in range(len(lengths) + 1)]


def plain_version(doc_id, text, seed):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text):
        return "plain", text
    if order % 100 < 50:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_with_odd_rows(spark):
    texts = [None, "", "one line", "a\nb\nc", "\n\n\n", "with <S> mark\n", "<S\n>\nP>\n<",
             "ünï\ncödé 😀\n" * 50, "x" * 300_000 + "\n" + "y" * 10, "a\nb\nc"]
    rows = [(i, t, "extra") for i, t in enumerate(texts * 4)] + [(None, "a\nb", None), (3, "q\nr\n", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = fill_in_middle(docs, seed=3)
    got = out.select("doc_id", "form", "output", restore_text(F.col("output"), F.col("form"))).collect()
    expected = [(i, *plain_version(i, t or "", 3), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r["form"] for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
