"""Token ids against a public tokenizer library, and texts got back from their ids."""

from __future__ import annotations

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrolake.llm.byte_pairs import (
    SPLIT_PATTERN, VOCABULARY_FILE, BytePairCodec, decode_column, encode_column, load_codec,
)

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


@pytest.fixture(scope="module")
def codec():
    return load_codec(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks,
                             special_tokens={})


# Letters that merge in many ways, white space, accents, digits and signs of several bytes.
PIECES = st.one_of(st.text("aab", max_size=40), st.text("theingorsl '", max_size=60),
                   st.text(" \t\n\x1c\x85 x", max_size=12), st.text("=-_*#0123", max_size=30),
                   st.text(st.characters(exclude_categories=["Cs"]), max_size=20))


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=6).map("".join))
def test_same_ids_as_library(codec, library, text):
    ids = list(codec.encode(text))
    assert ids == library.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_long_piece_in_linear_time(codec, library):
    for text in ("a" * 3001, "ab" * 1501, "xyzzy" * 600):
        assert list(codec.encode(text)) == library.encode_ordinary(text)
    assert codec.decode(codec.encode("ab" * 200_000)) == b"ab" * 200_000


def test_token_without_merges_only_as_whole_piece():
    # "abcd" is in the vocabulary, but no pair of its parts is.
    ranks = {bytes([value]): value for value in range(256)} | {b"bc": 256, b"abcd": 257}
    codec = BytePairCodec(ranks)
    assert list(codec.encode("abcd")) == [257]
    assert list(codec.encode("xabcd")) == [120, 97, 256, 100]
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


def test_columns_with_odd_rows(spark, codec, library):
    texts = [None, "", " ", "Olá,  mundo\n", "a" * 70, "a" * 70, "</s>\x00"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = df.select("text", encode_column(spark, codec, F.col("text")).alias("ids"))
    rows = ids.select("text", "ids", decode_column(spark, codec, F.col("ids")).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()
    assert ids.limit(0).count() == 0
