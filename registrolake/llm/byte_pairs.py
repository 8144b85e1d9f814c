"""Byte-pair encoding and decoding of texts by a ranked vocabulary, in linear time.

A text is split into pieces by a pattern, and each piece is encoded by itself. The usual
way merges the pair of lowest rank again and again, which takes long on long pieces. Here
an automaton finds the longest token that starts at every byte, and the encoder walks the
piece once: it takes the longest token that may stand beside the one before it, tries
shorter ones where it may not, and steps back where none fits. Two tokens may stand side by
side exactly if merging their bytes would leave them apart; that answer is kept per pair.
The result is the one that merging gives, token by token.

The automaton works on text, so bytes are written as the Latin-1 characters of their value.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.sources.tables import read_table

# Split pattern of byte-level vocabularies: English endings, then runs of letters, digits or
# other signs with one leading space, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Encoded pieces and pair answers that a Python process keeps. Both only save time.
_KEPT_PIECES = 1 << 18
_KEPT_PAIRS = 1 << 18
# Longer pieces are rare and not kept.
_KEPT_LENGTH = 64


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token and a rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())}


class _KeptPieces(dict):
    """Encoded pieces by their text. Missing ones are encoded; when full, it starts anew."""

    def __init__(self, encode_piece: Callable[[str], tuple[int, ...]]):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode_piece(piece)
        if len(piece) <= _KEPT_LENGTH:
            if len(self) >= _KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one vocabulary, in which a lower id is merged first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._prepare()

    def __reduce__(self):
        # Tasks get the vocabulary and build the tables themselves, once per process.
        return BytePairCodec, (self.ranks, self.pattern)

    def _prepare(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        if not all(bytes([value]) in self.ranks for value in range(256)):
            raise ValueError("the vocabulary must have a token for every byte")
        self._lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self._split = regex.compile(self.pattern).findall
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._shorter: dict[int, int | None] = {}
        self.may_follow = lru_cache(_KEPT_PAIRS)(self._may_follow)
        self._kept = _KeptPieces(self._encode_piece)
        self._find_merges()
        self._automaton = ahocorasick.Automaton()
        for rank in self._parts:
            self._automaton.add_word(self.tokens[rank].decode("latin-1"), rank)
        self._automaton.make_automaton()

    def _find_merges(self) -> None:
        """The pair of tokens that each token is merged from, in the order of merging."""
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            if len(token) == 1:
                self._parts[rank] = rank, rank
            for cut in range(len(token) - 1, 0, -1):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left in self._parts and right in self._parts and self._may_follow(left, right):
                    self._parts[rank] = left, right
                    self._merged[left, right] = rank
                    break
            # A token that no merges lead to is used only where it is a whole piece.
        for rank in self._parts:
            token = self.tokens[rank]
            starts = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next((r for r in starts if r in self._parts), None)

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves them apart.

        Takes the merges that made the tokens back, last one first. If the parts that then
        meet would have merged earlier than the merge taken back, the tokens cannot stand.
        """
        limit = len(self.ranks) + max(left, right) + 1
        while True:
            if self._merged.get((left, right), limit) < limit:
                return False
            inner, outer = self._parts[left][1], self._parts[right][0]
            if inner == left and outer == right:
                return True
            # Of equal merges the left one comes first, so the right one gives way to it.
            if outer == right or (inner != left and left > right):
                limit, left = left, inner
            else:
                limit, right = right + 1, outer

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        size, lengths, shorter, may_follow = (len(data), self._lengths, self._shorter,
                                              self.may_follow)
        longest = [0] * (size + 1)
        for end, rank in self._automaton.iter(data.decode("latin-1")):
            # Matches come by their end, so the last one of each start is the longest.
            longest[end + 1 - lengths[rank]] = rank
        taken, at, last, token = [], 0, None, longest[0]
        # Places from which the rest cannot be encoded.
        closed = bytearray(size + 1)
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if not closed[end] and (last is None or may_follow(last, token)):
                    taken.append(token)
                    at, last, token = end, token, longest[end]
                    break
                token = shorter[token]
            else:
                closed[at] = 1
                token = taken.pop()
                at -= lengths[token]
                last = taken[-1] if taken else None
        return tuple(taken)

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a whole text."""
        return chain.from_iterable(map(self._kept.__getitem__, self._split(text)))

    def decode(self, ids) -> bytes:
        """Bytes of token ids; an id that the vocabulary lacks raises ``KeyError``."""
        return b"".join(map(self.tokens.__getitem__, ids))


def load_codec(path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The codec of a vocabulary file that the driver can read."""
    with open(path, "rb") as lines:
        return BytePairCodec(read_ranks(lines), pattern)


def encode_column(spark: SparkSession, codec: BytePairCodec, text: Column) -> Column:
    """Token ids (array of int) of a text column; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(codec)

    def encode(texts: pa.Array) -> pa.Array:
        lengths, ids = [0], []
        for value in texts:
            found = np.fromiter(shared.value.encode(value.as_py() or ""), dtype=np.int32)
            ids.append(found)
            lengths.append(len(found))
        offsets = pa.array(np.cumsum(lengths), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    # Spark repeats a deterministic function for each use of its result, this one never.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decode_column(spark: SparkSession, codec: BytePairCodec, ids: Column) -> Column:
    """Bytes of a column of token ids; null gives no bytes."""
    shared = spark.sparkContext.broadcast(codec)

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(row.as_py()) if row.is_valid else b""
                         for row in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def encode_documents(spark: SparkSession, data_dir: str,
                     vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the decoded bytes.

    ``vocabulary`` is the path of the rank file; by default the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    codec = load_codec(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = read_table(spark, data_dir, "documents")
    ids = docs.select("doc_id", encode_column(spark, codec, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_column(spark, codec, F.col("ids")), 256).alias("decoded_sha256"))
