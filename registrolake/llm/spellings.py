"""Groups of words that differ by one edit, such as typing errors and spelling variants.

Two words are one insertion, deletion or replacement apart exactly if their common prefix
and common suffix together reach the longer length minus one. To find all such pairs without
comparing all words, a word is filed once per window of character places, under everything
outside that window: the edit lies in some window, and there both words have the same rest.
Filed words are sorted by that key and laid out as padded matrices of code points, and
blocks of rows are compared at once.

A file holds only words that agree in all but the places of its window, which are two in
words of up to 32 characters. So the alphabet bounds its size, however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrolake.session import checkpoint_root

# Letters of western European words: ASCII and Latin-1 from À on.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 6
MIN_OCCURRENCES = 5
# A form has at least this many times the occurrences of its variant.
DOMINANCE = 5
# Places of a window, and the most windows of a word; very long words have wider ones.
WINDOW = 2
MAX_WINDOWS = 16
# Rows of a block of the comparison, and the most characters compared at once.
BLOCK_ROWS = 64
BLOCK_CELLS = 1 << 24


def words_of(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Words of a text with at least ``min_chars`` characters, A-Z in lower case."""
    found = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN}{{{min_chars},}})"), F.lit(1))
    return F.transform(found, lower_ascii)


def lower_ascii(word: Column) -> Column:
    """A word with only A-Z turned into lower case."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _filed(vocabulary: DataFrame) -> DataFrame:
    """Each word under all keys: once as the longer and once as the shorter word of a pair,
    for each window (places ``low`` to ``high``) the text before and after it."""
    length, longer, low = F.length("word"), F.col("longer"), F.col("low")
    width = F.greatest(F.lit(WINDOW), F.ceil(longer / MAX_WINDOWS)).cast("int")
    rows = (vocabulary.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
            .where(longer > 0)
            .withColumn("low", F.explode(F.sequence(F.lit(0), longer - 1, width)))
            .withColumn("high", low + width))
    key = F.concat_ws("\n", longer, low, F.substring("word", F.lit(1), low),
                      F.right(F.col("word"), longer - F.col("high")))
    return rows.select(key.alias("key"), "longer", "low", "high", "word", "n")


def _matrix(words: list[str], width: int, from_end: bool = False) -> np.ndarray:
    """Code points of words, one per row, padded with zeros at the far end."""
    joined = "".join((w[::-1] if from_end else w).ljust(width, "\0") for w in words)
    return np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").reshape(len(words), width)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and of ``b``, the number of first columns that are equal."""
    same = a[:, None, :] == b[None, :, :]
    return np.logical_and.accumulate(same, axis=2).sum(axis=2)


def _near_in_blocks(keys: np.ndarray, longer: np.ndarray, low: np.ndarray, high: np.ndarray,
                    words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the near words among rows sorted by key, each pair once.

    A block of rows of one length is compared with itself and with the blocks after it that
    still hold its last key.
    """
    found = []
    changes = [0, *(np.flatnonzero(np.diff(longer)) + 1).tolist(), len(words)]
    for begin, end in zip(changes, changes[1:]):
        width = int(longer[begin])
        size = max(1, min(BLOCK_ROWS, isqrt(BLOCK_CELLS // width)))
        for top in range(begin, end, size):
            a = slice(top, min(top + size, end))
            starts, tails = _matrix(words[a], width), _matrix(words[a], width, from_end=True)
            for left in range(top, end, size):
                if left > top and keys[left] != keys[a.stop - 1]:
                    break
                b = slice(left, min(left + size, end))
                prefix = _agreement(starts, _matrix(words[b], width))
                suffix = _agreement(tails, _matrix(words[b], width, from_end=True))
                near = prefix + suffix >= width - 1
                # The place of the edit picks the one window in which the pair counts.
                near &= ((keys[a, None] == keys[None, b])
                         & (prefix >= low[a, None]) & (prefix < high[a, None]))
                i, j = np.nonzero(near)
                i, j = i + top, j + left
                found.append((i[i < j], j[i < j]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_pairs(filed: pa.Table) -> pa.RecordBatch:
    """Near words, both ways, among rows sorted by key that hold whole keys."""
    keys = filed["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    places = [filed[name].to_numpy() for name in ("longer", "low", "high")]
    words, counts = filed["word"].to_numpy(), filed["n"].to_numpy()
    i, j = _near_in_blocks(keys, *places, words.tolist())
    i, j = np.concatenate([i, j]), np.concatenate([j, i])
    return pa.RecordBatch.from_arrays(
        [pa.array(words[i], pa.string()), pa.array(words[j], pa.string()), pa.array(counts[j])],
        names=["word", "near", "near_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of filed words that come sorted by key."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last key may go on in the next batch.
        keys = batch.column("key")
        begin = keys.index(keys[-1]).as_py()
        if begin or (waiting and waiting[-1].column("key")[0] != keys[0]):
            yield _near_pairs(pa.Table.from_batches([*waiting, batch.slice(0, begin)]))
            waiting = []
        waiting.append(batch.slice(begin))
    if waiting:
        yield _near_pairs(pa.Table.from_batches(waiting))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Rows (``word``, ``near``, ``near_n``) for all pairs one edit apart, both ways.

    ``vocabulary`` has distinct words (``word``) that are not null, and their counts (``n``).
    """
    return (_filed(vocabulary).repartition("key").sortWithinPartitions("key")
            .mapInArrow(_compare, "word string, near string, near_n long"))


def group_spellings(words: DataFrame, min_chars: int = MIN_CHARS,
                    min_occurrences: int = MIN_OCCURRENCES,
                    dominance: int = DOMINANCE) -> DataFrame:
    """The usual form of every frequent word in ``words`` (column ``word``, one row per
    occurrence).

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (frequent words one
    edit away) and ``form_n``. The form is the near word with most occurrences, the first by
    code point of equals, if it has ``dominance`` times those of the word; else null. The
    root is where forms lead to in the end, or the word itself. Nulls, shorter and rarer
    words are left out; no words give no rows.
    """
    checkpoint_root(words.sparkSession)
    vocabulary = (words.where(F.length("word") >= min_chars).groupBy("word")
                  .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_occurrences)
                  .checkpoint())
    best = near_words(vocabulary).groupBy(F.col("word").alias("of")).agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near"))).alias("best"))
    form_n = -F.col("best.n")
    forms = (vocabulary.join(best, F.col("word") == F.col("of"), "left")
             .withColumn("kept", F.coalesce(form_n >= F.col("n") * dominance, F.lit(False)))
             .select("word", F.when(F.col("kept"), F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     F.when(F.col("kept"), form_n).alias("form_n")).checkpoint())
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (``word``, ``root``). Every round doubles the way that is followed; a form has
    many times the occurrences of its word, so there are only a few."""
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("middle"), F.col("root").alias("end"))
        further = roots.join(ahead, F.col("root") == F.col("middle")).select(
            "word", F.col("end").alias("root"), (F.col("end") != F.col("root")).alias("moved")
        ).checkpoint()
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots
