"""Fill-in-the-middle transformation: texts rearranged so that a model learns to infill.

A text is cut at two line ends into prefix, middle and suffix, and the middle goes last,
after marks that name the parts. Cuts are chosen by line number and needed as character
offsets, which a learned index gives: straight segments are fitted to the offsets of all
line ends so that none is off by more than ``MAX_ERROR``, and the small remainders are kept.
Prediction plus remainder is the exact offset. Lines of similar length need few segments,
so the index of a text takes a byte or so per line.

Choices depend on the id of a document and a seed alone, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Per cent of texts that are rearranged, and per cent of those with the suffix first.
RATE = 100
SUFFIX_FIRST_RATE = 50
# Characters by which a fitted segment may miss an offset.
MAX_ERROR = 100


class RankIndex:
    """Offsets by rank, held as straight segments and small remainders."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        """Fit ``offsets``, which rise with their rank, from the left: each segment starts
        at an offset and reaches as far as one slope serves all its offsets."""
        starts, slopes, at, reach = [], [], 0, 16
        while at < len(offsets):
            run = np.arange(1, min(reach, len(offsets) - at))
            rise = offsets[at + 1:at + 1 + len(run)] - offsets[at]
            least = np.maximum.accumulate((rise - max_error) / run)
            most = np.minimum.accumulate((rise + max_error) / run)
            fits = int(np.count_nonzero(least <= most))
            if fits == len(run) and at + 1 + fits < len(offsets):
                reach *= 2
                continue
            starts.append(at)
            slopes.append((least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0)
            at, reach = at + 1 + fits, 16
        self._starts = np.array(starts, dtype=np.int64)
        self._slopes = np.array(slopes)
        self._bases = offsets[self._starts] if starts else np.empty(0, np.int64)
        ranks = np.arange(len(offsets))
        # The smallest type that holds the error either way.
        self._rest = (offsets - self._predict(ranks)).astype(np.min_scalar_type(-max_error - 1))

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self._starts, ranks, side="right") - 1
        along = (ranks - self._starts[segment]) * self._slopes[segment]
        return self._bases[segment] + np.rint(along).astype(np.int64)

    @property
    def n_segments(self) -> int:
        return len(self._starts)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of ``ranks``."""
        return self._predict(ranks) + self._rest[ranks]


def line_ends(text: str) -> np.ndarray:
    """Offsets in code points at which a text can be cut: its start and the end of each
    line. A line takes its line feed along; the last one may have none."""
    lengths = np.fromiter(map(len, text.split("\n")), dtype=np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths + 1)])
    ends[-1] -= 1
    # After a final line feed, or in an empty text, the last line is none.
    return ends[:-1] if lengths[-1] == 0 else ends


def _cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of lines and both cuts, lower first, from two random numbers per text."""
    rows = []
    for text, *numbers in zip(texts, first, second):
        ends = line_ends(text.as_py())
        ranks = np.sort([number.as_py() % len(ends) for number in numbers])
        rows.append((len(ends) - 1, *RankIndex(ends).offsets(ranks).tolist()))
    columns = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))]
    return pa.StructArray.from_arrays(columns, names=["n", "low", "high"])


def _random_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE,
                   suffix_first_rate: int = SUFFIX_FIRST_RATE) -> DataFrame:
    """Rearrange the ``text`` of every document.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. The form is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain':
    the text as it is, for the share outside ``rate``, for empty and null texts and for those
    that hold a mark themselves. Plain rows have null lengths. A null id counts as an empty
    one; rows are never merged, so repeated ids get the same choices.
    """
    first, second, chosen, order = _random_numbers(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), first.alias("first"), second.alias("second"),
                       (chosen % 100 >= rate).alias("kept"),
                       (order % 100 < suffix_first_rate).alias("suffix_first"))
    rows = rows.withColumn("cut", F.arrow_udf(_cut, "n long, low long, high long")(
        "text", "first", "second"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.col("text").contains(mark)
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", high + 1, F.length("text")))
    form = F.when((F.col("text") == "") | marked | F.col("kept"), "plain") \
        .when(F.col("suffix_first"), "spm").otherwise("psm")
    rows = rows.withColumn("form", form)
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(moved, F.col("cut.low")).alias("prefix_chars"),
        F.when(moved, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text")).alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    # Texts that hold a mark are plain, so marks occur only where they were put.
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, three, two)) \
        .when(form == "spm", F.concat(two, three, one)).otherwise(output)


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's rearranged and restored text."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
