"""SimHash near-duplicates through an inverted index of byte positions.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles.
Two fingerprints that differ in at most two bits agree in at least six of their eight
bytes. An index of single bytes would list 1/256 of all fingerprints under each entry,
so entries here name the values at four byte positions at once. The 14 sets of positions
(``POSITION_SETS``) hold every three positions exactly once together. A pair that agrees
in six bytes therefore shares exactly three entries, one that agrees in fewer shares at
most one. So the shared entries of each pair are tallied, pairs below the guaranteed
number are dropped, and the rest are verified by their bit distance.

Fingerprints of many near copies of one text crowd the same entries. There, listing all
pairs would grow with the square of the group, so entries longer than ``LONG_ENTRY`` are
linked through one-bit neighbours instead: two fingerprints are within two bits of each
other exactly if some value is within one bit of both. Such a value has at most 65
fingerprints around it, all of them linked, so a chain through them loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from registrolake.operators.graph import connected_components
from registrolake.session import checkpoint_root
from registrolake.sources.tables import read_table

SHINGLE_WORDS = 3
# Bits in which linked fingerprints may differ.
MAX_BITS = 2
# Sets of four byte positions whose numbers cancel out under exclusive or.
POSITION_SETS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
# Entries that two fingerprints share at least if at most two of their bytes differ.
MIN_SHARED_ENTRIES = 3
# Fingerprints per index entry up to which pairs are listed.
LONG_ENTRY = 32

_HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one whole UTF-8 text, as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs of bytes other than ASCII white space. A text of
    fewer words than a shingle is one shingle; no words, or null, give zero. Repeated
    shingles count each time; a bit is set if it is set in over half the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) \
        if len(words) >= shingle_words else iter([b" ".join(words)])
    count = max(len(words) - shingle_words + 1, 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _CHUNK):
        size = min(_CHUNK, count - start)
        hashes = np.fromiter((xxh64_intdigest(next(shingles), _HASH_SEED) for _ in range(size)),
                             dtype=">u8", count=size)
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(size, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (``doc_id``, ``fingerprint``), the fingerprint as a signed long."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)],
                             dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        hash_texts, f"doc_id {kind}, fingerprint bigint")


def _byte(mark: Column, position: int) -> Column:
    return F.shiftrightunsigned(mark, 8 * position).bitwiseAND(F.lit(255))


def near_links(marks: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fingerprint`` within
    ``MAX_BITS`` bits of each other, directly or through other such links."""
    keys = F.array(*[
        F.struct(F.lit(n).alias("positions"), reduce(
            Column.bitwiseOR, [F.shiftleft(_byte(F.col("fingerprint"), position), 8 * place)
                               for place, position in enumerate(positions)]).alias("bytes"))
        for n, positions in enumerate(POSITION_SETS)])
    index = marks.select("fingerprint", F.explode(keys).alias("entry"))
    sizes = index.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = index.join(sizes.where(F.col("n") <= LONG_ENTRY), "entry")
    members = listed.groupBy("entry").agg(F.sort_array(F.collect_list("fingerprint")).alias("all"))
    # Pairs with a crowded entry may miss the number here; the chains below link them.
    pairs = (members.select("all", F.explode("all").alias("a"))
             .select("a", F.explode("all").alias("b")).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
             .where(F.col("shared") >= MIN_SHARED_ENTRIES)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
             .select("a", "b"))
    crowded = index.join(sizes.where(F.col("n") > LONG_ENTRY), "entry", "left_semi") \
        .select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"),
                    *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    around = (crowded.select("fingerprint", F.explode(flips).alias("flip"))
              .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
              .agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1))
    chained = around.select(F.array_min("all").alias("a"), F.explode("all").alias("b")) \
        .where("a < b")
    return pairs.union(chained)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (``doc_id``, ``fingerprint``, ``component_id``), one per document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included. Equal fingerprints are linked; so are empty and null texts, whose
    fingerprint is zero. Copies meet once per distinct fingerprint, never as pairs.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprint(docs, shingle_words).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    ends = [firsts.select(F.col("fingerprint").alias(c), F.col("first_id").alias(f"first_{c}"))
            for c in ("a", "b")]
    edges = near_links(firsts).distinct().join(ends[0], "a").join(ends[1], "b").select(
        F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    reached = firsts.join(connected_components(edges), F.col("first_id") == F.col("node"), "left") \
        .select(F.col("fingerprint").alias("of"),
                F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(reached, F.col("fingerprint") == F.col("of")).drop("of")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group stays, the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts that share an id all stay, and
    near copies without an id go like any other. Columns are those of ``docs``.
    """
    # Rows without an id come last, so that a copy with an id is preferred.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                   F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
