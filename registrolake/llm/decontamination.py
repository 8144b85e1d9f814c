"""Benchmark decontamination by a prefix-filtered set join over word shingles.

A benchmark item is contaminated text wherever ten of its consecutive words occur in a
document. Such a window can only occur where all of its five-word shingles do, so one of
them is enough to find it: the rarest in the corpus. Three steps follow from that.

1. One pass over the documents notes the positions of shingles that the benchmark may
   contain. A bitmap of fixed size, whatever the size of the benchmark, filters them.
2. Their corpus frequencies pick each window's rarest shingle, and only that prefix is
   joined. Its offset gives the only place where the window can start, which has to lie
   inside the document together with the window's length.
3. A place is accepted if the shingles that tile the window all stand there, compared as
   text, so the containment is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from registrolake.session import checkpoint_root
from registrolake.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Bits of the shingle filter (2 MB), in rows of 2 ** 15 bits as Spark's bitmaps have them.
FILTER_BITS = 24
_ROW_BITS = 15

_HASH_SEED = 42
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space;
# all bytes of other characters stay.
_WORD_BYTES = bytes(
    b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a whole UTF-8 text; null has none."""
    return (text or b"").translate(_WORD_BYTES).split()


def _runs(words: list[bytes], length: int) -> Iterator[bytes]:
    """All runs of ``length`` consecutive words, joined by single spaces."""
    return map(b" ".join, zip(*[words[i:] for i in range(length)]))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (``item_id``, ``window``, ``length``): every run of ten words of each item; an
    item of fewer words, but not none, is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                length = min(WINDOW_WORDS, len(words))
                rows += [(item, run.decode(), length) for run in set(_runs(words, length))]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.int32())], names=["item_id", "window", "length"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", F.col("text").cast("binary")).mapInArrow(
        cut, f"item_id {kind}, window string, length int")


def window_shingles(windows: DataFrame) -> DataFrame:
    """Rows (``window``, ``length``, ``offset``, ``shingle``, ``tiles``) for distinct windows;
    ``tiles`` marks shingles that together cover the window."""
    words = F.split("window", " ")
    size = F.least(F.col("length"), F.lit(SHINGLE_WORDS))
    last = F.col("length") - size
    return (windows.select("window", "length").distinct()
            .withColumn("offset", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("shingle", F.array_join(F.slice(words, F.col("offset") + 1, size), " "))
            .withColumn("tiles", (F.col("offset") % size == 0) | (F.col("offset") == last)))


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """Bitmap, as an array of bytes, of the hashes of ``shingle``; its size is fixed."""
    bit = F.shiftrightunsigned(F.xxhash64("shingle"), 64 - FILTER_BITS)
    bits = np.zeros((1 << (FILTER_BITS - _ROW_BITS), 1 << (_ROW_BITS - 3)), dtype=np.uint8)
    for row in (shingles.select((bit + 1).alias("bit"))
                .groupBy(F.bitmap_bucket_number("bit").alias("at"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
                .collect()):
        bits[row["at"] - 1] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return bits.reshape(-1)


def find_shingles(docs: DataFrame, known: np.ndarray, lengths: list[int]) -> DataFrame:
    """One row per document: ``doc`` (id and text hash), ``n_words``, and ``found``, the
    positions and texts of runs of ``lengths`` words that pass the filter ``known``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(known)
    found_type = pa.list_(pa.struct([("position", pa.int32()), ("shingle", pa.string())]))

    def passing(words: list[bytes], length: int) -> list[tuple[int, str]]:
        count = len(words) - length + 1
        if count <= 0:
            return []
        hashes = np.fromiter((xxh64_intdigest(run, _HASH_SEED) for run in _runs(words, length)),
                             dtype=np.uint64, count=count) >> np.uint64(64 - FILTER_BITS)
        hit = shared.value[hashes >> np.uint64(3)] >> (hashes & np.uint64(7)).astype(np.uint8) & 1
        return [(i, b" ".join(words[i:i + length]).decode()) for i in np.flatnonzero(hit).tolist()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(2):
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append([{"position": p, "shingle": s}
                              for length in lengths for p, s in passing(words, length)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(found, found_type)], names=["doc_id", "text_hash", "n_words", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(
        search, f"doc_id {kind}, text_hash bigint, n_words bigint, "
                "found array<struct<position:int,shingle:string>>"
    ).select(F.struct("doc_id", "text_hash").alias("doc"), "n_words", "found")


def find_windows(marked: DataFrame, shingles: DataFrame) -> DataFrame:
    """Distinct rows (``doc``, ``start``, ``length``, ``window``) of all windows that occur
    in the documents whose shingles ``marked`` holds."""
    found = marked.where(F.size("found") > 0).select(
        "doc", "n_words", F.explode("found").alias("at")).select("doc", "n_words", "at.*").distinct()
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency"))
    rarest = F.min_by(F.struct("shingle", "offset"),
                      F.struct(F.coalesce("frequency", F.lit(0)), "offset"))
    prefixes = (shingles.join(counts, "shingle", "left").groupBy("window", "length")
                .agg(rarest.alias("prefix"), F.count_if("tiles").alias("n_tiles"))
                .select("window", "length", "n_tiles", "prefix.*"))
    start = F.col("position") - F.col("offset")
    places = (found.join(prefixes, "shingle").withColumn("start", start)
              .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
              .select("doc", "start", "window", "n_tiles"))
    tiles = shingles.where("tiles").select("window", "length", "offset", "shingle")
    expected = places.join(tiles, "window").select(
        "doc", "start", "length", "window", "n_tiles", "shingle",
        (F.col("start") + F.col("offset")).alias("position"))
    return (expected.join(found.select("doc", "position", "shingle"), ["doc", "position", "shingle"])
            .groupBy("doc", "start", "length", "window", "n_tiles")
            .agg(F.count(F.lit(1)).alias("n_found")).where("n_found = n_tiles")
            .select("doc", "start", "length", "window"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (``doc``, ``n_words``, ``n_hit``, ``items``), one per row of ``docs``.

    ``n_hit`` counts the words inside any occurring window, each once; ``items`` lists, as
    sorted strings, the items that occur. Null and empty texts have no words and no hits;
    repeated rows are all reported; an empty benchmark hits nothing. Items with a null id
    count as hits but are not listed.
    """
    checkpoint_root(docs.sparkSession)
    windows = item_windows(benchmark).checkpoint()
    shingles = window_shingles(windows)
    lengths = sorted(min(row[0], SHINGLE_WORDS)
                     for row in windows.select("length").distinct().collect())
    marked = find_shingles(docs, shingle_filter(shingles), sorted(set(lengths))).checkpoint()
    occurring = find_windows(marked, shingles).checkpoint()
    end = F.col("start") + F.col("length")
    earlier = W.partitionBy("doc").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    covered = (occurring.select("doc", "start", end.alias("end")).distinct()
               .withColumn("seen", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy("doc").agg(F.sum(F.greatest(
                   F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit")))
    items = (occurring.select("doc", "window").distinct().join(windows.drop("length"), "window")
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string")))
                                 .alias("items")))
    return (marked.select("doc", "n_words").join(covered, "doc", "left").join(items, "doc", "left")
            .select("doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark window occurs; columns are those of ``docs``."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc").alias("hit")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"))
    return rows.join(hit, F.col("doc") == F.col("hit"), "left_anti").select("row.*")


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark items cover, and which items those are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
