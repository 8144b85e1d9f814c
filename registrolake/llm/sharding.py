"""Sharding by proportional stratified interleaving, with DataFrame functions only.

The rows of each source are shuffled by a seeded hash and ranked; the rank divided by the
size of the source is the row's place between 0 and 1. Sorting all rows by place weaves
the sources together in proportion, so any contiguous cut has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.llm.prefix import running_totals, uniform_key
from registrolake.sources.tables import read_table

SEED = 17
N_SHARDS = 40


def assign_shards(rows: DataFrame, n_shards: int, source: str = "source",
                  identity: tuple[str, ...] = ("doc_id",), seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... inside the shard).

    Shard sizes differ by one row at most, and every shard has the sources in the
    proportions of the whole table. ``identity`` names the columns that the shuffle
    hashes; rows equal in all of them are interchangeable and are dealt in any order.
    A null source is a source of its own. An empty table gives an empty result. Columns
    of ``rows`` named ``shard`` or ``slot`` are replaced; all others are kept.
    """
    n_rows = rows.count()
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ids = [F.col("_row")[c] for c in identity]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
                         F.col(source).alias("_source"))
    packed = packed.withColumn("_key", uniform_key(seed, *ids))
    ranked = running_totals(packed, ["_source"], "_key", ids, {"_rank": None}, n_rows)
    woven = ranked.withColumn("_place",
                              (F.col("_rank") + F.col("_key")) / F.col("_rank_of_group"))
    ordered = running_totals(woven, [], "_place", [F.col("_key"), *ids], {"_position": None},
                             n_rows)
    return ordered.select(*_place_in_shard(F.col("_position"), n_rows, n_shards), "_row") \
        .select(*[F.col("_row")[c].alias(c) for c in kept], "shard", "slot")


def _place_in_shard(position: Column, n_rows: int, n_shards: int) -> tuple[Column, Column]:
    """Shard and slot of a position when ``n_rows`` are cut into ``n_shards`` runs, the
    first ``n_rows % n_shards`` of which are one row longer."""
    short, longer = divmod(n_rows, n_shards)
    in_longer = position < longer * (short + 1)
    rest = position - longer * (short + 1)
    shard = F.when(in_longer, F.floor(position / (short + 1))).otherwise(
        longer + F.floor(rest / max(short, 1)))
    slot = F.when(in_longer, position % (short + 1)).otherwise(rest % max(short, 1))
    return shard.cast("int").alias("shard"), slot.cast("long").alias("slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts.

    ``size`` is the number of UTF-8 bytes of the text plus 16 for the record's frame;
    ``text_crc32`` lets a reader of a shard check each text. ``law`` names what holds for
    every shard: row counts at most one apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
