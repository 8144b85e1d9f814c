"""Corpus pipeline: from raw documents to training shards.

Five stages, each over everything the one before it kept: drop low-quality documents,
keep one document per group of near-duplicates, drop documents that quote benchmark
items, repeat or thin out sources to their target weights, and deal the result into
shards of the same mixture. Every stage takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last return the columns of ``docs``. ``data_dir`` holds the tables
``labels`` (quality marks to learn from) and ``benchmark`` (texts to keep out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrolake.llm.decontamination import drop_contaminated
from registrolake.llm.mixing import mix_sources
from registrolake.llm.quality import reject_low_quality
from registrolake.llm.sharding import N_SHARDS, assign_shards
from registrolake.llm.simhash import drop_near_duplicates
from registrolake.session import scratch_folder
from registrolake.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to all labels, rejects."""
    return reject_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which a window of a benchmark item occurs."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight; documents may repeat."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal all documents into shards of the same mixture, adding ``shard`` and ``slot``."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``.

    Each stage is stored as Parquet in a new folder of the shared checkpoint folder and
    read again, which cuts lineage and lets a lost executor repeat one stage only.
    """
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
