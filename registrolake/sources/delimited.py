"""Read headerless ``;``-separated ISO-8859-1 record files with Spark's CSV reader.

Settings that matter for registry files: the charset is named ``ISO-8859-1`` (Spark
rejects ``latin1``); the escape character is the quote itself, so a doubled quote is
one quote and a backslash is plain data; ``FAILFAST`` with column pruning off makes a
row of the wrong width fail the read instead of being padded or cut. Every field is
read as text with the layout's names. An empty field reads as NULL, which the null
tokens would make of it anyway.

Positions: ``arquivo`` is the file name, ``recebido_em`` the file's modification time and
``linha`` the number of the record in the file, from 1. It does not depend on how Spark
splits the file: records are counted per split first, then numbered through the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrolake.schemas import layout_schema

CSV_OPTIONS = {
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "mode": "FAILFAST",
    "columnPruning": "false",
}


def read_delimited_files(spark: SparkSession, paths: str | Sequence[str],
                         layout: Sequence[str], multi_line: bool = False) -> DataFrame:
    """Records of delimited files named by ``layout``, with their file positions.

    ``multi_line`` allows quoted line breaks inside a field, at the cost of reading
    each file in one task.
    """
    reader = spark.read.schema(layout_schema(tuple(layout))).options(**CSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths).select(
        *layout,
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("start")).alias("_split"),
        F.col("_metadata.file_name").alias("arquivo"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("recebido_em"),
    )
    # Ids are consecutive within a split, so its lowest id and the records of earlier
    # splits give every record its number.
    splits = df.groupBy(F.col("_split").alias("_of")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_of.file").orderBy("_of.start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return df.join(splits, F.col("_split") == F.col("_of")).select(
        *layout, "arquivo", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("linha"),
        "recebido_em")
