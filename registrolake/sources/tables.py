"""Readers for the landing tables and the stored layer tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.functions.time import month_label_of, run_ts_text, stamp_run
from registrolake.schemas import LAYER_TABLES, ddl_schema, table_path

# Landing tables: raw company records, raw partner records, raw lines, run schedule.
RAW_TABLES = ("empresas_brutas", "socios_brutos", "linhas_brutas", "execucoes")

# Inputs up to this size may be spread over more tasks than they scan in.
SMALL_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` stored under ``data_dir`` as ``name.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads."""
    spark, total = df.sparkSession, 0
    for name in df.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += fs.getFileStatus(path).getLen()
    return total


def spread_small_input(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Spread a small input that scans in fewer than ``min_tasks`` tasks (default: the
    cluster's default parallelism) round-robin over that many.

    Cleaning raw records is CPU work done before the first shuffle; a small table in
    one row group would otherwise be cleaned by a single task. Files of more than
    ``SMALL_BYTES`` are left as they are, since spreading shuffles every row at each use.
    """
    wanted = min_tasks if min_tasks is not None else df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted and _input_bytes(df) <= SMALL_BYTES:
        return df.repartition(wanted)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file of a table, a file or a folder;
    empty when there is none."""
    path, fs = _filesystem(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    if not fs.exists(path):
        return ()
    found, files = fs.listFiles(path, True), []
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(files))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (and its parent folders); creation is atomic."""
    hpath, fs = _filesystem(spark, path)
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``; empty when it does not exist."""
    hpath, fs = _filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored layer table with its declared schema; empty when never written."""
    ddl = LAYER_TABLES[name][0]
    schema = ddl_schema(ddl)
    path = table_path(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    return table.select(*schema.fieldNames())


def snapshot_filter(name: str, stamp: str | dt.datetime):
    """Predicate selecting one snapshot: its month partition and its exact stamp."""
    stamp_col = LAYER_TABLES[name][1]
    return (F.col("ano_mes") == F.lit(month_label_of(stamp))) & \
        (F.col(stamp_col) == stamp_run(stamp))


def latest_stamp(spark: SparkSession, root: str, name: str,
                 as_of: str | dt.datetime) -> dt.datetime | None:
    """Greatest stamp of ``name`` at or before ``as_of``.

    Looks in the month partition of ``as_of`` first and only reads older months when
    that one has no snapshot; each probe reads just the stamp column.
    """
    stamp_col = LAYER_TABLES[name][1]
    table = read_stored(spark, root, name)
    month = month_label_of(as_of)
    for month_filter in (F.col("ano_mes") == month, F.col("ano_mes") < month):
        text = (table.where(month_filter & (F.col(stamp_col) <= stamp_run(as_of)))
                .agg(F.max(stamp_col).cast("string").alias("m")).first()["m"])
        if text is not None:
            return dt.datetime.fromisoformat(text)
    return None


def read_layer(spark: SparkSession, root: str, name: str, as_of: str | dt.datetime,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The latest snapshot of a stored table at or before ``as_of``, listed columns only.

    Empty (with the requested columns) when no snapshot is that old. The snapshot
    filter names its month partition, so only that partition is scanned.
    """
    table = read_stored(spark, root, name)
    wanted = list(columns) if columns else table.columns
    stamp = latest_stamp(spark, root, name, as_of)
    if stamp is None:
        return table.where(F.lit(False)).select(*wanted)
    return table.where(snapshot_filter(name, run_ts_text(stamp))).select(*wanted)
