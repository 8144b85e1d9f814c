"""Writers for the layer tables: monthly partitions, append-if-absent, checked loads.

Parquet tables enforce no keys, so the checks and the idempotent append are done
here. All writes append; a month partition holds many snapshots and is never
overwritten. Each writer assumes it is the only writer of its table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registrolake.functions.text import null_tokens
from registrolake.operators.relational import anti_join_null_safe, dedup_keep_first
from registrolake.sources.tables import path_exists

log = logging.getLogger(__name__)

# Layer tables keep every snapshot, so they are stored small.
COMPRESSION = "zstd"


class LoadRejected(RuntimeError):
    """A load broke a required-column or key rule; nothing of it was written."""


def append_monthly(df: DataFrame, path: str, partition_col: str = "ano_mes",
                   observation: Observation | None = None) -> int:
    """Append ``df`` under ``path``, one folder per value of ``partition_col``.

    Partition folders appear on demand; existing files are never replaced. Rows are
    counted while they are written (no second pass); the count is returned.
    """
    obs = observation or Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (counted.write.mode("append").option("compression", COMPRESSION).partitionBy(partition_col)
     .parquet(path))
    return observed_rows(obs)


def append_month(df: DataFrame, folder: str) -> int:
    """Append ``df``, rows of one month, to the month's ``folder``; returns their number."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append") \
        .option("compression", COMPRESSION).parquet(folder)
    return observed_rows(obs)


def observed_rows(obs: Observation, name: str = "rows") -> int:
    """The row count an observation collected; 0 when the plan proved its input empty
    and adaptive execution removed the observed node. Any other error is raised."""
    try:
        return int(obs.get.get(name, 0) or 0)
    except Py4JJavaError as error:
        # What Spark raises for an observation without a row.
        if error.java_exception.getClass().getName() == "java.lang.AssertionError":
            return 0
        raise


def stored_rows(spark: SparkSession, path: str, schema, where=None) -> DataFrame | None:
    """The rows stored under ``path`` (optionally filtered), or None when nothing is."""
    if not path_exists(spark, path):
        return None
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    return table.where(where) if where is not None else table


def new_rows(df: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULLs equal) is not stored yet.

    The stored side is probed first; the anti-join is planned only when it holds
    rows, so a first run is a plain append.
    """
    if stored is None:
        return df
    existing = stored.select(*keys)
    if existing.isEmpty():
        return df
    return anti_join_null_safe(df, existing, keys)


def append_if_absent(spark: SparkSession, incoming: DataFrame, path: str,
                     keys: Sequence[str], order: Sequence[str] | None = None,
                     stored_filter=None, partition_col: str | None = "ano_mes") -> DataFrame:
    """Insert only rows whose key is new: skip stored keys and later repeats in the load.

    ``order`` decides which repeat of a key inside ``incoming`` is the first. The
    appended rows are checkpointed before the write, so the returned DataFrame is
    exactly what was written even though the table has changed.
    """
    once = dedup_keep_first(incoming, keys, order) if order else incoming
    stored = stored_rows(spark, path, incoming.schema, stored_filter)
    todo = new_rows(once, stored, keys).checkpoint(eager=True)
    if partition_col:
        append_monthly(todo, path, partition_col)
    else:
        todo.write.mode("append").parquet(path)
    return todo


def load_violations(df: DataFrame, table: str, keys: Sequence[str],
                    stamp_col: str = "data_ingestao") -> DataFrame:
    """Rule violations of a load: NULL cnpj, NULL stamp, and key repeats.

    Rows: tabela, regra, violacoes; repeats count the rows beyond the first of each key
    (NULLs equal). The first aggregate shuffles only a 64-bit hash of the key per row,
    with the NULL counts folded in; only rows whose hash repeats are grouped again by
    the full key, so collisions never count as repeats.
    """
    key_hash = F.xxhash64(*[F.struct(F.col(k).isNull(), F.col(k)) for k in keys])
    hashed = df.select(key_hash.alias("_h"), *keys)
    per_hash = hashed.groupBy("_h").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cnpj").isNull()).alias("cnpj_nulo"),
        F.count_if(F.col(stamp_col).isNull()).alias("data_ingestao_nula"))
    totals = per_hash.agg(F.sum("cnpj_nulo").alias("cnpj_nulo"),
                          F.sum("data_ingestao_nula").alias("data_ingestao_nula"),
                          F.count_if(F.col("n") > 1).alias("suspeitos")).first()
    repeated = 0
    if totals["suspeitos"]:
        suspects = per_hash.where(F.col("n") > 1).select("_h")
        repeated = (hashed.join(suspects, "_h", "left_semi").groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.sum(F.col("n") - 1)).first()[0] or 0)
    rows = [(table, "cnpj_nulo", int(totals["cnpj_nulo"] or 0)),
            (table, "data_ingestao_nula", int(totals["data_ingestao_nula"] or 0)),
            (table, "chave_repetida", int(repeated))]
    return df.sparkSession.createDataFrame(rows, "tabela string, regra string, violacoes bigint")


def check_load(df: DataFrame, table: str, keys: Sequence[str],
               stamp_col: str = "data_ingestao") -> None:
    """Raise :class:`LoadRejected` when the load breaks a rule; nothing is written."""
    report = load_violations(df, table, keys, stamp_col).collect()
    broken = {r["regra"]: r["violacoes"] for r in report if r["violacoes"]}
    if broken:
        raise LoadRejected(f"{table}: load rejected, nothing written: {broken}")


def reject_missing_ids(raw: DataFrame, table: str) -> None:
    """Raise :class:`LoadRejected` if the cnpj of any raw record is missing, which means NULL
    or a null token; a blank one is a value."""
    missing = raw.where(null_tokens("cnpj").isNull()).count()
    if missing:
        raise LoadRejected(f"{table}: load rejected, nothing written: {{'cnpj_nulo': {missing}}}")


def append_checked(df: DataFrame, path: str, table: str, keys: Sequence[str],
                   stamp_col: str = "data_ingestao", partition_col: str = "ano_mes",
                   observation: Observation | None = None) -> int:
    """Check a load for NULL cnpj or stamp and repeated keys, then append it.

    Any violation raises :class:`LoadRejected` before anything is written.
    """
    check_load(df, table, keys, stamp_col)
    return append_monthly(df, path, partition_col, observation)


def skip_if_empty(df: DataFrame) -> bool:
    """True when a stage's input has no rows, so the stage should write nothing."""
    return df.isEmpty()
