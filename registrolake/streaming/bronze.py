"""Continuous bronze ingestion with Structured Streaming.

Landed records are read as a file stream. Every delivery (distinct ``recebido_em``) is one
load, stamped with its landing time, so the result does not depend on how files fall into
micro-batches:

* company rows are appended as they come, if their key is not stored yet;
* partner rows are deduplicated within their delivery, which needs all its files. They are
  kept beside the checkpoint until a later delivery lands, or a stream that only catches
  up has done so; then the delivery is loaded whole.

A micro-batch that Spark replays after a failure, or a restarted query, adds nothing twice,
and a record without a cnpj fails the stream before any of its micro-batch is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrolake.functions.text import null_tokens, printable_ascii, strip_whitespace
from registrolake.functions.time import month_label_of, run_ts_text, run_ts_value, stamp_run
from registrolake.plans import layers
from registrolake.plans.reports import report_changes
from registrolake.plans.warehouse import STAGES, Warehouse, run_registry_job
from registrolake.schemas import (
    COMPANY_LAYOUT, PARTNER_LAYOUT, RAW_COMPANIES_SCHEMA, RAW_PARTNERS_SCHEMA,
)
from registrolake.sinks.append import (
    LoadRejected, append_monthly, new_rows, reject_missing_ids, stored_rows,
)
from registrolake.sources.tables import list_names, touch

COMPANY_KEY = ("arquivo", "linha", "recebido_em")
PARTNER_KEY = ("cnpj", "documento_socio", "data_ingestao")
# Stored table of all changes of the report.
HISTORY = "gold.historico"
# Stored table of the gold rows that a running stream has computed again.
UPDATES = "gold.atualizacoes"
# A stamp after all others.
LAST_STAMP = "9999-12-31 23:59:59"


def bronze_companies_by_delivery(batch: DataFrame) -> DataFrame:
    """Bronze company rows of a batch, each delivery stamped with its landing time."""
    return layers.bronze_companies(batch.withColumn("data_ingestao", F.col("recebido_em")),
                                   run_ts=None)


def bronze_partners_by_delivery(batch: DataFrame) -> DataFrame:
    """Bronze partner rows of a batch, deduplicated within each delivery."""
    return layers.bronze_partners(batch.withColumn("data_ingestao", F.col("recebido_em")),
                                  run_ts=None)


def append_new_keys(spark: SparkSession, path: str, rows: DataFrame,
                    key: tuple[str, ...]) -> int:
    """Append the rows whose key is not stored yet, probing only their months."""
    months = [r["ano_mes"] for r in rows.select("ano_mes").distinct().collect()]
    if not months:
        return 0
    stored = stored_rows(spark, path, rows.schema, F.col("ano_mes").isin(months))
    return append_monthly(new_rows(rows, stored, key), path)


class PartnerDeliveries:
    """Landed partner records that wait in ``waiting`` until their delivery is complete,
    and then go to the bronze table at ``target``.

    Every micro-batch is kept as a lot of its own. Markers name the lots that are loaded,
    so a load reads only the months that unfinished lots touch.
    """

    def __init__(self, spark: SparkSession, waiting: str, target: str):
        self.spark, self.waiting, self.target = spark, waiting, target

    def add(self, raw: DataFrame) -> None:
        """Keep the records of one micro-batch."""
        (raw.withColumn("lote", F.lit(uuid.uuid4().hex))
         .withColumn("ano_mes", F.date_format("recebido_em", "yyyy_MM"))
         .write.mode("append").partitionBy("lote", "ano_mes").parquet(f"{self.waiting}/lotes"))

    def load(self, hold_newest: bool = False) -> int:
        """Load waiting deliveries; ``hold_newest`` leaves the newest one, of which more
        files may land. Rows whose key is stored are skipped, so a repeat adds nothing."""
        done = set(list_names(self.spark, f"{self.waiting}/loaded"))
        lots = [name.partition("=")[2] for name in list_names(self.spark, f"{self.waiting}/lotes")
                if name.startswith("lote=") and name.partition("=")[2] not in done]
        if not lots:
            return 0
        schema = T.StructType([*RAW_PARTNERS_SCHEMA.fields, T.StructField("lote", T.StringType()),
                               T.StructField("ano_mes", T.StringType())])
        landed = stored_rows(self.spark, f"{self.waiting}/lotes", schema)
        ends = landed.where(F.col("lote").isin(lots)).groupBy("lote").agg(
            F.max("recebido_em").alias("newest"), F.collect_set("ano_mes").alias("months")).collect()
        newest = max((e["newest"] for e in ends), default=None)
        here = F.col("ano_mes").isin(sorted({m for e in ends for m in e["months"]}))
        rows = landed.where(here)
        if hold_newest:
            rows = rows.where(F.col("recebido_em") < F.lit(newest))
        loads = bronze_partners_by_delivery(rows.drop("lote", "ano_mes"))
        stored = stored_rows(self.spark, self.target, loads.schema, here)
        written = append_monthly(new_rows(loads, stored, PARTNER_KEY), self.target)
        for end in ends:
            if not hold_newest or end["newest"] < newest:
                touch(self.spark, f"{self.waiting}/loaded/{end['lote']}")
        return written

    def unreported(self) -> tuple[DataFrame, list[str]]:
        """Companies (``cnpj``) that lots not yet reported name, and those of the lots that
        are loaded."""
        reported = set(list_names(self.spark, f"{self.waiting}/reported"))
        lots = [name.partition("=")[2] for name in list_names(self.spark, f"{self.waiting}/lotes")
                if name.startswith("lote=") and name.partition("=")[2] not in reported]
        loaded = set(list_names(self.spark, f"{self.waiting}/loaded"))
        schema = T.StructType([*RAW_PARTNERS_SCHEMA.fields, T.StructField("lote", T.StringType())])
        landed = stored_rows(self.spark, f"{self.waiting}/lotes", schema)
        named = (self.spark.createDataFrame([], "cnpj string") if landed is None else
                 landed.where(F.col("lote").isin(lots))
                 .select(printable_ascii(null_tokens("cnpj")).alias("cnpj")).distinct())
        return named, sorted(loaded.intersection(lots))

    def mark_reported(self, lots: list[str]) -> None:
        """Note that the companies of ``lots`` are in the report."""
        for lot in lots:
            touch(self.spark, f"{self.waiting}/reported/{lot}")


def _landed_files(spark: SparkSession, source_dir: str, file_glob: str, schema,
                  max_files_per_trigger: int | None) -> DataFrame:
    # As part of the path the pattern matches files as well as tables stored as folders.
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def _start(stream: DataFrame, write_batch, checkpoint: str, available_now: bool,
           every: str | None, caught_up=None):
    """Start the query. With ``available_now`` it handles everything landed so far, calls
    ``caught_up`` and has ended on return; otherwise it keeps running, starting a
    micro-batch ``every`` interval (for example '5 minutes') when given."""
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if not available_now:
        return (writer.trigger(processingTime=every) if every else writer).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if caught_up:
        caught_up()
    return query


def stream_bronze_companies(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                            file_glob: str = "empresas_brutas*.parquet",
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, every: str | None = None):
    """Stream landed company records into the bronze company table; returns the query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reject_missing_ids(batch, "bronze.empresas")
        append_new_keys(spark, target, bronze_companies_by_delivery(batch), COMPANY_KEY)

    stream = _landed_files(spark, source_dir, file_glob, RAW_COMPANIES_SCHEMA, max_files_per_trigger)
    return _start(stream, write_batch, checkpoint, available_now, every)


def stream_bronze_partners(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           file_glob: str = "socios_brutos*.parquet",
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, every: str | None = None):
    """Stream landed partner records into the bronze partner table; returns the query. A
    running stream holds the newest delivery back until a later one lands."""
    deliveries = PartnerDeliveries(spark, f"{checkpoint}/waiting", target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reject_missing_ids(batch, "bronze.socios")
        deliveries.add(batch)
        if not available_now:
            deliveries.load(hold_newest=True)

    stream = _landed_files(spark, source_dir, file_glob, RAW_PARTNERS_SCHEMA, max_files_per_trigger)
    return _start(stream, write_batch, checkpoint, available_now, every, deliveries.load)


def _as_fields(stream: DataFrame, table: str, layout: tuple[str, ...]) -> DataFrame:
    return stream.select(F.lit(table).alias("tabela"),
                         F.array(*[F.col(c) for c in layout]).alias("campos"),
                         "arquivo", "linha", "recebido_em")


def _from_fields(batch: DataFrame, table: str, layout: tuple[str, ...]) -> DataFrame:
    return batch.where(F.col("tabela") == table).select(
        *[F.col("campos")[i].alias(c) for i, c in enumerate(layout)],
        "arquivo", "linha", "recebido_em")


def _both_tables(spark: SparkSession, source_dir: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    """One stream of both landing tables, the fields of each record in an array."""
    tables = [_as_fields(_landed_files(spark, source_dir, f"{name}*.parquet", schema,
                                       max_files_per_trigger), table, layout)
              for name, table, schema, layout in (
                  ("empresas_brutas", "empresas", RAW_COMPANIES_SCHEMA, COMPANY_LAYOUT),
                  ("socios_brutos", "socios", RAW_PARTNERS_SCHEMA, PARTNER_LAYOUT))]
    return tables[0].unionByName(tables[1])


def _load_both(spark: SparkSession, batch: DataFrame, companies_path: str,
               deliveries: PartnerDeliveries) -> None:
    """Load the companies of a micro-batch of both tables and keep its partner records."""
    companies = _from_fields(batch, "empresas", COMPANY_LAYOUT)
    partners = _from_fields(batch, "socios", PARTNER_LAYOUT)
    reject_missing_ids(companies, "bronze.empresas")
    reject_missing_ids(partners, "bronze.socios")
    append_new_keys(spark, companies_path, bronze_companies_by_delivery(companies), COMPANY_KEY)
    deliveries.add(partners)


def _newest_stamp(wh: Warehouse) -> dt.datetime:
    """Stamp of the newest snapshot or update of the report."""
    found = [wh.previous_snapshot(name, LAST_STAMP) for name in ("silver.empresas", UPDATES)]
    return max((run_ts_value(entry[0]) for entry in found if entry), default=dt.datetime.min)


def current_report(wh: Warehouse) -> DataFrame:
    """The newest gold row of every company: its last update since the newest snapshot, or
    else its row there."""
    snapshot = wh.latest("gold.empresas", LAST_STAMP)
    built = wh.previous_snapshot("silver.empresas", LAST_STAMP)
    updates = wh.read(UPDATES)
    if built:
        updates = updates.where((F.col("ano_mes") >= month_label_of(built[0]))
                                & (F.col("data_analise") > stamp_run(built[0])))
    rows = snapshot.unionByName(updates)
    newest = F.max_by(F.struct(*rows.columns), "data_analise").alias("row")
    return layers.registry_report(rows.groupBy("cnpj").agg(newest).select("row.*"))


def update_report(wh: Warehouse, named: DataFrame, run_ts: str) -> int:
    """Compute the gold rows of the companies that ``named`` (``cnpj``) lists from all of
    bronze and append them as updates stamped ``run_ts``. Returns their number."""
    companies, partners = (wh.read(name).join(named, "cnpj", "left_semi")
                           for name in ("bronze.empresas", "bronze.socios"))
    rows = layers.gold_companies(layers.silver_companies(companies, run_ts),
                                 layers.silver_partners(partners, run_ts), run_ts)
    written = append_monthly(rows, wh.path(UPDATES))
    wh.record_snapshot(UPDATES, run_ts, written)
    return written


def stream_registry_report(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, every: str | None = None):
    """One stream of both landing tables that keeps the report current.

    Micro-batches load their deliveries into the two bronze tables. A running stream then
    computes the companies again that the new records name, and appends only their rows;
    ``every`` sets how often that happens. With ``available_now`` whole silver and gold
    snapshots are built once, when everything landed so far has been loaded.
    :func:`current_report` reads the report either way. Returns the query.
    """
    wh = Warehouse(spark, root)
    deliveries = PartnerDeliveries(spark, f"{checkpoint}/waiting", wh.path("bronze.socios"))

    both = _both_tables(spark, source_dir, max_files_per_trigger)

    def next_stamp(latest: str) -> str:
        # Each refresh is stamped after the previous one, even when a late file lands rows
        # older than the last refresh.
        return run_ts_text(max(run_ts_value(latest),
                               _newest_stamp(wh) + dt.timedelta(microseconds=1)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            latest = batch.agg(F.max("recebido_em").cast("string")).first()[0]
            if latest is None:
                return
            _load_both(spark, batch, wh.path("bronze.empresas"), deliveries)
            if not available_now:
                deliveries.load(hold_newest=True)
                partners_of, lots = deliveries.unreported()
                named = _from_fields(batch, "empresas", COMPANY_LAYOUT).select(
                    strip_whitespace(null_tokens("cnpj")).alias("cnpj"))
                update_report(wh, named.union(partners_of).distinct(), next_stamp(latest))
                deliveries.mark_reported(lots)
        finally:
            batch.unpersist()

    def caught_up() -> None:
        deliveries.load()
        latest = wh.read("bronze.empresas").select("data_ingestao").union(
            wh.read("bronze.socios").select("data_ingestao")).agg(
            F.max("data_ingestao").cast("string")).first()[0]
        if latest is not None:
            run_registry_job(wh, None, None, next_stamp(latest), stages=STAGES[2:])
            deliveries.mark_reported(deliveries.unreported()[1])

    return _start(both, write_batch, checkpoint, available_now, every, caught_up)


def stream_report_history(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    """Load everything landed so far and append the changes of the report to its history.

    Each change is stamped with the landing time of the delivery that caused it, so a
    company's latest row at or before any time is its gold row then. Only companies that the
    new deliveries name are computed again. Deliveries land in order of their time: a record
    of a time whose changes are already recorded fails the stream. A run that stopped is
    completed by the next one, which repeats no row. Returns the ended query.
    """
    wh = Warehouse(spark, root)
    deliveries = PartnerDeliveries(spark, f"{checkpoint}/waiting", wh.path("bronze.socios"))
    recorded = wh.previous_snapshot(HISTORY, LAST_STAMP)
    until = F.lit(recorded[0] if recorded else "0001-01-01 00:00:00").cast("timestamp_ntz")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            late = batch.where(F.col("recebido_em") <= until).count()
            if late:
                raise LoadRejected(f"{HISTORY}: {late} records landed after the changes of "
                                   f"their time were recorded (up to {recorded[0]})")
            _load_both(spark, batch, wh.path("bronze.empresas"), deliveries)
        finally:
            batch.unpersist()

    def caught_up() -> None:
        deliveries.load()
        companies, partners = wh.read("bronze.empresas"), wh.read("bronze.socios")
        new = companies.select("cnpj", "data_ingestao").union(
            partners.select("cnpj", "data_ingestao")).where(F.col("data_ingestao") > until)
        latest = new.agg(F.max("data_ingestao").cast("string")).first()[0]
        if latest is None:
            return
        named = new.select("cnpj").distinct()
        changes = report_changes(companies.join(named, "cnpj", "left_semi"),
                                 partners.join(named, "cnpj", "left_semi"))
        stored = stored_rows(spark, wh.path(HISTORY), changes.schema, F.col("data_analise") > until)
        written = append_monthly(new_rows(changes.where(F.col("data_analise") > until), stored,
                                          ("cnpj", "data_analise")), wh.path(HISTORY))
        wh.record_snapshot(HISTORY, latest, written)

    return _start(_both_tables(spark, source_dir, max_files_per_trigger), write_batch, checkpoint,
                  True, None, caught_up)
