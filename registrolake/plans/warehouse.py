"""The stored job: bronze, silver and gold tables written run by run.

Each stage reads its input from storage (so written tables cut the lineage), runs
its layer transform, and appends through the checked, idempotent writers:

* a run is identified by its ``run_ts``; every row of the run carries it, and the
  run's month decides the partition;
* rerunning a ``run_ts`` appends only rows whose key is missing from that run's
  snapshot, so a rerun after a stop completes the work and adds no duplicates;
* a failing stage raises and stops the run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registrolake.functions.codes import decode_size, is_foreign, is_target
from registrolake.functions.time import month_label_of, run_ts_text, run_ts_value, stamp_run
from registrolake.operators.asof import first_event_at_or_after
from registrolake.operators.relational import (
    COMPANY_REQUIRED, dedup_keep_first, require_fields,
)
from registrolake.plans import layers
from registrolake.schemas import FILE_ORDER, LAYER_TABLES, POSITION_COLUMNS, ddl_schema, table_path
from registrolake.session import stored_copy
from registrolake.sinks.append import (
    append_month, append_monthly, check_load, new_rows, observed_rows, reject_missing_ids, skip_if_empty,
    stored_rows,
)
from registrolake.sources.tables import (
    latest_stamp, list_names, path_exists, read_stored, snapshot_filter, touch,
)

log = logging.getLogger(__name__)

# Which row of a key is the first over all loads.
LOAD_ORDER = ("data_ingestao",) + FILE_ORDER

# Months of a table that are written side by side.
MONTHS_AT_ONCE = 4

STAGES = ("bronze.empresas", "bronze.socios", "silver.empresas", "silver.socios",
          "gold.empresas")

# The stages that a table needs, its own included.
STAGES_OF = {
    "bronze.empresas": ("bronze.empresas",),
    "bronze.socios": ("bronze.socios",),
    "silver.empresas": ("bronze.empresas", "silver.empresas"),
    "silver.socios": ("bronze.socios", "silver.socios"),
    "gold.empresas": STAGES,
}


@dataclass
class StageCount:
    """Rows one stage of a run took in and appended."""
    etapa: str
    linhas_lidas: int
    linhas_gravadas: int


class Warehouse:
    """Layer tables stored as month-partitioned Parquet folders under one root.

    The bronze tables may stand under a root of their own, ``bronze_root``.
    """

    def __init__(self, spark: SparkSession, root: str, bronze_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_root = (bronze_root or root).rstrip("/")

    def root_of(self, name: str) -> str:
        return self.bronze_root if name.startswith("bronze.") else self.root

    def path(self, name: str) -> str:
        return table_path(self.root_of(name), name)

    def read(self, name: str) -> DataFrame:
        """All stored rows of a table (every snapshot and load)."""
        return read_stored(self.spark, self.root_of(name), name)

    def snapshot(self, name: str, stamp: str | dt.datetime) -> DataFrame:
        """Rows of one snapshot (or bronze load) of a table, partition-pruned."""
        return self.read(name).where(snapshot_filter(name, stamp))

    def latest(self, name: str, as_of: str | dt.datetime) -> DataFrame:
        """The latest snapshot at or before ``as_of``; empty when there is none."""
        stamp = latest_stamp(self.spark, self.root_of(name), name, as_of)
        if stamp is None:
            return self.read(name).where(F.lit(False))
        return self.snapshot(name, run_ts_text(stamp))

    def _stored_snapshot(self, name: str, stamp: str | dt.datetime) -> DataFrame | None:
        # A missing month folder means nothing of this run is stored: no probe needed.
        if not path_exists(self.spark, f"{self.path(name)}/ano_mes={month_label_of(stamp)}"):
            return None
        schema = ddl_schema(LAYER_TABLES[name][0])
        return stored_rows(self.spark, self.path(name), schema, snapshot_filter(name, stamp))

    def append_new(self, name: str, rows: DataFrame, run_ts: str | dt.datetime) -> int:
        """Append the rows of this run whose snapshot key is not stored yet."""
        key = LAYER_TABLES[name][2]
        todo = new_rows(rows, self._stored_snapshot(name, run_ts), key)
        return append_monthly(todo, self.path(name))

    # The ledger records each complete snapshot and how many source rows it was built
    # from, as empty marker files named "<stamp>__<rows>" (listing them needs no job).
    def _ledger(self, name: str) -> str:
        return f"{self.root}/_ledger/{name}"

    def complete_snapshots(self, name: str) -> list[tuple[str, int]]:
        """Stamp and source rows of each snapshot that the ledger records as complete."""
        entries = []
        for marker in list_names(self.spark, self._ledger(name)):
            stamp, _, rows = marker.partition("__")
            if rows.isdigit():
                entries.append((_stamp_from_marker(stamp), int(rows)))
        return entries

    def record_snapshot(self, name: str, run_ts: str, source_rows: int) -> None:
        """Note that the snapshot ``name`` of ``run_ts`` was built in one go from
        ``source_rows`` bronze rows, the first row of each key winning."""
        marker = f"{_marker_from_stamp(run_ts_text(run_ts))}__{int(source_rows)}"
        touch(self.spark, f"{self._ledger(name)}/{marker}")

    def previous_snapshot(self, name: str, run_ts: str) -> tuple[str, int] | None:
        """The latest complete snapshot of ``name`` stamped before ``run_ts``."""
        now = run_ts_value(run_ts)
        earlier = [e for e in self.complete_snapshots(name) if run_ts_value(e[0]) < now]
        return max(earlier, key=lambda e: (run_ts_value(e[0]), e[1])) if earlier else None

    def is_complete(self, name: str, run_ts: str) -> bool:
        """Whether the ledger records the snapshot of ``run_ts`` as complete."""
        now = run_ts_value(run_ts)
        return any(run_ts_value(e[0]) == now for e in self.complete_snapshots(name))

    def rows_at_or_before(self, name: str, stamp: str) -> int:
        """Rows of a bronze table stamped at or before ``stamp``. Older months are
        counted from Parquet footers; only the stamp's own month is scanned."""
        table = self.read(name)
        month = month_label_of(stamp)
        older = table.where(F.col("ano_mes") < month).count()
        same = table.where((F.col("ano_mes") == month)
                           & (F.col("data_ingestao") <= stamp_run(stamp))).count()
        return older + same


def _marker_from_stamp(text: str) -> str:
    return run_ts_value(text).strftime("%Y%m%dT%H%M%S%f")


def _stamp_from_marker(marker: str) -> str:
    return run_ts_text(dt.datetime.strptime(marker, "%Y%m%dT%H%M%S%f"))


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _reject_on_violations(load: DataFrame, name: str) -> None:
    check_load(load, name, LAYER_TABLES[name][2])


def load_bronze_companies(wh: Warehouse, raw: DataFrame, run_ts,
                          keep: Sequence[str] = POSITION_COLUMNS) -> StageCount:
    """One bronze company load: checked (NULL cnpj, repeated key), then appended.

    Repeated companies stay; the key includes the file position. Unparseable
    numbers fail the write job, which then commits nothing.
    """
    name = "bronze.empresas"
    _reject_on_violations(_with_positions(layers.bronze_companies(raw, run_ts, keep), keep), name)
    counted_raw, read_obs = _counted(raw)
    load = layers.bronze_companies(counted_raw, run_ts, keep)
    written = wh.append_new(name, _with_positions(load, keep), run_ts)
    return StageCount(name, observed_rows(read_obs), written)


def load_bronze_partners(wh: Warehouse, raw: DataFrame, run_ts,
                         keep: Sequence[str] = POSITION_COLUMNS,
                         order: Sequence[str] = FILE_ORDER) -> StageCount:
    """One bronze partner load: cleaned, one row per (cnpj, masked document), appended.

    The dedup makes keys unique by construction, so only the NULL-cnpj rule needs a
    check, and it reads just the cnpj column.
    """
    name = "bronze.socios"
    reject_missing_ids(raw, name)
    counted_raw, read_obs = _counted(raw)
    load = layers.bronze_partners(counted_raw, run_ts, keep, order,
                                  existing=wh._stored_snapshot(name, run_ts))
    written = append_monthly(_with_positions(load, keep), wh.path(name))
    return StageCount(name, observed_rows(read_obs), written)


def _with_positions(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Stored bronze tables always have arquivo, linha and recebido_em.
    out = df
    for column, dtype in (("arquivo", "string"), ("linha", "bigint"),
                          ("recebido_em", "timestamp_ntz")):
        if column not in keep:
            out = out.withColumn(column, F.lit(None).cast(dtype))
    return out


def _incremental_base(wh: Warehouse, name: str, bronze: str, run_ts: str):
    """The previous complete snapshot to start from, when that is exact.

    It is exact when no bronze row stamped at or before it has been added since it
    was built (bronze is append-only, so equal counts mean equal rows): every later
    bronze row then sorts after all rows it was built from.
    """
    previous = wh.previous_snapshot(name, run_ts)
    if previous is None:
        return None
    stamp, source_rows = previous
    if wh.rows_at_or_before(bronze, stamp) != source_rows:
        return None
    return stamp, source_rows


def _build_silver(wh: Warehouse, name: str, bronze_name: str, run_ts: str, transform,
                  incremental: bool, first_wins: bool = True) -> StageCount:
    source = layers.bronze_as_of(wh.read(bronze_name), run_ts)
    if skip_if_empty(source):
        log.info("%s: bronze is empty at %s, nothing written", name, run_ts)
        return StageCount(name, 0, 0)
    base = _incremental_base(wh, name, bronze_name, run_ts) if incremental else None
    stored = wh._stored_snapshot(name, run_ts)
    in_one_go = stored is None or stored.isEmpty()
    if base is None:
        counted, read_obs = _counted(source)
        snapshot, earlier_rows = transform(counted, None if in_one_go else stored), 0
    else:
        stamp, earlier_rows = base
        later = source.where((F.col("ano_mes") >= month_label_of(stamp))
                             & (F.col("data_ingestao") > stamp_run(stamp)))
        counted, read_obs = _counted(later)
        previous = wh.snapshot(name, stamp)
        fresh = transform(counted, previous)
        snapshot = (previous.withColumn(LAYER_TABLES[name][1], stamp_run(run_ts))
                    .withColumn("ano_mes", F.lit(month_label_of(run_ts)))
                    .unionByName(fresh))
        if not in_one_go:
            snapshot = new_rows(snapshot, stored, LAYER_TABLES[name][2])
    written = append_monthly(snapshot, wh.path(name))
    read = earlier_rows + observed_rows(read_obs)
    # Rows of an earlier attempt may come from other bronze rows or rules than these, and
    # rows kept by another survivor rule are no base for later snapshots.
    if in_one_go and first_wins:
        wh.record_snapshot(name, run_ts, read)
    return StageCount(name, read, written)


def build_silver_companies(wh: Warehouse, run_ts, keep: str = "first",
                           incremental: bool = True) -> StageCount:
    """Silver company snapshot of ``run_ts`` from all bronze rows at or before it.

    With ``incremental`` (and ``keep='first'``) the snapshot starts from the previous
    complete one plus the companies first seen since, which gives the same rows as
    reading all of bronze whenever the ledger shows that to be exact.
    """
    return _build_silver(wh, "silver.empresas", "bronze.empresas", run_ts,
                         lambda rows, existing: layers.silver_companies(
                             rows, run_ts, keep, existing=existing),
                         incremental and keep == "first", keep == "first")


def build_silver_partners(wh: Warehouse, run_ts, incremental: bool = True) -> StageCount:
    """Silver partner snapshot of ``run_ts`` from all bronze rows at or before it,
    incremental in the same way as the company snapshot."""
    return _build_silver(wh, "silver.socios", "bronze.socios", run_ts,
                         lambda rows, existing: layers.silver_partners(
                             rows, run_ts, existing=existing), incremental)


def build_gold(wh: Warehouse, run_ts) -> StageCount:
    """Gold snapshot of ``run_ts`` from the latest silver snapshots at or before it."""
    name = "gold.empresas"

    def latest(table: str) -> DataFrame:
        # A complete snapshot of this very run is the latest one at or before it.
        if wh.is_complete(table, run_ts):
            return wh.snapshot(table, run_ts)
        return wh.latest(table, run_ts)

    companies = latest("silver.empresas")
    if skip_if_empty(companies):
        log.info("%s: silver is empty at %s, nothing written", name, run_ts)
        return StageCount(name, 0, 0)
    partners = latest("silver.socios")
    counted, read_obs = _counted(companies)
    written = wh.append_new(name, layers.gold_companies(counted, partners, run_ts), run_ts)
    return StageCount(name, observed_rows(read_obs), written)


def run_registry_job(wh: Warehouse, raw_companies: DataFrame, raw_partners: DataFrame,
                     run_ts, keep: Sequence[str] = POSITION_COLUMNS,
                     order: Sequence[str] = FILE_ORDER,
                     stages: Sequence[str] = STAGES) -> list[StageCount]:
    """Run the five stages of one run in order; the first failure raises and stops it.

    Returns the rows each stage read and appended, and logs them.
    """
    run_ts = run_ts_text(run_ts)
    steps = {
        "bronze.empresas": lambda: load_bronze_companies(wh, raw_companies, run_ts, keep),
        "bronze.socios": lambda: load_bronze_partners(wh, raw_partners, run_ts, keep, order),
        "silver.empresas": lambda: build_silver_companies(wh, run_ts),
        "silver.socios": lambda: build_silver_partners(wh, run_ts),
        "gold.empresas": lambda: build_gold(wh, run_ts),
    }
    counts = []
    for stage in stages:
        result = steps[stage]()
        log.info("run %s %s: read %d, wrote %d", run_ts, result.etapa, result.linhas_lidas,
                 result.linhas_gravadas)
        counts.append(result)
    return counts


def replay_run_schedule(wh: Warehouse, raw_companies: DataFrame, raw_partners: DataFrame,
                        runs: DataFrame, rerun_restarts: bool = False) -> list[StageCount]:
    """Run a schedule of runs in order of (run_ts, execucao_id).

    Each new run loads the raw rows landed after the previous distinct run_ts (all
    earlier rows for the first) and at or before its own, then rebuilds silver and
    gold. A row repeating an earlier run_ts is a restart: it adds nothing, so it is
    skipped unless ``rerun_restarts`` asks to run it through the idempotent path.
    The schedule itself is tiny (one row per run) and is read on the driver.
    """
    schedule = (runs.select(F.col("run_ts").cast("string").alias("run_ts"), "execucao_id")
                .orderBy("run_ts", "execucao_id").collect())
    previous = None
    window_of: dict[str, str | None] = {}
    counts: list[StageCount] = []
    for row in schedule:
        run_ts = row["run_ts"]
        if run_ts in window_of:
            if not rerun_restarts:
                log.info("run %s repeats an earlier run_ts: nothing to add", run_ts)
                continue
            window_start = window_of[run_ts]
        else:
            window_start = previous
            window_of[run_ts] = window_start
            previous = run_ts
        landed = F.col("recebido_em") <= F.lit(run_ts).cast("timestamp_ntz")
        if window_start is not None:
            landed = landed & (F.col("recebido_em") > F.lit(window_start).cast("timestamp_ntz"))
        counts += run_registry_job(wh, raw_companies.where(landed), raw_partners.where(landed),
                                   run_ts)
    return counts


def into_loads(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows with the ``data_ingestao`` of their load, the first ``run_ts`` at or after they
    landed. Rows that landed after the last run belong to no load and are left out."""
    tagged = first_event_at_or_after(raw, "recebido_em", runs, "run_ts", [])
    return tagged.where(F.col("run_ts").isNotNull()).withColumnRenamed("run_ts", "data_ingestao")


def run_stamps(runs: DataFrame) -> list[str]:
    """The distinct ``run_ts`` of a schedule, one row per run, in order."""
    return [r["t"] for r in runs.select(F.col("run_ts").cast("string").alias("t"))
            .where(F.col("t").isNotNull()).distinct().orderBy("t").collect()]


def _into_snapshots(df: DataFrame, stamps: Sequence[str], stamp_col: str) -> DataFrame:
    # A first row belongs to every snapshot from its load's run on.
    runs = F.array(*[F.lit(t).cast("timestamp_ntz") for t in stamps])
    later = F.filter(runs, lambda r: r >= F.col("data_ingestao"))
    return (df.withColumn(stamp_col, F.explode(later))
            .withColumn("ano_mes", F.date_format(stamp_col, "yyyy_MM")))


def _record_backfilled(wh: Warehouse, silver: str, bronze: str, runs: DataFrame) -> None:
    # Ledger markers for the backfilled snapshots, so later runs can start from them:
    # bronze rows per load stamp (one row per run), accumulated in stamp order.
    per_load = {r["t"]: r["n"] for r in wh.read(bronze).groupBy(
        F.col("data_ingestao").cast("string").alias("t")).agg(F.count(F.lit(1)).alias("n"))
        .collect()}
    stamps = sorted((run_ts_value(r["t"]) for r in runs.select(
        F.col("run_ts").cast("string").alias("t")).collect()))
    per_load = {run_ts_value(t): n for t, n in per_load.items()}
    total = 0
    for stamp in stamps:
        total += per_load.get(stamp, 0)
        if total:
            wh.record_snapshot(silver, run_ts_text(stamp), total)


def store_silver(wh: Warehouse, silver: str, bronze: str, stamps: Sequence[str], rows_of,
                 runs: DataFrame) -> StageCount:
    """Append the snapshots ``stamps`` of a silver table as :func:`append_snapshots` does, and
    record them as complete if they are its first. ``runs`` holds the ``run_ts`` of each."""
    # Snapshots completed over older ones are no base for later runs: see _build_silver.
    in_one_go = not path_exists(wh.spark, wh.path(silver))
    written = append_snapshots(wh, silver, stamps, rows_of)
    if in_one_go:
        _record_backfilled(wh, silver, bronze, runs)
    return StageCount(silver, wh.read(bronze).count(), written)


def append_all(wh: Warehouse, name: str, rows: DataFrame, gather: bool = True) -> int:
    """Append the rows of many loads whose key is not stored yet.

    With ``gather``, all rows of a month meet in few tasks, each of which writes one file per
    month. Rows that have just been shuffled lie in few tasks of even size and can do without.
    """
    stored = wh.read(name) if path_exists(wh.spark, wh.path(name)) else None
    todo = new_rows(rows, stored, LAYER_TABLES[name][2])
    return append_monthly(todo.hint("rebalance", "ano_mes") if gather else todo, wh.path(name))


def append_snapshots(wh: Warehouse, name: str, stamps: Sequence[str],
                     rows_of: Callable[[list[str]], DataFrame]) -> int:
    """Append the rows of the snapshots ``stamps`` whose key is not stored yet.

    ``rows_of`` gives the rows of some of them. Each month's rows are written straight into its
    folder. A schedule stores every row many times, and this way no copy is shuffled or sorted.
    """
    months: dict[str, list[str]] = {}
    for stamp in stamps:
        months.setdefault(month_label_of(stamp), []).append(stamp)

    def append(month: str) -> int:
        folder = f"{wh.path(name)}/ano_mes={month}"
        rows = rows_of(months[month])
        if path_exists(wh.spark, folder):
            stored = wh.read(name).where(F.col("ano_mes") == month)
            rows = new_rows(rows, stored, LAYER_TABLES[name][2])
        elif rows.isEmpty():
            return 0
        return append_month(rows.drop("ano_mes"), folder)

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        return sum(pool.map(append, months))


def first_companies(bronze: DataFrame) -> DataFrame:
    """The row of every company that silver snapshots hold from its ``data_ingestao`` on."""
    companies = dedup_keep_first(require_fields(bronze, COMPANY_REQUIRED), ("cnpj",), LOAD_ORDER)
    rows = (companies.withColumn("capital_social",
                                 F.coalesce("capital_social", F.lit(0).cast("decimal(18,2)")))
            .withColumn("porte_descricao", decode_size("cod_porte")))
    return stored_copy(rows.select(*layers.SILVER_COMPANY_COLUMNS[:-2], "data_ingestao"), "first")


def first_partners(bronze: DataFrame) -> DataFrame:
    """The row of every partner that silver snapshots hold from its ``data_ingestao`` on."""
    partners = dedup_keep_first(layers.unmask_partners(bronze), ("cnpj", "documento_socio"),
                                LOAD_ORDER)
    return stored_copy(partners.select(*layers.SILVER_PARTNER_COLUMNS[:-2], "data_ingestao"), "first")


def silver_company_snapshots(first_rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Silver company rows of the snapshots ``stamps``, from :func:`first_companies`."""
    return _into_snapshots(first_rows, stamps, "data_processamento") \
        .select(*layers.SILVER_COMPANY_COLUMNS)


def silver_partner_snapshots(first_rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Silver partner rows of the snapshots ``stamps``, from :func:`first_partners`."""
    return _into_snapshots(first_rows, stamps, "data_processamento") \
        .select(*layers.SILVER_PARTNER_COLUMNS)


def partner_history(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """First rows of companies with ``cargas``: how many partners each load brought them, and
    whether any was foreign. A company has at most one entry per load."""
    per_load = partners.groupBy("cnpj", "data_ingestao").agg(
        F.count(F.lit(1)).alias("socios"), F.bool_or(is_foreign("pais")).alias("estrangeiro"))
    loads = per_load.groupBy("cnpj").agg(
        F.collect_list(F.struct("data_ingestao", "socios", "estrangeiro")).alias("cargas"))
    rows = companies.select("cnpj", "razao_social", "capital_social", "cod_porte", "data_ingestao")
    # Lists are larger than Spark takes them for, so they are not to be gathered on the driver.
    return stored_copy(rows.join(loads.hint("merge"), "cnpj", "left"), "history")


def gold_snapshots(history: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Gold rows of the snapshots ``stamps``, from the rows of :func:`partner_history`."""
    so_far = F.filter("cargas", lambda load: load["data_ingestao"] <= F.col("data_analise"))
    total = F.aggregate("cargas", F.lit(0).cast("bigint"), lambda n, load: n + load["socios"])
    foreign = F.exists("cargas", lambda load: F.coalesce(load["estrangeiro"], F.lit(False)))
    return (_into_snapshots(history, stamps, "data_analise").withColumn("cargas", so_far)
            .withColumn("total_socios", F.coalesce(total, F.lit(0)).cast("int"))
            .withColumn("flag_socio_estrangeiro", F.coalesce(foreign, F.lit(False)))
            .withColumn("doc_alvo", is_target("cod_porte", "total_socios"))
            .select(*layers.GOLD_COLUMNS))


def backfill_run_schedule(wh: Warehouse, raw_companies: DataFrame, raw_partners: DataFrame,
                          runs: DataFrame, stages: Sequence[str] = STAGES) -> list[StageCount]:
    """Store exactly the tables that replaying the schedule run by run stores, but work out
    every row once instead of once per run.

    * bronze: each raw row belongs to the load of the first distinct run at or after its
      landing (an as-of lookup), and is stamped with that run;
    * silver: a key's first row by (load, file order) never changes once it has
      appeared, so the snapshot of run r is every key's first row whose load is at or
      before r; the first rows are computed once and copied into each later snapshot;
    * gold: partners are counted per company and load and joined to the first company rows;
      a snapshot adds up the loads until then.

    ``stages`` names the tables to fill; those they are built from are among them or stored.

    The bronze loads are checked before anything is written; rows that landed after the last
    run belong to no load and cannot fail one. Company and partner tables
    are then filled side by side, since neither needs the other before gold. Restart rows
    of the schedule add nothing; a second backfill appends no rows, and completes one that
    failed.
    """
    distinct = runs.select("run_ts").where(F.col("run_ts").isNotNull()).distinct()
    stamps = run_stamps(distinct)

    if "bronze.empresas" in stages:
        bc = layers.bronze_companies(into_loads(raw_companies, distinct), run_ts=None)
        _reject_on_violations(bc, "bronze.empresas")
    if "bronze.socios" in stages:
        reject_missing_ids(into_loads(raw_partners, distinct), "bronze.socios")

    def bronze_companies() -> StageCount:
        return StageCount("bronze.empresas", raw_companies.count(),
                          append_all(wh, "bronze.empresas", bc))

    def bronze_partners() -> StageCount:
        bp = layers.bronze_partners(into_loads(raw_partners, distinct), run_ts=None)
        return StageCount("bronze.socios", raw_partners.count(),
                          append_all(wh, "bronze.socios", bp, gather=False))

    first: dict[str, DataFrame] = {}

    def first_rows(name: str) -> DataFrame:
        if name not in first:
            bronze, build = {"silver.empresas": ("bronze.empresas", first_companies),
                             "silver.socios": ("bronze.socios", first_partners)}[name]
            first[name] = build(wh.read(bronze))
        return first[name]

    def silver(name: str, bronze: str, snapshots) -> StageCount:
        rows = first_rows(name)
        return store_silver(wh, name, bronze, stamps, lambda some: snapshots(rows, some), distinct)

    def silver_companies() -> StageCount:
        return silver("silver.empresas", "bronze.empresas", silver_company_snapshots)

    def silver_partners() -> StageCount:
        return silver("silver.socios", "bronze.socios", silver_partner_snapshots)

    chains = ({"bronze.empresas": bronze_companies, "silver.empresas": silver_companies},
              {"bronze.socios": bronze_partners, "silver.socios": silver_partners})
    with ThreadPoolExecutor(len(chains)) as pool:
        filled = list(pool.map(lambda chain: [step() for name, step in chain.items()
                                              if name in stages], chains))
    counts = sorted(sum(filled, []), key=lambda count: STAGES.index(count.etapa))

    if "gold.empresas" in stages:
        history = partner_history(first_rows("silver.empresas"), first_rows("silver.socios"))
        counts.append(StageCount(
            "gold.empresas", wh.read("silver.empresas").count(), append_snapshots(
                wh, "gold.empresas", stamps, lambda some: gold_snapshots(history, some))))
    return counts
