"""Runnable jobs over a folder of landing tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the landing
tables as ``<name>.parquet`` (``empresas_brutas``, ``socios_brutos``,
``linhas_brutas``, ``execucoes``), and returns a DataFrame. Jobs that store tables
write under a fresh folder inside the session's shared checkpoint folder.

The run of the standard job (one load of each raw table, run at ``RUN_TS``) and the
replay of the run schedule are stored once per session and data folder; the reports
over them read the stored layers instead of recomputing them. A table is built when a report
first reads it. A run is stored anew when the files of its input have changed.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.functions.codes import decode_size, is_foreign, is_target
from registrolake.functions.parse import parse_date_or_null, parse_decimal_comma, parse_int_code
from registrolake.functions.text import null_tokens, printable_ascii, strip_mask, strip_whitespace
from registrolake.functions.time import month_end, month_label, month_start, stamp_run
from registrolake.operators.layout import apply_layout, check_raw_lines, read_delimited
from registrolake.operators.relational import (
    any_foreign, attach_partners, count_partners, dedup_keep_first, group_by_company,
    partner_summary, rows_checksum,
)
from registrolake.plans import layers, ownership, people, reports, trends
from registrolake.plans.corrections import prune_snapshots, withdraw_release
from registrolake.plans.releases import RELEASE_ORDER, accepted_members
from registrolake.plans.warehouse import (
    STAGES, STAGES_OF, StageCount, Warehouse, backfill_run_schedule, build_gold,
    build_silver_companies, build_silver_partners, load_bronze_companies, load_bronze_partners,
    run_registry_job,
)
from registrolake.schemas import (
    COMPANY_LAYOUT, FILE_ORDER, LAYER_TABLES, PARTNER_LAYOUT, POSITION_COLUMNS,
    create_layer_tables, data_dictionary, refresh_layer_tables,
)
from registrolake.session import scratch_folder
from registrolake.sinks.append import append_if_absent, load_violations
from registrolake.sinks.database import write_database
from registrolake.sources.database import read_database
from registrolake.sources.tables import (
    path_exists, read_layer, read_table, spread_small_input, table_files,
)
from registrolake.streaming.bronze import (
    HISTORY, current_report, stream_bronze_companies, stream_bronze_partners, stream_registry_report,
    stream_report_history,
)
from registrolake.streaming.pairing import stream_unpaired_deliveries, unpaired_deliveries

log = logging.getLogger(__name__)

# Run timestamp of the standard run of the job.
RUN_TS = "2026-01-01 00:00:00"
# Run timestamp of the load of newly landed lines, and of the repeat run.
NEXT_RUN_TS = "2026-02-01 00:00:00"
# Stored part of the append-if-absent demonstration: rows landed up to this time.
STORED_UNTIL = "2025-06-30 23:59:59"
# Point in time of the as-of read of the replayed silver table.
AS_OF = "2025-07-15 00:00:00"
# The two replayed gold snapshots that are compared.
OLD_SNAPSHOT = "2025-12-02 03:00:00"
NEW_SNAPSHOT = RUN_TS
# The run after which the schedule's first load is stored late.
LATE_LOAD_AFTER = "2025-06-02 03:00:00"
# Release month that is withdrawn from the replayed tables.
WITHDRAWN_RELEASE = "2025_06"
# Landing time before which no raw row exists: a load of earlier rows is empty.
EMPTY_BEFORE = "2024-01-01 00:00:00"

_STORED: dict[tuple, tuple[str, list[StageCount]]] = {}


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _raw_to_load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Raw records about to be cleaned and loaded: a small table scanned in one task is
    # spread over the cluster's cores first.
    return spread_small_input(read_table(spark, data_dir, name))


def _memo_key(spark: SparkSession, data_dir: str, kind: str) -> tuple:
    # A table whose files change is new input: names, sizes and times are in the key.
    files = tuple(table_files(spark, data_dir, name)
                  for name in ("empresas_brutas", "socios_brutos", "execucoes"))
    return (spark.sparkContext.applicationId, data_dir, files, kind)


def _stored_run(spark: SparkSession, data_dir: str, kind: str, stages: Sequence[str],
                run: Callable[[Warehouse, list[str]], list[StageCount]]) -> Warehouse:
    # ``run`` fills the tables of those stages that this session has not run yet.
    key = _memo_key(spark, data_dir, kind)
    root, counts = _STORED.get(key, ("", []))
    if not root or not path_exists(spark, root):
        root, counts = scratch_folder(spark, kind), []
    wh = Warehouse(spark, root)
    done = [count.etapa for count in counts]
    missing = [stage for stage in STAGES if stage in stages and stage not in done]
    if missing:
        counts = sorted(counts + run(wh, missing), key=lambda count: STAGES.index(count.etapa))
        _STORED[key] = (root, counts)
    return wh


def registry_warehouse(spark: SparkSession, data_dir: str,
                       stages: Sequence[str] = STAGES) -> Warehouse:
    """The stored standard run (``RUN_TS``) over ``data_dir``, with the tables of ``stages``;
    each stage is run once per session."""
    return _stored_run(spark, data_dir, "registry", stages, lambda wh, missing: run_registry_job(
        wh, _raw_to_load(spark, data_dir, "empresas_brutas"),
        _raw_to_load(spark, data_dir, "socios_brutos"), RUN_TS, stages=missing))


def replay_warehouse(spark: SparkSession, data_dir: str,
                     stages: Sequence[str] = STAGES) -> Warehouse:
    """The stored replay of the run schedule over ``data_dir``, with the tables of ``stages``;
    each table is filled once per session.

    The tables are built by the set-based backfill, which stores the same rows as
    running the schedule run by run, but works out every row once.
    """
    return _stored_run(spark, data_dir, "replay", stages, lambda wh, missing: backfill_run_schedule(
        wh, _raw_to_load(spark, data_dir, "empresas_brutas"),
        _raw_to_load(spark, data_dir, "socios_brutos"), _raw(spark, data_dir, "execucoes"), missing))


class _Layers(dict):
    """Tables of the standard run by name, each built when it is first read."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.source = (spark, data_dir)

    def __missing__(self, name: str) -> DataFrame:
        self[name] = registry_warehouse(*self.source, STAGES_OF[name]).snapshot(name, RUN_TS)
        return self[name]


def _layers(spark: SparkSession, data_dir: str) -> _Layers:
    return _Layers(spark, data_dir)


# ---------------------------------------------------------------- column functions

def run_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner records with the reader's missing-value tokens turned into NULL."""
    raw = _raw(spark, data_dir, "socios_brutos")
    return raw.select(*POSITION_COLUMNS, *[null_tokens(c).alias(c) for c in PARTNER_LAYOUT])


def run_strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company id, name and size code with Latin-1 whitespace stripped at both ends."""
    raw = _raw(spark, data_dir, "empresas_brutas")
    return raw.select(*POSITION_COLUMNS,
                      *[strip_whitespace(c).alias(c) for c in ("cnpj", "razao_social", "cod_porte")])


def run_printable_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner names and country reduced to printable ASCII and trimmed."""
    raw = _raw(spark, data_dir, "socios_brutos")
    return raw.select(*POSITION_COLUMNS, *[printable_ascii(c).alias(c)
                                           for c in ("nome_socio", "pais", "nome_representante")])


def run_strip_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner documents and countries unmasked: printable ASCII, no '*', trimmed."""
    raw = _raw(spark, data_dir, "socios_brutos")
    return raw.select(*POSITION_COLUMNS, *[strip_mask(c).alias(c)
                                           for c in ("documento_socio", "pais")])


def run_parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share capital parsed from decimal-comma text; bad text fails the job."""
    raw = _raw(spark, data_dir, "empresas_brutas")
    text = strip_whitespace(null_tokens("capital_social"))
    return raw.select(*POSITION_COLUMNS, parse_decimal_comma(text).alias("capital_social"))


def run_parse_date_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joining dates parsed from yyyyMMdd text; anything else is NULL."""
    raw = _raw(spark, data_dir, "socios_brutos")
    return raw.select(*POSITION_COLUMNS, parse_date_or_null(null_tokens("data_entrada_sociedade"))
                      .alias("data_entrada_sociedade"))


def run_parse_int_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two numeric company codes as integers; non-integer text fails the job."""
    raw = _raw(spark, data_dir, "empresas_brutas")
    return raw.select(*POSITION_COLUMNS, *[
        parse_int_code(strip_whitespace(null_tokens(c)), c).alias(c)
        for c in ("natureza_juridica", "qualificacao_responsavel")])


def run_decode_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned size code with its label."""
    raw = _raw(spark, data_dir, "empresas_brutas")
    codes = raw.select(strip_whitespace(null_tokens("cod_porte")).alias("cod_porte")).distinct()
    return codes.withColumn("porte_descricao", decode_size("cod_porte"))


def run_month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month partition label and half-open month range of every scheduled run."""
    runs = _raw(spark, data_dir, "execucoes")
    return runs.select("execucao_id", month_label("run_ts").alias("ano_mes"),
                       month_start("run_ts").alias("inicio"), month_end("run_ts").alias("fim"))


def run_stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company record stamped with the run's processing timestamp."""
    raw = _raw(spark, data_dir, "empresas_brutas")
    return raw.select(*POSITION_COLUMNS, stamp_run(RUN_TS).alias("data_ingestao"))


# ---------------------------------------------------------------- landed lines

def _split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delimited(_raw(spark, data_dir, "linhas_brutas"))


def run_read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines split into their fields."""
    return _split_lines(spark, data_dir)


def run_apply_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company lines named by the seven-field layout; members with a bad width fail."""
    rows, rejected = apply_layout(_split_lines(spark, data_dir), COMPANY_LAYOUT, "EMPRESAS")
    for r in rejected.toLocalIterator():
        log.warning("member %s rejected: line %d has the wrong width", r["arquivo"],
                    r["primeira_linha"])
    return rows


def run_check_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line that would make its member's load fail, with the reason."""
    return check_raw_lines(_split_lines(spark, data_dir))


def _load_from_lines(spark: SparkSession, data_dir: str, prefix: str, layout, load) -> Warehouse:
    # The split lines feed the check, the load's rule check and the write: split once
    # and keep them for the duration of the load.
    split = _split_lines(spark, data_dir).persist()
    try:
        rows = accepted_members(split, prefix, layout)
        wh = Warehouse(spark, scratch_folder(spark, "lines"))
        load(wh, rows)
    finally:
        split.unpersist()
    return wh


def run_bronze_companies_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed company members of the landed lines, loaded into bronze."""
    wh = _load_from_lines(spark, data_dir, "EMPRESAS", COMPANY_LAYOUT,
                          lambda wh, rows: load_bronze_companies(wh, rows, NEXT_RUN_TS,
                                                                 keep=RELEASE_ORDER))
    return wh.snapshot("bronze.empresas", NEXT_RUN_TS).drop("recebido_em")


def run_bronze_partners_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed partner members of the landed lines, deduplicated into bronze."""
    wh = _load_from_lines(spark, data_dir, "SOCIOS", PARTNER_LAYOUT,
                          lambda wh, rows: load_bronze_partners(wh, rows, NEXT_RUN_TS,
                                                                keep=RELEASE_ORDER,
                                                                order=RELEASE_ORDER))
    return wh.snapshot("bronze.socios", NEXT_RUN_TS).drop("recebido_em")


# ---------------------------------------------------------------- layers of one run

def run_bronze_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze company load of the standard run, as stored."""
    return _layers(spark, data_dir)["bronze.empresas"]


def run_bronze_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze partner load of the standard run, as stored."""
    return _layers(spark, data_dir)["bronze.socios"]


def run_silver_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver company snapshot of the standard run, as stored."""
    return _layers(spark, data_dir)["silver.empresas"]


def run_silver_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver partner snapshot of the standard run, as stored."""
    return _layers(spark, data_dir)["silver.socios"]


def run_gold_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold snapshot of the standard run, as stored."""
    return _layers(spark, data_dir)["gold.empresas"]


def run_registry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end run from the raw records to the report, writing every layer."""
    wh = Warehouse(spark, scratch_folder(spark, "registry"))
    counts = run_registry_job(wh, _raw_to_load(spark, data_dir, "empresas_brutas"),
                              _raw_to_load(spark, data_dir, "socios_brutos"), RUN_TS)
    _STORED[_memo_key(spark, data_dir, "registry")] = (wh.root, counts)
    return layers.registry_report(wh.snapshot("gold.empresas", RUN_TS))


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each stage of the standard run read and appended, counted during the writes."""
    registry_warehouse(spark, data_dir)
    counts = _STORED[_memo_key(spark, data_dir, "registry")][1]
    return spark.createDataFrame([(c.etapa, c.linhas_lidas, c.linhas_gravadas) for c in counts],
                                 "etapa string, linhas_lidas bigint, linhas_gravadas bigint")


def run_create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data dictionary of the layer tables, declared over the stored standard run."""
    wh = registry_warehouse(spark, data_dir)
    prefix = f"run_{uuid.uuid4().hex[:12]}_"
    create_layer_tables(spark, wh.root, prefix)
    refresh_layer_tables(spark, prefix)
    dictionary = data_dictionary(spark, prefix)
    # The tables are external, so only their declaration goes.
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP SCHEMA {prefix}{layer} CASCADE")
    return dictionary


def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze companies reduced to the columns silver stores."""
    bronze = _layers(spark, data_dir)["bronze.empresas"]
    return bronze.select("cnpj", "razao_social", "natureza_juridica", "capital_social",
                         "cod_porte", *POSITION_COLUMNS)


def run_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze company capital with missing values defaulted to zero."""
    bronze = _layers(spark, data_dir)["bronze.empresas"]
    return bronze.select(*POSITION_COLUMNS, F.coalesce("capital_social",
                                                       F.lit(0).cast("decimal(18,2)"))
                         .alias("capital_social"))


def run_require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose required fields are all present."""
    lay = _layers(spark, data_dir)
    return reports.kept_rows(lay["bronze.empresas"], lay["bronze.socios"])


def run_required_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows silver drops, with the first missing required field."""
    lay = _layers(spark, data_dir)
    return reports.rejected_rows(lay["bronze.empresas"], lay["bronze.socios"])


def run_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first raw company record in file order for each stripped cnpj."""
    raw = _raw(spark, data_dir, "empresas_brutas").withColumn("cnpj", strip_whitespace("cnpj"))
    return dedup_keep_first(raw, ("cnpj",), FILE_ORDER)


def run_silver_companies_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver company snapshot in which each company's latest listing wins."""
    bronze = _layers(spark, data_dir)["bronze.empresas"]
    return layers.silver_companies(bronze, RUN_TS, keep="last")


def run_is_foreign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct silver country value and whether it marks a foreign partner."""
    partners = _layers(spark, data_dir)["silver.socios"]
    return partners.select("pais").distinct().withColumn("estrangeiro", is_foreign("pais"))


def run_is_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver company: size code, partner count and the target flag."""
    lay = _layers(spark, data_dir)
    counts = partner_summary(lay["silver.socios"]).select("cnpj", "total_socios")
    return (lay["silver.empresas"].select("cnpj", "cod_porte").join(counts, "cnpj", "left")
            .withColumn("total_socios", F.coalesce("total_socios", F.lit(0)))
            .withColumn("doc_alvo", is_target("cod_porte", "total_socios")))


def run_attach_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver companies joined to their silver partners, keeping partnerless companies."""
    lay = _layers(spark, data_dir)
    companies = lay["silver.empresas"].select("cnpj", "razao_social", "cod_porte")
    return attach_partners(companies, lay["silver.socios"])


def run_group_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-partner join grouped per company name and capital."""
    lay = _layers(spark, data_dir)
    companies = lay["silver.empresas"].select("cnpj", "razao_social", "capital_social")
    return group_by_company(companies, lay["silver.socios"])


def run_count_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver company, its number of silver partner rows."""
    lay = _layers(spark, data_dir)
    return count_partners(lay["silver.empresas"], lay["silver.socios"])


def run_any_foreign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver company, whether any partner is foreign (NULL when unknown)."""
    lay = _layers(spark, data_dir)
    return any_foreign(lay["silver.empresas"], lay["silver.socios"])


# ---------------------------------------------------------------- reports

def run_orphan_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that partners name but silver does not hold."""
    lay = _layers(spark, data_dir)
    return reports.orphan_partners(lay["silver.empresas"], lay["silver.socios"])


def run_companies_without_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold companies without any partner."""
    lay = _layers(spark, data_dir)
    return reports.companies_without_partners(lay["gold.empresas"], lay["silver.empresas"])


def run_foreign_partner_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with foreign partners, their count and distinct countries."""
    lay = _layers(spark, data_dir)
    return reports.foreign_partner_companies(lay["silver.empresas"], lay["silver.socios"])


def run_target_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold companies flagged as targets."""
    return reports.target_companies(_layers(spark, data_dir)["gold.empresas"])


def run_document_merge_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows that silver merges once masks are removed from documents."""
    return reports.document_merge_collisions(_layers(spark, data_dir)["bronze.socios"])


def run_company_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed with differing values, with the kept and the latest name."""
    return reports.company_corrections(_layers(spark, data_dir)["bronze.empresas"])


def run_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that missed the monthly run after their release."""
    return reports.late_deliveries(_raw(spark, data_dir, "empresas_brutas"),
                                   _raw(spark, data_dir, "socios_brutos"),
                                   _raw(spark, data_dir, "execucoes"))


def run_append_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the standard run's two bronze loads before they are written."""
    bc = layers.bronze_companies(_raw(spark, data_dir, "empresas_brutas"), RUN_TS)
    bp = layers.bronze_partners(_raw(spark, data_dir, "socios_brutos"), RUN_TS)
    return load_violations(bc, "bronze.empresas", LAYER_TABLES["bronze.empresas"][2]) \
        .unionByName(load_violations(bp, "bronze.socios", LAYER_TABLES["bronze.socios"][2]))


# ---------------------------------------------------------------- stored runs

def run_replay_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final gold snapshot after replaying the run schedule."""
    return replay_warehouse(spark, data_dir).latest("gold.empresas", RUN_TS)


def run_read_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed silver company table as of ``AS_OF``, listed columns only."""
    wh = replay_warehouse(spark, data_dir, STAGES_OF["silver.empresas"])
    return read_layer(spark, wh.root, "silver.empresas", AS_OF,
                      ["cnpj", "razao_social", "capital_social", "cod_porte",
                       "data_processamento"])


def run_append_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored partition and snapshot of the replayed silver company table."""
    wh = replay_warehouse(spark, data_dir, STAGES_OF["silver.empresas"])
    return (wh.read("silver.empresas").groupBy("ano_mes", "data_processamento")
            .agg(F.count(F.lit(1)).alias("linhas")))


def run_backfill_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold snapshot of the run schedule, with every row worked out once."""
    return replay_warehouse(spark, data_dir).read("gold.empresas")


def run_withdraw_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """All gold snapshots of the replayed schedule after a faulty release is withdrawn."""
    corrected, withdrawn = withdraw_release(
        replay_warehouse(spark, data_dir), _raw_to_load(spark, data_dir, "socios_brutos"),
        WITHDRAWN_RELEASE, scratch_folder(spark, "withdrawn"))
    log.info("release %s: rows withdrawn %s", WITHDRAWN_RELEASE, withdrawn)
    return corrected.read("gold.empresas")


def run_prune_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold snapshots left when each year keeps only its latest."""
    pruned, dropped = prune_snapshots(replay_warehouse(spark, data_dir),
                                      scratch_folder(spark, "pruned"))
    log.info("rows of pruned snapshots: %s", dropped)
    return pruned.read("gold.empresas")


def run_incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both silver snapshots of the schedule's last run, built snapshot from snapshot while
    the first load is stored late, after the run of ``LATE_LOAD_AFTER``."""
    wh = Warehouse(spark, scratch_folder(spark, "incremental"))
    raw = [_raw(spark, data_dir, name) for name in ("empresas_brutas", "socios_brutos")]
    builds = (build_silver_companies, build_silver_partners)
    runs = [r["t"] for r in _raw(spark, data_dir, "execucoes").select(
        F.col("run_ts").cast("string").alias("t")).distinct().orderBy("t").collect()]
    landed = F.col("recebido_em")

    def load(stage: str, previous: str | None, run_ts: str) -> None:
        new = landed <= F.lit(run_ts).cast("timestamp_ntz")
        if previous:
            new = new & (landed > F.lit(previous).cast("timestamp_ntz"))
        run_registry_job(wh, *[table.where(new) for table in raw], run_ts, stages=[stage])

    def fill(stage: str, build) -> None:
        for previous, run_ts in zip([None, *runs], runs):
            if previous:
                load(stage, previous, run_ts)
            build(wh, run_ts)
            if run_ts == LATE_LOAD_AFTER:
                load(stage, None, runs[0])

    # Neither layer of one table needs the other table, so both are filled side by side.
    with ThreadPoolExecutor(len(builds)) as pool:
        list(pool.map(fill, STAGES[:2], builds))
    companies, partners = (wh.snapshot(name, runs[-1]) for name in ("silver.empresas", "silver.socios"))
    both = companies.withColumn("tabela", F.lit("empresas")).unionByName(
        partners.withColumn("tabela", F.lit("socios")), allowMissingColumns=True)
    return both.select("tabela", "cnpj", "documento_socio", *[
        c for c in both.columns if c not in ("tabela", "cnpj", "documento_socio",
                                             "data_processamento", "ano_mes")],
        "data_processamento", "ano_mes")


def run_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every company's registered data with their validity periods."""
    return reports.company_history(_layers(spark, data_dir)["bronze.empresas"])


def run_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic group of every silver company of the standard run."""
    lay = _layers(spark, data_dir)
    return reports.company_groups(lay["silver.empresas"], lay["silver.socios"])


def run_indirect_foreign_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with a foreign partner at any depth behind their company partners."""
    lay = _layers(spark, data_dir)
    return reports.indirect_foreign_partners(lay["gold.empresas"], lay["silver.empresas"],
                                             lay["silver.socios"])


def run_circular_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of the standard run that own each other in a circle."""
    lay = _layers(spark, data_dir)
    return ownership.circular_ownership(lay["silver.empresas"], lay["silver.socios"])


def run_company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every silver company through chains of partner companies."""
    lay = _layers(spark, data_dir)
    return ownership.company_influence(lay["silver.empresas"], lay["silver.socios"])


def run_ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and outside entities at the end of every company's chains of partners."""
    lay = _layers(spark, data_dir)
    return ownership.ultimate_owners(lay["silver.empresas"], lay["silver.socios"])


def run_same_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every partner row of a natural person of the standard run."""
    return people.same_person(_layers(spark, data_dir)["silver.socios"])


def run_match_partner_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered company most like each partner company without a full tax id."""
    lay = _layers(spark, data_dir)
    return people.match_partner_companies(lay["bronze.socios"], lay["silver.empresas"])


def run_release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every field of every release, with alerts."""
    return trends.release_drift(_raw(spark, data_dir, "empresas_brutas"),
                                _raw(spark, data_dir, "socios_brutos"))


def run_registry_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, capital and moves between size classes at every scheduled run."""
    return trends.registry_timeline(_layers(spark, data_dir)["bronze.empresas"],
                                    _raw(spark, data_dir, "execucoes"))


def run_capital_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with capital out of proportion to that of their peers."""
    return trends.capital_outliers(_layers(spark, data_dir)["silver.empresas"])


def run_gold_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies new, gone or changed between two replayed gold snapshots."""
    wh = replay_warehouse(spark, data_dir)
    return reports.gold_snapshot_changes(wh.snapshot("gold.empresas", OLD_SNAPSHOT),
                                         wh.snapshot("gold.empresas", NEW_SNAPSHOT))


def _table_counts(wh: Warehouse) -> dict[str, int]:
    return {name: wh.read(name).count() for name in STAGES}


def run_rerun_same_run_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table after a run and after rerunning the same run_ts."""
    wh = Warehouse(spark, scratch_folder(spark, "rerun"))
    c = _raw_to_load(spark, data_dir, "empresas_brutas")
    p = _raw_to_load(spark, data_dir, "socios_brutos")
    run_registry_job(wh, c, p, RUN_TS)
    before = _table_counts(wh)
    run_registry_job(wh, c, p, RUN_TS)
    after = _table_counts(wh)
    return spark.createDataFrame([(n, before[n], after[n]) for n in STAGES],
                                 "tabela string, linhas_antes bigint, linhas_depois bigint")


def _same_snapshot(wh: Warehouse, name: str, first: str, second: str) -> bool:
    stamp_col = {"bronze": "data_ingestao", "silver": "data_processamento",
                 "gold": "data_analise"}[name.split(".")[0]]
    a, b = (rows_checksum(wh.snapshot(name, stamp).drop(stamp_col, "ano_mes"))
            for stamp in (first, second))
    return a == b


def run_repeat_run_later_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same input run again later: every table doubles, snapshots stay equal."""
    wh = Warehouse(spark, scratch_folder(spark, "repeat"))
    c = _raw_to_load(spark, data_dir, "empresas_brutas")
    p = _raw_to_load(spark, data_dir, "socios_brutos")
    run_registry_job(wh, c, p, RUN_TS)
    run_registry_job(wh, c, p, NEXT_RUN_TS)
    counts = _table_counts(wh)
    rows = [(n, counts[n], _same_snapshot(wh, n, RUN_TS, NEXT_RUN_TS)) for n in STAGES]
    return spark.createDataFrame(rows, "tabela string, linhas_total bigint, igual boolean")


def run_skip_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and gold stages over empty bronze write nothing and do not fail."""
    wh = Warehouse(spark, scratch_folder(spark, "empty"))
    before = F.col("recebido_em") < F.lit(EMPTY_BEFORE).cast("timestamp_ntz")
    c = _raw(spark, data_dir, "empresas_brutas").where(before)
    p = _raw(spark, data_dir, "socios_brutos").where(before)
    run_registry_job(wh, c, p, RUN_TS, stages=("bronze.empresas", "bronze.socios"))
    results = [build_silver_companies(wh, RUN_TS), build_silver_partners(wh, RUN_TS),
               build_gold(wh, RUN_TS)]
    rows = [(r.etapa, r.linhas_gravadas, path_exists(spark, f"{wh.path(r.etapa)}/ano_mes=2026_01"))
            for r in results]
    return spark.createDataFrame(rows, "tabela string, linhas_gravadas bigint, "
                                       "particao_criada boolean")


def run_append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned partner rows appended to a table already holding the older ones:
    only rows with a new (cnpj, documento_socio) key are added."""
    raw = _raw(spark, data_dir, "socios_brutos")
    cleaned = layers.clean_partner_fields(raw)
    folder = scratch_folder(spark, "append")
    older = cleaned.where(F.col("recebido_em") <= F.lit(STORED_UNTIL).cast("timestamp_ntz"))
    older.write.mode("append").parquet(folder)
    added = append_if_absent(spark, cleaned, folder, ("cnpj", "documento_socio"),
                             order=FILE_ORDER, partition_col=None)
    return added.select(*PARTNER_LAYOUT, *POSITION_COLUMNS)


# ---------------------------------------------------------------- databases

def _derby_url() -> str:
    return f"jdbc:derby:memory:registrolake_{uuid.uuid4().hex[:12]};create=true"


DERBY_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def run_write_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold snapshot appended to a database table in batches and read back.

    Uses an embedded in-process database, visible only to this Spark application.
    """
    gold = _layers(spark, data_dir)["gold.empresas"]
    url = _derby_url()
    for attempt in (1, 2):
        added = write_database(spark, gold, url, "gold_empresas", ("cnpj", "data_analise"),
                               stamp_col="data_analise", properties=DERBY_PROPERTIES)
        log.info("write %d of the gold snapshot appended %d rows", attempt, added)
    back = (spark.read.format("jdbc").options(url=url, dbtable="gold_empresas",
                                              preferTimestampNTZ="true", **DERBY_PROPERTIES)
            .load())
    back = back.toDF(*[c.lower() for c in back.columns])
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in gold.dtypes])


def run_read_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze companies stored in a database, read back in parallel slices."""
    bronze = _layers(spark, data_dir)["bronze.empresas"]
    columns = ["cnpj", "razao_social", "natureza_juridica", "capital_social", "cod_porte",
               "data_ingestao", "arquivo", "linha", "recebido_em"]
    url = _derby_url()
    (bronze.select(*columns).write.format("jdbc")
     .options(url=url, dbtable="bronze_empresas", **DERBY_PROPERTIES)
     .option("batchsize", "10000").mode("append").save())
    df = read_database(spark, url, "bronze_empresas", columns, "linha", slices=4,
                       properties=DERBY_PROPERTIES)
    types = dict(bronze.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


# ---------------------------------------------------------------- streaming

def run_streaming_bronze_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed company records streamed into bronze, one load per delivery."""
    wh = Warehouse(spark, scratch_folder(spark, "stream"))
    query = stream_bronze_companies(spark, data_dir, wh.path("bronze.empresas"),
                                    f"{wh.root}/_checkpoints/bronze.empresas")
    query.awaitTermination()
    return wh.read("bronze.empresas")


def run_streaming_bronze_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed partner records streamed into bronze, deduplicated per delivery."""
    wh = Warehouse(spark, scratch_folder(spark, "stream"))
    query = stream_bronze_partners(spark, data_dir, wh.path("bronze.socios"),
                                   f"{wh.root}/_checkpoints/bronze.socios")
    query.awaitTermination()
    return wh.read("bronze.socios").drop("recebido_em")


def run_streaming_registry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report kept current by one stream of both landing tables, once the stream has
    caught up."""
    wh = Warehouse(spark, scratch_folder(spark, "stream"))
    stream_registry_report(spark, data_dir, wh.root, f"{wh.root}/_checkpoints/report") \
        .awaitTermination()
    return current_report(wh)


def run_streaming_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a company's report while both landing tables stream in."""
    wh = Warehouse(spark, scratch_folder(spark, "stream"))
    stream_report_history(spark, data_dir, wh.root, f"{wh.root}/_checkpoints/history")
    return wh.read(HISTORY)


def run_unpaired_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose other half did not land in time, found while both tables stream in."""
    folder = scratch_folder(spark, "pairing")
    stream_unpaired_deliveries(spark, data_dir, f"{folder}/found", f"{folder}/checkpoint")
    return unpaired_deliveries(spark, f"{folder}/found")


# ---------------------------------------------------------------- further reports

def run_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, partners, foreign-partner companies, targets and capital per size."""
    lay = _layers(spark, data_dir)
    return reports.size_summary(lay["gold.empresas"], lay["silver.empresas"])


def run_partner_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners and companies per company size and partner age band."""
    lay = _layers(spark, data_dir)
    return reports.partner_age_profile(lay["silver.empresas"], lay["silver.socios"])


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against bronze rows loaded per delivery of the standard run."""
    lay = _layers(spark, data_dir)
    return reports.delivery_audit(_raw(spark, data_dir, "empresas_brutas"),
                                  _raw(spark, data_dir, "socios_brutos"),
                                  lay["bronze.empresas"], lay["bronze.socios"])
