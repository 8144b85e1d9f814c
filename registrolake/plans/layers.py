"""The five layer transforms and the report, as lazy DataFrame functions.

Each function takes its input DataFrame(s) and the run timestamp and returns the rows
the layer stores; none of them writes. :mod:`registrolake.plans.warehouse` adds the
checked, idempotent, month-partitioned writes around them.

Order of records: raw records keep their file position (``arquivo``, ``linha``,
``recebido_em`` by default) and "first" means ascending ``FILE_ORDER``; in silver,
earlier loads come first (``data_ingestao``), then file order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrolake.functions.codes import DOMESTIC_COUNTRIES, decode_size, is_target
from registrolake.functions.parse import parse_date_or_null, parse_decimal_comma, parse_int_code
from registrolake.functions.text import null_tokens, printable_ascii, strip_mask, strip_whitespace
from registrolake.functions.time import month_label, month_label_of, stamp_run
from registrolake.operators.relational import (
    COMPANY_REQUIRED, PARTNER_REQUIRED, dedup_keep_first, partner_summary, require_fields,
)
from registrolake.schemas import FILE_ORDER, PARTNER_LAYOUT, POSITION_COLUMNS

RunTs = str | dt.datetime

COMPANY_TEXT = ("cnpj", "razao_social", "natureza_juridica", "qualificacao_responsavel",
                "capital_social", "cod_porte")

BRONZE_COMPANY_COLUMNS = ("cnpj", "razao_social", "natureza_juridica",
                          "qualificacao_responsavel", "capital_social", "cod_porte",
                          "data_ingestao", "ano_mes")
BRONZE_PARTNER_COLUMNS = PARTNER_LAYOUT + ("data_ingestao", "ano_mes")
SILVER_COMPANY_COLUMNS = ("cnpj", "razao_social", "natureza_juridica", "capital_social",
                          "porte_descricao", "cod_porte", "data_processamento", "ano_mes")
SILVER_PARTNER_COLUMNS = PARTNER_LAYOUT + ("data_processamento", "ano_mes")
GOLD_COLUMNS = ("cnpj", "razao_social", "capital_social", "total_socios",
                "flag_socio_estrangeiro", "doc_alvo", "data_analise", "ano_mes")


def _stamp(df: DataFrame, name: str, run_ts: RunTs | None) -> DataFrame:
    stamped = df.withColumn(name, stamp_run(run_ts)) if run_ts is not None else df
    return stamped.withColumn("ano_mes", month_label(name))


def clean_company_fields(raw: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Null tokens, then the Latin-1 whitespace strip, on every company text field."""
    return raw.select(*[strip_whitespace(null_tokens(c)).alias(c) for c in COMPANY_TEXT], *keep)


def bronze_companies(raw: DataFrame, run_ts: RunTs | None,
                     keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Typed, whitespace-stripped bronze company rows of one load, one per input row.

    ``capital_social`` becomes decimal(18,2) and the two codes become int; text that
    is not a number fails the query. The seventh field is dropped. ``data_ingestao``
    is ``run_ts`` (or, with ``run_ts=None``, an existing ``data_ingestao`` column).
    """
    cleaned = clean_company_fields(
        raw, keep if run_ts is not None else tuple(keep) + ("data_ingestao",))
    typed = (cleaned
             .withColumn("natureza_juridica",
                         parse_int_code("natureza_juridica", "natureza_juridica"))
             .withColumn("qualificacao_responsavel",
                         parse_int_code("qualificacao_responsavel", "qualificacao_responsavel"))
             .withColumn("capital_social", parse_decimal_comma("capital_social")))
    return _stamp(typed, "data_ingestao", run_ts).select(*BRONZE_COMPANY_COLUMNS, *keep)


def clean_partner_fields(raw: DataFrame, keep: Sequence[str] = POSITION_COLUMNS,
                         date_pattern: str = "yyyyMMdd") -> DataFrame:
    """Null tokens on every partner field; the joining date parsed with
    ``date_pattern``; other text made printable ASCII and trimmed. No dedup."""
    return raw.select(
        *[(parse_date_or_null(null_tokens(c), date_pattern) if c == "data_entrada_sociedade"
           else printable_ascii(null_tokens(c))).alias(c) for c in PARTNER_LAYOUT],
        *keep)


def bronze_partners(raw: DataFrame, run_ts: RunTs | None,
                    keep: Sequence[str] = POSITION_COLUMNS,
                    order: Sequence[str] = FILE_ORDER,
                    date_pattern: str = "yyyyMMdd",
                    existing: DataFrame | None = None) -> DataFrame:
    """Cleaned bronze partner rows of one load: one per (cnpj, documento_socio) as
    cleaned, NULL documents equal, the first by ``order``. Masks stay. Partners in
    ``existing``, stored rows of the load, are left out."""
    extra = () if run_ts is not None else ("data_ingestao",)
    cleaned = clean_partner_fields(raw, tuple(keep) + extra, date_pattern)
    keys = ("cnpj", "documento_socio") + extra
    deduped = dedup_keep_first(cleaned, keys, order, existing=existing)
    return _stamp(deduped, "data_ingestao", run_ts).select(*BRONZE_PARTNER_COLUMNS, *keep)


def bronze_as_of(bronze: DataFrame, run_ts: RunTs) -> DataFrame:
    """Bronze rows stamped at or before ``run_ts``; the month filter prunes partitions."""
    return bronze.where((F.col("ano_mes") <= F.lit(month_label_of(run_ts)))
                        & (F.col("data_ingestao") <= stamp_run(run_ts)))


def silver_companies(bronze: DataFrame, run_ts: RunTs, keep: str = "first",
                     order: Sequence[str] = ("data_ingestao",) + FILE_ORDER,
                     existing: DataFrame | None = None) -> DataFrame:
    """One validated silver row per company from all bronze rows at or before ``run_ts``.

    Rows missing cnpj, razao_social or natureza_juridica are dropped; of the others,
    the first by ``order`` wins (``keep='last'`` lets later corrections win). Missing
    capital becomes 0.00, and the size code gets its label and is kept. Companies in
    ``existing``, silver rows, are left out.
    """
    rows = require_fields(bronze_as_of(bronze, run_ts), COMPANY_REQUIRED)
    survivors = dedup_keep_first(rows, ("cnpj",), order, keep, existing)
    snapshot = (survivors
                .withColumn("capital_social",
                            F.coalesce("capital_social", F.lit(0).cast("decimal(18,2)")))
                .withColumn("porte_descricao", decode_size("cod_porte")))
    return _stamp(snapshot, "data_processamento", run_ts).select(*SILVER_COMPANY_COLUMNS)


def unmask_partners(bronze: DataFrame) -> DataFrame:
    """Bronze partners that pass the required fields, with document and country unmasked."""
    rows = require_fields(bronze, PARTNER_REQUIRED)
    return (rows
            .withColumn("documento_socio", strip_mask("documento_socio"))
            .withColumn("pais", strip_mask("pais")))


def silver_partners(bronze: DataFrame, run_ts: RunTs,
                    order: Sequence[str] = ("data_ingestao",) + FILE_ORDER,
                    existing: DataFrame | None = None) -> DataFrame:
    """One silver row per (cnpj, unmasked document) from all bronze rows at or before
    ``run_ts``, the first by ``order``; partners without a company stay. Partners in
    ``existing``, silver rows, are left out."""
    rows = unmask_partners(bronze_as_of(bronze, run_ts))
    survivors = dedup_keep_first(rows, ("cnpj", "documento_socio"), order, existing=existing)
    return _stamp(survivors, "data_processamento", run_ts).select(*SILVER_PARTNER_COLUMNS)


def gold_companies(companies: DataFrame, partners: DataFrame, run_ts: RunTs,
                   domestic: tuple[str, ...] = DOMESTIC_COUNTRIES) -> DataFrame:
    """One gold row per silver company: partner count, foreign flag, target flag.

    Partners are aggregated per company before the join (map-side combine absorbs a
    hot company), so the join sees one row per company on each side. ``domestic``
    lists the country values that do not count as foreign.
    """
    summary = partner_summary(partners, domestic=domestic)
    joined = (companies.select("cnpj", "razao_social", "capital_social", "cod_porte")
              .join(summary, "cnpj", "left"))
    total = F.coalesce("total_socios", F.lit(0)).cast("int")
    gold = (joined
            .withColumn("total_socios", total)
            .withColumn("flag_socio_estrangeiro", F.coalesce("algum_estrangeiro", F.lit(False)))
            .withColumn("doc_alvo", is_target("cod_porte", "total_socios")))
    return _stamp(gold, "data_analise", run_ts).select(*GOLD_COLUMNS)


def registry_report(gold: DataFrame) -> DataFrame:
    """The documented report: partner count, foreign-partner flag and target flag."""
    return gold.select("cnpj", F.col("total_socios").alias("qtde_socios"),
                       "flag_socio_estrangeiro", "doc_alvo")


def registry_run(raw_companies: DataFrame, raw_partners: DataFrame, run_ts: RunTs,
                 keep: Sequence[str] = POSITION_COLUMNS,
                 order: Sequence[str] = FILE_ORDER) -> dict[str, DataFrame]:
    """All layers of one run over one load of each raw table, without writing."""
    silver_order = ("data_ingestao",) + tuple(order)
    bc = bronze_companies(raw_companies, run_ts, keep)
    bp = bronze_partners(raw_partners, run_ts, keep, order)
    sc = silver_companies(bc, run_ts, order=silver_order)
    sp = silver_partners(bp, run_ts, order=silver_order)
    gold = gold_companies(sc, sp, run_ts)
    return {"bronze.empresas": bc, "bronze.socios": bp, "silver.empresas": sc,
            "silver.socios": sp, "gold.empresas": gold, "report": registry_report(gold)}
