"""Quality and business reports over the layers.

All of them are aggregates or joins keyed by company; aggregates are combinable
(partial aggregation before the shuffle), and no report gathers a company's rows
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrolake.functions.codes import DOMESTIC_COUNTRIES, is_foreign, is_target
from registrolake.functions.time import month_label
from registrolake.operators.asof import first_event_at_or_after
from registrolake.operators.graph import connected_components, steps_to_reach
from registrolake.operators.relational import (
    COMPANY_REQUIRED, PARTNER_REQUIRED, dedup_keep_first, require_fields, required_field_rejects,
)
from registrolake.plans.layers import GOLD_COLUMNS, unmask_partners

POSITION = ("arquivo", "linha", "recebido_em")


def kept_rows(bronze_companies: DataFrame, bronze_partners: DataFrame) -> DataFrame:
    """Bronze rows that pass the required fields, tagged 'empresas' or 'socios'."""
    companies = require_fields(bronze_companies, COMPANY_REQUIRED) \
        .select(F.lit("empresas").alias("tabela"), "cnpj", *POSITION)
    partners = require_fields(bronze_partners, PARTNER_REQUIRED) \
        .select(F.lit("socios").alias("tabela"), "cnpj", *POSITION)
    return companies.unionByName(partners)


def rejected_rows(bronze_companies: DataFrame, bronze_partners: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, with the first missing required field."""
    companies = required_field_rejects(bronze_companies, COMPANY_REQUIRED) \
        .select(F.lit("empresas").alias("tabela"), "cnpj", *POSITION, "campo")
    partners = required_field_rejects(bronze_partners, PARTNER_REQUIRED) \
        .select(F.lit("socios").alias("tabela"), "cnpj", *POSITION, "campo")
    return companies.unionByName(partners)


def orphan_partners(silver_companies: DataFrame, silver_partners: DataFrame) -> DataFrame:
    """Companies named by partners but absent from silver, with their partner rows."""
    counts = silver_partners.groupBy("cnpj").agg(F.count(F.lit(1)).alias("socios"))
    return counts.join(silver_companies.select("cnpj"), "cnpj", "left_anti")


def companies_without_partners(gold: DataFrame, silver_companies: DataFrame) -> DataFrame:
    """Gold companies with no partner row, described from silver."""
    return (gold.where(F.col("total_socios") == 0).select("cnpj")
            .join(silver_companies.select("cnpj", "razao_social", "capital_social",
                                          "porte_descricao"), "cnpj"))


def foreign_partner_companies(silver_companies: DataFrame, silver_partners: DataFrame,
                              domestic: tuple[str, ...] = DOMESTIC_COUNTRIES) -> DataFrame:
    """Companies with a foreign partner: how many, and their distinct countries.

    Foreign partners are first counted per (company, country), so a company with very
    many partners reaches the join, and its country list, as one row per country.
    """
    per_country = (silver_partners.where(is_foreign("pais", domestic))
                   .groupBy("cnpj", "pais").agg(F.count(F.lit(1)).alias("n"))
                   .join(silver_companies.select("cnpj"), "cnpj", "left_semi"))
    return (per_country.groupBy("cnpj")
            .agg(F.sum("n").cast("int").alias("socios_estrangeiros"),
                 F.array_sort(F.collect_list("pais")).alias("paises")))


def target_companies(gold: DataFrame) -> DataFrame:
    """Gold companies flagged as targets."""
    return gold.where("doc_alvo").select("cnpj", "razao_social", "capital_social",
                                         "total_socios", "flag_socio_estrangeiro")


def document_merge_collisions(bronze_partners: DataFrame) -> DataFrame:
    """(company, unmasked document) pairs that silver merges from several bronze rows."""
    rows = unmask_partners(bronze_partners)
    return (rows.groupBy("cnpj", "documento_socio")
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.count_distinct("nome_socio").alias("nomes"))
            .where(F.col("linhas") > 1))


def company_corrections(bronze_companies: DataFrame,
                        order: tuple[str, ...] = ("data_ingestao", "recebido_em", "arquivo",
                                                  "linha")) -> DataFrame:
    """Companies listed with differing values, with the name kept and the latest name.

    One aggregate per company: the number of distinct versions (NULLs equal), and
    the names of the first and the last row by ``order``.
    """
    rows = require_fields(bronze_companies, COMPANY_REQUIRED)
    version = F.struct("razao_social", "natureza_juridica", "capital_social", "cod_porte")
    position = F.struct(*order)
    return (rows.groupBy("cnpj")
            .agg(F.count_distinct(version).alias("versoes"),
                 F.min_by("razao_social", position).alias("nome_mantido"),
                 F.max_by("razao_social", position).alias("nome_ultimo"))
            .where(F.col("versoes") >= 2))


def gold_snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Companies new, gone or changed between two gold snapshots (stamps ignored)."""
    compared = ("razao_social", "capital_social", "total_socios", "flag_socio_estrangeiro",
                "doc_alvo")
    a = old.select("cnpj", *[F.col(c).alias(f"{c}_a") for c in compared]) \
        .withColumn("_in_a", F.lit(True))
    b = new.select("cnpj", *[F.col(c).alias(f"{c}_b") for c in compared]) \
        .withColumn("_in_b", F.lit(True))
    joined = a.join(b, "cnpj", "full_outer")
    same = None
    for c in compared:
        term = F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b"))
        same = term if same is None else same & term
    mudanca = (F.when(F.col("_in_a").isNull(), F.lit("nova"))
               .when(F.col("_in_b").isNull(), F.lit("removida"))
               .when(~same, F.lit("alterada")))
    return (joined.withColumn("mudanca", mudanca).where(F.col("mudanca").isNotNull())
            .select("cnpj", "mudanca", F.col("total_socios_a").alias("total_antes"),
                    F.col("total_socios_b").alias("total_depois")))


def release_month(member: str = "arquivo") -> F.Column:
    """Release month 'yyyy_MM' from the '.Dyymm' part of a member name (year 20yy)."""
    yy = F.regexp_extract(F.col(member), r"\.D(\d{2})(\d{2})", 1)
    mm = F.regexp_extract(F.col(member), r"\.D(\d{2})(\d{2})", 2)
    return F.when(yy != "", F.concat(F.lit("20"), yy, F.lit("_"), mm))


def late_deliveries(raw_companies: DataFrame, raw_partners: DataFrame,
                    runs: DataFrame) -> DataFrame:
    """Deliveries picked up by a run more than one month after their release month,
    or by no run at all.

    A delivery is a distinct (arquivo, recebido_em); its run is the first run at or
    after it landed (lowest execucao_id on ties), found with an as-of lookup.
    """
    def deliveries(raw: DataFrame, table: str) -> DataFrame:
        return (raw.groupBy("arquivo", "recebido_em").agg(F.count(F.lit(1)).alias("linhas"))
                .withColumn("tabela", F.lit(table)))

    landed = deliveries(raw_companies, "empresas").unionByName(deliveries(raw_partners, "socios"))
    landed = landed.withColumn("mes_lote", release_month())
    picked = first_event_at_or_after(landed, "recebido_em", runs, "run_ts", ["execucao_id"])
    run_month = F.year("run_ts") * 12 + F.month("run_ts")
    lot = F.col("mes_lote")
    lot_month = F.substring(lot, 1, 4).cast("int") * 12 + F.substring(lot, 6, 2).cast("int")
    late = F.col("execucao_id").isNull() | (run_month - lot_month > 1)
    return (picked.where(late)
            .select("tabela", "arquivo", "recebido_em", "mes_lote", "execucao_id", "linhas"))


def size_summary(gold: DataFrame, silver_companies: DataFrame) -> DataFrame:
    """Per size label of the gold snapshot: companies, partners, companies with a
    foreign partner, targets and total share capital."""
    labelled = gold.join(silver_companies.select("cnpj", "porte_descricao"), "cnpj")
    return (labelled.groupBy("porte_descricao")
            .agg(F.count(F.lit(1)).alias("empresas"),
                 F.sum("total_socios").cast("long").alias("socios"),
                 F.count_if("flag_socio_estrangeiro").alias("com_estrangeiro"),
                 F.count_if("doc_alvo").alias("alvos"),
                 F.sum("capital_social").cast("decimal(28,2)").alias("capital_total")))


def partner_age_profile(silver_companies: DataFrame, silver_partners: DataFrame) -> DataFrame:
    """Partners of silver companies per company size label and partner age band, with
    the number of distinct companies they belong to.

    Partners are first counted per (company, age band), so a company with very many
    partners reaches the join as at most one row per age band.
    """
    per_company = silver_partners.groupBy("cnpj", "faixa_etaria") \
        .agg(F.count(F.lit(1)).alias("n"))
    sized = per_company.join(silver_companies.select("cnpj", "porte_descricao"), "cnpj")
    return (sized.groupBy("porte_descricao", "faixa_etaria")
            .agg(F.sum("n").alias("socios"), F.count(F.lit(1)).alias("empresas")))


def delivery_audit(raw_companies: DataFrame, raw_partners: DataFrame,
                   bronze_companies: DataFrame, bronze_partners: DataFrame) -> DataFrame:
    """Per delivery (table, member, landing time): raw rows and the bronze rows of the
    load that kept its file position; the gap is what the partner dedup removed."""
    def audit(raw: DataFrame, bronze: DataFrame, table: str) -> DataFrame:
        keys = ["arquivo", "recebido_em"]
        landed = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas_brutas"))
        loaded = bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas_bronze"))
        return (landed.join(loaded, keys, "left")
                .select(F.lit(table).alias("tabela"), *keys, "linhas_brutas",
                        F.coalesce("linhas_bronze", F.lit(0)).alias("linhas_bronze")))

    return audit(raw_companies, bronze_companies, "empresas") \
        .unionByName(audit(raw_partners, bronze_partners, "socios"))


def company_links(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from a silver company to a silver company that is its partner:
    a partner whose document has 14 digits, the first eight of which are its cnpj."""
    ids = companies.select(F.col("cnpj").alias("b"))
    return (partners.where(F.col("documento_socio").rlike("^[0-9]{14}$"))
            .select(F.col("cnpj").alias("a"), F.substring("documento_socio", 1, 8).alias("b"))
            .distinct().join(ids, "b", "left_semi")
            .join(ids.withColumnRenamed("b", "a"), "a", "left_semi").select("a", "b"))


def company_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Economic group of every silver company: companies tied by being partners of each
    other, directly or through others. ``grupo`` is the smallest cnpj of the group and
    ``empresas`` its size; a company without such ties is a group of its own."""
    groups = connected_components(company_links(companies, partners))
    placed = (companies.select("cnpj").join(groups, F.col("cnpj") == F.col("node"), "left")
              .select("cnpj", F.coalesce("component", "cnpj").alias("grupo")))
    sizes = placed.groupBy("grupo").agg(F.count(F.lit(1)).alias("empresas"))
    return placed.join(sizes, "grupo").select("cnpj", "grupo", "empresas")


def indirect_foreign_partners(gold: DataFrame, companies: DataFrame,
                              partners: DataFrame) -> DataFrame:
    """Companies behind which a foreign partner stands, and how many company partners
    away (``passos``); 0 for companies that have one themselves."""
    flagged = gold.where("flag_socio_estrangeiro").select(F.col("cnpj").alias("node"))
    return steps_to_reach(company_links(companies, partners), flagged).select(
        F.col("node").alias("cnpj"), F.col("steps").alias("passos"))


def company_history(bronze_companies: DataFrame) -> DataFrame:
    """Versions of every company's registered data with their validity periods.

    At each landing time the company's last listing counts. Successive landings with
    equal values are one version; ``valido_ate`` is NULL for the current one.
    """
    values = ("razao_social", "natureza_juridica", "capital_social", "cod_porte")
    listed = require_fields(bronze_companies, COMPANY_REQUIRED).withColumn(
        "capital_social", F.coalesce("capital_social", F.lit(0).cast("decimal(18,2)")))
    states = dedup_keep_first(listed, ("cnpj", "recebido_em"), ("arquivo", "linha"), keep="last")
    in_time = Window.partitionBy("cnpj").orderBy("recebido_em")
    state = F.struct(*values)
    return (states.withColumn("_before", F.lag(state).over(in_time))
            .where(~state.eqNullSafe(F.col("_before")))
            .select("cnpj", F.col("recebido_em").alias("valido_de"),
                    F.lead("recebido_em").over(in_time).alias("valido_ate"), *values))


def report_changes(bronze_companies: DataFrame, bronze_partners: DataFrame) -> DataFrame:
    """Every change of a company's gold row over the loads of the bronze tables.

    One row per company and load stamp at which the company appears or gains partners. The
    first row of a company or partner never changes, since later loads sort after it, so
    each counts from its own stamp on (a partner not before its company) and running totals
    over one row per company and stamp give all snapshots. A gain of partners always
    changes the total, and nothing else changes a row.
    """
    order = ("data_ingestao", "recebido_em", "arquivo", "linha")
    companies = dedup_keep_first(require_fields(bronze_companies, COMPANY_REQUIRED), ("cnpj",), order)
    companies = companies.select(
        "cnpj", "razao_social", F.coalesce("capital_social", F.lit(0).cast("decimal(18,2)"))
        .alias("capital_social"), "cod_porte", F.col("data_ingestao").alias("desde"))
    gained = (dedup_keep_first(unmask_partners(bronze_partners), ("cnpj", "documento_socio"), order)
              .groupBy("cnpj", "data_ingestao")
              .agg(F.count(F.lit(1)).alias("novos"), F.bool_or(is_foreign("pais")).alias("estrangeiro")))
    entered = companies.select("cnpj", F.col("desde").alias("data_analise"), F.lit(0).alias("novos"),
                               F.lit(False).alias("estrangeiro"))
    steps = (gained.join(companies.select("cnpj", "desde"), "cnpj")
             .select("cnpj", F.greatest("data_ingestao", "desde").alias("data_analise"), "novos",
                     "estrangeiro").union(entered)
             .groupBy("cnpj", "data_analise")
             .agg(F.sum("novos").alias("novos"), F.bool_or("estrangeiro").alias("estrangeiro")))
    so_far = Window.partitionBy("cnpj").orderBy("data_analise") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select("cnpj", "data_analise",
                          F.sum("novos").over(so_far).cast("int").alias("total_socios"),
                          F.bool_or("estrangeiro").over(so_far).alias("flag_socio_estrangeiro"))
    return (totals.join(companies, "cnpj")
            .withColumn("doc_alvo", is_target("cod_porte", "total_socios"))
            .withColumn("ano_mes", month_label("data_analise"))
            .select(*GOLD_COLUMNS))
