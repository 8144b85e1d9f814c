"""Stored runs: idempotent reruns, later runs, month ends, failing loads, empty input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from registrolake.plans import layers
from registrolake.plans.warehouse import (
    STAGES, Warehouse, build_gold, build_silver_companies, build_silver_partners,
    run_registry_job,
)
from registrolake.schemas import RAW_COMPANIES_SCHEMA, RAW_PARTNERS_SCHEMA
from registrolake.sinks.append import LoadRejected
from registrolake.sources.tables import path_exists, read_layer, read_table


def raw_tables(spark, data_dir):
    return (read_table(spark, data_dir, "empresas_brutas"),
            read_table(spark, data_dir, "socios_brutos"))


def counts(wh):
    return {name: wh.read(name).count() for name in STAGES}


def test_same_run_ts_twice_adds_nothing(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    c, p = raw_tables(spark, small_dir)
    first = run_registry_job(wh, c, p, "2026-01-01 00:00:00")
    before = counts(wh)
    second = run_registry_job(wh, c, p, "2026-01-01 00:00:00")
    assert counts(wh) == before
    assert [s.linhas_gravadas for s in second] == [0] * 5
    assert [s.linhas_gravadas for s in first] == [before[n] for n in STAGES]


def test_later_run_doubles_tables_and_keeps_gold(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    c, p = raw_tables(spark, small_dir)
    run_registry_job(wh, c, p, "2026-01-01 00:00:00")
    once = counts(wh)
    run_registry_job(wh, c, p, "2026-02-01 00:00:00")
    assert counts(wh) == {n: 2 * once[n] for n in STAGES}
    old = wh.snapshot("gold.empresas", "2026-01-01 00:00:00").drop("data_analise", "ano_mes")
    new = wh.snapshot("gold.empresas", "2026-02-01 00:00:00").drop("data_analise", "ano_mes")
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    assert path_exists(spark, os.path.join(wh.path("gold.empresas"), "ano_mes=2026_02"))


def test_year_end_runs_land_in_their_months(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    c, p = raw_tables(spark, small_dir)
    run_registry_job(wh, c, p, "2025-12-31 23:59:59")
    run_registry_job(wh, c, p, "2026-01-01 00:00:00")
    months = {r[0] for r in wh.read("silver.empresas").select("ano_mes").distinct().collect()}
    assert months == {"2025_12", "2026_01"}
    by_month = wh.read("gold.empresas").groupBy("ano_mes").agg(
        F.min("data_analise").cast("string").alias("t")).collect()
    assert {r["ano_mes"]: r["t"] for r in by_month} == {"2025_12": "2025-12-31 23:59:59",
                                                        "2026_01": "2026-01-01 00:00:00"}
    as_of = read_layer(spark, wh.root, "gold.empresas", "2025-12-31 23:59:59", ["data_analise"])
    assert {r[0] for r in as_of.select(F.col("data_analise").cast("string")).collect()} == \
        {"2025-12-31 23:59:59"}
    assert read_layer(spark, wh.root, "gold.empresas", "2025-01-01 00:00:00").count() == 0


def company_rows(spark, rows):
    # Made-up company records for failure cases.
    landed = "2025-01-01 00:00:00"
    data = [(*r, "EMPRESAS01.D2412.CSV", i + 1, None) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, RAW_COMPANIES_SCHEMA)
    return df.withColumn("recebido_em", F.lit(landed).cast("timestamp_ntz"))


def empty_partners(spark):
    return spark.createDataFrame([], RAW_PARTNERS_SCHEMA)


@pytest.mark.parametrize("capital, code", [("1.000,50", "2062"), ("abc", "2062"), ("10,00", "x")])
def test_bad_number_fails_load_and_writes_nothing(spark, scratch, capital, code):
    wh = Warehouse(spark, scratch)
    df = company_rows(spark, [("1", "A", "2062", "49", "10,00", "01", ""),
                              ("2", "B", code, "49", capital, "01", "")])
    with pytest.raises(Exception, match="not a"):
        run_registry_job(wh, df, empty_partners(spark), "2025-02-01 00:00:00")
    assert wh.read("bronze.empresas").count() == 0


def test_null_cnpj_fails_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = company_rows(spark, [("1", "A", "2062", "49", "10,00", "01", ""),
                              ("NA", "B", "2062", "49", "10,00", "01", "")])
    with pytest.raises(LoadRejected, match="cnpj_nulo"):
        run_registry_job(wh, df, empty_partners(spark), "2025-02-01 00:00:00")
    assert wh.read("bronze.empresas").count() == 0


def test_empty_bronze_writes_no_snapshot(spark, scratch):
    wh = Warehouse(spark, scratch)
    results = [build_silver_companies(wh, "2026-01-01 00:00:00"),
               build_silver_partners(wh, "2026-01-01 00:00:00"),
               build_gold(wh, "2026-01-01 00:00:00")]
    assert [r.linhas_gravadas for r in results] == [0, 0, 0]
    for name in ("silver.empresas", "silver.socios", "gold.empresas"):
        assert not path_exists(spark, os.path.join(wh.path(name), "ano_mes=2026_01"))


def test_renamed_company_keep_first_and_last(spark):
    df = company_rows(spark, [("7", "OLD NAME", "2062", "49", "1,00", "01", ""),
                              ("7", "NEW NAME", "2062", "49", "2,00", "03", "")])
    bronze = layers.bronze_companies(df, "2025-02-01 00:00:00")
    first = layers.silver_companies(bronze, "2025-02-01 00:00:00").first()
    last = layers.silver_companies(bronze, "2025-02-01 00:00:00", keep="last").first()
    assert (first["razao_social"], last["razao_social"]) == ("OLD NAME", "NEW NAME")
    assert (first["porte_descricao"], last["porte_descricao"]) == ("Microempresa", "Médio Porte")


def test_results_ignore_input_partitioning(spark, small_dir):
    c, p = raw_tables(spark, small_dir)
    results = []
    for n in (1, 7):
        run = layers.registry_run(c.repartition(n), p.repartition(n), "2026-01-01 00:00:00")
        results.append(sorted(map(repr, run["report"].collect())))
        results.append(sorted(map(repr, run["bronze.socios"].drop("data_ingestao").collect())))
    assert results[0] == results[2] and results[1] == results[3]


def test_gold_laws(spark, small_dir):
    c, p = raw_tables(spark, small_dir)
    run = layers.registry_run(c, p, "2026-01-01 00:00:00")
    gold, sc, sp = run["gold.empresas"], run["silver.empresas"], run["silver.socios"]
    assert gold.count() == sc.count() == gold.select("cnpj").distinct().count()
    with_company = sp.join(sc.select("cnpj"), "cnpj", "left_semi").count()
    assert gold.agg(F.sum("total_socios")).first()[0] == with_company
    partnerless = gold.where("total_socios = 0")
    assert partnerless.where("flag_socio_estrangeiro OR doc_alvo").count() == 0


def test_incremental_silver_equals_full_history(spark, small_dir, scratch):
    from registrolake.plans.warehouse import _incremental_base

    wh = Warehouse(spark, scratch)
    c, p = raw_tables(spark, small_dir)
    early = F.col("recebido_em") <= F.lit("2025-06-30 23:59:59").cast("timestamp_ntz")
    run_registry_job(wh, c.where(early), p.where(early), "2025-07-01 00:00:00")
    run_registry_job(wh, c.where(~early), p.where(~early), "2026-01-01 00:00:00")
    assert _incremental_base(wh, "silver.empresas", "bronze.empresas",
                             "2026-01-01 00:00:00")[0] == "2025-07-01 00:00:00"
    for name, build, table in (("silver.empresas", layers.silver_companies, "bronze.empresas"),
                               ("silver.socios", layers.silver_partners, "bronze.socios")):
        stored = wh.snapshot(name, "2026-01-01 00:00:00")
        full = build(wh.read(table), "2026-01-01 00:00:00")
        assert stored.count() == full.count()
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()


def test_load_violations_counts_exact_repeats(spark):
    from registrolake.sinks.append import load_violations

    # Made-up load: two exact repeats, one key with a NULL part repeated, one NULL cnpj.
    rows = [("1", "a", 1), ("1", "a", 1), ("1", "a", 1), ("2", None, 2), ("2", None, 2),
            (None, "b", 3), ("3", "c", None), ("4", "d", 4)]
    df = spark.createDataFrame(rows, "cnpj string, doc string, data_ingestao int")
    got = {r["regra"]: r["violacoes"] for r in
           load_violations(df, "t", ("cnpj", "doc", "data_ingestao")).collect()}
    assert got == {"cnpj_nulo": 1, "data_ingestao_nula": 1, "chave_repetida": 3}
    clean = spark.createDataFrame([("1", "a", 1), ("1", None, 1), (None, "a", 1)],
                                  "cnpj string, doc string, data_ingestao int")
    got = {r["regra"]: r["violacoes"] for r in
           load_violations(clean, "t", ("cnpj", "doc", "data_ingestao")).collect()}
    assert got == {"cnpj_nulo": 1, "data_ingestao_nula": 0, "chave_repetida": 0}


def test_rerun_completes_an_interrupted_run(spark, small_dir, scratch):
    from registrolake.sinks.append import append_monthly

    c, p = raw_tables(spark, small_dir)
    run_ts = "2026-01-01 00:00:00"
    clean = Warehouse(spark, os.path.join(scratch, "clean"))
    run_registry_job(clean, c, p, run_ts)
    # A stopped run: companies loaded, about half of the partner load and of the silver
    # company snapshot committed, nothing else.
    wh = Warehouse(spark, os.path.join(scratch, "stopped"))
    run_registry_job(wh, c, p, run_ts, stages=("bronze.empresas",))
    half = F.xxhash64("cnpj") < 0
    append_monthly(layers.bronze_partners(p, run_ts).where(half), wh.path("bronze.socios"))
    source = layers.bronze_as_of(wh.read("bronze.empresas"), run_ts)
    append_monthly(layers.silver_companies(source, run_ts).where(half),
                   wh.path("silver.empresas"))
    run_registry_job(wh, c, p, run_ts)
    for name in STAGES:
        a, b = wh.read(name), clean.read(name)
        assert a.count() == b.count(), name
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_read_layer_between_snapshots_takes_the_earlier(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch)
    c, p = raw_tables(spark, small_dir)
    run_registry_job(wh, c, p, "2025-07-01 00:00:00", stages=("bronze.empresas",
                                                              "silver.empresas"))
    run_registry_job(wh, c, p, "2026-01-01 00:00:00", stages=("bronze.empresas",
                                                              "silver.empresas"))
    got = read_layer(spark, wh.root, "silver.empresas", "2025-09-15 00:00:00",
                     ["cnpj", "data_processamento"])
    assert got.columns == ["cnpj", "data_processamento"]
    stamps = {r[0] for r in got.select(F.col("data_processamento").cast("string")).collect()}
    assert stamps == {"2025-07-01 00:00:00"}
    assert got.count() == wh.snapshot("silver.empresas", "2025-07-01 00:00:00").count()
