"""Layer tables declared in the catalog over the stored folders."""

from __future__ import annotations

import datetime as dt
import os

from registrolake.plans.jobs import run_create_layer_tables
from registrolake.plans.warehouse import Warehouse, run_registry_job
from registrolake.schemas import LAYER_TABLES, create_layer_tables, refresh_layer_tables
from registrolake.sources.tables import read_table


def test_layer_tables_read_what_the_jobs_wrote(spark, small_dir, scratch):
    root = os.path.join(scratch, "warehouse")
    assert create_layer_tables(spark, root) == list(LAYER_TABLES)
    wh = Warehouse(spark, root)
    counts = run_registry_job(wh, read_table(spark, small_dir, "empresas_brutas"),
                              read_table(spark, small_dir, "socios_brutos"),
                              "2026-01-01 00:00:00")
    refresh_layer_tables(spark)
    for stage in counts:
        assert spark.table(stage.etapa).count() == stage.linhas_gravadas
    partitions = spark.sql("SHOW PARTITIONS gold.empresas").collect()
    assert [r[0] for r in partitions] == ["ano_mes=2026_01"]
    comment = spark.sql("DESCRIBE TABLE EXTENDED gold.empresas").where("col_name = 'Comment'")
    assert "dados de empresas" in comment.first()["data_type"]
    report = spark.table("gold.relatorio")
    assert report.columns == ["cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo",
                              "data_analise"]
    assert report.count() == counts[-1].linhas_gravadas
    spark.sql("DROP VIEW gold.relatorio")
    for name in LAYER_TABLES:
        spark.sql(f"DROP TABLE {name}")


def test_inserted_partner_gets_a_stamp_and_tables_keep_rows(spark, scratch):
    create_layer_tables(spark, scratch, "own_")
    before = dt.datetime.now()
    # A made-up partner row.
    spark.sql("INSERT INTO own_bronze.socios (cnpj, nome_socio, ano_mes) "
              "VALUES ('00000001', 'FULANO', '2026_01')")
    create_layer_tables(spark, scratch, "own_")
    row = spark.table("own_bronze.socios").first()
    assert row["nome_socio"] == "FULANO"
    assert before - dt.timedelta(days=1) < row["data_ingestao"] < before + dt.timedelta(days=1)
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP SCHEMA own_{layer} CASCADE")


def test_data_dictionary(spark, small_dir):
    rows = run_create_layer_tables(spark, small_dir).collect()
    assert len(rows) == 43 == len({(r["tabela"], r["coluna"]) for r in rows})
    by_column = {(r["tabela"], r["coluna"]): r for r in rows}
    assert by_column["silver.empresas", "capital_social"]["tipo"] == "decimal(18,2)"
    assert "CNPJ" in by_column["gold.empresas", "cnpj"]["comentario"]
    stamps = ("cnpj", "data_ingestao", "data_processamento", "data_analise")
    assert all(r["nulos"] == 0 for r in rows if r["coluna"] in stamps)
    dates = read_table(spark, small_dir, "socios_brutos").count()
    assert 0 < by_column["bronze.socios", "data_entrada_sociedade"]["nulos"] < dates
