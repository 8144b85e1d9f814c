"""Streaming bronze ingestion: result independent of batching, restarts lose and repeat
nothing."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from registrolake.plans import layers
from registrolake.plans.jobs import run_streaming_report_history, run_unpaired_deliveries
from registrolake.plans.warehouse import Warehouse
from registrolake.sources.tables import read_table
from registrolake.streaming.bronze import (
    HISTORY, UPDATES, current_report, stream_bronze_companies, stream_bronze_partners,
    stream_registry_report, stream_report_history,
)


def land(raw, folder, name, months):
    part = raw.where(F.date_format("recebido_em", "yyyy_MM").isin(months))
    tmp = os.path.join(folder, f"_{name}")
    part.coalesce(1).write.mode("overwrite").parquet(tmp)
    written = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.replace(os.path.join(tmp, written[0]), os.path.join(folder, f"{name}.parquet"))


def test_partner_stream_restart(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "socios_brutos")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    months = sorted(r[0] for r in raw.select(F.date_format("recebido_em", "yyyy_MM"))
                    .distinct().collect())
    half = len(months) // 2
    target, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "cp")
    land(raw, landing, "socios_brutos_a", months[:half])
    stream_bronze_partners(spark, landing, target, checkpoint, max_files_per_trigger=1) \
        .awaitTermination()
    land(raw, landing, "socios_brutos_b", months[half:])
    for _ in range(2):
        stream_bronze_partners(spark, landing, target, checkpoint, max_files_per_trigger=1) \
            .awaitTermination()
    stored = spark.read.parquet(target).drop("ano_mes")
    expected = layers.bronze_partners(raw.withColumn("data_ingestao", F.col("recebido_em")), None) \
        .drop("ano_mes")
    stored = stored.select(*expected.columns)
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_company_stream_matches_batch(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "empresas_brutas")
    target, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "cp")
    stream_bronze_companies(spark, small_dir, target, checkpoint).awaitTermination()
    stream_bronze_companies(spark, small_dir, target, checkpoint).awaitTermination()
    stored = spark.read.parquet(target)
    expected = layers.bronze_companies(raw.withColumn("data_ingestao", F.col("recebido_em")), None)
    stored = stored.select(*expected.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_report_stream_stays_current_and_restarts(spark, small_dir, scratch):
    from registrolake.plans.warehouse import Warehouse
    from registrolake.streaming.bronze import stream_registry_report

    c = read_table(spark, small_dir, "empresas_brutas")
    p = read_table(spark, small_dir, "socios_brutos")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    months = sorted(r[0] for r in c.select(F.date_format("recebido_em", "yyyy_MM"))
                    .distinct().collect())
    half = len(months) // 2
    root, checkpoint = os.path.join(scratch, "wh"), os.path.join(scratch, "cp")
    wh = Warehouse(spark, root)
    # Later half first: the second landing holds older rows, as a late file would.
    land(c, landing, "empresas_brutas_b", months[half:])
    land(p, landing, "socios_brutos_b", months[half:])
    stream_registry_report(spark, landing, root, checkpoint).awaitTermination()
    land(c, landing, "empresas_brutas_a", months[:half])
    land(p, landing, "socios_brutos_a", months[:half])
    for _ in range(2):
        stream_registry_report(spark, landing, root, checkpoint).awaitTermination()
    current = layers.registry_report(wh.latest("gold.empresas", "9999-12-31 23:59:59"))
    bc = layers.bronze_companies(c.withColumn("data_ingestao", F.col("recebido_em")), None)
    bp = layers.bronze_partners(p.withColumn("data_ingestao", F.col("recebido_em")), None)
    run_ts = "2026-01-01 00:00:00"
    expected = layers.registry_report(layers.gold_companies(
        layers.silver_companies(bc, run_ts), layers.silver_partners(bp, run_ts), run_ts))
    assert current.exceptAll(expected).isEmpty() and expected.exceptAll(current).isEmpty()


def test_running_report_writes_only_named_companies(spark, small_dir, scratch):
    """A running report stream on top of a stored report: each micro-batch appends rows of the
    companies that it names, and the report is that of all records."""
    c = read_table(spark, small_dir, "empresas_brutas")
    p = read_table(spark, small_dir, "socios_brutos")
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    os.makedirs(landing)
    months = sorted(r[0] for r in c.select(F.date_format("recebido_em", "yyyy_MM"))
                    .distinct().collect())
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    land(c, landing, "empresas_brutas_a", months[:-3])
    land(p, landing, "socios_brutos_a", months[:-3])
    stream_registry_report(spark, landing, wh.root, checkpoint)
    last = F.date_format("recebido_em", "yyyy_MM").isin(months[-3:])
    named = c.where(last).select("cnpj").union(p.where(last).select("cnpj")).distinct().count()
    query = stream_registry_report(spark, landing, wh.root, checkpoint, available_now=False)
    try:
        land(c, landing, "empresas_brutas_b", months[-3:])
        land(p, landing, "socios_brutos_b", months[-3:])
        query.processAllAvailable()
        # The newest delivery of partners waits until a later one lands.
        late = p.orderBy(F.desc("recebido_em")).limit(1).selectExpr(
            "* EXCEPT (recebido_em)", "recebido_em + INTERVAL 40 DAYS AS recebido_em")
        late.select(*p.columns).coalesce(1).write.parquet(os.path.join(landing, "socios_brutos_c.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    updated = wh.read(UPDATES).select("cnpj").distinct().count()
    assert 0 < updated <= named < c.select("cnpj").distinct().count() / 2
    assert wh.read("gold.empresas").select("data_analise").distinct().count() == 1
    run_ts = "2026-01-01 00:00:00"
    bc = layers.bronze_companies(c.withColumn("data_ingestao", F.col("recebido_em")), None)
    bp = layers.bronze_partners(p.withColumn("data_ingestao", F.col("recebido_em")), None)
    expected = layers.registry_report(layers.gold_companies(
        layers.silver_companies(bc, run_ts), layers.silver_partners(bp, run_ts), run_ts))
    current = current_report(wh)
    assert current.exceptAll(expected).isEmpty() and expected.exceptAll(current).isEmpty()


def test_blank_cnpj_is_a_value_as_in_a_batch(spark, small_dir, scratch):
    for table, load in (("empresas_brutas", stream_bronze_companies),
                        ("socios_brutos", stream_bronze_partners)):
        landing, target = os.path.join(scratch, table), os.path.join(scratch, f"{table}_bronze")
        # Made up: the given records all have an id.
        raw = read_table(spark, small_dir, table).limit(1).withColumn("cnpj", F.lit(" "))
        raw.write.parquet(f"{landing}/{table}.parquet")
        load(spark, landing, target, os.path.join(scratch, f"{table}_cp"))
        assert [r["cnpj"] for r in spark.read.parquet(target).collect()] == [""]


def test_running_company_stream_processes_new_files(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "empresas_brutas")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    months = sorted(r[0] for r in raw.select(F.date_format("recebido_em", "yyyy_MM"))
                    .distinct().collect())
    land(raw, landing, "empresas_brutas_a", months[:3])
    target, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "cp")
    query = stream_bronze_companies(spark, landing, target, checkpoint,
                                    available_now=False, every="1 second")
    try:
        query.processAllAvailable()
        land(raw, landing, "empresas_brutas_b", months[3:])
        query.processAllAvailable()
    finally:
        query.stop()
    stored = spark.read.parquet(target)
    expected = layers.bronze_companies(raw.withColumn("data_ingestao", F.col("recebido_em")), None)
    stored = stored.select(*expected.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_tables_stored_as_folders_are_streamed(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    raw = {n: read_table(spark, small_dir, n) for n in ("empresas_brutas", "socios_brutos")}
    for name, table in raw.items():
        table.repartition(3).write.parquet(os.path.join(landing, f"{name}.parquet"))
    companies, partners = os.path.join(scratch, "c"), os.path.join(scratch, "p")
    stream_bronze_companies(spark, landing, companies, os.path.join(scratch, "cc"))
    stream_bronze_partners(spark, landing, partners, os.path.join(scratch, "cp"),
                           max_files_per_trigger=1)
    assert spark.read.parquet(companies).count() == raw["empresas_brutas"].count()
    expected = layers.bronze_partners(
        raw["socios_brutos"].withColumn("data_ingestao", F.col("recebido_em")), None)
    stored = spark.read.parquet(partners).select(*expected.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


@pytest.mark.parametrize("first", [0, 1])
def test_delivery_in_two_files_keeps_its_first_row(spark, small_dir, scratch, first):
    """One delivery with a repeated document, cut in two files that arrive in either order."""
    row = read_table(spark, small_dir, "socios_brutos").where(
        "documento_socio LIKE '***%' AND tipo_socio = '2'").limit(1)
    halves = [row.withColumn("linha", F.lit(n).cast("bigint")).withColumn("nome_socio", F.lit(name))
              for n, name in ((1, "FIRST"), (2, "SECOND"))]
    landing = os.path.join(scratch, "landing")
    for i in (first, 1 - first):
        halves[i].coalesce(1).write.mode("append").parquet(f"{landing}/socios_brutos.parquet")
        time.sleep(1.1)     # files are taken in the order of their modification times
    target = os.path.join(scratch, "bronze")
    stream_bronze_partners(spark, landing, target, os.path.join(scratch, "cp"), max_files_per_trigger=1)
    assert [r["nome_socio"] for r in spark.read.parquet(target).collect()] == ["FIRST"]


def test_record_without_cnpj_fails_the_stream(spark, small_dir, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    raw = read_table(spark, small_dir, "empresas_brutas").limit(20)
    raw.withColumn("cnpj", F.when(F.col("linha") == F.lit(raw.first()["linha"]), "NA").otherwise(F.col("cnpj"))) \
        .write.parquet(f"{landing}/empresas_brutas.parquet")
    with pytest.raises(Exception, match="cnpj_nulo"):
        stream_bronze_companies(spark, landing, target, os.path.join(scratch, "cp"))
    assert not os.path.exists(target)


def test_report_history_across_a_restart(spark, small_dir, scratch):
    """Deliveries landed in two parts give the changes of a single run, each once; a record
    older than the recorded changes fails the stream."""
    raw = {n: read_table(spark, small_dir, n) for n in ("empresas_brutas", "socios_brutos")}
    landing = os.path.join(scratch, "landing")
    root, checkpoint = os.path.join(scratch, "wh"), os.path.join(scratch, "cp")
    os.makedirs(landing)
    months = sorted(r[0] for r in raw["empresas_brutas"].select(
        F.date_format("recebido_em", "yyyy_MM")).union(raw["socios_brutos"].select(
            F.date_format("recebido_em", "yyyy_MM"))).distinct().collect())
    half = len(months) // 2
    for part, landed in (("a", months[:half]), ("b", months[half:])):
        for name, table in raw.items():
            land(table, landing, f"{name}_{part}", landed)
        for _ in range(2):
            stream_report_history(spark, landing, root, checkpoint, max_files_per_trigger=1)
    stored = Warehouse(spark, root).read(HISTORY)
    expected = run_streaming_report_history(spark, small_dir)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    land(raw["empresas_brutas"], landing, "empresas_brutas_late", months[:1])
    with pytest.raises(Exception, match="landed after"):
        stream_report_history(spark, landing, root, checkpoint)
