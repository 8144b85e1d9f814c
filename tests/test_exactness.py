"""Cases in which a shortcut could give old or partial results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from registrolake.plans import jobs
from registrolake.plans.warehouse import (
    Warehouse, build_silver_companies, load_bronze_companies, run_registry_job,
)
from registrolake.schemas import COMPANY_LAYOUT
from registrolake.sinks.append import LoadRejected
from registrolake.sources.delimited import read_delimited_files
from registrolake.sources.tables import read_table

JANUARY, FEBRUARY, MARCH = (f"2025-0{m}-02 03:00:00" for m in (1, 2, 3))


@pytest.fixture()
def company(spark, small_dir):
    """One company record under made-up names."""
    row = read_table(spark, small_dir, "empresas_brutas").where(
        "cod_porte = '03' AND capital_social RLIKE '^[0-9]+,[0-9]+$'").limit(1)
    return lambda name, line=1: row.withColumn("razao_social", F.lit(name)).withColumn(
        "linha", F.lit(line).cast("bigint"))


def names(wh, run_ts):
    return [r["razao_social"] for r in wh.snapshot("silver.empresas", run_ts).collect()]


def test_a_late_earlier_load_wins_from_the_next_snapshot(spark, company, scratch):
    wh = Warehouse(spark, scratch)
    load_bronze_companies(wh, company("FROM FEBRUARY"), FEBRUARY)
    build_silver_companies(wh, FEBRUARY)
    load_bronze_companies(wh, company("FROM JANUARY"), JANUARY)
    build_silver_companies(wh, FEBRUARY)
    build_silver_companies(wh, MARCH)
    assert names(wh, MARCH) == ["FROM JANUARY"]


def test_a_keep_last_snapshot_is_no_base(spark, company, scratch):
    wh = Warehouse(spark, scratch)
    load_bronze_companies(wh, company("FIRST").union(company("LAST", 2)), JANUARY)
    build_silver_companies(wh, FEBRUARY, keep="last")
    build_silver_companies(wh, MARCH)
    assert names(wh, FEBRUARY) == ["LAST"] and names(wh, MARCH) == ["FIRST"]


def test_the_first_failed_stage_stops_the_run(spark, small_dir, company, scratch):
    wh = Warehouse(spark, scratch)
    bad = company("X").withColumn("cnpj", F.lit("NA"))
    with pytest.raises(LoadRejected):
        run_registry_job(wh, bad, read_table(spark, small_dir, "socios_brutos"), JANUARY)
    assert not os.path.exists(wh.path("bronze.socios"))


def test_new_input_is_seen(spark, small_dir, company, scratch):
    for name in ("empresas_brutas", "socios_brutos", "execucoes"):
        read_table(spark, small_dir, name).limit(20).write.parquet(f"{scratch}/{name}.parquet")
    before = jobs.run_gold_companies(spark, scratch).count()
    company("ADDED").withColumn("cnpj", F.lit("12345678")).write.mode("append").parquet(
        f"{scratch}/empresas_brutas.parquet")
    assert jobs.run_gold_companies(spark, scratch).count() == before + 1


def test_record_numbers_do_not_depend_on_splits(spark, scratch):
    path = os.path.join(scratch, "K1.CSV")
    with open(path, "w", encoding="iso-8859-1") as out:
        out.writelines(f'"{i:08d}";"N {i}";"2062";"49";"1,00";"01";""\n' for i in range(1, 5001))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for split in ("10k", "64k", "10m"):
            spark.conf.set(size, split)
            rows = read_delimited_files(spark, path, COMPANY_LAYOUT)
            wrong = rows.where(F.col("cnpj").cast("bigint") != F.col("linha"))
            assert rows.count() == 5000 and wrong.count() == 0, split
    finally:
        spark.conf.set(size, before)
