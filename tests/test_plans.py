"""Physical plans: JVM-only layer plans, pruned snapshot reads, work reduced before
shuffles, and a hot company that never lands whole in one task."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from registrolake.operators.relational import attach_partners, dedup_keep_first, partner_summary
from registrolake.plans import layers
from registrolake.plans.warehouse import (
    Warehouse, first_companies, first_partners, gold_snapshots, partner_history, run_registry_job,
    silver_company_snapshots, silver_partner_snapshots,
)
from registrolake.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layer_plans_stay_in_the_jvm(spark, small_dir):
    run = layers.registry_run(read_table(spark, small_dir, "empresas_brutas"),
                              read_table(spark, small_dir, "socios_brutos"),
                              "2026-01-01 00:00:00")
    for name, df in run.items():
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_snapshot_reads_prune_to_one_partition(spark, small_dir, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    c = read_table(spark, small_dir, "empresas_brutas")
    p = read_table(spark, small_dir, "socios_brutos")
    run_registry_job(wh, c, p, "2025-12-31 23:59:59")
    run_registry_job(wh, c, p, "2026-01-01 00:00:00")
    snapshot = wh.snapshot("gold.empresas", "2026-01-01 00:00:00").select("cnpj")
    text = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano_mes" in text and "2026_01" in text
    assert "ReadSchema: struct<cnpj:string,data_analise:timestamp_ntz>" in text
    assert snapshot.count() == wh.read("gold.empresas").count() // 2


def skewed_partners(spark, rows=30000):
    # Made-up partners: one company holds a third of all rows.
    hot = spark.range(rows // 3).select(F.lit("99999001").alias("cnpj"),
                                        F.concat(F.lit("DOC"), F.col("id").cast("string"))
                                        .alias("documento_socio"),
                                        F.lit("PERU").alias("pais"),
                                        F.lit("SOCIO").alias("nome_socio"))
    cold = spark.range(rows - rows // 3).select(
        F.lpad((F.col("id") % 5000).cast("string"), 8, "0").alias("cnpj"),
        F.concat(F.lit("D"), F.col("id").cast("string")).alias("documento_socio"),
        F.lit("BRASIL").alias("pais"), F.lit("SOCIO").alias("nome_socio"))
    return hot.unionByName(cold).repartition(8)


def test_hot_company_is_reduced_before_the_shuffle(spark):
    partners = skewed_partners(spark)
    summary = partner_summary(partners)
    text = plan_text(summary)
    assert text.index("HashAggregate") < text.rindex("Exchange") or "partial" in text.lower()
    hot = summary.where("cnpj = '99999001'").first()
    assert hot["total_socios"] == 10000 and hot["algum_estrangeiro"] is True
    deduped = dedup_keep_first(partners, ("cnpj",), ("documento_socio",))
    assert "WindowGroupLimit" in plan_text(deduped)
    assert deduped.count() == 5001


def test_attach_partners_keeps_every_row_of_a_hot_company(spark):
    partners = skewed_partners(spark)
    companies = partners.select("cnpj").distinct().withColumn("razao_social", F.lit("X")) \
        .unionByName(spark.createDataFrame([("77777777", "SEM SOCIOS")], "cnpj string, "
                                                                          "razao_social string"))
    joined = attach_partners(companies, partners)
    assert joined.count() == 30000 + 1
    assert joined.where("cnpj = '99999001'").count() == 10000
    assert joined.where("documento_socio IS NULL").select("cnpj").first()[0] == "77777777"


def test_hot_company_is_split_in_the_join(spark):
    partners = skewed_partners(spark)
    companies = spark.range(5001).select(
        F.when(F.col("id") == 5000, "99999001").otherwise(F.lpad(F.col("id").cast("string"), 8, "0"))
        .alias("cnpj"), F.lit("X").alias("razao_social"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        joined = attach_partners(companies, partners)
        assert len(joined.collect()) == 30000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_are_copied_into_snapshots_without_a_shuffle(spark, small_dir):
    loaded, later = "2026-01-01 00:00:00", "2026-02-01 00:00:00"
    run = layers.registry_run(read_table(spark, small_dir, "empresas_brutas"),
                              read_table(spark, small_dir, "socios_brutos"), loaded)
    companies, partners = first_companies(run["bronze.empresas"]), first_partners(run["bronze.socios"])
    stamps = [loaded, later]
    gold = gold_snapshots(partner_history(companies, partners), stamps)
    for df in (silver_company_snapshots(companies, stamps), silver_partner_snapshots(partners, stamps), gold):
        assert "Exchange" not in plan_text(df) and "Sort" not in plan_text(df)
    first = gold.where(f"data_analise = timestamp_ntz'{loaded}'")
    assert first.exceptAll(run["gold.empresas"]).isEmpty() and first.count() == run["gold.empresas"].count()
    assert gold.count() == 2 * first.count()
