"""Company groups, indirect foreign partners and company history against plain versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from registrolake.plans import jobs
from registrolake.plans.reports import company_history, company_links


def test_groups_and_indirect_partners(spark, small_dir):
    companies = jobs.run_silver_companies(spark, small_dir)
    partners = jobs.run_silver_partners(spark, small_dir)
    flagged = {r["cnpj"] for r in jobs.run_gold_companies(spark, small_dir).where(
        "flag_socio_estrangeiro").collect()}
    ids = {r["cnpj"] for r in companies.collect()}
    links = {(r["cnpj"], r["documento_socio"][:8]) for r in partners.collect()
             if len(r["documento_socio"]) == 14 and r["documento_socio"].isdigit()}
    links = {(a, b) for a, b in links if a in ids and b in ids}
    assert links and {tuple(r) for r in company_links(companies, partners).collect()} == links

    group = {c: c for c in ids}
    steps = dict.fromkeys(flagged, 0)
    for _ in range(len(ids)):
        before = dict(group), dict(steps)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
            if b in steps:
                steps[a] = min(steps.get(a, len(ids)), steps[b] + 1)
        if before == (group, steps):
            break
    sizes = {g: sum(x == g for x in group.values()) for g in set(group.values())}
    assert {tuple(r) for r in jobs.run_company_groups(spark, small_dir).collect()} == {
        (c, g, sizes[g]) for c, g in group.items()}
    assert {tuple(r) for r in jobs.run_indirect_foreign_partners(spark, small_dir).collect()} == set(
        steps.items())


def test_history_has_no_gaps_and_ends_with_the_latest_listing(spark, small_dir):
    history = company_history(jobs.run_bronze_companies(spark, small_dir))
    rows = sorted(history.collect(), key=lambda r: (r["cnpj"], r["valido_de"]))
    for row, after in zip(rows, rows[1:] + [None]):
        same = after is not None and after["cnpj"] == row["cnpj"]
        assert row["valido_ate"] == (after["valido_de"] if same else None)
        assert not same or row[3:] != after[3:]
    columns = ["cnpj", "razao_social", "natureza_juridica", "capital_social", "cod_porte"]
    current = history.where(F.col("valido_ate").isNull()).select(*columns)
    latest = jobs.run_silver_companies_keep_last(spark, small_dir).select(*columns)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()
