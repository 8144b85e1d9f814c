"""Who owns whom: reports over the links from companies to the companies that are their
partners."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrolake.operators.graph import strong_components
from registrolake.plans.reports import company_links
from registrolake.session import checkpoint_root

# Share of a company's influence that it passes on to its partners.
PASSED_ON = 0.85
# Greatest relative error of a score.
TOLERANCE = 5e-4
# Steps of influence between two checkpoints.
STEPS = 5


def circular_ownership(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Companies that own each other in a circle: ``circulo`` is the smallest cnpj of all that
    reach each other through partners, ``empresas`` their number."""
    circles = strong_components(company_links(companies, partners))
    sizes = circles.groupBy("component").agg(F.count(F.lit(1)).alias("empresas"))
    return circles.join(sizes, "component").select(
        F.col("node").alias("cnpj"), F.col("component").alias("circulo"), "empresas")


def company_influence(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Influence of every company: what reaches it when each company passes ``PASSED_ON`` of
    its score on to its partner companies in equal parts. Scores add up to 1.

    Every company starts with one unit, and only what moves on in a step is computed in the
    next, so companies without owners drop out at once and soon only circles are left. What
    companies without partner companies pass to all is the same for each, so scaling the
    sums to 1 accounts for it.
    """
    checkpoint_root(companies.sparkSession)
    links = company_links(companies, partners).where("a != b").checkpoint()
    parts = links.groupBy("a").agg(F.count(F.lit(1)).alias("parts"))
    links = links.join(parts, "a").select("a", "b", (F.lit(PASSED_ON) / F.col("parts")).alias("share")) \
        .checkpoint()
    moving = companies.select(F.col("cnpj").alias("node"), F.lit(1.0).alias("score"))
    passed = [moving]
    while True:
        steps = []
        for _ in range(STEPS):
            moving = links.join(moving, F.col("a") == F.col("node")).groupBy(F.col("b").alias("node")) \
                .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
            steps.append(moving.withColumn("step", F.lit(len(steps))))
        block = reduce(DataFrame.union, steps).checkpoint()
        passed.append(block.select("node", "score"))
        moving = block.where(F.col("step") == STEPS - 1).select("node", "score")
        # All that can still arrive anywhere; every company has a score of at least one.
        rest = (moving.agg(F.sum("score")).first()[0] or 0.0) * PASSED_ON / (1 - PASSED_ON)
        if rest <= TOLERANCE:
            break
    scores = reduce(DataFrame.union, passed).groupBy("node").agg(F.sum("score").alias("score")).checkpoint()
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select(F.col("node").alias("cnpj"), (F.col("score") / F.lit(total)).alias("influencia"))


def ultimate_owners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner rows that end the chains behind every company, with the fewest links to them.

    A partner that is itself a listed company is no end. Ways from a company are followed one
    link a round, each company reached once, so circles end. The result has a row per company
    and owner behind it, and grows with these.
    """
    checkpoint_root(companies.sparkSession)
    links = company_links(companies, partners).checkpoint()
    ids = companies.select("cnpj")
    entity = F.when(F.col("documento_socio").rlike("^[0-9]{14}$"),
                    F.substring("documento_socio", 1, 8))
    owners = (partners.join(ids, "cnpj", "left_semi").withColumn("entity", entity)
              .join(ids.select(F.col("cnpj").alias("entity")), "entity", "left_anti")
              .select(F.col("cnpj").alias("cnpj_final"), "documento_socio", "nome_socio"))
    ways = latest = links.where("a != b").select(
        F.col("a").alias("cnpj"), F.col("b").alias("cnpj_final"), F.lit(1).alias("passos")).checkpoint()
    while not latest.isEmpty():
        known = ways.select("cnpj", "cnpj_final")
        latest = (latest.join(links, F.col("cnpj_final") == F.col("a"))
                  .where(F.col("cnpj") != F.col("b"))
                  .select("cnpj", F.col("b").alias("cnpj_final"), F.col("passos") + 1).distinct()
                  .toDF("cnpj", "cnpj_final", "passos")
                  .join(known, ["cnpj", "cnpj_final"], "left_anti").checkpoint())
        ways = ways.union(latest)
    own = ids.select("cnpj", F.col("cnpj").alias("cnpj_final"), F.lit(0).alias("passos"))
    return own.union(ways).join(owners, "cnpj_final").select(
        "cnpj", "cnpj_final", "documento_socio", "nome_socio", "passos")
