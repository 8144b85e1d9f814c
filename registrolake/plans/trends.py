"""Reports on how the registry and its releases change over time, and on odd amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from registrolake.functions.codes import decode_size
from registrolake.functions.text import null_tokens
from registrolake.plans.reports import company_history, release_month
from registrolake.schemas import COMPANY_LAYOUT, PARTNER_LAYOUT

# A field is reported when it is missing this many times as often as before.
DRIFT_FACTOR = 2
# Capital is reported when it is this many times the median of its peers.
OUTLIER_FACTOR = 100
# Relative rank error of the first look for a median.
_ACCURACY = 10_000


def release_drift(raw_companies: DataFrame, raw_partners: DataFrame,
                  factor: int = DRIFT_FACTOR) -> DataFrame:
    """Completeness of every field of every monthly release.

    ``alerta`` marks a field that is missing more than ``factor`` times as often as in all
    earlier months of its table together; the first month has none. Values are counted per
    release first, so frequent ones shrink before they are shuffled.
    """
    def profile(raw: DataFrame, table: str, layout: tuple[str, ...]) -> DataFrame:
        field = F.explode(F.array(*[F.struct(F.lit(c).alias("campo"), null_tokens(c).alias("valor"))
                                    for c in layout]))
        values = (raw.withColumn("mes_lote", release_month()).where(F.col("mes_lote").isNotNull())
                  .select("mes_lote", field.alias("f")).groupBy("mes_lote", "f.campo", "f.valor")
                  .agg(F.count(F.lit(1)).alias("n")))
        missing = F.col("valor").isNull()
        return values.groupBy("mes_lote", "campo").agg(
            F.lit(table).alias("tabela"), F.sum("n").alias("linhas"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("ausentes"),
            F.count("valor").alias("distintos"))

    profiles = profile(raw_companies, "empresas", COMPANY_LAYOUT).unionByName(
        profile(raw_partners, "socios", PARTNER_LAYOUT))
    # One row per field and month.
    before = W.partitionBy("tabela", "campo").orderBy("mes_lote") \
        .rowsBetween(W.unboundedPreceding, -1)

    def exact(column) -> F.Column:
        return column.cast("decimal(19,0)")

    # Fractions are compared by their cross products.
    alert = exact(F.col("ausentes")) * exact(F.sum("linhas").over(before)) \
        > exact(F.sum("ausentes").over(before) * factor) * exact(F.col("linhas"))
    return profiles.select("tabela", "mes_lote", "campo", "linhas", "ausentes", "distintos",
                           F.coalesce(alert, F.lit(False)).alias("alerta"))


def registry_timeline(bronze_companies: DataFrame, runs: DataFrame) -> DataFrame:
    """Companies, capital, newcomers and moves between size classes at every run time.

    Each version of a company counts from the first run at which it is valid until the one
    where another takes over, so it adds one gain and one loss; their running totals over the
    schedule, which has a row per run, give all counts. No version is copied per run.
    """
    times = [r["t"] for r in runs.select(F.col("run_ts").cast("string").alias("t"))
             .where("t IS NOT NULL").distinct().orderBy("t").collect()]
    schedule = F.array(*[F.lit(t) for t in times]).cast("array<timestamp_ntz>")

    def runs_before(moment: str) -> F.Column:
        return F.size(F.filter(schedule, lambda run: run < F.col(moment)))

    versions = (company_history(bronze_companies)
                .select("cnpj", decode_size("cod_porte").alias("porte_descricao"), "capital_social",
                        runs_before("valido_de").alias("primeira"),
                        F.when(F.col("valido_ate").isNull(), len(times))
                        .otherwise(runs_before("valido_ate")).alias("fim"))
                .where(F.col("primeira") < F.col("fim")))
    previous = F.lag("porte_descricao").over(W.partitionBy("cnpj").orderBy("primeira"))
    versions = versions.withColumn("antes", previous)

    def change(place: str, sign: int, new, moved) -> F.Column:
        return F.struct(F.col(place).alias("run"), F.lit(sign).alias("n"),
                        (F.col("capital_social") * sign).cast("decimal(19,2)").alias("capital"),
                        new.cast("int").alias("nova"), moved.cast("int").alias("migrada"))

    moved = F.coalesce(F.col("antes") != F.col("porte_descricao"), F.lit(False))
    changes = versions.select("porte_descricao", F.explode(F.array(
        change("primeira", 1, F.col("antes").isNull(), moved),
        change("fim", -1, F.lit(False), F.lit(False)))).alias("c"))
    per_run = changes.groupBy("porte_descricao", "c.run").agg(
        F.sum("c.n").alias("n"), F.sum("c.capital").alias("capital"),
        F.sum("c.nova").alias("novas"), F.sum("c.migrada").alias("migradas"))
    every = (per_run.select("porte_descricao").distinct()
             .select("porte_descricao", F.posexplode(schedule).alias("run", "run_ts")))
    so_far = W.partitionBy("porte_descricao").orderBy("run")
    return (every.join(per_run, ["porte_descricao", "run"], "left")
            .select("run_ts", "porte_descricao", F.sum("n").over(so_far).alias("empresas"),
                    F.sum("capital").over(so_far).cast("decimal(28,2)").alias("capital_total"),
                    F.coalesce("novas", F.lit(0)).alias("novas"),
                    F.coalesce("migradas", F.lit(0)).alias("migradas"))
            .where(F.col("empresas") > 0))


def lower_medians(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """The exact lower median of ``value`` per group (nulls equal), with the group's size.

    Estimated percentiles enclose the median between two close values. Only distinct values
    between them are then put in order, so a group that holds most rows needs no large sort.
    """
    step = 2 / _ACCURACY
    near = [F.lit(0.5 - step), F.lit(0.5 + step)]
    key = F.struct(*group)
    bounds = values.groupBy(key.alias("of")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, F.array(*near), _ACCURACY).alias("near"))
    placed = values.select(key.alias("group"), F.col(value).alias("value")).join(
        bounds, F.col("group") == F.col("of"))
    inside = F.col("value") >= F.col("near")[0]
    counted = (placed.where(F.col("value") <= F.col("near")[1])
               .groupBy("group", "n", F.when(inside, F.col("value")).alias("value"))
               .agg(F.count(F.lit(1)).alias("rows")))
    # The null value stands for all below and comes first.
    up_to = F.sum("rows").over(W.partitionBy("group").orderBy("value"))
    return (counted.withColumn("up_to", up_to)
            .where((F.col("up_to") >= F.ceil(F.col("n") / 2)) & F.col("value").isNotNull())
            .groupBy("group", "n").agg(F.min("value").alias("median"))
            .select("group.*", "median", "n"))


def capital_outliers(silver_companies: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Companies with more than ``factor`` times the median capital of their peers: all with
    the same legal form and size class and some capital."""
    group = ["natureza_juridica", "porte_descricao"]
    peers = silver_companies.where(F.col("capital_social") > 0)
    medians = lower_medians(peers, group, "capital_social")
    medians = medians.select(F.struct(*group).alias("of"), F.col("median").alias("mediana_pares"),
                             F.col("n").alias("pares"))
    return (peers.join(medians, F.struct(*group) == F.col("of"))
            .where(F.col("capital_social") > F.col("mediana_pares") * factor)
            .select("cnpj", *group, "capital_social", "mediana_pares", "pares"))
