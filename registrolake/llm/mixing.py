"""Mixing sources to target weights by budgets of words.

Every document gets a random but reproducible key. In key order within its source, the
running total of sizes tells which documents fit the source's budget; a budget larger
than the source takes whole epochs of it first and cuts the last one. The document at the end of
a budget is cut there, so every source takes its budget to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from registrolake.llm.prefix import running_totals, uniform_key
from registrolake.session import stored_copy
from registrolake.sources.tables import read_table

SEED = 29
# No source is repeated more often than this.
MAX_EPOCHS = 3
# Weights of the sources in code-point order, repeating.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def count_words(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight`` to a table of sources: ``cycle``, repeating, in code-point order
    with the null source last. One row per source is ordered in one task."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in cycle])
    return sources.withColumn("weight", F.get(weights, place % len(cycle)))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the budget of each source, to rows of source, source_size, weight.

    The budgets add up to the size of all sources and follow the weights, but none
    exceeds ``max_epochs`` times its source; what is cut off goes to the others by
    weight. With sources ordered by the level (budget per unit of weight) at which they
    reach their limit, taking the first ones at their limit leaves a level for the rest.
    That level rises as long as the next source would exceed its limit and falls from
    then on, so the highest one is right.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every = W.partitionBy()
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every)
             - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) \
        / F.sum("weight").over(order.rowsBetween(W.currentRow, W.unboundedFollowing))
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(every))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight")))
            .drop("_level"))


def plan_mix(docs: DataFrame, size: str, weigh=cyclic_weights, source: str = "source",
             identity: tuple[str, ...] = ("doc_id",), seed: int = SEED,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` (how often the mix takes a row whole) and
    ``part`` (what it takes of the row besides, less than its size).

    ``weigh`` adds ``weight`` to the table of sources. Only the document at the end of a
    budget has a part, so each source takes its target, rounded to a whole number.
    ``identity`` names the columns that the random
    order hashes; rows equal in all of them are taken in any order. Empty documents cost
    nothing and are taken once per begun epoch. Null sources are one source.
    """
    n_rows = docs.count()
    keyed = docs.withColumn("_key", uniform_key(seed, *identity))
    placed = running_totals(keyed, [source], "_key", [F.col(c) for c in identity],
                            {"_taken": size}, n_rows)
    sources = weigh(docs.groupBy(F.col(source).alias("source"))
                    .agg(F.sum(size).alias("source_size")))
    budgets = source_targets(sources, max_epochs).select(
        F.struct("source").alias("_budget_of"), "source_size", "target")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    left = F.col("target") - epochs * F.col("source_size")
    room = F.round(left).cast("long") - F.col("_taken")
    whole = (room > 0) & (room >= F.col(size))
    return (placed.join(budgets, F.struct(F.col(source).alias("source")) == F.col("_budget_of"))
            .withColumns({"copies": (epochs + whole.cast("int")).cast("int"),
                          "part": F.when(whole, 0).otherwise(F.greatest(room, F.lit(0)))})
            .drop("_key", "_taken", "_taken_of_group", "_budget_of"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    return F.array_join(F.slice(words, F.lit(1), n), "")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, columns unchanged. At
    most one document per source comes with only the beginning of its ``text``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(row.alias("row"), F.col("source"), F.col("doc_id"),
                         count_words(F.col("text")).alias("size"))
    part = F.col("part").cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), F.col("copies")),
                      F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    cut = F.when(F.col("words") > 0, first_words(F.col("row.text"), F.col("words"))) \
        .otherwise(F.col("row.text"))
    return (plan_mix(packed, "size").withColumn("words", F.explode(copies))
            .select(F.col("row").withField("text", cut).alias("row")).select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target.

    Sources weigh 5, 2, 1, repeating, in code-point order; the mix has as many words as
    all documents together and repeats no source more than three times.
    """
    sizes = stored_copy(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    return plan_mix(sizes, "size").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies") + F.col("part")).alias("taken"))
