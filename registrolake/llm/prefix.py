"""Exact running totals over rows in random order, without a task per group.

Ranks and prefix sums within a group need all its rows in order. Here the order key is a
number spread evenly over [0, 1), so it is cut into equal intervals: every task orders
one short interval of one group, and the totals of the intervals before it, one row per
interval, are added. A group that holds a third of all rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Rows that one interval holds on average when a group has all rows.
ROWS_PER_INTERVAL = 2_000


def uniform_key(seed: int, *columns: str | Column) -> Column:
    """A reproducible number in [0, 1) for the values of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def running_totals(df: DataFrame, group: list[str], key: str, ties: list[Column],
                   totals: dict[str, str | None], n_rows: int,
                   rows_per_interval: int = ROWS_PER_INTERVAL) -> DataFrame:
    """Add totals over the earlier rows of each row's group, in the order of ``key``.

    ``totals`` names each new column and the column that it adds up (``None`` counts
    rows); ``<name>_of_group`` gets the total of the whole group. ``key`` lies in [0, 1);
    ``ties`` order rows of equal key. ``n_rows`` is the number of rows, which fixes how
    finely the key is cut; it changes the work per task, never the result. Null group
    values form a group of their own.
    """
    n_intervals = max(1, -(-n_rows // rows_per_interval))
    cut = F.least(F.floor(F.col(key) * n_intervals), F.lit(n_intervals - 1)).cast("int")
    # Structs with equal fields are equal even where a field is null.
    placed = df.withColumn("_at", F.struct(F.struct(F.lit(0), *group).alias("group"),
                                           cut.alias("interval")))
    amount = {name: F.lit(1) if column is None else F.col(column)
              for name, column in totals.items()}
    per_interval = placed.groupBy(F.col("_at").alias("_of")).agg(
        *[F.sum(value).cast("long").alias(f"_{name}") for name, value in amount.items()])
    whole = W.partitionBy("_of.group")
    before = whole.orderBy("_of.interval").rowsBetween(W.unboundedPreceding, -1)
    offsets = per_interval.select(
        "_of", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_before_{name}")
                 for name in totals],
        *[F.sum(f"_{name}").over(whole).alias(f"{name}_of_group") for name in totals])
    inside = W.partitionBy("_at").orderBy(key, *ties).rowsBetween(W.unboundedPreceding, -1)
    return (placed.join(offsets, F.col("_at") == F.col("_of"))
            .withColumns({name: F.col(f"_before_{name}")
                          + F.coalesce(F.sum(value).over(inside), F.lit(0))
                          for name, value in amount.items()})
            .drop("_at", "_of", *[f"_before_{name}" for name in totals]))
