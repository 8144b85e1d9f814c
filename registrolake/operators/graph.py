"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrolake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for edges (``a``, ``b``); ``component`` is the
    smallest node of the component.

    Every round points each node's larger neighbours, then its smaller ones, to the
    smallest node around it, until the edges form stars. Both steps are an aggregate and
    a join, so a node with very many neighbours is never gathered in one place, and the
    number of edges never grows. Rounds grow with the logarithm of the longest path.
    Each round is checkpointed in the shared folder, which cuts lineage and survives the
    loss of executors. Self-loops and null ends are ignored; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    current = _ordered(edges.select("a", "b")).distinct().checkpoint()
    before = None
    while True:
        either_way = current.union(current.select("b", "a"))
        lowest = either_way.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min("b"), F.col("node")).alias("low"))
        large = _ordered(either_way.where(F.col("b") > F.col("a"))
                         .join(lowest, F.col("a") == F.col("node"))
                         .select(F.col("low").alias("a"), "b")).distinct()
        around = large.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        linked = large.join(around, F.col("b") == F.col("node"))
        current = _ordered(linked.select(F.col("low").alias("a"), F.col("a").alias("b"))
                           .union(around.select(F.col("low"), F.col("node")))
                           ).distinct().checkpoint()
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                            ).first()
        if state == before:
            break
        before = state
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        current.select("a", "a").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges with the smaller node first, without self-loops."""
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def steps_to_reach(links: DataFrame, goals: DataFrame) -> DataFrame:
    """Rows (``node``, ``steps``): the fewest links from each node to one of ``goals``.

    Links lead from ``a`` to ``b`` and may form circles; ``goals`` (``node``) have 0 steps,
    and nodes that reach none are left out. Each round takes one step back from the nodes
    found last and is checkpointed, so there are as many rounds as the longest way.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").distinct().checkpoint()
    found = goals.select("node").distinct().withColumn("steps", F.lit(0)).checkpoint()
    latest, steps = found, 0
    while not latest.isEmpty():
        steps += 1
        latest = (links.join(latest.select(F.col("node").alias("b")), "b").select(
            F.col("a").alias("node")).distinct().join(found, "node", "left_anti")
            .withColumn("steps", F.lit(steps)).checkpoint())
        found = found.union(latest).checkpoint()
    return found


def _in_circles(links: DataFrame) -> DataFrame:
    """Links without those that cannot be part of a circle, as an end of theirs has no link
    in or no link out. Each round takes the outermost ones off."""
    n_links = links.count()
    while n_links:
        inner = (links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                 .join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
                 .select("a", "b").checkpoint())
        left = inner.count()
        if left == n_links:
            break
        links, n_links = inner, left
    return links


def _lowest_before(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``low``): the smallest node from which each node is reached, itself
    included."""
    lows = links.select("a").union(links.select("b")).distinct().select(
        F.col("a").alias("node"), F.col("a").alias("low")).checkpoint()
    while True:
        ahead = links.join(lows, F.col("a") == F.col("node")).groupBy(F.col("b").alias("to")) \
            .agg(F.min("low").alias("new"))
        lows = (lows.join(ahead, F.col("node") == F.col("to"), "left")
                .select("node", F.least("low", F.coalesce("new", "low")).alias("low"),
                        F.coalesce(F.col("new") < F.col("low"), F.lit(False)).alias("moved"))
                .checkpoint())
        moved = not lows.where("moved").isEmpty()
        lows = lows.select("node", "low")
        if not moved:
            return lows


def strong_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every largest set of two or more nodes that all
    reach each other along links from ``a`` to ``b``; ``component`` is its smallest node.

    Nodes take the smallest node that reaches them; those that lead back to it without leaving
    its followers form its component. What is left is searched again. Rounds grow with the
    longest way inside a tangle of circles and to it.
    """
    checkpoint_root(links.sparkSession)
    rest = _in_circles(links.where("a != b").select("a", "b").distinct().checkpoint())
    found = rest.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    while not rest.isEmpty():
        lows = _lowest_before(rest)
        inside = (rest.join(lows.toDF("a", "low_a"), "a").join(lows.toDF("b", "low_b"), "b")
                  .where("low_a = low_b").select("a", "b").checkpoint())
        back = steps_to_reach(inside, lows.where("node = low"))
        members = lows.join(back, "node").select("node", F.col("low").alias("component"))
        # A node that nothing leads back to is a set of one.
        sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found = found.union(members.join(sizes, "component", "left_semi").select(
            "node", "component")).checkpoint()
        done = members.select(F.col("node").alias("a"))
        rest = _in_circles(rest.join(done, "a", "left_anti")
                           .join(done.withColumnRenamed("a", "b"), "b", "left_anti")
                           .select("a", "b").checkpoint())
    return found
