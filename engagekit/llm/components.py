"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import discard, materialize


def _large_star(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    return least, both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = materialize(down.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least, moved.union(least.select("a", "least"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every node of the links (a, b) and the smallest node it can reach.

    Alternates two steps that pull links towards the smallest node around
    them until every component is a star.  Each step joins links with one row
    per node, so neither a node's links nor a component ever has to fit in
    one task, and only two numbers a round reach the driver.
    """
    state = materialize(links.where("a <> b").distinct(), "links")
    before, now = None, _digest(state)
    while now != before:
        for step in (_large_star, _small_star):
            least, moved = step(state)
            after = materialize(moved.where("a <> b").distinct(), "links")
            discard(state, least)
            state = after
        before, now = now, _digest(state)
    return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
