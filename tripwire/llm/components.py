"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.sources.store import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the smallest node around it."""
    both = links if not larger else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (`component`) that each linked node (`id`) can reach over `links` (a, b).

    Alternating large-star and small-star steps bring every component to a
    star around its smallest node, in about as many rounds as the logarithm
    of its size. A node with many neighbours is aggregated before the shuffle,
    and its links are split among tasks by adaptive execution.
    """
    state = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = mark
        state = cut_lineage(_star(_star(state, larger=True), larger=False))
