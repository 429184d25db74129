"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node of its neighbourhood."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of two columns of one orderable type.

    ``component`` is the smallest node reachable. Links of a node with itself and null ends are ignored,
    repeated links count once; nodes without links are absent. Each pass rewrites the links in the shared
    folder, and their number never grows by more than the number of nodes.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
