"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its least node.

    Links are rewired towards the least known node from both sides in turn
    (large-star, small-star) until nothing changes, which takes about the
    logarithm of the longest chain. Every step is a join and a partial
    aggregation, so no component has to fit in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _least_neighbour(large)
        small = (large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).distinct())
        links = stored(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
