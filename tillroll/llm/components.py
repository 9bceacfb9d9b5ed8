"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable from it, for every linked node.

    ``links`` has the columns ``u`` and ``v`` in any direction, repeats allowed.
    Alternates two steps until nothing changes: each node hands its least
    neighbour to its greater ones, then to its smaller ones. The number of
    rounds grows with the logarithm of the longest chain, and the number of
    links never grows beyond the first. A node with very many links is one
    row per input split when minima are taken, and adaptive execution splits
    it where links are joined to them.
    """
    links = stored(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbour(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "large-star")
        least = _least_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", "m")).where("u <> v").distinct()
        links = stored(small, "small-star")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.groupBy("u").agg(F.min("v").alias("root")).select(
                F.col("u").alias("node"), "root").union(
                links.select("v", F.col("v").alias("root")).distinct())
        seen = state
