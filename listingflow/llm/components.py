"""Connected components of a graph given as links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the links ``a``, ``b``.

    Each round hangs all neighbours of a node below its smallest neighbour,
    first the larger ones and then the smaller ones, until nothing moves: a
    number of rounds that grows with the logarithm of the longest path.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        hung = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")
        edges = staged(hung.unionByName(lowest.select("a", F.col("root").alias("b"))).distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
