"""Connected components of a graph, by turning it into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.common import settled


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in edges (a, b), both long.

    Each round first links every node's larger neighbours, then its smaller ones, to the smallest node
    around; the number of rounds grows with the logarithm of the longest chain. No node's neighbours are
    ever gathered.
    """
    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = settled(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = settled(near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct())
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
