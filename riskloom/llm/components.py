"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.work import written


def _least(edges: DataFrame) -> DataFrame:
    """(u, m): each node's smallest neighbour, or itself if that is smaller; written, so that a hot node can be split."""
    return written(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")


def connected(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of ``edges`` (a, b), the smallest node that it is connected with.

    Each round hangs a node's larger neighbours, then its smaller ones, on
    the smallest of them. Rounds grow with the logarithm of the node count.
    """
    larger = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = written(edges.where("a <> b").select(*larger).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(large.where("u <> v").distinct(), "large")
        small = large.join(_least(large), "u")
        edges = written(
            small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u <> v").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
