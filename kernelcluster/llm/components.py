"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.llm.storage import written


def _hang_on_smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Link each node's neighbours in ``other``, and the node, with the smallest of them all."""
    least = edges.groupBy(node).agg(F.least(F.min(other), F.col(node)).alias("least"))
    moved = edges.join(least, node).select(F.col(other).alias("high"), F.col("least").alias("low"))
    return moved.union(least.select(F.col(node).alias("high"), F.col("least").alias("low"))).where("high > low")


def connected_components(links: DataFrame) -> DataFrame:
    """Follow undirected links ``(a, b)`` to ``(node, component)``, the smallest node in reach.

    Only nodes with a link to another node are returned. Each round first
    hangs all larger neighbours of a node on its smallest neighbour, then all
    smaller ones, until every component is one star. That takes a number of
    rounds that grows with the logarithm of the longest path. Hot nodes are
    cut to one row before they are joined back.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(),
        "components")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        edges = written(_hang_on_smallest(larger, "high", "low").distinct(), "components")
