"""Connected components of a graph given as pairs, by alternating star steps.

Every step points the neighbours of a node at the smallest node among them, so
the pairs turn into stars around each component's smallest member in a number of
steps that grows with the logarithm of the graph. The neighbours of one node are joined
on it, so a large star may fill a partition; Spark's skew join then splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.stored import Run


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    inner = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return inner.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, run: Run) -> DataFrame:
    """(node, component) for every node of ``links`` but each component's smallest, which names it.

    ``links`` has two comparable columns in any order; self-links, repeats and
    nulls are ignored. Without links the result is empty.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = run.store(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.toDF("node", "component")
        seen = state
        edges = run.store(_small_star(_large_star(edges)), "links")
