"""Connected components of an undirected graph given as a table of links.

Large-star and small-star rounds (Kiveris et al., 2014) shrink every component to a star
around its smallest node. A round is two group-minimum aggregates, which combine before the
shuffle, and two joins on the same key, which adaptive execution splits where one node holds
many links. The number of rounds grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.lineage import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands the neighbours above it to the least node it knows, itself included."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node joins the least node below it, and so do the others below it."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; ``component`` is the least node reachable.

    ``links`` has two columns of one orderable type. Order, repeats and self-links do not
    matter; rows with a null are ignored. No links give an empty table.
    """
    left, right = links.columns
    edges = links.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    edges = materialise(edges.distinct())
    mark = None
    while True:
        edges = materialise(_small_star(_large_star(edges)))
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").bitwiseAND(F.lit(0xFFFFFFFF)))
        ).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
