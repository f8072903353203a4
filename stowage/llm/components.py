"""Connected components of a graph whose nodes are 64-bit numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import Stager


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: the larger ones, or a node and its smaller ones.

    Edges are ``a > b``.  The smallest neighbour comes from an aggregate, so a node
    with very many neighbours isn't gathered anywhere.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"), F.least("a", "least").alias("least"))
        tied = around.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "at")
        tied = (edges.join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select(F.col("at").alias("a"), F.col("least").alias("b"))))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame, stage: Stager, name: str) -> DataFrame:
    """``node, root`` for every node with an edge ``a, b``; the root is the component's smallest node.

    Each round is written to the shared folder.  Components shrink to stars around
    their smallest node within a number of rounds that grows as the logarithm of their size.
    """
    now = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    before, k = None, 0
    while True:
        k += 1
        now = stage(_starred(_starred(now, larger=True), larger=False), f"{name}-{k}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
