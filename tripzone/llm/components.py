"""Connected components of a graph given as a table of edges, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import stored


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node next to it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("b > a").join(least, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _towards_smallest_parent(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (edges have a > b)."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = (edges.join(least, F.col("a") == F.col("node")).where("b > least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.union(least.select("node", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; the root is the smallest node reachable.

    Each pass links neighbours to smaller nodes until every component is a star
    around its smallest node, which takes a number of passes that grows with
    the logarithm of the graph.  Minima are combined before the shuffle, so a
    node with very many edges costs one partial row per task, and adaptive
    execution splits its side of the join.  Every pass is written to shared
    storage.  Self-links and rows with a null end are ignored; an empty table
    gives an empty result.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    before = None
    while True:
        n, marks = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if n == 0 or (n, marks) == before:
            break
        before = (n, marks)
        links = stored(_towards_smallest_parent(_towards_minimum(links)), "components")
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))
