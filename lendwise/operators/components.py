"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for linked nodes.

    ``links`` holds pairs ``a``, ``b`` of whole numbers; repeats, both
    directions and loops do no harm. Alternating star steps hang every node on
    a smaller neighbour until each component is one star. Each step only
    aggregates and joins, each pass is checkpointed, and the number of passes
    grows with the logarithm of the longest chain.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    )
    before = None
    while before != (now := _signature(edges)):
        before = now
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())


def _signature(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges changes."""
    mixed = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    hung = both.where("root > node").join(smallest, "node")
    return hung.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    neighbours = edges.join(smallest, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return neighbours.unionByName(smallest.withColumnRenamed("least", "root")).distinct()
