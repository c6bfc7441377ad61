"""Connected components of a graph given by its edges.

Alternates two steps until the edges no longer change: every node points its
larger neighbours to its smallest one, then every node passes its smaller
neighbours on to the smallest.  The graph ends as stars around the smallest
node of each component, after a number of rounds that grows with the logarithm
of its size.  A node with very many neighbours costs one grouped minimum and a
join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_side \
        else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = around.join(smallest, "a")
    linked = linked.where(F.col("b") > F.col("a")) if larger_side else linked
    out = linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_side:
        out = out.union(smallest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node with an edge; edges are columns a, b."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = _to_smallest(_to_smallest(edges, True), False).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
