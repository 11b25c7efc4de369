"""Connected components of a large graph, as rounds of joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_smallest(edges: DataFrame) -> bool:
    """Whether every larger end has one edge, to a node that is no larger end itself."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    )))
    found = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below > 1 or below = 1 and above = 1")
    return found.agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Every round ties the larger neighbours of a node to its smallest neighbour, then the smaller ones,
    until all nodes hang directly on the smallest of their component.  Rounds grow with the logarithm of
    the longest path, edges never multiply, and each round is checkpointed, so lineage stays short and
    lost executors cost one round at most.  Null ends and self-loops are ignored; no edges, no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _hang_on_smallest(edges):
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = edges.join(least, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = large.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        ))).where("a <> b").distinct().checkpoint()
    return edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("component")), F.struct(F.col("b").alias("node"), F.col("b").alias("component")),
    ))).distinct()
