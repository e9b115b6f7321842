"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node reachable.

    ``links`` has columns a and b. Links are rewired in alternating steps: first every
    larger neighbour of a node, then every smaller one, is tied to the smallest
    neighbour, until nothing changes. The number of steps grows with the logarithm of
    the longest path. Neighbourhoods are only ever reduced to a minimum and joined back,
    so a node linked with a third of all nodes needs no list in memory."""
    edges = stage(_ordered(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        edges = stage(_smaller_to_least(_larger_to_least(edges)), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return _ordered(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    tied = edges.join(least, "u")
    return _ordered(
        tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    )
