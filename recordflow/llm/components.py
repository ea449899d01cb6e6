"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)``: the smallest node reachable from every linked node.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and nodes without a link are left out.

    Links are rewired towards smaller nodes until they form stars: first every
    node's larger neighbours, then its smaller ones, are attached to the
    smallest node known around it. Paths shorten exponentially, each round is
    two aggregations and joins, and no task or driver holds a component.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = cut_lineage(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        stars = cut_lineage(_attach_smaller(_attach_larger(stars)))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    """The number of links and an order-free checksum of them."""
    return tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _attach_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _attach_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("a").agg(F.min("b").alias("low"))
    neighbours = stars.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return neighbours.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
