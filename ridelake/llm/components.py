"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is its smallest node.

    Links may repeat, point either way or join a node to itself; those with a null are left out.
    Every step keeps the links in the shared checkpoint folder, and the driver sees only their
    number and checksum. A node with very many links is combined before the exchange.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    nodes = links.where("a is not null and b is not null")
    edges = materialize(nodes.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct())
    state = _state(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Joins each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Joins each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest).distinct()


def _state(edges: DataFrame) -> tuple:
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), checksum).first())
