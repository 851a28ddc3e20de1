"""Connected components of a graph that only exists as distributed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.paths import discard, materialize


def _directed(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) except the smallest of its component, with that smallest node.

    Returns node and component. Alternates two star steps until nothing changes: first
    every node links its larger neighbours to the smallest one it knows, then its
    smaller ones. Each step joins edges with one row per node, so a node with very
    many neighbours is split like any skewed join key, and each step is stored.
    """
    # each edge is held as (a, b) with a > b
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before = _fingerprint(stars)
    while True:
        both = _directed(stars)
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low")
        )
        # larger neighbours of every node
        large = stars.join(least, stars.b == least.node).select("a", F.col("low").alias("b")).distinct()
        large = materialize(large, "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        # smaller neighbours of every node, and the node itself
        small = (
            large.join(low, large.a == low.node)
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        discard(stars)
        stars = materialize(small, "edges")
        discard(large)
        after = _fingerprint(stars)
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
