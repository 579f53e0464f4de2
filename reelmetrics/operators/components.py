"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``); the smallest node names a component.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours to the smallest of them.  Each round is a
    map-side aggregation and a join, the number of edges never grows, and the number of rounds
    is logarithmic in the size of a component also for long chains.
    """
    edges = reliable_checkpoint(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(smallest, "a")
        edges = reliable_checkpoint(
            linked.select("a", F.col("low").alias("b"))
            .union(linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
