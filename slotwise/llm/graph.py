"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import materialize


def attached(edges: DataFrame, larger: bool) -> DataFrame:
    """One half of a round: every node's larger (or else smaller) neighbours,
    and in the second case the node itself, are attached to the smallest of
    its neighbours and itself."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return (joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``): the root is
    the smallest node that it is connected with.

    Links are rewired in rounds until every node hangs on its root; the number
    of rounds grows with the logarithm of the graph's size.  Each round is a few
    aggregations and joins whose result is written, so a lost executor costs
    one round at most, and only a count and a checksum reach the driver."""
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())
        if state == seen or not state[0]:
            break
        seen = state
        edges = materialize(attached(attached(edges, larger=True), larger=False), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
