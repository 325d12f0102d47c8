"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialise


def _stars(edges: DataFrame) -> DataFrame:
    """One round: links every node to the smallest node it or its neighbours are linked to.

    Rows of ``edges`` have a > b.  The minimum is aggregated before the join, so that no node's
    neighbours are gathered in one place.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    edges = (both.where("b > a").join(low, "a")
             .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    lower = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lower.union(low).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b) but the smallest of its component: a, and that one as b.

    Alternates two star operations until nothing changes, which takes a number of rounds that
    grows with the logarithm of the longest path.  Each round is written out, which cuts lineage.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen = None
    while True:
        edges = materialise(edges, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        edges = _stars(edges)
