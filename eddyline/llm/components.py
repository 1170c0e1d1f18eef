"""Connected components of an edge table, labelled by each component's smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.frames import saved


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and its neighbours ``b``."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of the edges (``a``, ``b``).

    Alternates large-star and small-star steps: each links a node's larger (then
    smaller) neighbours to its smallest one, until every component is a star around
    its smallest node.  The number of steps grows with the logarithm of the longest
    path.  Only a count and a checksum of the edges reach the driver.
    """
    edges = saved(edges.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        edges = saved(small.where("a <> b").distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
