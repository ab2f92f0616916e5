"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written


def _toward_least(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Tie each node's neighbours `b` to the least of them and the node `a` itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = edges.join(least, "a")
    out = tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (out.unionByName(least.select("a", F.col("least").alias("b"))) if keep_own else out).filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the least node it is linked with, for every node of an edge (a, b).

    Alternates two steps: larger neighbours are tied to the least neighbour, then smaller ones.
    Every round shortens all paths, so the number of rounds grows with the logarithm of the
    longest, and ends in stars around the roots.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both, False).filter("a > b")
        small = _toward_least(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), True)
        edges = written(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
