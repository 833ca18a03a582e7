"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolab.session import freeze


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
    return int(row[0]), int(row[1])


def _hook(edges: DataFrame) -> DataFrame:
    """Edges with, for each ``a``, the smallest node among ``a`` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(lowest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge in ``a, b``; a component is named by its smallest node.

    Every round hooks neighbours to the smallest node around them, first from the
    larger side and then from the smaller one, until nothing changes (a number of
    rounds that grows with the logarithm of the longest chain).  Rows are edges
    only: no group is ever gathered in one task.  Null ends and loops are ignored;
    an edgeless table gives an empty result.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b"))
    current = freeze(ends.distinct())
    seen = _fingerprint(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        small = _hook(large)
        joined = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        current = freeze(joined.where("a > b").distinct())
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
