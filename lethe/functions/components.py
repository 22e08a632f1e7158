"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.session import checkpoint

TASK_ROWS = 200_000         # links that one task works on
BROADCAST_ROWS = 1_000_000  # of two ids each


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its
    smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node near it.  Only minima are gathered per node, so a node
    with very many links is no burden to one task; about log2 of the longest
    chain rounds are needed.  A round never adds links, so the links counted last
    tell whether the minima may be broadcast, and how many tasks are worth while.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .filter("u <> v").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            break
        mark, count = now, now[0]
        small_side = F.broadcast if 2 * count <= BROADCAST_ROWS else lambda df: df
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(small_side(low), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(small_side(low), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        edges = checkpoint(small.coalesce(count // TASK_ROWS + 1))
    top = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(top)
