"""Connected components of very large graphs by alternating large-star and small-star.

Each step is a grouped minimum and a join, so a vertex with many neighbours is
pre-aggregated and its edges can be split over tasks. Every step shortens paths
to the smallest vertex of a component; the loop ends when no edge changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.session import cut_lineage


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _nearest(both).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _nearest(edges)
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(mark % 1_000_003), F.bit_xor(mark)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex of the component of every vertex that has an edge to another.

    ``edges`` holds two integer columns ``u`` and ``v`` in any direction; loops,
    repeats and nulls are ignored. Returns ``node, root``, one row per vertex,
    the root itself included. No edges give no rows.
    """
    pairs = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    pairs = cut_lineage(pairs.distinct())
    before = _state(pairs)
    while before[0]:
        pairs = cut_lineage(_small_star(_large_star(pairs)).where("u <> v").distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
