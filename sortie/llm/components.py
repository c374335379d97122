"""Connected components of a distributed edge list by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.runtime import reliable_checkpoint


def _to_lowest(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Every ``edges.v`` tied to the lowest node around its ``u``; ``among`` has the nodes around."""
    lowest = among.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node with an edge, except roots; the root is the lowest node.

    ``edges`` has two columns of one type. Each round rewires neighbours to the lowest node they
    share, so long chains shorten by half at least; the rounds end when nothing changes. Every
    round ends in a checkpoint, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    stars = reliable_checkpoint(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_lowest(both.where("v > u"), both).where("u != v").distinct()
        small = _to_lowest(large, large).union(large.groupBy("u").agg(F.min("v").alias("v")))
        stars = reliable_checkpoint(small.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
