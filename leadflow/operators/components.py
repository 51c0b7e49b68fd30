"""Connected components of a graph given as pairs of ids.

Alternating star contraction: the large-star step hangs every larger neighbour
of a node on the smallest id around it, the small-star step does the same for the
smaller neighbours. Path lengths shrink geometrically, so a chain of a thousand
links needs about ten rounds, and the rows never outnumber the distinct links.
Each step is a grouped minimum and a join with it; a node with a huge number of
neighbours is reduced before the shuffle and split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.sources.tables import checkpointed


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = pairs.join(least, "hi").where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another; component is its smallest node.

    Links from a node to itself and links with a NULL end say nothing and are
    left out. Every round is checkpointed, so a lost executor repeats one round.
    """
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().transform(checkpointed))
    before = None
    while True:
        mark = pairs.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        pairs = _small_star(_large_star(pairs)).transform(checkpointed)
    roots = pairs.select(F.col("lo").alias("node")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
