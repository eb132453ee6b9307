"""Connected components of a link table, by alternating star contraction.

Each round joins every node to the smallest node in its neighbourhood: first
the larger neighbours, then the smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Chains shorten geometrically, so
a few rounds suffice, and only narrow rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hubcast.llm.shared import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable over ``links``).

    Direction, repeats and self-links do not matter; rows with a null end are
    ignored. Only linked nodes are returned, the smallest of each component
    included; an empty table gives an empty one.
    """
    stars = staged(_downward(links.select(F.col(left).alias("a"), F.col(right).alias("b"))), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = staged(_small_star(_large_star(stars)), "links")
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
            .select(F.col("larger").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
