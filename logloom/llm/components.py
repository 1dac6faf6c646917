"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.session import shared_dir


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among it and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low")).checkpoint()
    moved = links.join(broadcast_if_small(least), "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select("a", F.col("low").alias("b"))
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node that each node of ``a, b`` links can reach.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the least node around
    it.  The links shrink to one star per component in a number of rounds
    that grows with the logarithm of the longest chain.  Each round is
    checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, larger_only=True).where("a <> b").distinct().checkpoint()
        stars = _to_least(large, larger_only=False).where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        state = now
