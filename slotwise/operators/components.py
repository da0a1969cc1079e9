"""Connected components of a graph given as a table of links, whose nodes are any sortable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import write_and_read


def _lowest(links: DataFrame) -> DataFrame:
    """Per node, the lowest node linked to it.  Written out, so that a join with
    it starts from two shuffles and adaptive execution can split a hot node."""
    return write_and_read(links.groupBy("node").agg(F.min("other").alias("low")), "lowest")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the lowest node around it."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return both.where("other > node").join(_lowest(both), "node").select(
        F.col("other").alias("node"), F.least("node", "low").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    low = _lowest(links)
    moved = links.join(low, "node").where("other <> low").select(
        F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.unionByName(low.select("node", F.col("low").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node it reaches) for every linked node
    that is not itself a root.

    ``links`` has the columns ``node`` and ``other``.  Large-star and small-star
    steps alternate until the links no longer change; they are then stars around
    the roots.  Every step is a grouped minimum and a join, and never gathers the
    neighbours of a node.
    """
    def kept(df: DataFrame) -> DataFrame:
        return write_and_read(df.distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())

    links = kept(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")))
    before = state(links)
    while before[0]:
        links = kept(_small_star(kept(_large_star(links))))
        now = state(links)
        if now == before:
            break
        before = now
    return links.withColumnRenamed("other", "root")
