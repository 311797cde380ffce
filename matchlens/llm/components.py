"""Connected components of a graph of links, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = links.join(smallest, "a")
    if larger_only:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smallest.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node with a link to another.

    ``links`` has ``a`` and ``b``; repeated links, both directions and links of a node to itself are
    fine.  Larger neighbours and then smaller ones are linked to the smallest around, in turns,
    until nothing changes; the number of turns grows with the logarithm of the longest path.
    """
    def settled(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = rows.where(F.col("a") != F.col("b")).distinct().checkpoint()
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Each link once, from the larger node to the smaller.
    edges, state = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges, new = settled(_to_smallest(_to_smallest(both, True), False))
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
