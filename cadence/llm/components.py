"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import stored


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links to the least node of its neighbourhood.

    ``larger_only``: the node looks at all neighbours and moves the larger ones; otherwise it looks
    at the smaller ones and moves them and itself. The least neighbour is found by a partially
    aggregated minimum, so a node with very many links is no burden to one task.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``): ``node``, ``component``.

    A component is named by its least node. Links turn into stars around those nodes in a number
    of rounds that grows with the logarithm of the graph; each round is written to the shared folder.
    Links from a node to itself are ignored; without links the result is empty.
    """
    links = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        links = stored(_point_to_least(_point_to_least(links, larger_only=True), larger_only=False), "links")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
