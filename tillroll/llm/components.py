"""Connected components of a link table, by repeated joins on each node's smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import checkpointed


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Move each node's links to its smallest neighbour.

    With ``both_ways`` a node's larger neighbours are moved, otherwise its
    smaller ones and the node itself.  ``u`` is always the larger end.
    """
    ends = links.select("u", "v")
    if both_ways:
        ends = ends.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = ends.groupBy("u").agg(F.min("v").alias("low"))
    lowest = lowest.withColumn("low", F.least("u", "low"))
    moved = ends.join(lowest, "u")
    if both_ways:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            lowest.select("u", F.col("low").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link to another one.

    ``links`` has two columns of one orderable type, in any order and with
    repeats; links with a null end or from a node to itself say nothing.
    Gives one row (``node``, ``root``) per linked node.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = checkpointed(links.where("u > v").select("u", "v").distinct())
    state = None
    while True:
        links = checkpointed(_hook(_hook(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("bigint"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
