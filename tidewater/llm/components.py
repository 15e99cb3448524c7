"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node, and the node, at the least of them.

    With ``both_ways`` only larger neighbours move; otherwise the smaller ones
    and the node itself do. Taking turns ends in one star per component.
    """
    if both_ways:
        links = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = links.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
    moved = links.join(least, "node")
    if both_ways:
        moved = moved.filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        moved = (moved.filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .union(least.select("node", F.col("least").alias("to"))))
    return moved.filter("node != to").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one.

    ``links`` has the long columns ``node`` and ``to``. The component is its
    smallest node, which itself has no row. Every turn is written to the shared
    checkpoint folder, so lost executors cost one turn at most; only a count
    and a checksum come back to the driver.
    """
    links = links.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
    links = cut_lineage(links.filter("node != to").distinct())
    state = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if after == state or after[0] == 0:
            return links.select("node", F.col("to").alias("component"))
        state = after
        links = cut_lineage(_towards_least(_towards_least(links, both_ways=True), both_ways=False))
