"""Connected components of a large graph, by rewiring links toward the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most links that are kept in one partition: dealing so few out anew at each step costs more than the step.
FEW_LINKS = 200_000


def _rewire(links: DataFrame, upward: bool, few: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    ``links`` has each link as (high, low). ``upward`` takes all neighbours and
    moves the larger ones; else the smaller ones are taken and moved. A ``few``
    links stay in one partition and are not shuffled.
    """
    def union(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.union(b).coalesce(1) if few else a.union(b)

    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upward:
        near = union(near, links.select("low", "high"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    moved = moved.filter("other > node").select("other", "least") if upward else union(moved.select("other", "least"), least)
    return moved.toDF("high", "low").filter("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` but the roots.

    ``links`` has two comparable columns, in any order, without nulls. Each
    round lets stars grow from large nodes and then small ones; rounds grow with
    the logarithm of the longest chain. Links stay in the shared checkpoint
    folder and never reach the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, few = state, state[0] <= FEW_LINKS
        links = links.coalesce(1) if few else links
        links = _rewire(_rewire(links, True, few), False, few).checkpoint()
