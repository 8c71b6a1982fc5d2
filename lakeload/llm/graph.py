"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node (its larger, or its smaller ones and itself) to the least of them."""
    near = _both_ways(links)
    if not larger:
        near = near.where("v < u")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    moved = near.join(least, "u")
    if larger:
        ties = moved.where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    else:
        ties = moved.select(F.col("v").alias("a"), F.col("least").alias("b")).union(least.select("u", "least"))
    return ties.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and component (the least id reachable) of every node that has a link to another node.

    ``links`` has the integer columns a and b. Alternating large-star and small-star steps move every
    node next to the least of its component; the steps needed grow with the logarithm of the number
    of nodes. Each step is stored, so no node's links meet in one task and lost work is small.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
