"""Connected components of a graph of document ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplake.llm.store import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node among it and its neighbours."""
    both = links.union(links.select("b", "a")) if larger else links
    # In ``links`` a is larger than b, so b are the smaller neighbours of a.
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = both.where("b > a") if larger else both
    moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is linked to, at any distance) of every node but the least ones.

    ``links`` has columns a and b; order, repeats and self-links do not matter.  A hub with
    very many links is reduced by partial minima and split joins.  Only counts reach the
    Spark driver.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        links = stored(_star(_star(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
