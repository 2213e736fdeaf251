"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def _to_least(links: DataFrame, downward: bool) -> DataFrame:
    """Moves the links of each node to the least node near it.

    downward: over its smaller neighbours and itself, else over all, moving the larger ones.
    """
    if not downward:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if downward:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component of every node in `links` (a, b): the least node that it reaches.

    Links are moved in turns until each component is a star around its least node; a turn
    keeps no more links than there are, and long chains halve.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(_to_least(_to_least(links, downward=False), downward=True), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
