"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.llm.shared import cut


def _nearest(links: DataFrame) -> DataFrame:
    """Both ends of every link, beside the smallest node among each node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) of every node that ``links`` (a, b) names.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number
    of links never grows, and the number of rounds grows with the logarithm of
    the longest chain.
    """
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        large = _nearest(links).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = cut(large.where("a <> b").distinct())
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(down.select("a", F.col("least").alias("b"))))
        links = cut(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
