"""Connected components of a graph given as links, in a few rounds of joins.

Each round lets every node hang its larger neighbours, then its smaller ones, on the smallest
node next to it, until only stars are left (the large-star and small-star operations). A node
with very many links is reduced before each shuffle, and adaptive joins split its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``."""
    links = _written(_ordered(links))
    state = None
    while state != (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        both = links.union(links.select("b", "a"))
        large = _ordered(both.where("b > a").join(_smallest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = _smallest(large)
        links = _written(_ordered(large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest node among each node and those that it links to."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _written(links: DataFrame) -> DataFrame:
    links.write.parquet(path := run_folder(links.sparkSession, "links"))
    return links.sparkSession.read.parquet(path)
