"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import settle



def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); the root is its component's least node.

    Large-star and small-star steps alternate: each hangs a node's neighbours below the least of them,
    until all links lead to roots. A node with very many links is pre-aggregated and joined, never
    gathered. Links from a node to itself and links with a null are ignored.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        hung = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = settle(hung.union(least).distinct())
        now = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38)))")).first()
        if now == state:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select("b", "b").distinct())
        state = now
