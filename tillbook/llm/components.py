"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import shared_dir


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) of every linked node.

    Links are rewired in turns until each node points at its root: a node's
    larger neighbours are linked to its smallest one, then the smaller ones
    too. A turn only takes minima per node, so a node with very many links is
    reduced before it is shuffled, and the number of turns grows with the
    logarithm of the graph's size. Nodes without links are not returned.
    """
    shared_dir(links.sparkSession)
    # Each link once, from its larger to its smaller end.
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node != root").distinct().checkpoint())
    before = None
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        # Every neighbour larger than the node goes to the node's smallest.
        large = (stars.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node")
                 .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())
        large = large.checkpoint()
        # Then every smaller neighbour, and the node itself.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        stars = (small.select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", F.col("least").alias("root")))
                 .where("node != root").distinct().checkpoint())
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if now == before:
            return stars
        before = now
