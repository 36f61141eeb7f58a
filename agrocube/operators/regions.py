"""Connected regions of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_regions(edges: DataFrame) -> DataFrame:
    """``node, region`` for every node of ``edges`` (long columns ``a`` and ``b``); a region is named by its least node.

    In turn, every node points its larger and then its smaller neighbours to the least
    node it knows. Long chains thus halve with each round, and a round is two aggregations
    and joins over checkpointed edges. It ends when a round changes nothing.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = around.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = around.where("b > a").join(known, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(known, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        linked = smaller.unionByName(known.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        if linked.exceptAll(pairs).isEmpty() and pairs.exceptAll(linked).isEmpty():
            return linked.select(F.col("a").alias("node"), F.col("b").alias("region")).unionByName(
                linked.select(F.col("b").alias("node"), F.col("b").alias("region")).distinct())
        pairs = linked
