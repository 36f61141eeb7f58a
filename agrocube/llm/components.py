"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrocube.llm.columns import settled, spread_join


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    A component is named by its smallest node. Stars are contracted in turn: each
    node hands its larger neighbours, then its smaller ones, to the smallest it
    knows, so the number of rounds grows with the logarithm of the longest path
    and every step is a plain aggregation and join. Each round starts from stored edges.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return spread_join(pairs, least, ["a"], "b").withColumn("least", F.least("a", "least"))

    pairs = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        larger = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = smallest(larger)
        pairs = settled(known.select("a", F.col("least").alias("b")).union(
            known.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "edges")
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(pairs.select("b", "b").distinct()))
        state = seen
