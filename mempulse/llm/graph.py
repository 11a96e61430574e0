"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mempulse.llm.storage import stored


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``a, b`` that isn't the smallest of its component.

    Alternates two steps: each node links its larger neighbours to its smallest one, then its
    smaller neighbours. The graph's components become stars around their smallest nodes within a
    number of rounds that grows with the logarithm of the longest path. Each round is stored in
    ``folder``, so lineage stays short and no local state is needed.
    """
    spark = edges.sparkSession
    state = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = stored(spark, state, f"{folder}/round-0")
    before, number = None, 0
    while (now := state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        number += 1
        before, state = now, stored(spark, small.union(least).distinct(), f"{folder}/round-{number}")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
