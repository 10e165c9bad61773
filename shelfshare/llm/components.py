"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node; the root is a component's smallest node.

    ``links`` has two columns of numbers. Each round hangs larger neighbours,
    then smaller ones, onto the smallest neighbour, until every component is a
    star. The number of rounds grows with the logarithm of its diameter, and
    no round makes more links than it was given, whatever a node's degree.
    """
    a, b = links.columns
    state = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    seen = _fingerprint(state)
    while True:
        state = stored(_small_star(_large_star(state)))
        now = _fingerprint(state)
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("root").alias("node"), "root").distinct()
    return stored(state.unionByName(roots))


def _fingerprint(state: DataFrame) -> tuple:
    return tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(state: DataFrame) -> DataFrame:
    both = state.unionByName(state.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(state: DataFrame) -> DataFrame:
    least = state.groupBy("node").agg(F.min("root").alias("least"))
    return (state.join(least, "node").where("root != least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(least.select("node", F.col("least").alias("root"))).distinct())
