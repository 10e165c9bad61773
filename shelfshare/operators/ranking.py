"""Top-k per group over an already aggregated frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k without gaps.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_name) <= k))
