"""Picking the rows of a large table whose key is in a long list, without moving the table.

The keys set bits in a map of fixed size, which every task gets. A row stays if
its key's bit is set: that is every row whose key is listed, and a few others.
So this only narrows down what an exact step then has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def marked(rows: DataFrame, keys: DataFrame, key: str, into: str) -> DataFrame:
    """``rows`` with a boolean column ``into``: true wherever ``keys`` has the row's ``key``, seldom elsewhere."""
    bits = (keys.select(_place(key).alias("_place"))
            .groupBy(F.bitmap_bucket_number("_place").alias("_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    at = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
    return (rows.withColumn("_part", F.bitmap_bucket_number(_place(key))).join(F.broadcast(bits), "_part", "left")
            .withColumn(into, F.coalesce(is_set, F.lit(False))).drop("_part", "_bits"))


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``keys``, and few others."""
    return marked(rows, keys, key, "_likely").filter("_likely").drop("_likely")


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select(key)
