"""Replacing partitions of a stored table so that an interrupted run loses nothing.

Spark deletes an old partition before it moves the new one in. The new
partitions are therefore first written in full to a folder of their own under
``_swaps`` inside the table, which readers skip. Only then are they swapped in,
and the swap is marked as done. If a run stops in between, the next writer
finds a complete swap without the mark and repeats it, which gives the same
partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DONE = "_DONE"


def _hadoop(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return fs.exists(p)


def clustered(df: DataFrame, partitions: tuple[str, ...], key: str) -> DataFrame:
    """Range-partition rows on (partition columns, key) before a partitioned write.

    Tasks get balanced ranges (sampled), so a large table partition is split
    over several tasks and a small one lands in one file; files come out
    sorted by ``key``, which gives tight min/max statistics for lookups.
    """
    return df.repartitionByRange(*partitions, key).sortWithinPartitions(*partitions, key)


def finish_swaps(spark: SparkSession, table: str, partitions: tuple[str, ...], key: str) -> None:
    """Swap in what an interrupted run had written completely."""
    fs, folder = _hadoop(spark, f"{table}/_swaps")
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        staged = status.getPath().toString()
        if exists(spark, f"{staged}/_SUCCESS") and not exists(spark, f"{staged}/{DONE}"):
            _swap_in(spark, staged, table, partitions, key)


def replace_partitions(rows: DataFrame, table: str, partitions: tuple[str, ...], key: str) -> None:
    """Replace exactly the partitions of ``table`` that ``rows`` has; ``rows`` may read the table."""
    spark = rows.sparkSession
    staged = f"{table}/_swaps/{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    _swap_in(spark, staged, table, partitions, key)
    fs, path = _hadoop(spark, staged)
    fs.delete(path, True)  # made above


def _swap_in(spark: SparkSession, staged: str, table: str, partitions: tuple[str, ...], key: str) -> None:
    (clustered(spark.read.parquet(staged), partitions, key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(table))
    fs, mark = _hadoop(spark, f"{staged}/{DONE}")
    fs.create(mark).close()
