"""Which lines differ between two versions of the clean sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.operators.likely import likely_among
from shelfshare.operators.versions import CLEAN_LINE_COLUMNS


def _unlike_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ``line_id`` of each line whose digest differs, or that one version lacks.

    Digests skip NULLs, so where they stand is part of what is digested.
    """
    columns = [F.col(c) for c in CLEAN_LINE_COLUMNS]
    digest = F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("digest")
    sides = [v.select("line_id", digest, F.lit(n).alias("n")) for v, n in ((old, 1), (new, -1))]
    return (sides[0].union(sides[1]).groupBy("line_id")
            .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"))
            .filter((F.col("n") != 0) | (F.col("digest") != 0)).select("line_id"))


def line_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines that only one version has, or whose values differ: ``line_id``, ``change``, ``changed_columns``.

    Only digests of all lines are shuffled. They leave few whole lines to be
    matched, however the differences are spread over the table.
    """
    unlike = _unlike_lines(old, new)
    old, new = (likely_among(v, unlike, "line_id") for v in (old, new))
    values = [c for c in CLEAN_LINE_COLUMNS if c != "line_id"]
    changed = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                 for c in values)), lambda c: c.isNotNull())
    sides = (v.select("line_id", F.struct(*values).alias(name)) for v, name in ((old, "old"), (new, "new")))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (next(sides).join(next(sides), "line_id", "full")
            .select("line_id", change.alias("change"), changed.alias("changed_columns"))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
