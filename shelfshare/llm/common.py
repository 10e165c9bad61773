"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.session import checkpoint_root, scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder.

    Unlike that of a checkpoint, a table's size is known before it is joined, so
    Spark sends a small one to all executors and joins a large one by key.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Identifies a document by its ``doc_id`` and text; only repeated rows share a key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.md5(whole_text()))


def rows_with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each document key in the only column of ``keys``."""
    key = free_name(docs, "document_key")
    return (docs.withColumn(key, document_key()).join(keys.toDF(key), key, "left_semi")
            .dropDuplicates([key]).drop(key))
