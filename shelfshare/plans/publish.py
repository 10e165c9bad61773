"""Publishing reports: text rendering of dates, whole-report writes, positional replace.

A published report is a positional block (no header), so column order is
the interface and names are not. Every write replaces its destination
completely, also with zero rows, so a shorter result never leaves old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.functions.dates import timestamp_text_utc


# Options for writing and reading text unchanged: surrounding spaces, quotes
# (doubled inside a quoted value) and line breaks survive.
CSV_AS_IS = {"header": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "multiLine": True, "escape": '"'}


def stringify_temporal(df: DataFrame) -> DataFrame:
    """Every date column as ``yyyy-MM-dd`` text and every timestamp as UTC ``yyyy-MM-dd HH:mm:ss``.

    Other columns keep their type and value; NULL stays NULL.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampType):
            c = timestamp_text_utc(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.substring(c.cast("string"), 1, 19)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_report(df: DataFrame, destination: str, fmt: str = "csv") -> int:
    """Replace ``destination`` with the report's rows, in order, dates as ISO text.

    CSV is written without a header, as a positional block; the frame's sort
    order is kept across the part files. Returns the number of rows written,
    observed during the write itself (no second pass over the report).
    """
    written = Observation("rows_written")
    out = stringify_temporal(df).observe(written, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_AS_IS).csv(destination)
    else:
        writer.format(fmt).save(destination)
    return int(written.get.get("rows", 0))


def replace_rows(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace the body of catalog table ``table`` with ``df``, matching columns by position.

    The table keeps its own column names and types (``insertInto`` is
    positional). Returns one row: the rows now in the table and the number
    of columns written.
    """
    target = spark.table(table)
    if len(target.columns) != len(df.columns):
        raise ValueError(f"{table} has {len(target.columns)} columns, the report {len(df.columns)}")
    positional = df.select(*[F.col(f"`{src}`").cast(dst.dataType).alias(dst.name)
                             for src, dst in zip(df.columns, target.schema.fields)])
    positional.write.insertInto(table, overwrite=True)
    written = spark.table(table).count()
    return spark.createDataFrame([(written, len(df.columns))],
                                 "rows_written bigint, columns_written int")
