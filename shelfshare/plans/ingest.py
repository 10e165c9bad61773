"""Loading the delivered feeds into clean tables, and merging later deliveries.

Clean tables hold one current row per key. A full load overwrites the table;
a merge rewrites only the partitions that its batch touches, and a merge that
was interrupted is completed by the next one (see
:mod:`shelfshare.sources.swap`). Merging is idempotent per key.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.functions.dates import month_start, parse_sale_date
from shelfshare.operators.versions import (
    CLEAN_LINE_COLUMNS, MARKET_COLUMNS, current_market_rows, newest_line_versions,
)
from shelfshare.plans.audits import quarantined_versions
from shelfshare.session import checkpoint_root
from shelfshare.sources.swap import clustered, finish_swaps, replace_partitions
from shelfshare.sources.tables import BRAND_LINES_SCHEMA, CITIES_SCHEMA, MARKET_DAILY_SCHEMA

CLEAN_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("sale_date", T.DateType())]
    + [f for f in BRAND_LINES_SCHEMA.fields if f.name not in ("line_id", "datestr")])


# ------------------------------------------------------------ brand lines ----

# The clean line table is partitioned by portfolio and sale month: reports
# prune to their portfolio and months, and a merge rewrites only the
# partitions that hold a touched line before or after the merge. A line whose
# newest version has no valid date stays in the table without a sale date:
# readers skip it, and it keeps an older version delivered late from coming back.
LINE_PARTITIONS = ("portfolio", "sale_month")
STORED_LINE_COLUMNS = CLEAN_LINE_COLUMNS + ("sale_month",)
STORED_LINES_SCHEMA = T.StructType(
    CLEAN_LINES_SCHEMA.fields + [T.StructField("sale_month", T.DateType())])


def newest_lines(lines: DataFrame) -> DataFrame:
    """The newest version of each delivered line, as stored: invalid dates are NULL."""
    return (newest_line_versions(lines).withColumn("sale_date", parse_sale_date(F.col("datestr")))
            .withColumn("sale_month", month_start(F.col("sale_date"))).select(*STORED_LINE_COLUMNS))


def write_clean_brand_lines(lines: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Full load: newest version per line; invalid versions to quarantine."""
    (clustered(newest_lines(lines), LINE_PARTITIONS, "line_id").write.mode("overwrite")
     .partitionBy(*LINE_PARTITIONS).parquet(table))
    if quarantine is not None:
        quarantined_versions(lines).write.mode("overwrite").parquet(quarantine)


def _stored_lines(spark: SparkSession, table: str) -> DataFrame:
    """All stored lines, removed ones included.

    Rows without a ``line_id`` only mark partitions that a merge has emptied.
    """
    return spark.read.schema(STORED_LINES_SCHEMA).parquet(table).filter(F.col("line_id").isNotNull())


def read_clean_brand_lines(spark: SparkSession, table: str, keep_month: bool = False) -> DataFrame:
    """The clean line table; ``keep_month`` keeps ``sale_month`` for partition pruning."""
    df = _stored_lines(spark, table).filter(F.col("sale_month").isNotNull())
    return df.select(*CLEAN_LINE_COLUMNS, *(["sale_month"] if keep_month else []))


def _in_partitions(partitions: list[Row]) -> Column:
    """A condition on partition columns alone, so that only these folders are read."""
    months: dict[str | None, list[date | None]] = {}
    for r in partitions:
        months.setdefault(r["portfolio"], []).append(r["sale_month"])
    found = F.lit(False)
    for portfolio, listed in months.items():
        found = found | (_among(F.col("portfolio"), [portfolio]) & _among(F.col("sale_month"), listed))
    return found


def _among(column: Column, values: list) -> Column:
    """Whether ``column`` is one of ``values``, where NULL equals NULL; never NULL itself."""
    found = column.isNotNull() & column.isin([v for v in values if v is not None])
    return found | column.isNull() if None in values else found


def merge_brand_lines(spark: SparkSession, table: str, batch: DataFrame,
                      quarantine: str | None = None) -> None:
    """Merge newly delivered line versions into the clean table at ``table``.

    Per line, the newest of the stored and the delivered versions wins; if its
    sale date is invalid, readers no longer see the line. The result equals a
    full load over all deliveries, in whatever order batches arrive.

    One scan of the key columns finds the partitions that hold the batch's
    lines; those and the partitions they move to are rewritten.
    """
    checkpoint_root(spark)
    finish_swaps(spark, table, LINE_PARTITIONS, "line_id")
    stored = _stored_lines(spark, table)
    newest = newest_lines(batch).checkpoint()
    touched = (stored.select("line_id", *LINE_PARTITIONS)
               .join(newest.select("line_id"), "line_id", "left_semi").select(*LINE_PARTITIONS)
               .union(newest.select(*LINE_PARTITIONS)).distinct().collect())  # one row per partition
    if touched:
        marks = spark.createDataFrame([tuple(r) for r in touched], "portfolio string, sale_month date")
        merged = newest_line_versions(stored.filter(_in_partitions(touched)).unionByName(newest))
        replace_partitions(merged.unionByName(marks, allowMissingColumns=True), table,
                           LINE_PARTITIONS, "line_id")
    if quarantine is not None:
        quarantined_versions(batch).write.mode("overwrite").parquet(quarantine)


# ----------------------------------------------------------- market daily ----

def _with_month(market: DataFrame) -> DataFrame:
    return market.withColumn("month", month_start(F.col("processed_date")))


def write_clean_market_daily(market: DataFrame, table: str) -> None:
    """Full load: latest snapshot per natural key, partitioned by month of processed_date."""
    (clustered(_with_month(current_market_rows(market)), ("month",), "processed_date")
     .write.mode("overwrite").partitionBy("month").parquet(table))


def read_clean_market_daily(spark: SparkSession, table: str, keep_month: bool = False) -> DataFrame:
    """The clean market table; ``keep_month`` keeps the partition column for pruning."""
    schema = T.StructType(MARKET_DAILY_SCHEMA.fields + [T.StructField("month", T.DateType())])
    df = spark.read.schema(schema).parquet(table)
    return df if keep_month else df.select(*MARKET_COLUMNS)


def months_of(rows: DataFrame, column: str) -> list[date | None]:
    """The calendar months that a date column of ``rows`` falls into; ``None`` first, for rows without a date."""
    months = rows.select(month_start(F.col(column)).alias("month")).distinct()
    return [r["month"] for r in months.orderBy(F.asc_nulls_first("month")).collect()]


def merge_market_daily(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge later snapshots: a batch row replaces the stored row of its key when it is later.

    Later means a larger ``snapshot_at``, or an equal one with a larger
    ``row_id``; new keys are inserted and nothing is deleted. Keys never
    change month, so only the batch's months are read and rewritten. Rows
    without a date are a month of their own.
    """
    finish_swaps(spark, table, ("month",), "processed_date")
    months = months_of(batch, "processed_date")
    if months:
        stored = read_clean_market_daily(spark, table, keep_month=True).filter(_among(F.col("month"), months))
        latest = current_market_rows(stored.select(*MARKET_COLUMNS).unionByName(batch.select(*MARKET_COLUMNS)))
        replace_partitions(_with_month(latest), table, ("month",), "processed_date")


# ----------------------------------------------------------------- cities ----

def unique_cities(cities: DataFrame) -> DataFrame:
    """City rows whose id occurs exactly once; repeated ids are left out entirely."""
    repeated = cities.groupBy("city_id").count().filter(F.col("count") > 1).select("city_id")
    return cities.join(repeated, "city_id", "left_anti").select(*CITIES_SCHEMA.fieldNames())


def repeated_city_rows(cities: DataFrame) -> DataFrame:
    """All rows of city ids that occur more than once (the lookup's quarantine)."""
    repeated = cities.groupBy("city_id").count().filter(F.col("count") > 1).select("city_id")
    return cities.join(repeated, "city_id", "left_semi").select(*CITIES_SCHEMA.fieldNames())


def write_city_lookup(cities: DataFrame, table: str, quarantine: str | None = None) -> None:
    unique_cities(cities).write.mode("overwrite").parquet(table)
    if quarantine is not None:
        repeated_city_rows(cities).write.mode("overwrite").parquet(quarantine)


def split_at(df: DataFrame, column: str, at: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows loaded before ``at`` and rows loaded at or after it."""
    return df.filter(F.col(column) < F.lit(at)), df.filter(F.col(column) >= F.lit(at))
