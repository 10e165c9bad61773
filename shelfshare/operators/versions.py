"""Current versions of delivered rows.

Both feeds are append-only logs: a sales line is delivered again when it is
corrected (newer ``ingested_at``) or re-sent unchanged (an exact copy), and a
market key is restated by a later snapshot. Reports read the current version
only, and only the columns that they need.

Most sales lines are delivered once. Counting the rows of each ``line_id``
finds the others, and only these are shuffled and sorted to pick the newest
version with a ``row_number() = 1`` window. Exact copies are identical, so
which copy is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfshare.functions.dates import parse_sale_date
from shelfshare.operators.likely import marked, repeated

MARKET_KEY = ("processed_date", "store_id", "sub_category")

CLEAN_LINE_COLUMNS = (
    "line_id", "sale_date", "portfolio", "country_name", "city_id", "merchant_type",
    "merchant_segment", "brand", "item_name", "order_id", "store_id", "units",
    "sales_amount", "ingested_at",
)

MARKET_COLUMNS = (
    "row_id", "processed_date", "country_name", "business_type", "sub_category",
    "store_id", "city_id", "orders", "sales", "snapshot_at",
)


def newest_line_versions(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: the version with the largest ``ingested_at``.

    Rows equal in (line_id, ingested_at) are copies, so the choice is unique.
    """
    return _first_of_repeated(lines, "line_id", Window.partitionBy("line_id").orderBy(F.col("ingested_at").desc()))


def _first_of_repeated(rows: DataFrame, key: str, w: WindowSpec) -> DataFrame:
    """The first row of each partition of ``w``, whose rows share their ``key``; rows with a key of their own stay put."""
    rows = marked(rows, repeated(rows, key), key, "_again")
    first = (rows.filter("_again").withColumn("_rn", F.row_number().over(w))
             .filter(F.col("_rn") == 1).drop("_rn"))
    return rows.filter(~F.col("_again")).unionByName(first).drop("_again")


def clean_brand_lines(lines: DataFrame) -> DataFrame:
    """The clean sales table: newest version per line, kept only if its date is valid.

    A line whose newest version has a missing or malformed ``datestr`` is left
    out; an older, valid version never stands in for it. All other columns are
    copied unchanged.
    """
    newest = newest_line_versions(lines)
    return (newest.withColumn("sale_date", parse_sale_date(F.col("datestr")))
            .filter(F.col("sale_date").isNotNull())
            .select(*CLEAN_LINE_COLUMNS))


def current_market_rows(market: DataFrame) -> DataFrame:
    """One row per (processed_date, store_id, sub_category), NULL matching NULL.

    The kept row has the latest ``snapshot_at``; ties go to the larger ``row_id``.
    Filters on the key columns are pushed below the window by Catalyst.
    """
    return (market.withColumn("_rn", F.row_number().over(_latest_snapshot()))
            .filter(F.col("_rn") == 1).select(*MARKET_COLUMNS))


def current_stored_snapshots(market: DataFrame) -> DataFrame:
    """The rows of :func:`current_market_rows`, for stored snapshots that are read again and again.

    Only restated keys are shuffled, at the price of two more scans.
    """
    hashed = market.withColumn("_key", F.xxhash64(*MARKET_KEY))
    return _first_of_repeated(hashed, "_key", _latest_snapshot()).select(*MARKET_COLUMNS)


def _latest_snapshot() -> WindowSpec:
    return Window.partitionBy(*MARKET_KEY).orderBy(F.col("snapshot_at").desc(), F.col("row_id").desc())
