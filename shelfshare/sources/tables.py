"""Readers for the input tables, with declared schemas.

Reading with a declared schema (instead of inferring it) pins the column
types the reports rely on and lets Parquet prune columns and push filters
down. Each table lives at ``<base>/<name>.parquet``; a directory of Parquet
files (for example a table partitioned by a key) reads the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRAND_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("datestr", T.StringType()),
    T.StructField("portfolio", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("merchant_type", T.StringType()),
    T.StructField("merchant_segment", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("sales_amount", T.DecimalType(18, 2)),
    T.StructField("ingested_at", T.TimestampType()),
])

MARKET_DAILY_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("processed_date", T.DateType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("business_type", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("sales", T.DecimalType(18, 2)),
    T.StructField("snapshot_at", T.TimestampType()),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

BRAND_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("taxonomy", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("match_kind", T.StringType()),
    T.StructField("brand_text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("item_keyword", T.StringType()),
    T.StructField("keyword_category", T.StringType()),
])

SUB_CATEGORY_MAP_SCHEMA = T.StructType([
    T.StructField("sub_category", T.StringType()),
    T.StructField("category", T.StringType()),
])

REPORT_TARGETS_SCHEMA = T.StructType([
    T.StructField("report_key", T.StringType()),
    T.StructField("shape", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("taxonomy", T.StringType()),
    T.StructField("sheet_tab", T.StringType()),
    T.StructField("anchor_cell", T.StringType()),
])

CITY_POPULATION_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("census_year", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "brand_lines": BRAND_LINES_SCHEMA,
    "market_daily": MARKET_DAILY_SCHEMA,
    "cities": CITIES_SCHEMA,
    "brand_rules": BRAND_RULES_SCHEMA,
    "sub_category_map": SUB_CATEGORY_MAP_SCHEMA,
    "report_targets": REPORT_TARGETS_SCHEMA,
    "city_population": CITY_POPULATION_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class RawTables:
    """The input tables as delivered (copies, old versions and all)."""

    brand_lines: DataFrame
    market_daily: DataFrame
    cities: DataFrame
    brand_rules: DataFrame
    sub_category_map: DataFrame
    report_targets: DataFrame


def load_tables(spark: SparkSession, base: str) -> RawTables:
    """Lazily bind the tables that reports read under ``base``; nothing is read yet."""
    return RawTables(**{f.name: read_table(spark, base, f.name) for f in fields(RawTables)})
