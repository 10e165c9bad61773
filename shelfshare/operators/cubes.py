"""Monthly aggregates that every share report can be summed from.

Every report window is a union of whole months and every measure is
additive, so the two fact tables are reduced once per refresh to small
monthly cubes; the fifteen published reports then read a few thousand rows
instead of scanning the facts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import in_years, month_start
from shelfshare.functions.shares import money
from shelfshare.functions.taxonomy import Taxonomy


def portfolio_lines(lines: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Clean lines of the report portfolios."""
    return lines.filter(F.col("portfolio").isin(list(cfg.portfolios)))


def prune_sale_months(lines: DataFrame, window) -> DataFrame:
    """Apply a month-aligned date window to ``sale_month`` too, when the stored
    clean table carries it as a partition column, so only those partitions are read."""
    if "sale_month" in lines.columns:
        return lines.filter(window(F.col("sale_month"))).drop("sale_month")
    return lines


def brand_monthly_cube(lines: DataFrame, full: Taxonomy, core: Taxonomy,
                       cfg: ReportConfig) -> DataFrame:
    """Portfolio sales per (month, brand, merchant_type, category_full, category_core).

    ``lines`` is the clean sales table. A category is set only when the brand
    is on that list's allow-list; NULL merchant types form their own group.
    """
    brand, item = F.col("brand"), F.col("item_name")
    lines = prune_sale_months(lines, lambda m: in_years(m, cfg.years))
    return (portfolio_lines(lines, cfg)
            .filter(in_years(F.col("sale_date"), cfg.years))
            .groupBy(month_start(F.col("sale_date")).alias("month"), "brand", "merchant_type",
                     full.listed_category(brand, item).alias("category_full"),
                     core.listed_category(brand, item).alias("category_core"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("units").alias("units"),
                 money(F.sum("sales_amount")).alias("sales")))


def market_monthly_cube(market: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Current market rows per (month, country_name, business_type, sub_category), text as stored.

    When the rows come from the clean table partitioned by ``month``, the
    year filter is also applied to that column so only those partitions are read.
    """
    if "month" in market.columns:
        market = market.filter(in_years(F.col("month"), cfg.years)).drop("month")
    return (market.filter(in_years(F.col("processed_date"), cfg.years))
            .groupBy(month_start(F.col("processed_date")).alias("month"), "country_name",
                     "business_type", "sub_category")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("orders").alias("orders"),
                 money(F.sum("sales")).alias("sales")))
