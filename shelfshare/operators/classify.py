"""Per-row tags used by the reports, exposed as tables for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.labels import channel_or_unknown, merchant_segment
from shelfshare.functions.taxonomy import SubCategoryMap, Taxonomy


def classify_lines(lines: DataFrame, full: Taxonomy, core: Taxonomy) -> DataFrame:
    """Category under both brand lists, allow-list membership, channel and segment per line.

    Categories follow the rules even for brands off the allow-list (a brand
    that only fits a ``contains`` pattern gets a category but ``in_*`` false).
    """
    brand, item = F.col("brand"), F.col("item_name")
    return lines.select(
        "line_id",
        full.category(brand, item).alias("category_full"),
        core.category(brand, item).alias("category_core"),
        F.coalesce(full.listed(brand), F.lit(False)).alias("in_full"),
        F.coalesce(core.listed(brand), F.lit(False)).alias("in_core"),
        channel_or_unknown(F.col("merchant_type")).alias("channel"),
        merchant_segment(F.col("merchant_segment")).alias("segment"))


def classify_market(market: DataFrame, sub_map: SubCategoryMap) -> DataFrame:
    """Reporting category of each market row's sub-category (exact spelling), or NULL."""
    category = sub_map.category(F.col("sub_category"))
    return market.select("row_id", category.alias("category"),
                         category.isNotNull().alias("tracked"))
