"""Aligning two totals on a period key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def align(brand: DataFrame, market: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of two totals (columns ``brand_sales`` and ``market_sales``).

    A period missing on either side disappears: there is no 0% row. Both
    inputs are aggregates bounded by periods x subjects, so the join is small
    and the planner broadcasts one side.
    """
    return brand.join(market, keys, "inner")
