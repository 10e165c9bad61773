"""Prices of items in stores, and how sales react to them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import in_years, month_start
from shelfshare.operators.cubes import portfolio_lines
from shelfshare.plans.inputs import FULL, ReportInputs


def price_in_force(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Each sales line beside the last price of its item in its store on an earlier day.

    Prices are first reduced to one per store, item and day, so looking back
    never passes over the lines of a busy day.
    """
    lines = portfolio_lines(inputs.lines, cfg).filter(F.col("store_id").isNotNull() & F.col("item_name").isNotNull())
    priced = (F.col("units") > 0) & F.col("sales_amount").isNotNull()
    amount, units = F.col("sales_amount").cast("double"), F.col("units").cast("double")
    key = ["store_id", "item_name", "sale_date"]
    price = F.sum(F.when(priced, F.col("sales_amount"))).cast("double") / F.sum(F.when(priced, F.col("units")))
    earlier = (Window.partitionBy("store_id", "item_name").orderBy("sale_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    known = F.when(F.col("price").isNotNull(), F.struct("price", "sale_date"))
    days = (lines.groupBy(*key).agg(price.alias("price"))
            .select(*key, F.last(known, ignorenulls=True).over(earlier).alias("before")))
    return lines.join(days, key).select(
        "line_id", "sale_date", F.when(F.col("units") > 0, amount / units).alias("unit_price"),
        F.col("before.price").alias("price_before"), F.col("before.sale_date").alias("priced_on"))


def price_change_response(inputs: ReportInputs, cfg: ReportConfig, days: int = 28,
                          least_change: float = 0.05) -> DataFrame:
    """Units of an item that a store bought in the ``days`` before its price changed and in those from then on.

    A price counts as changed if it differs by ``least_change`` or more from the
    last one on an earlier day. Changes are left out if either period reaches
    beyond the reported days. A change shows on a day with sales, which count as
    after it, so single changes say little about items that a store seldom buys.
    Units are first totalled per store, item and day.
    """
    priced = (F.col("units") > 0) & F.col("sales_amount").isNotNull()
    price = F.sum(F.when(priced, F.col("sales_amount"))).cast("double") / F.sum(F.when(priced, F.col("units")))
    daily = (portfolio_lines(inputs.lines, cfg)
             .filter(F.col("store_id").isNotNull() & F.col("item_name").isNotNull()
                     & F.col("sale_date").between(F.lit(cfg.start), F.lit(cfg.as_of)))
             .groupBy("store_id", "item_name", "sale_date")
             .agg(price.alias("price"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
             .withColumn("day", F.unix_date("sale_date")))
    of_item = Window.partitionBy("store_id", "item_name").orderBy("day")
    before = F.last("price", ignorenulls=True).over(of_item.rowsBetween(Window.unboundedPreceding, -1))
    units = F.sum("units")
    return (daily.select("store_id", "item_name", F.col("sale_date").alias("changed_on"), before.alias("price_before"),
                         "price", F.coalesce(units.over(of_item.rangeBetween(-days, -1)), F.lit(0)).alias("units_before"),
                         units.over(of_item.rangeBetween(0, days - 1)).alias("units_after"))
            .filter((F.abs(F.col("price") / F.nullif("price_before", F.lit(0.0)) - 1) >= least_change)
                    & F.col("changed_on").between(F.lit(cfg.start + timedelta(days=days)),
                                                  F.lit(cfg.as_of - timedelta(days=days - 1)))))


def brand_price_elasticity(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Price elasticity of each listed brand's units, each store compared only with itself.

    Least squares with a constant per store needs only sums of squares within
    each store, which add up to those of the brand.
    """
    months = (portfolio_lines(inputs.lines, cfg)
              .filter(in_years(F.col("sale_date"), cfg.years) & inputs.taxonomy(FULL).listed(F.col("brand"))
                      & (F.col("units") > 0) & F.col("sales_amount").isNotNull() & F.col("store_id").isNotNull())
              .groupBy("brand", "store_id", month_start(F.col("sale_date")).alias("month"))
              .agg(F.sum("sales_amount").cast("double").alias("sales"), F.sum("units").cast("double").alias("units"))
              .filter(F.col("sales") > 0)
              .select("brand", "store_id", F.log(F.col("sales") / F.col("units")).alias("x"),
                      F.log("units").alias("y")))
    stores = months.groupBy("brand", "store_id").agg(
        F.count("*").alias("n"), F.regr_sxx("y", "x").alias("xx"), F.regr_sxy("y", "x").alias("xy"),
        F.regr_syy("y", "x").alias("yy"))
    xx, xy, yy, free = (F.col(c) for c in ("xx", "xy", "yy", "free"))
    moves = xx >= 0.000001  # else the price hardly ever changed
    residual = F.greatest(yy - xy * xy / xx, F.lit(0.0))
    return (stores.groupBy("brand").agg(
                F.sum("n").alias("observations"), F.count("*").alias("stores"),
                *(F.sum(c).alias(c) for c in ("xx", "xy", "yy")))
            .withColumn("free", F.col("observations") - F.col("stores"))
            .select("brand", "observations", "stores", F.when(moves, F.round(xy / xx, 6)).alias("elasticity"),
                    F.when(moves & (free >= 2), F.round(F.sqrt(residual / (free - 1) / xx), 6)).alias("std_error")))
