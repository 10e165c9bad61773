"""The seven report shapes behind the fifteen published reports.

Share reports come from the monthly cubes: each side is summed to the
report's period and subject, the two totals are joined on those keys, and
the share is computed from the unrounded totals. A published report is one
subject (category or channel) of its shape, with the subject column dropped.

Brand-side definitions that are easy to "repair" by accident are kept as the
reports define them:

* channel shares divide **all** the portfolio's sales (every brand, every
  channel) by one channel's whole market (every sub-category), so both
  channel reports share a numerator and a share can exceed 100%;
* year-to-date category shares use the ``full`` brand list, monthly ones the
  ``core`` list, so monthly sums need not add up to year-to-date;
* a brand that only fits a ``contains`` rule's pattern is not allow-listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import closed_months, in_years, month_start, year_to_date, ytd_label
from shelfshare.functions.labels import channel_or_unknown, merchant_segment
from shelfshare.functions.shares import money, share_text, whole_units
from shelfshare.operators.cubes import portfolio_lines, prune_sale_months
from shelfshare.operators.share import align
from shelfshare.plans.inputs import FULL, Cubes, ReportInputs

SHARE_COLUMNS = ("brand_sales", "market_sales", "share")


# ---------------------------------------------------------------- detail ----

def brand_detail(inputs: ReportInputs, cfg: ReportConfig, taxonomy: str = FULL) -> DataFrame:
    """Monthly orders, store counts, units and sales of the listed brands.

    Every closed month since ``cfg.start``, by country, city name, channel,
    segment, brand and category. Orders and stores count non-NULL ids (not
    distinct ones); the store count is reported twice, as published; namesake
    cities merge. Spark joins the city lookup map-side as long as it is small.
    """
    tax = inputs.taxonomy(taxonomy)
    brand, item = F.col("brand"), F.col("item_name")
    pruned = prune_sale_months(
        inputs.lines, lambda m: closed_months(m, cfg.start.replace(day=1), cfg.as_of))
    lines = (portfolio_lines(pruned, cfg)
             .filter(closed_months(F.col("sale_date"), cfg.start, cfg.as_of) & tax.listed(brand))
             .select("country_name", "city_id", "order_id", "store_id", "units", "sales_amount",
                     channel_or_unknown(F.col("merchant_type")).alias("channel"),
                     merchant_segment(F.col("merchant_segment")).alias("segment"),
                     brand.alias("brand_name"),
                     tax.category(brand, item).alias("category"),
                     month_start(F.col("sale_date")).alias("month")))
    keys = ["country_name", "city_name", "channel", "segment", "brand_name", "category", "month"]
    cities = inputs.cities.select("city_id", "city_name")
    totals = (lines.join(cities, "city_id", "left")
              .groupBy(*keys)
              .agg(F.count("order_id").alias("brand_orders"),
                   F.count("store_id").alias("total_stores"),
                   F.sum("units").alias("total_units_sold"),
                   money(F.sum("sales_amount")).alias("total_sales")))
    return (totals.withColumn("total_store", F.col("total_stores"))
            .select("country_name", "city_name", "channel", "segment", "brand_name", "category",
                    "brand_orders", "total_stores", "total_store", "total_units_sold",
                    "total_sales", "month")
            .orderBy(F.asc_nulls_last("month"), *[F.asc_nulls_last(k) for k in keys[:-1]]))


# ---------------------------------------------------------------- market ----

def _country_market(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    return cubes.market.filter(F.col("country_name") == F.lit(cfg.country))


def market_by_category(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Market sales per month and tracked category over the whole report years."""
    m = cubes.sub_map
    return (_country_market(cubes, cfg)
            .filter(m.tracked(F.col("sub_category")) & in_years(F.col("month"), cfg.years))
            .groupBy("month", m.category(F.col("sub_category")).alias("category"))
            .agg(money(F.sum("sales")).alias("market_sales"))
            .orderBy("month", "category"))


def market_by_channel(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Market sales of tracked sub-categories per month and channel, year-to-date months only.

    A NULL channel stays NULL here (it is its own group), unlike the detail report.
    """
    m = cubes.sub_map
    return (_country_market(cubes, cfg)
            .filter(m.tracked(F.col("sub_category"))
                    & year_to_date(F.col("month"), cfg.years, cfg.as_of))
            .groupBy("month", "country_name", F.col("business_type").alias("channel"))
            .agg(money(F.sum("sales")).alias("market_sales"))
            .orderBy("month", F.asc_nulls_last("channel")))


# ------------------------------------------------------------ share: YTD ----

def _ytd_totals(df: DataFrame, cfg: ReportConfig, subject: F.Column | None,
                name: str) -> DataFrame:
    keys = [F.year("month").alias("year")] + ([subject] if subject is not None else [])
    return (df.filter(year_to_date(F.col("month"), cfg.years, cfg.as_of))
            .groupBy(*keys).agg(F.sum("sales").alias(name)))


def _ytd_output(joined: DataFrame, subject: str, cfg: ReportConfig) -> DataFrame:
    return (joined.select(subject, "year",
                          ytd_label(F.col("year"), cfg.as_of).alias("time_period"),
                          money(F.col("brand_sales")).alias("brand_sales"),
                          money(F.col("market_sales")).alias("market_sales"),
                          share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))
            .orderBy(subject, "year")
            .drop("year"))


def ytd_category_share_all(cubes: Cubes, cfg: ReportConfig,
                           category_column: str = "category_full") -> DataFrame:
    """Share per tracked category and year over the same year-to-date months of each year."""
    m = cubes.sub_map
    brand = _ytd_totals(cubes.brand.filter(F.col(category_column).isNotNull()), cfg,
                        F.col(category_column).alias("category"), "brand_sales")
    market = _ytd_totals(_country_market(cubes, cfg).filter(m.tracked(F.col("sub_category"))),
                         cfg, m.category(F.col("sub_category")).alias("category"), "market_sales")
    return _ytd_output(align(brand, market, ["category", "year"]), "category", cfg)


def _channel_sides(cubes: Cubes, cfg: ReportConfig, channels: list[str] | None,
                   like_for_like: bool) -> tuple[DataFrame, DataFrame, list[str]]:
    """Brand and market rows of a channel share, and the keys that tie them.

    As published, the brand side is every portfolio line (all brands, all
    channels) and the market side is the channel's whole market, so they
    join on the period only. ``like_for_like`` restricts both sides alike:
    listed brands sold in the channel over tracked sub-categories sold in it.
    """
    market = _country_market(cubes, cfg)
    market = market.filter(F.col("business_type").isNotNull() if channels is None
                           else F.col("business_type").isin(channels))
    if not like_for_like:
        return cubes.brand, market.withColumn("channel", F.col("business_type")), []
    brand = cubes.brand.filter(F.col("category_full").isNotNull()
                               & (F.col("merchant_type").isNotNull() if channels is None
                                  else F.col("merchant_type").isin(channels)))
    market = market.filter(cubes.sub_map.tracked(F.col("sub_category")))
    return (brand.withColumn("channel", F.col("merchant_type")),
            market.withColumn("channel", F.col("business_type")), ["channel"])


def ytd_channel_share_all(cubes: Cubes, cfg: ReportConfig, like_for_like: bool = False) -> DataFrame:
    """The portfolio's year-to-date sales over each channel's market, per year.

    By default all the portfolio's sales (every brand and channel) over the
    channel's whole market, as published; see :func:`_channel_sides`.
    """
    brand, market, keys = _channel_sides(cubes, cfg, list(cfg.channels), like_for_like)
    b = _ytd_totals(brand, cfg, F.col("channel") if keys else None, "brand_sales")
    m = _ytd_totals(market, cfg, F.col("channel"), "market_sales")
    return _ytd_output(align(b, m, ["year"] + keys), "channel", cfg)


# -------------------------------------------------------- share: monthly ----

def monthly_category_totals(cubes: Cubes, cfg: ReportConfig,
                            category_column: str = "category_core") -> tuple[DataFrame, DataFrame]:
    """Unrounded brand and market totals per (category, month) over the whole report years."""
    m = cubes.sub_map
    brand = (cubes.brand.filter(F.col(category_column).isNotNull()
                                & in_years(F.col("month"), cfg.years))
             .groupBy(F.col(category_column).alias("category"), "month")
             .agg(F.sum("sales").alias("brand_sales")))
    market = (_country_market(cubes, cfg)
              .filter(m.tracked(F.col("sub_category")) & in_years(F.col("month"), cfg.years))
              .groupBy(m.category(F.col("sub_category")).alias("category"), "month")
              .agg(F.sum("sales").alias("market_sales")))
    return brand, market


def monthly_category_share_all(cubes: Cubes, cfg: ReportConfig,
                               category_column: str = "category_core") -> DataFrame:
    """Monthly share per tracked category (core list by default); amounts unrounded."""
    brand, market = monthly_category_totals(cubes, cfg, category_column)
    return (align(brand, market, ["category", "month"])
            .select("category", "month",
                    money(F.col("brand_sales")).alias("brand_sales"),
                    money(F.col("market_sales")).alias("market_sales"),
                    share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))
            .orderBy("category", "month"))


def monthly_channel_totals(cubes: Cubes, cfg: ReportConfig, channels: tuple[str, ...] | None,
                           like_for_like: bool = False) -> tuple[DataFrame, DataFrame, list[str]]:
    """Brand and market totals per month (and channel) over the whole report years.

    ``channels=None`` takes every non-NULL channel of the report country.
    """
    brand, market, keys = _channel_sides(cubes, cfg, None if channels is None else list(channels),
                                         like_for_like)
    years = in_years(F.col("month"), cfg.years)
    b = (brand.filter(years).groupBy(*keys, "month").agg(F.sum("sales").alias("brand_sales")))
    m = (market.filter(years).groupBy("channel", "month").agg(F.sum("sales").alias("market_sales")))
    return b, m, keys


def monthly_channel_share_all(cubes: Cubes, cfg: ReportConfig,
                              channels: tuple[str, ...] | None = (),
                              like_for_like: bool = False) -> DataFrame:
    """The portfolio's monthly sales over each channel's market, amounts in whole units.

    The share is computed from the unrounded totals. ``channels=()`` means the
    published channels of ``cfg``; ``None`` means every channel.
    """
    b, m, keys = monthly_channel_totals(cubes, cfg, cfg.channels if channels == () else channels,
                                        like_for_like)
    return (align(b, m, keys + ["month"])
            .select("channel", "month",
                    whole_units(F.col("brand_sales")).alias("brand_sales"),
                    whole_units(F.col("market_sales")).alias("market_sales"),
                    share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))
            .orderBy("channel", "month"))


# ---------------------------------------------------- published subjects ----

def one_subject(report: DataFrame, subject_column: str, subject: str) -> DataFrame:
    """Rows of one category or channel, with that column dropped (period order kept)."""
    return report.filter(F.col(subject_column) == F.lit(subject)).drop(subject_column)


def ytd_category_share(cubes: Cubes, cfg: ReportConfig, category: str) -> DataFrame:
    return one_subject(ytd_category_share_all(cubes, cfg), "category", category)


def ytd_channel_share(cubes: Cubes, cfg: ReportConfig, channel: str) -> DataFrame:
    return one_subject(ytd_channel_share_all(cubes, cfg), "channel", channel)


def monthly_category_share(cubes: Cubes, cfg: ReportConfig, category: str) -> DataFrame:
    return one_subject(monthly_category_share_all(cubes, cfg), "category", category)


def monthly_channel_share(cubes: Cubes, cfg: ReportConfig, channel: str) -> DataFrame:
    return one_subject(monthly_channel_share_all(cubes, cfg, (channel,)), "channel", channel)
