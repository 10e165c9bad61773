"""Analyses around the published reports.

They reuse the report definitions (clean lines, current market rows, brand
lists, sub-category map, windows) and add comparisons over time, rankings,
distinct and approximate counts, and mixes. All heavy work is an aggregate
with map-side partial aggregation; windows and rankings run on the small
aggregated frames, partitioned by their subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import in_years, month_start, year_to_date, ytd_label
from shelfshare.functions.labels import channel_or_unknown, merchant_segment
from shelfshare.functions.shares import growth_pct, money, share_pct, share_text
from shelfshare.operators.cubes import portfolio_lines
from shelfshare.operators.ranking import top_k
from shelfshare.operators.share import align
from shelfshare.plans.inputs import CORE, FULL, Cubes, ReportInputs
from shelfshare.plans.reports import monthly_category_share_all, monthly_category_totals


def _month_index(month: Column) -> Column:
    """Months since year 0, so calendar-month ranges become integer ranges."""
    return F.year(month) * 12 + F.month(month)


def _report_lines(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Clean portfolio lines in the report years, with their sale month."""
    return (portfolio_lines(inputs.lines, cfg)
            .filter(in_years(F.col("sale_date"), cfg.years))
            .withColumn("month", month_start(F.col("sale_date"))))


# ------------------------------------------------------- share variants ----

def like_for_like_channel_share(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Monthly channel share with both sides restricted alike, amounts to the cent.

    Listed brands sold in the channel over tracked sub-categories sold in the
    channel (a NULL channel matches neither side).
    """
    from shelfshare.plans.reports import monthly_channel_totals
    brand, market, keys = monthly_channel_totals(cubes, cfg, cfg.channels, like_for_like=True)
    return (align(brand, market, keys + ["month"])
            .select("channel", "month", money(F.col("brand_sales")).alias("brand_sales"),
                    money(F.col("market_sales")).alias("market_sales"),
                    share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))
            .orderBy("channel", "month"))


def ytd_like_for_like_channel_share(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Year-to-date channel share with both sides restricted alike, per channel and year."""
    from shelfshare.plans.reports import ytd_channel_share_all
    return ytd_channel_share_all(cubes, cfg, like_for_like=True)


def ytd_category_totals(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Unrounded year-to-date brand and market totals per (category, year), both sides present."""
    m = cubes.sub_map
    window = year_to_date(F.col("month"), cfg.years, cfg.as_of)
    brand = (cubes.brand.filter(window & F.col("category_full").isNotNull())
             .groupBy(F.col("category_full").alias("category"), F.year("month").alias("year"))
             .agg(F.sum("sales").alias("brand_sales")))
    market = (cubes.market.filter(window & (F.col("country_name") == F.lit(cfg.country))
                                  & m.tracked(F.col("sub_category")))
              .groupBy(m.category(F.col("sub_category")).alias("category"),
                       F.year("month").alias("year"))
              .agg(F.sum("sales").alias("market_sales")))
    return align(brand, market, ["category", "year"])


def ytd_share_yoy_change(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Year-over-year growth of year-to-date sales on both sides, and the change in share points."""
    prev, curr = cfg.prev_year, cfg.curr_year
    totals = ytd_category_totals(cubes, cfg)

    def pick(col: str, year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(col)))

    wide = (totals.groupBy("category")
            .agg(F.count(F.when(F.col("year") == prev, 1)).alias("_n_prev"),
                 F.count(F.when(F.col("year") == curr, 1)).alias("_n_curr"),
                 pick("brand_sales", prev).alias("bp"), pick("brand_sales", curr).alias("bc"),
                 pick("market_sales", prev).alias("mp"), pick("market_sales", curr).alias("mc"))
            .filter((F.col("_n_prev") > 0) & (F.col("_n_curr") > 0)))
    sp, sc = share_pct(F.col("bp"), F.col("mp")), share_pct(F.col("bc"), F.col("mc"))
    return (wide.select("category",
                        money(F.col("bp")).alias("brand_sales_prev"),
                        money(F.col("bc")).alias("brand_sales_curr"),
                        growth_pct(F.col("bp"), F.col("bc")).alias("brand_growth_pct"),
                        growth_pct(F.col("mp"), F.col("mc")).alias("market_growth_pct"),
                        sp.alias("share_prev_pct"), sc.alias("share_curr_pct"),
                        (sc - sp).alias("share_change_pts"))
            .orderBy("category"))


def monthly_share_rolling_3m(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Three-month rolling share per category (core list), for months in the monthly report.

    A month with no rows on a side counts 0 for that side; the window covers
    the month and the two calendar months before it inside the report years.
    """
    brand, market = monthly_category_totals(cubes, cfg)
    both = (brand.withColumn("_b", F.lit(True))
            .join(market.withColumn("_m", F.lit(True)), ["category", "month"], "full_outer")
            .withColumn("_i", _month_index(F.col("month"))))
    w = Window.partitionBy("category").orderBy("_i").rangeBetween(-2, 0)
    months = sum(in_years(F.add_months("month", -back), cfg.years).cast("int") for back in range(3))

    def total(sales: str, has_rows: str) -> Column:
        missing = F.when(F.count(has_rows).over(w) < months, F.lit(0))  # a month that counts 0
        return money(F.coalesce(F.sum(sales).over(w), missing))

    rolled = both.withColumn("brand_3m", total("brand_sales", "_b")).withColumn(
        "market_3m", total("market_sales", "_m"))
    return (rolled.filter(F.col("_b") & F.col("_m"))
            .select("category", "month", "brand_3m", "market_3m",
                    share_pct(F.col("brand_3m"), F.col("market_3m")).alias("share_3m_pct"))
            .orderBy("category", "month"))


def _monthly_share_pct(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    return (monthly_category_share_all(cubes, cfg)
            .select("category", "month",
                    share_pct(F.col("brand_sales"), F.col("market_sales")).alias("share_pct"))
            .withColumn("_i", _month_index(F.col("month"))))


def monthly_share_mom_change(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Change of each category's monthly share from the immediately preceding calendar month."""
    w = Window.partitionBy("category").orderBy("_i").rangeBetween(-1, -1)
    prev = F.max("share_pct").over(w)
    return (_monthly_share_pct(cubes, cfg)
            .withColumn("prev_share_pct", prev)
            .select("category", "month", "share_pct", "prev_share_pct",
                    (F.col("share_pct") - F.col("prev_share_pct")).alias("change_pts"))
            .orderBy("category", "month"))


def monthly_share_anomalies(cubes: Cubes, cfg: ReportConfig, lookback: int = 6,
                            threshold: float = 3.0, min_history: int = 3) -> DataFrame:
    """Months whose share departs from the same category's preceding months by a z-score."""
    w = Window.partitionBy("category").orderBy("_i").rangeBetween(-lookback, -1)
    z = F.when(F.col("sd_prev") != 0,
               (F.col("share_pct") - F.col("mean_prev")) / F.col("sd_prev"))
    return (_monthly_share_pct(cubes, cfg)
            .withColumn("_n", F.count("share_pct").over(w))
            .withColumn("mean_prev", F.avg("share_pct").over(w))
            .withColumn("sd_prev", F.stddev_samp("share_pct").over(w))
            .filter(F.col("share_pct").isNotNull() & (F.col("_n") >= min_history))
            .withColumn("z", z)
            .select("category", "month", "share_pct", "mean_prev", "sd_prev", "z",
                    F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)).alias("flagged"))
            .orderBy("category", "month"))


def monthly_channel_share_every_channel(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """The monthly channel share for every non-NULL channel of the report country."""
    from shelfshare.plans.reports import monthly_channel_share_all
    return monthly_channel_share_all(cubes, cfg, None)


def city_category_share(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Monthly share per city and category, both sides joined on city id."""
    tax, m = inputs.taxonomy(FULL), inputs.sub_map
    brand, item = F.col("brand"), F.col("item_name")
    b = (_report_lines(inputs, cfg)
         .filter(F.col("city_id").isNotNull() & tax.listed(brand))
         .groupBy("month", "city_id", tax.category(brand, item).alias("category"))
         .agg(F.sum("sales_amount").alias("brand_sales")))
    mk = (inputs.market.filter((F.col("country_name") == F.lit(cfg.country))
                               & F.col("city_id").isNotNull()
                               & m.tracked(F.col("sub_category"))
                               & in_years(F.col("processed_date"), cfg.years))
          .groupBy(month_start(F.col("processed_date")).alias("month"), "city_id",
                   m.category(F.col("sub_category")).alias("category"))
          .agg(F.sum("sales").alias("market_sales")))
    cities = inputs.cities.select("city_id", "city_name")
    return (align(b, mk, ["month", "city_id", "category"])
            .join(cities, "city_id", "left")
            .select("month", "city_id", "city_name", "category",
                    money(F.col("brand_sales")).alias("brand_sales"),
                    money(F.col("market_sales")).alias("market_sales"),
                    share_pct(F.col("brand_sales"), F.col("market_sales")).alias("share_pct"))
            .orderBy("month", "city_id", "category"))


def ytd_category_share_by_country(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Year-to-date category share for every country, each over its own market.

    No portfolio or country filter: the brand side groups every portfolio's
    lines by their own country; NULL countries never match.
    """
    tax, m = inputs.taxonomy(FULL), inputs.sub_map
    brand, item = F.col("brand"), F.col("item_name")
    b = (inputs.lines.filter(year_to_date(F.col("sale_date"), cfg.years, cfg.as_of)
                             & tax.listed(brand))
         .groupBy("country_name", tax.category(brand, item).alias("category"),
                  F.year("sale_date").alias("year"))
         .agg(F.sum("sales_amount").alias("brand_sales")))
    mk = (inputs.market.filter(year_to_date(F.col("processed_date"), cfg.years, cfg.as_of)
                               & m.tracked(F.col("sub_category")))
          .groupBy("country_name", m.category(F.col("sub_category")).alias("category"),
                   F.year("processed_date").alias("year"))
          .agg(F.sum("sales").alias("market_sales")))
    return (align(b, mk, ["country_name", "category", "year"])
            .select("country_name", "category", "year",
                    ytd_label(F.col("year"), cfg.as_of).alias("time_period"),
                    money(F.col("brand_sales")).alias("brand_sales"),
                    money(F.col("market_sales")).alias("market_sales"),
                    share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))
            .orderBy("country_name", "category", "year")
            .drop("year"))


# ------------------------------------------------------------- rankings ----

def top_brands_by_category_month(cubes: Cubes, cfg: ReportConfig, k: int = 5) -> DataFrame:
    """The ``k`` best-selling listed brands per (month, category); ties to the smaller brand text."""
    per_brand = (cubes.brand.filter(F.col("category_full").isNotNull())
                 .groupBy("month", F.col("category_full").alias("category"), "brand")
                 .agg(money(F.sum("sales")).alias("brand_sales"))
                 .filter(F.col("brand_sales").isNotNull()))
    return (top_k(per_brand, ["month", "category"],
                  [F.desc("brand_sales"), F.asc("brand")], k)
            .select("month", "category", "rank", "brand", "brand_sales")
            .orderBy("month", "category", "rank"))


def top_cities_by_sales(inputs: ReportInputs, cfg: ReportConfig, k: int = 10) -> DataFrame:
    """The ``k`` cities with most portfolio sales per month; ties to the smaller city id."""
    per_city = (_report_lines(inputs, cfg).filter(F.col("city_id").isNotNull())
                .groupBy("month", "city_id")
                .agg(money(F.sum("sales_amount")).alias("sales"))
                .filter(F.col("sales").isNotNull()))
    cities = inputs.cities.select("city_id", "city_name")
    return (top_k(per_city, ["month"], [F.desc("sales"), F.asc("city_id")], k)
            .join(cities, "city_id", "left")
            .select("month", "rank", "city_id", "city_name", "sales")
            .orderBy("month", "rank"))


# ----------------------------------------------------- distinct counting ----

def distinct_stores_by_brand_month(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Exact distinct stores and orders per listed brand and month, next to the line count."""
    tax = inputs.taxonomy(FULL)
    return (_report_lines(inputs, cfg).filter(tax.listed(F.col("brand")))
            .groupBy("month", "brand")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("store_id").alias("distinct_stores"),
                 F.countDistinct("order_id").alias("distinct_orders"))
            .orderBy("month", "brand"))


def approx_distinct_stores_by_month(inputs: ReportInputs, cfg: ReportConfig,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stores per month and channel (1% standard error)."""
    return (_report_lines(inputs, cfg)
            .groupBy("month", channel_or_unknown(F.col("merchant_type")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("store_id", rsd).alias("approx_stores"))
            .orderBy("month", "channel"))


def order_basket_summary(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """One row per order of the portfolio: lines, units, sales, distinct brands, date, store."""
    return (portfolio_lines(inputs.lines, cfg).filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("units").alias("units"),
                 money(F.sum("sales_amount")).alias("sales"),
                 F.countDistinct("brand").alias("brands"),
                 F.min("sale_date").alias("first_sale"),
                 F.min("store_id").alias("store_id")))


def approx_order_value_quantiles(inputs: ReportInputs, cfg: ReportConfig,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` keeps a mergeable summary per group, so the
    estimate is one pass with a rank error of about 1/accuracy.
    """
    orders = (order_basket_summary(inputs, cfg)
              .filter(F.col("sales").isNotNull() & in_years(F.col("first_sale"), cfg.years)))
    q = F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(month_start(F.col("first_sale")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
            .orderBy("month"))


def approx_top_items_by_units(inputs: ReportInputs, cfg: ReportConfig,
                              share: float = 0.005) -> DataFrame:
    """Items whose units exceed ``share`` of all units sold (positive units, named items).

    Units are summed per item with map-side partial aggregation, so each task
    ships one partial sum per item it saw; the total is a scalar subquery over
    those sums. The counts reported are exact, which is within any error bound.
    """
    items = (_report_lines(inputs, cfg)
             .filter(F.col("item_name").isNotNull() & (F.col("units") > 0))
             .groupBy("item_name").agg(F.sum("units").alias("approx_units")))
    total = items.agg(F.sum("approx_units")).scalar()
    return (items.filter(F.col("approx_units").cast("double") > total.cast("double") * share)
            .orderBy(F.desc("approx_units"), "item_name"))


# ------------------------------------------------------------- mixes -------

def segment_channel_mix(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Monthly sales by channel and merchant segment, with each cell's percentage of the month."""
    cells = (_report_lines(inputs, cfg)
             .groupBy("month", channel_or_unknown(F.col("merchant_type")).alias("channel"),
                      merchant_segment(F.col("merchant_segment")).alias("segment"))
             .agg(money(F.sum("sales_amount")).alias("sales")))
    month_total = F.sum("sales").over(Window.partitionBy("month"))
    return (cells.withColumn("_t", month_total)
            .select("month", "channel", "segment", "sales",
                    share_pct(F.col("sales"), F.col("_t")).alias("pct_of_month"))
            .orderBy("month", "channel", "segment"))


def price_per_unit_by_brand_month(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Average selling price per unit of each listed brand per month (refunds left out)."""
    tax = inputs.taxonomy(FULL)
    return (_report_lines(inputs, cfg)
            .filter(tax.listed(F.col("brand")) & (F.col("units") > 0)
                    & F.col("sales_amount").isNotNull())
            .groupBy("month", "brand")
            .agg(F.sum("units").alias("units"), money(F.sum("sales_amount")).alias("sales"))
            .withColumn("avg_unit_price",
                        F.col("sales").cast("double") / F.col("units").cast("double"))
            .orderBy("month", "brand"))


def store_retention_ytd(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Stores buying in last year's year-to-date window, this year's, or both."""
    prev, curr = cfg.prev_year, cfg.curr_year
    d = F.col("sale_date")
    in_prev = year_to_date(d, (prev,), cfg.as_of)
    in_curr = year_to_date(d, (curr,), cfg.as_of)
    per_store = (portfolio_lines(inputs.lines, cfg)
                 .filter(F.col("store_id").isNotNull() & (in_prev | in_curr))
                 .groupBy("store_id")
                 .agg(F.count(F.when(in_prev, 1)).alias("_np"),
                      F.count(F.when(in_curr, 1)).alias("_nc"),
                      F.sum(F.when(in_prev, F.col("sales_amount"))).alias("_sp"),
                      F.sum(F.when(in_curr, F.col("sales_amount"))).alias("_sc")))
    zero = F.lit(0).cast("decimal(38,2)")
    return (per_store.select(
        "store_id",
        F.when(F.col("_np") == 0, zero).otherwise(money(F.col("_sp"))).alias("sales_prev"),
        F.when(F.col("_nc") == 0, zero).otherwise(money(F.col("_sc"))).alias("sales_curr"),
        F.when((F.col("_np") > 0) & (F.col("_nc") > 0), F.lit("retained"))
         .when(F.col("_np") > 0, F.lit("lost")).otherwise(F.lit("new")).alias("status"))
        .orderBy("store_id"))


def taxonomy_gap_full_vs_core(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Monthly sales per category under the full and the core lists, and their difference."""
    def side(col: str, name: str) -> DataFrame:
        return (cubes.brand.filter(F.col(col).isNotNull())
                .groupBy("month", F.col(col).alias("category"))
                .agg(F.sum("sales").alias(name)))
    zero = F.lit(0).cast("decimal(38,2)")
    both = side("category_full", "_f").join(side("category_core", "_c"),
                                            ["month", "category"], "full_outer")
    full = F.coalesce(money(F.col("_f")), zero)
    core = F.coalesce(money(F.col("_c")), zero)
    return (both.select("month", "category", full.alias("sales_full"),
                        core.alias("sales_core"), money(full - core).alias("gap"))
            .orderBy("month", "category"))


def brand_mix_within_category(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Each listed brand's part of the manufacturer's category sales per month (full list).

    ``pct_of_category`` is brand sales over the category's sales that month,
    NULL when either is NULL or the category total is 0.
    """
    per_brand = (cubes.brand.filter(F.col("category_full").isNotNull())
                 .groupBy("month", F.col("category_full").alias("category"), "brand")
                 .agg(money(F.sum("sales")).alias("brand_sales")))
    total = F.sum("brand_sales").over(Window.partitionBy("month", "category"))
    return (per_brand.withColumn("_t", total)
            .select("month", "category", "brand", "brand_sales",
                    share_pct(F.col("brand_sales"), F.col("_t")).alias("pct_of_category"))
            .orderBy("month", "category", F.desc_nulls_last("brand_sales"), "brand"))


def ytd_category_channel_share(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Year-to-date share per channel and category, both sides restricted alike.

    Listed brands of the category sold in the channel over the category's
    tracked sub-categories sold in the channel, per year.
    """
    m = cubes.sub_map
    window = year_to_date(F.col("month"), cfg.years, cfg.as_of)
    channels = list(cfg.channels)
    brand = (cubes.brand.filter(window & F.col("category_full").isNotNull()
                                & F.col("merchant_type").isin(channels))
             .groupBy(F.col("merchant_type").alias("channel"),
                      F.col("category_full").alias("category"), F.year("month").alias("year"))
             .agg(F.sum("sales").alias("brand_sales")))
    market = (cubes.market.filter(window & (F.col("country_name") == F.lit(cfg.country))
                                  & F.col("business_type").isin(channels)
                                  & m.tracked(F.col("sub_category")))
              .groupBy(F.col("business_type").alias("channel"),
                       m.category(F.col("sub_category")).alias("category"),
                       F.year("month").alias("year"))
              .agg(F.sum("sales").alias("market_sales")))
    return (align(brand, market, ["channel", "category", "year"])
            .select("channel", "category", "year",
                    ytd_label(F.col("year"), cfg.as_of).alias("time_period"),
                    money(F.col("brand_sales")).alias("brand_sales"),
                    money(F.col("market_sales")).alias("market_sales"),
                    share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))
            .orderBy("channel", "category", "year")
            .drop("year"))


# ------------------------------------------------- city size and drivers ----

LARGE_CITY, MEDIUM_CITY = 500_000, 100_000


def monthly_share_by_city_tier(inputs: ReportInputs, city_population: DataFrame,
                               cfg: ReportConfig) -> DataFrame:
    """Monthly category share (core list) in large, medium, small and unknown cities.

    Both sides are totalled per city first, so the population table meets
    small tables only.
    """
    tax, m = inputs.taxonomy(CORE), inputs.sub_map
    brand, item = F.col("brand"), F.col("item_name")
    keys = ["category", "month", "tier"]
    people = F.col("population")
    tier = (F.when(people >= LARGE_CITY, "large").when(people >= MEDIUM_CITY, "medium")
            .when(people.isNotNull(), "small").otherwise("unknown"))

    def by_tier(per_city: DataFrame, name: str) -> DataFrame:
        return (per_city.join(city_population.select("city_id", "population"), "city_id", "left")
                .groupBy("category", "month", tier.alias("tier")).agg(F.sum("sales").alias(name)))

    b = (_report_lines(inputs, cfg).filter(tax.listed(brand))
         .groupBy("month", "city_id", tax.category(brand, item).alias("category"))
         .agg(F.sum("sales_amount").alias("sales")))
    mk = (inputs.market.filter((F.col("country_name") == F.lit(cfg.country)) & m.tracked(F.col("sub_category"))
                               & in_years(F.col("processed_date"), cfg.years))
          .groupBy(month_start(F.col("processed_date")).alias("month"), "city_id",
                   m.category(F.col("sub_category")).alias("category"))
          .agg(F.sum("sales").alias("sales")))
    return align(by_tier(b, "brand_sales"), by_tier(mk, "market_sales"), keys).select(
        *keys, money(F.col("brand_sales")).alias("brand_sales"), money(F.col("market_sales")).alias("market_sales"),
        share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"))


def share_change_drivers(cubes: Cubes, cfg: ReportConfig) -> DataFrame:
    """Each channel's part in a category's year-over-year share change.

    ``mix_pts`` comes from the channel's weight in the market, ``share_pts``
    from the share within it; together they are ``change_pts``.
    """
    m = cubes.sub_map
    window = year_to_date(F.col("month"), cfg.years, cfg.as_of)

    def sales(df: DataFrame, category: Column, channel: str, side: str) -> DataFrame:
        def of(year: int, name: str) -> Column:
            return F.coalesce(F.sum(F.when(F.year("month") == year, F.col("sales"))), F.lit(0)).cast("double").alias(name)

        return (df.filter(window).groupBy(category.alias("category"), channel_or_unknown(F.col(channel)).alias("channel"))
                .agg(of(cfg.prev_year, f"{side}0"), of(cfg.curr_year, f"{side}1")))

    b = sales(cubes.brand.filter(F.col("category_full").isNotNull()), F.col("category_full"), "merchant_type", "b")
    mk = sales(cubes.market.filter((F.col("country_name") == F.lit(cfg.country)) & m.tracked(F.col("sub_category"))),
               m.category(F.col("sub_category")), "business_type", "m")
    whole = Window.partitionBy("category")
    rows = b.join(mk, ["category", "channel"], "full").na.fill(0.0)
    rows = (rows.withColumns({"all0": F.sum("m0").over(whole), "all1": F.sum("m1").over(whole)})
            .filter("all0 > 0 and all1 > 0"))

    def moved(side: str) -> Column:
        return F.col(f"{side}1") / F.col("all1") - F.col(f"{side}0") / F.col("all0")

    change = moved("b") * 100
    mean_share = (F.try_divide("b0", "m0") + F.try_divide("b1", "m1")) / 2
    mix = F.coalesce(moved("m") * mean_share * 100, F.lit(0.0))
    return (rows.join(ytd_share_yoy_change(cubes, cfg).select("category"), "category", "left_semi")
            .select("category", "channel", change.alias("change_pts"), mix.alias("mix_pts"),
                    (change - mix).alias("share_pts")))
