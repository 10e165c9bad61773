"""Where brands are sold, where they could be, and what is bought with them."""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import in_years, month_start, year_to_date
from shelfshare.functions.labels import channel_or_unknown
from shelfshare.functions.shares import money
from shelfshare.operators.cubes import portfolio_lines
from shelfshare.operators.ranking import top_k
from shelfshare.plans.inputs import FULL, ReportInputs
from shelfshare.session import checkpoint_root


def _listed_lines(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Current portfolio lines of listed brands, with their category."""
    tax = inputs.taxonomy(FULL)
    return (portfolio_lines(inputs.lines, cfg).filter(tax.listed(F.col("brand")))
            .withColumn("category", tax.category(F.col("brand"), F.col("item_name"))))


def _tracked_market(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Current market rows of tracked sub-categories in the report country, with their category."""
    m = inputs.sub_map
    return (inputs.market.filter((F.col("country_name") == cfg.country) & m.tracked(F.col("sub_category")))
            .withColumn("category", m.category(F.col("sub_category"))))


def brand_distribution_by_month(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """How many of a category's stores sell each listed brand, by count and by their turnover."""
    category = ["month", "category"]
    stores = (_tracked_market(inputs, cfg)
              .filter(in_years(F.col("processed_date"), cfg.years) & F.col("store_id").isNotNull())
              .groupBy(month_start(F.col("processed_date")).alias("month"), "category", "store_id")
              .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("turnover")))
    whole = stores.groupBy(*category).agg(F.count("*").alias("category_stores"),
                                          F.sum("turnover").alias("category_turnover"))
    sold = (_listed_lines(inputs, cfg)
            .filter(in_years(F.col("sale_date"), cfg.years) & F.col("store_id").isNotNull())
            .select(month_start(F.col("sale_date")).alias("month"), "category", "brand", "store_id").distinct())
    part = (sold.join(stores, [*category, "store_id"], "left").groupBy(*category, "brand")
            .agg(F.count("turnover").alias("stores"), F.sum("turnover").alias("turnover")))
    weighted = F.when(F.col("category_turnover") != 0, F.coalesce(F.col("turnover"), F.lit(0)).cast("double")
                      / F.col("category_turnover").cast("double") * 100)
    return part.join(whole, category).select(
        *category, "brand", "stores", "category_stores",
        (F.col("stores") / F.col("category_stores") * 100).alias("numeric_pct"), weighted.alias("weighted_pct"))


def category_white_space_stores(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Stores that sell a category this year but none of the manufacturer's listed brands in it."""
    year = (cfg.as_of.year,)
    market = (_tracked_market(inputs, cfg)
              .filter(year_to_date(F.col("processed_date"), year, cfg.as_of) & F.col("store_id").isNotNull())
              .groupBy("store_id", "category").agg(money(F.sum("sales")).alias("market_sales")))
    bought = (_listed_lines(inputs, cfg).filter(year_to_date(F.col("sale_date"), year, cfg.as_of))
              .select("store_id", "category").distinct())
    buyers = bought.select("store_id", F.lit(True).alias("buys")).distinct()
    return (market.join(bought, ["store_id", "category"], "left_anti").join(buyers, "store_id", "left")
            .select("store_id", "category", "market_sales",
                    F.coalesce("buys", F.lit(False)).alias("buys_other")))


def brands_bought_together(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Pairs of listed brands in common orders, and how much more often than by chance.

    An order pairs the distinct listed brands in it, at most as many as the
    brand list has, so its number of lines doesn't matter.
    """
    baskets = (_listed_lines(inputs, cfg)
               .filter(in_years(F.col("sale_date"), cfg.years) & F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
               .groupBy("brands").agg(F.count("*").alias("orders")))  # few different baskets
    single = baskets.select(F.explode("brands").alias("brand"), "orders").groupBy("brand").agg(
        F.sum("orders").alias("n"))
    pairs = (baskets.select("brands", "orders", F.posexplode("brands").alias("i", "brand_a"))
             .select("brand_a", "orders", F.explode(F.slice("brands", F.col("i") + 2, F.size("brands")))
                     .alias("brand_b"))
             .groupBy("brand_a", "brand_b").agg(F.sum("orders").alias("orders_both")))
    n = baskets.agg(F.sum("orders")).first()[0] or 0
    return (pairs.join(single.select(F.col("brand").alias("brand_a"), F.col("n").alias("orders_a")), "brand_a")
            .join(single.select(F.col("brand").alias("brand_b"), F.col("n").alias("orders_b")), "brand_b")
            .select("brand_a", "brand_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * F.lit(float(n)) / F.col("orders_a") / F.col("orders_b")).alias("lift")))


def brands_bought_together_by_channel(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Pairs of listed brands in common orders per sales channel; an order has one channel."""
    baskets = (_listed_lines(inputs, cfg)
               .filter(in_years(F.col("sale_date"), cfg.years) & F.col("order_id").isNotNull())
               .groupBy("order_id").agg(channel_or_unknown(F.min("merchant_type")).alias("channel"),
                                        F.array_sort(F.collect_set("brand")).alias("brands"))
               .groupBy("channel", "brands").agg(F.count("*").alias("orders")))
    single = baskets.select("channel", F.explode("brands").alias("brand"), "orders").groupBy("channel", "brand").agg(
        F.sum("orders").alias("n"))
    pairs = (baskets.select("channel", "brands", "orders", F.posexplode("brands").alias("i", "brand_a"))
             .select("channel", "brand_a", "orders",
                     F.explode(F.slice("brands", F.col("i") + 2, F.size("brands"))).alias("brand_b"))
             .groupBy("channel", "brand_a", "brand_b").agg(F.sum("orders").alias("orders_both")))
    return (pairs.join(baskets.groupBy("channel").agg(F.sum("orders").alias("n")), "channel")
            .join(single.toDF("channel", "brand_a", "orders_a"), ["channel", "brand_a"])
            .join(single.toDF("channel", "brand_b", "orders_b"), ["channel", "brand_b"])
            .select("channel", "brand_a", "brand_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * F.col("n").cast("double") / F.col("orders_a") / F.col("orders_b"))
                    .alias("lift")))


def items_bought_together(inputs: ReportInputs, cfg: ReportConfig, least_share: float = 0.0001,
                          least_orders: int = 3) -> DataFrame:
    """Sets of two or more items that enough orders contain together, found by pattern growth.

    Orders are divided among tasks by the frequent items in them, and each task
    grows its sets only as long as enough orders hold them. Orders of a single
    item only count towards that item.
    """
    orders = (portfolio_lines(inputs.lines, cfg)
              .filter(in_years(F.col("sale_date"), cfg.years) & F.col("order_id").isNotNull()
                      & F.col("item_name").isNotNull())
              .groupBy("order_id").agg(F.collect_set("item_name").alias("items")).select("items"))
    checkpoint_root(orders.sparkSession)
    orders = orders.checkpoint()
    n = max(orders.count(), 1)
    least = max(least_orders, n * least_share)
    several = orders.filter(F.size("items") > 1)
    # half an order less, so that rounding can't lose a set that just reaches the threshold
    support = min(1.0, (-(-least // 1) - 0.5) / max(several.count(), 1))
    found = FPGrowth(minSupport=support).fit(several).freqItemsets.checkpoint()
    single = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("own"))
    sets = found.filter((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("orders"))
    shares = F.aggregate(F.collect_list(F.col("own") / n), F.lit(1.0), lambda product, share: product * share)
    return (sets.withColumn("item", F.explode("items")).join(single, "item").groupBy("items", "orders")
            .agg(shares.alias("by_chance")).select("items", "orders", (F.col("orders") / n / F.col("by_chance")).alias("lift")))


def store_brand_suggestions(inputs: ReportInputs, cfg: ReportConfig, first: date, last: date, judged_to: date,
                            k: int = 5) -> DataFrame:
    """Listed brands that each store lacks but stores with a like choice of brands have.

    Learned from lines dated ``first`` to ``last``. A missing brand scores the
    mean share of its stores among those of each brand that the store has.
    ``bought`` tells whether the store bought it after that, up to ``judged_to``.
    """
    lines = _listed_lines(inputs, cfg).filter(F.col("store_id").isNotNull())
    learned = lines.filter(F.col("sale_date").between(first, last))
    stores = learned.groupBy("store_id").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
    choices = stores.groupBy("brands").agg(F.count("*").alias("n"))  # stores with the same brands count once
    having = choices.select(F.explode("brands").alias("brand"), "brands", "n")
    common = having.select("brand", F.explode("brands").alias("other"), "n").groupBy("brand", "other").agg(
        F.sum("n").alias("n"))
    own = common.filter(F.col("brand") == F.col("other")).select("brand", F.col("n").alias("own"))
    likely = common.join(own, "brand").select("brand", "other", (F.col("n") / F.col("own")).alias("share"))
    sold = F.array(*(F.struct(F.lit(r["brand"]).alias("other"), F.lit(r["own"]).alias("width"))
                     for r in own.collect()))  # no more than the brand list has
    lacking = (choices.select("brands", F.inline(sold.cast("array<struct<other:string,width:long>>")))
               .filter(~F.array_contains("brands", F.col("other"))))
    scores = (having.select("brand", "brands").join(likely, "brand").groupBy("brands", "other")
              .agg(F.sum("share").alias("score")))
    ranked = top_k(lacking.join(scores, ["brands", "other"], "left").na.fill(0.0, ["score"]), ["brands"],
                   [F.desc("score"), F.desc("width"), F.asc("other")], k)
    later = (lines.filter((F.col("sale_date") > F.lit(last)) & (F.col("sale_date") <= F.lit(judged_to)))
             .select("store_id", "brand", F.lit(True).alias("bought")).distinct())
    return (stores.join(ranked.select("brands", "rank", F.col("other").alias("brand")), "brands")
            .join(later, ["store_id", "brand"], "left")
            .select("store_id", "rank", "brand", F.coalesce("bought", F.lit(False)).alias("bought")))


def store_category_gap_history(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """How long each white-space store has been without the manufacturer's brands in a category."""
    end, key = F.lit(cfg.as_of.replace(day=1)), ["store_id", "category"]
    last = (_listed_lines(inputs, cfg).filter(F.col("sale_date") < end)
            .groupBy(*key).agg(F.max("sale_date").alias("last_sale")))
    first = (_tracked_market(inputs, cfg).filter(F.col("processed_date") < end)
             .groupBy(*key).agg(F.min("processed_date").alias("first_day")))
    return (category_white_space_stores(inputs, cfg).join(first, key).join(last, key, "left")
            .withColumn("gap_start", F.coalesce("last_sale", "first_day"))
            .select(*key, "last_sale", "gap_start", F.date_diff(end, F.col("gap_start")).alias("gap_days"), "market_sales")
            .orderBy(F.desc("gap_days")))


def store_directory(inputs: ReportInputs) -> DataFrame:
    """One row per store with the city and channel that most rows of both feeds give it.

    Rows are counted per store and value before one is chosen, however many
    rows a store has.
    """
    def seen(rows: DataFrame, channel: str, day: str, feed: str) -> DataFrame:
        return rows.filter(F.col("store_id").isNotNull()).select(
            "store_id", "city_id", F.col(channel).alias("channel"), F.col(day).alias("day"), F.lit(feed).alias("feed"))

    rows = (seen(inputs.lines, "merchant_type", "sale_date", "brand_lines")
            .unionByName(seen(inputs.market, "business_type", "processed_date", "market_daily"))
            .groupBy("store_id", "city_id", "channel", "feed")
            .agg(F.count("*").alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))

    def usual(rows: DataFrame, value: str) -> DataFrame:
        """The most frequent value of each store; the smaller one of equally frequent ones."""
        return (rows.groupBy("store_id", value).agg((-F.sum("n")).alias("n"))
                .groupBy("store_id").agg(F.min(F.struct("n", value))[value].alias(value)))

    cities = inputs.cities.select("city_id", "city_name", "country_name")
    feeds = F.sort_array(F.collect_set("feed"))
    return (rows.groupBy("store_id").agg(
                F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                F.when(F.size(feeds) == 2, F.lit("both")).otherwise(feeds[0]).alias("feeds"))
            .join(usual(rows.join(cities, "city_id", "left_semi"), "city_id"), "store_id", "left")
            .join(usual(rows.filter(F.col("channel").isNotNull()), "channel"), "store_id", "left")
            .join(cities, "city_id", "left")
            .select("store_id", "city_id", "city_name", "country_name", channel_or_unknown(F.col("channel")).alias("channel"),
                    "first_day", "last_day", "feeds"))
