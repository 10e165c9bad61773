"""Data-quality audits of the delivered feeds and of the rule tables' coverage.

They explain report figures (why a brand, sub-category or city is missing,
how much late or corrected data moved a month) and keep the taxonomy and
the mapping maintained.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import in_years, month_start, parse_sale_date
from shelfshare.functions.shares import money
from shelfshare.operators.cubes import portfolio_lines
from shelfshare.operators.likely import likely_among, repeated
from shelfshare.operators.versions import MARKET_KEY
from shelfshare.plans.inputs import FULL, ReportInputs

LARGEST_DISTANCE = 2  # edits between a typed brand and the listed one it may mean


def _year_lines(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    return portfolio_lines(inputs.lines, cfg).filter(in_years(F.col("sale_date"), cfg.years))


def unlisted_brand_audit(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Portfolio brands the full list does not name exactly, with their sales.

    ``pattern_match`` marks brands that contain a ``contains`` rule's text:
    they fit the split pattern but stay out of the reports.
    """
    tax = inputs.taxonomy(FULL)
    brand = F.col("brand")
    pattern = F.lit(False)
    for text in tax.contains_texts():
        pattern = pattern | F.coalesce(brand.contains(F.lit(text)), F.lit(False))
    return (_year_lines(inputs, cfg)
            .filter(~F.coalesce(tax.listed(brand), F.lit(False)))
            .groupBy("brand")
            .agg(F.count(F.lit(1)).alias("lines"),
                 money(F.sum("sales_amount")).alias("sales"),
                 F.min("sale_date").alias("first_sale"),
                 F.max("sale_date").alias("last_sale"))
            .withColumn("pattern_match", pattern)
            .orderBy(F.desc_nulls_last("sales"), "brand"))


def _composed(text: Column) -> Column:
    """Letters and their accents as one character each, where Unicode has one; ``text`` must not be NULL."""
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))


def _shortened(text: Column) -> Column:
    """``text`` and all texts that lack up to ``LARGEST_DISTANCE`` of its characters."""
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = F.array(text)
    for _ in range(LARGEST_DISTANCE):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def unlisted_brand_matches(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Unlisted brands with the listed brands that they are at most two edits away from.

    Two texts that few edits apart become equal when few characters are left
    out of each, so candidates meet in a join on such shortened texts; no brand
    is compared with every other. Brands much longer than any listed one are
    left out before.
    """
    texts = F.array(*map(F.lit, sorted(set(inputs.taxonomy(FULL).allow_list)))).cast("array<string>")
    spelling = _composed(F.lower("brand"))
    listed = (inputs.lines.sparkSession.range(1).select(F.explode(texts).alias("brand"))
              .select(F.col("brand").alias("brand_text"), spelling.alias("listed")))
    longest = listed.agg(F.max(F.length("listed"))).first()[0] or 0
    brands = (unlisted_brand_audit(inputs, cfg).filter(F.col("brand").isNotNull())
              .select("brand", "lines", "sales", spelling.alias("typed"))
              .filter(F.length("typed") <= longest + LARGEST_DISTANCE))
    pairs = (brands.withColumn("short", F.explode(_shortened(F.col("typed"))))
             .join(listed.withColumn("short", F.explode(_shortened(F.col("listed")))), "short")
             .drop("short").distinct())
    return (pairs.withColumn("distance", F.levenshtein("typed", "listed"))
            .filter(F.col("distance") <= LARGEST_DISTANCE)
            .select("brand", "brand_text", "distance", "lines", "sales"))


def unmapped_sub_category_audit(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Sub-categories of the report country the map does not track, with the key they likely mean."""
    m = inputs.sub_map
    return (inputs.market.filter((F.col("country_name") == F.lit(cfg.country))
                                 & in_years(F.col("processed_date"), cfg.years)
                                 & ~F.coalesce(m.tracked(F.col("sub_category")), F.lit(False)))
            .groupBy("sub_category")
            .agg(F.count(F.lit(1)).alias("rows"), money(F.sum("sales")).alias("sales"))
            .withColumn("near_key", m.near_key(F.col("sub_category")))
            .orderBy(F.desc_nulls_last("sales"), "sub_category"))


def unknown_city_audit(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Lines whose city id is NULL or missing from the lookup, per city id.

    Lines are totalled per city id first; only those totals meet the lookup
    in an anti join.
    """
    per_city = (_year_lines(inputs, cfg)
                .groupBy("city_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     money(F.sum("sales_amount")).alias("sales"),
                     F.countDistinct("store_id").alias("stores")))
    return (per_city.join(inputs.cities.select("city_id"), "city_id", "left_anti")
            .select("city_id", "lines", "sales", "stores")
            .orderBy(F.asc_nulls_first("city_id")))


def duplicate_delivery_report(brand_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once: raw rows, load times and exact copies.

    Rows are copies if they agree in every column, NULL with NULL. Copies
    collapse before their first shuffle, however many there are, and lines
    delivered once are left out before.
    """
    brand_lines = likely_among(brand_lines, repeated(brand_lines, "line_id"), "line_id")
    different = brand_lines.groupBy(*brand_lines.columns).agg(F.count("*").alias("rows"))
    return (different.groupBy("line_id")
            .agg(F.sum("rows").alias("raw_rows"), F.count_distinct("ingested_at").alias("versions"),
                 (F.sum("rows") - F.count("*")).alias("exact_copies"),
                 F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"))
            .filter(F.col("raw_rows") > 1))


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values and empty strings for every column.

    Each column is read alone and counted per value in its own type, so only
    distinct values are shuffled. An empty table has a row per column, too.
    """

    def profile(field: StructField) -> DataFrame:
        value, n = F.col("value"), F.col("n")
        empty = (value == "") if isinstance(field.dataType, StringType) else F.lit(False)

        def total(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("bigint")

        return (df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count("*").alias("n"))
                .agg(total(F.lit(True)).alias("rows"), total(value.isNull()).alias("nulls"),
                     F.count("value").alias("distinct_values"), total(empty).alias("empty_strings"))
                .select(F.lit(field.name).alias("column_name"), "*"))

    return reduce(DataFrame.union, map(profile, df.schema.fields))


def market_restatement_changes(market_daily: DataFrame) -> DataFrame:
    """Market keys restated at least once, with first and latest sales and the change."""
    first = F.min_by(F.struct("sales", "snapshot_at"), F.struct("snapshot_at", "row_id"))
    last = F.max_by(F.struct("sales", "snapshot_at"), F.struct("snapshot_at", "row_id"))
    return (market_daily.groupBy(*MARKET_KEY)
            .agg(F.countDistinct("row_id").alias("versions"), first.alias("_f"), last.alias("_l"))
            .filter(F.col("versions") >= 2)
            .select(*MARKET_KEY, "versions",
                    F.col("_f.sales").alias("first_sales"), F.col("_l.sales").alias("last_sales"),
                    (F.col("_l.sales") - F.col("_f.sales")).alias("change"),
                    F.col("_f.snapshot_at").alias("first_at"),
                    F.col("_l.snapshot_at").alias("last_at"))
            .orderBy(*MARKET_KEY))


def late_row_impact(brand_lines: DataFrame, cfg: ReportConfig, grace_day: int = 8,
                    grace_hour: int = 8) -> DataFrame:
    """How much each month's sales changed after its first report.

    A month's first report is taken at ``grace_hour``:00 UTC on day
    ``grace_day`` of the next month. Each version of a line is the newest one
    from its own load time until the next version's, so one window over the
    versions of each line (sorted by load time) tells whether it was the
    newest at the month's cutoff and whether it is the newest now; exact
    copies collapse because the earlier copy is superseded at the same instant.
    """
    # Copies collapse map-side (partial aggregation) before the per-line window.
    versions = (brand_lines.filter(F.col("portfolio").isin(list(cfg.portfolios)))
                .dropDuplicates(["line_id", "ingested_at"]))
    by_line = Window.partitionBy("line_id").orderBy("ingested_at")
    d = parse_sale_date(F.col("datestr"))
    nxt = F.add_months(month_start(d), 1)
    cutoff = F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(grace_day), F.lit(grace_hour),
                              F.lit(0), F.lit(0), F.lit("UTC"))
    v = (versions.select("line_id", "ingested_at", "sales_amount",
                         month_start(d).alias("month"), cutoff.alias("_cut"))
         .withColumn("_next", F.lead("ingested_at").over(by_line))
         .withColumn("_first", F.min("ingested_at").over(Window.partitionBy("line_id")))
         .filter(F.col("month").isNotNull() & in_years(F.col("month"), cfg.years)))
    at_cutoff = (F.col("ingested_at") <= F.col("_cut")) & (
        F.col("_next").isNull() | (F.col("_next") > F.col("_cut")))
    now = F.col("_next").isNull()
    zero = F.lit(0).cast("decimal(38,2)")
    out = (v.filter(at_cutoff | now)
           .groupBy("month")
           .agg(F.coalesce(money(F.sum(F.when(at_cutoff, F.col("sales_amount")))), zero)
                 .alias("sales_at_cutoff"),
                F.coalesce(money(F.sum(F.when(now, F.col("sales_amount")))), zero)
                 .alias("sales_now"),
                F.count(F.when(now & (F.col("_first") > F.col("_cut")), 1)).alias("late_lines")))
    return (out.select("month", "sales_at_cutoff", "sales_now",
                       money(F.col("sales_now") - F.col("sales_at_cutoff")).alias("change"),
                       "late_lines")
            .orderBy("month"))


def quarantined_versions(brand_lines: DataFrame) -> DataFrame:
    """Every line version whose sale date text is missing or not a valid ``yyyy-MM-dd`` date."""
    reason = (F.when(F.col("datestr").isNull() | (F.col("datestr") == ""), F.lit("missing_date"))
              .otherwise(F.lit("bad_date")))
    return (brand_lines.filter(parse_sale_date(F.col("datestr")).isNull())
            .select("line_id", "ingested_at", "datestr")
            .dropDuplicates(["line_id", "ingested_at"])
            .withColumn("reason", reason))


def refresh_input_check(inputs: ReportInputs, cfg: ReportConfig, low: float = 0.5) -> DataFrame:
    """Sale days on which a feed has no rows or far fewer than on the same weekday before.

    One row per feed and day from the start of the first report year to the
    day before ``cfg.as_of``. Rows are counted per day first, so what follows
    is one small row per calendar day.
    """
    first = date(cfg.prev_year, 1, 1)
    lines = portfolio_lines(inputs.lines, cfg).groupBy(F.col("sale_date").alias("day"))
    market = (inputs.market.filter(F.col("country_name") == F.lit(cfg.country))
              .groupBy(F.col("processed_date").alias("day")))
    counts = (lines.agg(F.count("*").alias("rows")).withColumn("feed", F.lit("brand_lines")).unionByName(
        market.agg(F.count("*").alias("rows")).withColumn("feed", F.lit("market_daily"))))
    # a day's count is also a quarter of what is usual 7, 14, 21 and 28 days later
    weeks = counts.withColumn("ahead", F.explode(F.array(*map(F.lit, (0, 7, 14, 21, 28)))))
    found = (weeks.groupBy("feed", F.date_add("day", F.col("ahead")).alias("day"))
             .agg(F.sum(F.when(F.col("ahead") == 0, F.col("rows"))).alias("rows"),
                  (F.sum(F.when(F.col("ahead") > 0, F.col("rows"))) / 4).alias("usual_rows")))
    days = F.sequence(F.lit(first), F.lit(cfg.as_of - timedelta(days=1)))
    wanted = (inputs.lines.sparkSession.range(1).select(F.explode(days).alias("day"))
              .withColumn("feed", F.explode(F.array(F.lit("brand_lines"), F.lit("market_daily")))))
    rows = F.coalesce("rows", F.lit(0))
    usual = F.coalesce("usual_rows", F.lit(0.0))
    return wanted.join(found, ["feed", "day"], "left").select(
        "feed", "day", rows.alias("rows"), usual.alias("usual_rows"),
        F.when(rows == 0, "missing").when(rows < usual * low, "low").otherwise("ok").alias("status"))
