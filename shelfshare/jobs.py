"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or notebook calls. They bind the
tables under ``base`` with their declared schemas, reduce the facts to their
current versions and build one report with the published parameters
(:data:`shelfshare.config.PUBLISHED`). Each returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.config import PUBLISHED
from shelfshare.operators.classify import classify_lines, classify_market
from shelfshare.operators.versions import newest_line_versions
from shelfshare.plans import (
    analytics, assortment, audits, backfill, changes, compare, estimates, ingest, pricing, publish, reach,
    refresh, reports, series,
)
from shelfshare.plans.inputs import CORE, FULL, Cubes, ReportInputs
from shelfshare.session import scratch_path
from shelfshare.sources.tables import CITIES_SCHEMA, read_table


def _cubes(spark: SparkSession, base: str) -> Cubes:
    return Cubes.build(ReportInputs.load(spark, base), PUBLISHED)


# The published reports ----------------------------------------------------

def brand_detail(spark: SparkSession, base: str) -> DataFrame:
    """Monthly orders, store counts, units and sales of the listed brands by place, channel,
    segment and category, every closed month since the start.
    """
    return reports.brand_detail(ReportInputs.load(spark, base), PUBLISHED)


def market_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Market sales per month and tracked category in the report country, whole report years."""
    return reports.market_by_category(_cubes(spark, base), PUBLISHED)


def market_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Market sales of tracked sub-categories per month and channel, year-to-date months only."""
    return reports.market_by_channel(_cubes(spark, base), PUBLISHED)


def ytd_category_share_all(spark: SparkSession, base: str) -> DataFrame:
    """Brand (full list) over market sales per tracked category and year, same year-to-date
    months of each year.
    """
    return reports.ytd_category_share_all(_cubes(spark, base), PUBLISHED)


def ytd_channel_share_all(spark: SparkSession, base: str) -> DataFrame:
    """All the portfolio's year-to-date sales over each published channel's whole market, per
    year.
    """
    return reports.ytd_channel_share_all(_cubes(spark, base), PUBLISHED)


def monthly_category_share_all(spark: SparkSession, base: str) -> DataFrame:
    """Brand (core list) over market sales per tracked category and month."""
    return reports.monthly_category_share_all(_cubes(spark, base), PUBLISHED)


def monthly_channel_share_all(spark: SparkSession, base: str) -> DataFrame:
    """All the portfolio's monthly sales over each published channel's whole market, amounts in
    whole units.
    """
    return reports.monthly_channel_share_all(_cubes(spark, base), PUBLISHED)


def ytd_bars_share(spark: SparkSession, base: str) -> DataFrame:
    """Published year-to-date share of Bars."""
    return reports.ytd_category_share(_cubes(spark, base), PUBLISHED, "Bars")


def ytd_cereal_share(spark: SparkSession, base: str) -> DataFrame:
    """Published year-to-date share of Cereal."""
    return reports.ytd_category_share(_cubes(spark, base), PUBLISHED, "Cereal")


def ytd_fruit_snacks_share(spark: SparkSession, base: str) -> DataFrame:
    """Published year-to-date share of Fruit Snacks."""
    return reports.ytd_category_share(_cubes(spark, base), PUBLISHED, "Fruit Snacks")


def ytd_yogurt_share(spark: SparkSession, base: str) -> DataFrame:
    """Published year-to-date share of Yogurt."""
    return reports.ytd_category_share(_cubes(spark, base), PUBLISHED, "Yogurt")


def ytd_grocery_share(spark: SparkSession, base: str) -> DataFrame:
    """Published year-to-date share of the grocery channel."""
    return reports.ytd_channel_share(_cubes(spark, base), PUBLISHED, "GROCERY")


def ytd_convenience_share(spark: SparkSession, base: str) -> DataFrame:
    """Published year-to-date share of the convenience channel."""
    return reports.ytd_channel_share(_cubes(spark, base), PUBLISHED, "CONVENIENCE")


def monthly_bars_share(spark: SparkSession, base: str) -> DataFrame:
    """Published monthly share of Bars (core list)."""
    return reports.monthly_category_share(_cubes(spark, base), PUBLISHED, "Bars")


def monthly_cereal_share(spark: SparkSession, base: str) -> DataFrame:
    """Published monthly share of Cereal (core list)."""
    return reports.monthly_category_share(_cubes(spark, base), PUBLISHED, "Cereal")


def monthly_fruit_snacks_share(spark: SparkSession, base: str) -> DataFrame:
    """Published monthly share of Fruit Snacks (core list)."""
    return reports.monthly_category_share(_cubes(spark, base), PUBLISHED, "Fruit Snacks")


def monthly_yogurt_share(spark: SparkSession, base: str) -> DataFrame:
    """Published monthly share of Yogurt (core list)."""
    return reports.monthly_category_share(_cubes(spark, base), PUBLISHED, "Yogurt")


def monthly_grocery_share(spark: SparkSession, base: str) -> DataFrame:
    """Published monthly share of the grocery channel, amounts in whole units."""
    return reports.monthly_channel_share(_cubes(spark, base), PUBLISHED, "GROCERY")


def monthly_convenience_share(spark: SparkSession, base: str) -> DataFrame:
    """Published monthly share of the convenience channel, amounts in whole units."""
    return reports.monthly_channel_share(_cubes(spark, base), PUBLISHED, "CONVENIENCE")


# Classification and monthly cubes ------------------------------------------

def classify_brand_lines(spark: SparkSession, base: str) -> DataFrame:
    inputs = ReportInputs.load(spark, base)
    return classify_lines(newest_line_versions(inputs.raw.brand_lines),
                          inputs.taxonomy(FULL), inputs.taxonomy(CORE))


def classify_market_rows(spark: SparkSession, base: str) -> DataFrame:
    inputs = ReportInputs.load(spark, base)
    return classify_market(inputs.market, inputs.sub_map)


def brand_monthly_cube(spark: SparkSession, base: str) -> DataFrame:
    """The brand-side monthly aggregate every brand-side report figure is summed from."""
    return _cubes(spark, base).persist(market=False).brand


def market_monthly_cube(spark: SparkSession, base: str) -> DataFrame:
    """The market-side monthly aggregate every market-side report figure is summed from."""
    return _cubes(spark, base).persist(brand=False).market


# Analyses -----------------------------------------------------------------

def like_for_like_channel_share(spark: SparkSession, base: str) -> DataFrame:
    """Monthly channel share with listed brands sold in the channel over tracked sub-categories
    sold in it.
    """
    return analytics.like_for_like_channel_share(_cubes(spark, base), PUBLISHED)


def ytd_like_for_like_channel_share(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date channel share with both sides restricted alike."""
    return analytics.ytd_like_for_like_channel_share(_cubes(spark, base), PUBLISHED)


def brand_mix_within_category(spark: SparkSession, base: str) -> DataFrame:
    """Each listed brand's part of the manufacturer's category sales per month."""
    return analytics.brand_mix_within_category(_cubes(spark, base), PUBLISHED)


def ytd_category_channel_share(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date share per channel and category, both sides restricted alike."""
    return analytics.ytd_category_channel_share(_cubes(spark, base), PUBLISHED)


def ytd_share_yoy_change(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year growth of year-to-date brand and market sales per category, and the change
    in share points.
    """
    return analytics.ytd_share_yoy_change(_cubes(spark, base), PUBLISHED)


def monthly_share_rolling_3m(spark: SparkSession, base: str) -> DataFrame:
    """Three-month rolling category share, smoothing the monthly report."""
    return analytics.monthly_share_rolling_3m(_cubes(spark, base), PUBLISHED)


def monthly_share_mom_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of each category's share, in points."""
    return analytics.monthly_share_mom_change(_cubes(spark, base), PUBLISHED)


def monthly_share_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Months whose category share departs from the previous six months by more than three
    standard deviations.
    """
    return analytics.monthly_share_anomalies(_cubes(spark, base), PUBLISHED)


def monthly_channel_share_every_channel(spark: SparkSession, base: str) -> DataFrame:
    """The monthly channel share for every channel of the report country."""
    return analytics.monthly_channel_share_every_channel(_cubes(spark, base), PUBLISHED)


def city_category_share(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share per city and category, both sides joined on city."""
    return analytics.city_category_share(ReportInputs.load(spark, base), PUBLISHED)


def ytd_category_share_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date category share for every country over its own market."""
    return analytics.ytd_category_share_by_country(ReportInputs.load(spark, base), PUBLISHED)


def top_brands_by_category_month(spark: SparkSession, base: str) -> DataFrame:
    """The five best-selling listed brands per month and category."""
    return analytics.top_brands_by_category_month(_cubes(spark, base), PUBLISHED)


def top_cities_by_sales(spark: SparkSession, base: str) -> DataFrame:
    """The ten cities with most portfolio sales per month."""
    return analytics.top_cities_by_sales(ReportInputs.load(spark, base), PUBLISHED)


def distinct_stores_by_brand_month(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct stores and orders per listed brand and month."""
    return analytics.distinct_stores_by_brand_month(ReportInputs.load(spark, base), PUBLISHED)


def approx_distinct_stores_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct stores per month and channel (HyperLogLog++)."""
    return analytics.approx_distinct_stores_by_month(ReportInputs.load(spark, base), PUBLISHED)


def order_basket_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per order: lines, units, sales, distinct brands, first sale date, store."""
    return analytics.order_basket_summary(ReportInputs.load(spark, base), PUBLISHED)


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return analytics.approx_order_value_quantiles(ReportInputs.load(spark, base), PUBLISHED)


def approx_top_items_by_units(spark: SparkSession, base: str) -> DataFrame:
    """Items each selling more than 0.5% of all units."""
    return analytics.approx_top_items_by_units(ReportInputs.load(spark, base), PUBLISHED)


def segment_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales by channel and merchant segment, with each cell's percentage of the month."""
    return analytics.segment_channel_mix(ReportInputs.load(spark, base), PUBLISHED)


def price_per_unit_by_brand_month(spark: SparkSession, base: str) -> DataFrame:
    """Average selling price per unit of each listed brand per month."""
    return analytics.price_per_unit_by_brand_month(ReportInputs.load(spark, base), PUBLISHED)


def store_retention_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Stores buying in last year's year-to-date window, this year's, or both."""
    return analytics.store_retention_ytd(ReportInputs.load(spark, base), PUBLISHED)


def taxonomy_gap_full_vs_core(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales per category under the full and core lists, and the gap."""
    return analytics.taxonomy_gap_full_vs_core(_cubes(spark, base), PUBLISHED)


def monthly_share_by_city_tier(spark: SparkSession, base: str) -> DataFrame:
    """Monthly category share in large, medium and small cities."""
    return analytics.monthly_share_by_city_tier(
        ReportInputs.load(spark, base), read_table(spark, base, "city_population"), PUBLISHED)


def share_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's part in the year-over-year change of a category's share."""
    return analytics.share_change_drivers(_cubes(spark, base).persist(), PUBLISHED)


def brand_distribution_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Part of a category's stores that sell each listed brand, by count and by turnover."""
    return assortment.brand_distribution_by_month(ReportInputs.load(spark, base), PUBLISHED)


def category_white_space_stores(spark: SparkSession, base: str) -> DataFrame:
    """Stores that sell a category but none of the manufacturer's brands in it."""
    return assortment.category_white_space_stores(ReportInputs.load(spark, base), PUBLISHED)


def brands_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of listed brands that orders combine more or less often than by chance."""
    return assortment.brands_bought_together(ReportInputs.load(spark, base), PUBLISHED)


def brands_bought_together_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of listed brands in common orders, per sales channel."""
    return assortment.brands_bought_together_by_channel(ReportInputs.load(spark, base), PUBLISHED)


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Sets of two or more items that at least one in ten thousand orders contain together."""
    return assortment.items_bought_together(ReportInputs.load(spark, base), PUBLISHED)


def store_brand_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Five listed brands for each store to try, and whether it bought them in the two months after."""
    return assortment.store_brand_suggestions(ReportInputs.load(spark, base), PUBLISHED, date(2024, 1, 1),
                                              date(2025, 6, 30), date(2025, 8, 31))


def store_category_gap_history(spark: SparkSession, base: str) -> DataFrame:
    """How long each white-space store has sold a category without the manufacturer's brands."""
    return assortment.store_category_gap_history(ReportInputs.load(spark, base), PUBLISHED)


def store_directory(spark: SparkSession, base: str) -> DataFrame:
    """One record per store with the city and channel that both feeds agree on."""
    return assortment.store_directory(ReportInputs.load(spark, base))


def price_in_force(spark: SparkSession, base: str) -> DataFrame:
    """Each sales line beside its item's last earlier price in the same store."""
    return pricing.price_in_force(ReportInputs.load(spark, base), PUBLISHED)


def price_change_response(spark: SparkSession, base: str) -> DataFrame:
    """Units of an item in a store in the four weeks before and after each change of its price."""
    return pricing.price_change_response(ReportInputs.load(spark, base), PUBLISHED)


def brand_price_elasticity(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each listed brand's units react to its price, within stores."""
    return pricing.brand_price_elasticity(ReportInputs.load(spark, base), PUBLISHED)


def share_breakpoints(spark: SparkSession, base: str) -> DataFrame:
    """The lasting levels of each category's share in each channel, and when they changed."""
    return series.share_breakpoints(ReportInputs.load(spark, base), PUBLISHED)


def category_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Marketplace sales of June to August 2025 as forecast before June, by category and city."""
    return series.category_sales_forecast(ReportInputs.load(spark, base), PUBLISHED, date(2025, 6, 1))


def category_sales_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """The three-month forecasts of every month of 2025, held against the sales that followed."""
    return series.category_sales_forecast_accuracy(ReportInputs.load(spark, base), PUBLISHED, date(2025, 1, 1))


def store_reach_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stores per listed brand in the 1, 4, 13 and 52 weeks up to every Sunday."""
    inputs, out = ReportInputs.load(spark, base), scratch_path(spark, "store-reach")
    lines = inputs.lines.filter(F.col("portfolio").isin(list(PUBLISHED.portfolios))
                                & inputs.taxonomy(FULL).listed(F.col("brand")))
    reach.write_daily_reach(lines.select("sale_date", "brand", "store_id"), out)
    sundays = F.sequence(F.lit(date(2024, 1, 7)), F.lit(date(2025, 9, 14)), F.expr("interval 7 days"))
    periods = (spark.range(1).select(F.explode(sundays).alias("period_end"))
               .withColumn("days", F.explode(F.array(*map(F.lit, (7, 28, 91, 364))))))
    return reach.stores_in_periods(reach.daily_reach(spark, out), periods)


# Audits -------------------------------------------------------------------

def unlisted_brand_matches(spark: SparkSession, base: str) -> DataFrame:
    """Listed brands that unlisted spellings probably mean."""
    return audits.unlisted_brand_matches(ReportInputs.load(spark, base), PUBLISHED)


def clean_table_difference(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the clean sales table that the deliveries since 10 September 2025 changed."""
    out, lines = scratch_path(spark, "clean-versions"), read_table(spark, base, "brand_lines")
    before, _ = ingest.split_at(lines, "ingested_at", datetime(2025, 9, 10, tzinfo=timezone.utc))
    ingest.write_clean_brand_lines(before, f"{out}/old")
    ingest.write_clean_brand_lines(lines, f"{out}/new")
    return compare.line_differences(*(ingest.read_clean_brand_lines(spark, f"{out}/{v}") for v in ("old", "new")))


def refresh_input_check(spark: SparkSession, base: str) -> DataFrame:
    """Sale days with no rows, or far fewer than usual, in either feed."""
    return audits.refresh_input_check(ReportInputs.load(spark, base), PUBLISHED)


def unlisted_brand_audit(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio brands the full list does not name exactly, with their sales."""
    return audits.unlisted_brand_audit(ReportInputs.load(spark, base), PUBLISHED)


def unmapped_sub_category_audit(spark: SparkSession, base: str) -> DataFrame:
    """Untracked market sub-categories of the report country and the key they likely mean."""
    return audits.unmapped_sub_category_audit(ReportInputs.load(spark, base), PUBLISHED)


def unknown_city_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose city is missing from the lookup, per city id."""
    return audits.unknown_city_audit(ReportInputs.load(spark, base), PUBLISHED)


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines delivered more than once: raw rows, versions and exact copies."""
    return audits.duplicate_delivery_report(read_table(spark, base, "brand_lines"))


def column_profile_brand_lines(spark: SparkSession, base: str) -> DataFrame:
    """Row, NULL, distinct and empty-string counts for every delivered column."""
    return audits.column_profile(read_table(spark, base, "brand_lines"))


def market_restatement_changes(spark: SparkSession, base: str) -> DataFrame:
    """Market keys restated at least once, first and latest sales and the change."""
    return audits.market_restatement_changes(read_table(spark, base, "market_daily"))


def late_row_impact(spark: SparkSession, base: str) -> DataFrame:
    """How much each month's sales changed after its first report."""
    return audits.late_row_impact(read_table(spark, base, "brand_lines"), PUBLISHED)


def quarantine_brand_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered line version with a missing or malformed sale date, with the reason,
    written to a quarantine table and returned as stored."""
    out = scratch_path(spark, "quarantine")
    audits.quarantined_versions(read_table(spark, base, "brand_lines")).write.mode("overwrite") \
        .parquet(out)
    return spark.read.schema("line_id bigint, ingested_at timestamp, datestr string, "
                             "reason string").parquet(out)


# Loading, merging and publishing -------------------------------------------

# Deliveries loaded at or after this instant form the incremental batch of
# the merge jobs; everything before it is the initial load.
INCREMENT_START = datetime(2025, 8, 1, tzinfo=timezone.utc)


def ingest_brand_lines(spark: SparkSession, base: str) -> DataFrame:
    """Full load of the clean sales table (and its quarantine); returns the table as stored."""
    out = scratch_path(spark, "clean-brand-lines")
    ingest.write_clean_brand_lines(read_table(spark, base, "brand_lines"), f"{out}/table",
                                   f"{out}/quarantine")
    return ingest.read_clean_brand_lines(spark, f"{out}/table")


def ingest_market_daily(spark: SparkSession, base: str) -> DataFrame:
    """Full load of the clean market table; returns the table as stored."""
    out = scratch_path(spark, "clean-market-daily")
    ingest.write_clean_market_daily(read_table(spark, base, "market_daily"), out)
    return ingest.read_clean_market_daily(spark, out)


def ingest_cities(spark: SparkSession, base: str) -> DataFrame:
    """City lookup with repeated ids quarantined; returns the lookup as stored."""
    out = scratch_path(spark, "city-lookup")
    ingest.write_city_lookup(read_table(spark, base, "cities"), f"{out}/table",
                             f"{out}/quarantine")
    return spark.read.schema(CITIES_SCHEMA).parquet(f"{out}/table")


def upsert_brand_lines(spark: SparkSession, base: str) -> DataFrame:
    """Initial load of deliveries before the increment, then a merge of the increment."""
    out = scratch_path(spark, "merge-brand-lines")
    before, batch = ingest.split_at(read_table(spark, base, "brand_lines"), "ingested_at",
                                    INCREMENT_START)
    ingest.write_clean_brand_lines(before, f"{out}/table")
    ingest.merge_brand_lines(spark, f"{out}/table", batch, f"{out}/quarantine")
    return ingest.read_clean_brand_lines(spark, f"{out}/table")


def upsert_market_daily(spark: SparkSession, base: str) -> DataFrame:
    """Initial load of snapshots before the increment, then a merge of the increment."""
    out = scratch_path(spark, "merge-market-daily")
    before, batch = ingest.split_at(read_table(spark, base, "market_daily"), "snapshot_at",
                                    INCREMENT_START)
    ingest.write_clean_market_daily(before, out)
    ingest.merge_market_daily(spark, out, batch)
    return ingest.read_clean_market_daily(spark, out)


def stringify_report_dates(spark: SparkSession, base: str) -> DataFrame:
    """The market-by-category report with dates rendered as ISO text for export."""
    return publish.stringify_temporal(market_by_category(spark, base))


def load_clean_inputs(spark: SparkSession, base: str, out: str | None = None) -> ReportInputs:
    """Load both clean tables and the checked city lookup once, then bind the reports to them.

    De-duplication happens once per refresh; the reports read the stored
    clean tables with partition and column pruning. City ids that repeat are
    quarantined rather than allowed to multiply sales in the detail report.
    """
    out = out or scratch_path(spark, "clean-tables")
    ingest.write_clean_brand_lines(read_table(spark, base, "brand_lines"), f"{out}/lines",
                                   f"{out}/lines_quarantine")
    ingest.write_clean_market_daily(read_table(spark, base, "market_daily"), f"{out}/market")
    ingest.write_city_lookup(read_table(spark, base, "cities"), f"{out}/cities",
                             f"{out}/cities_quarantine")
    inputs = ReportInputs.from_clean_tables(spark, f"{out}/lines", f"{out}/market", base)
    inputs.cities = spark.read.schema(CITIES_SCHEMA).parquet(f"{out}/cities")
    return inputs


def weekly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Compute and publish the whole catalog for the published run date; one status per report."""
    inputs = ReportInputs.load(spark, base)
    inputs.cities = ingest.unique_cities(inputs.cities)
    return refresh.weekly_refresh(inputs, PUBLISHED, scratch_path(spark, "weekly-refresh"))


def published_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Publish the whole catalog and read every destination back, line by line."""
    inputs, out = ReportInputs.load(spark, base), scratch_path(spark, "published-rows")
    refresh.weekly_refresh(inputs, PUBLISHED, out)
    return refresh.published_rows(spark, refresh.load_catalog(inputs.targets), out)


LAST_REFRESH = datetime(2025, 9, 10, 8, tzinfo=timezone.utc)


def refresh_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every published figure that this week's refresh changes against last week's."""
    new = ReportInputs.load(spark, base)
    old = ReportInputs.from_raw(changes.tables_at(new.raw, LAST_REFRESH))
    return changes.changed_figures(
        changes.published_figures(old, PUBLISHED.with_as_of(LAST_REFRESH.date())),
        changes.published_figures(new, PUBLISHED))


def run_report_by_key(spark: SparkSession, base: str, key: str = "ytd_share_cereal") -> DataFrame:
    """Compute and publish one catalogued report; returns its rows as published."""
    out = scratch_path(spark, "report-on-demand")
    return refresh.run_report_by_key(ReportInputs.load(spark, base), PUBLISHED, out, key)


BACKFILL_FIRST = date(2024, 2, 7)


def ytd_share_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date category shares as of every Wednesday up to the published run date."""
    out = scratch_path(spark, "ytd-share-backfill")
    inputs = ReportInputs.load(spark, base)
    backfill.write_ytd_share_backfill(spark, inputs.raw.brand_lines, inputs.raw.market_daily,
                                      inputs.taxonomy(FULL), inputs.sub_map, PUBLISHED,
                                      BACKFILL_FIRST, PUBLISHED.as_of, out)
    return backfill.read_ytd_share_backfill(spark, out)


# Estimates ----------------------------------------------------------------

def market_month_nowcast(spark: SparkSession, base: str) -> DataFrame:
    """Full-month market sales estimate per category for the open month."""
    return estimates.market_month_nowcast(ReportInputs.load(spark, base), PUBLISHED)


def market_month_nowcast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """The mid-month estimate of every closed month, held against the month's sales."""
    return estimates.market_month_nowcast_accuracy(ReportInputs.load(spark, base), PUBLISHED,
                                                   date(2024, 1, 1), date(2025, 8, 1))


def brand_category_suggester_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Category suggestions for brands that only the full list names, held against it."""
    inputs = ReportInputs.load(spark, base)
    return estimates.brand_category_suggester_accuracy(
        inputs, newest_line_versions(inputs.raw.brand_lines), PUBLISHED)


def brand_category_suggester(spark: SparkSession, base: str) -> DataFrame:
    """Category suggestions for unlisted brands from the words of their item names."""
    return estimates.brand_category_suggester(ReportInputs.load(spark, base), PUBLISHED)
