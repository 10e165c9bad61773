"""Laws that tie queries together, checked on the sf0.01 tables."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.config import PUBLISHED
from shelfshare.plans import analytics, backfill, ingest, reports
from shelfshare.plans.inputs import FULL, Cubes, ReportInputs
from shelfshare.sources.tables import read_table
from tests.compare import assert_same_rows


def test_approx_distinct_stores_within_five_percent(spark, sf001):
    inputs = ReportInputs.load(spark, sf001)
    approx = {(r.month, r.channel): r.approx_stores
              for r in analytics.approx_distinct_stores_by_month(inputs, PUBLISHED).collect()}
    lines = inputs.lines.filter(F.col("portfolio") == "FOODSNACKS_NL")
    exact = (lines.filter(F.year("sale_date").isin(2024, 2025))
             .groupBy(F.trunc("sale_date", "month").alias("month"),
                      F.coalesce("merchant_type", F.lit("UNKNOWN")).alias("channel"))
             .agg(F.countDistinct("store_id").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.month, r.channel)]
        assert (a == 0) if r.n == 0 else abs(a - r.n) <= 0.05 * r.n


def test_order_value_quantiles_within_rank_error(spark, sf001):
    inputs = ReportInputs.load(spark, sf001)
    orders = analytics.order_basket_summary(inputs, PUBLISHED).filter(
        F.col("sales").isNotNull() & F.year("first_sale").isin(2024, 2025))
    values = {}
    for r in orders.select(F.trunc("first_sale", "month").alias("m"), "sales").collect():
        values.setdefault(r.m, []).append(float(r.sales))
    for r in analytics.approx_order_value_quantiles(inputs, PUBLISHED).collect():
        vs = values[r.month]
        assert r.orders == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vs) / len(vs) >= q - 0.01
            assert sum(x < v for x in vs) / len(vs) <= q + 0.01


def test_top_items_threshold(spark, sf001):
    inputs = ReportInputs.load(spark, sf001)
    got = {r.item_name: r.approx_units
           for r in analytics.approx_top_items_by_units(inputs, PUBLISHED).collect()}
    lines = (inputs.lines.filter((F.col("portfolio") == "FOODSNACKS_NL")
                                 & F.year("sale_date").isin(2024, 2025)
                                 & F.col("item_name").isNotNull() & (F.col("units") > 0)))
    exact = {r.item_name: r.u for r in lines.groupBy("item_name").agg(F.sum("units").alias("u")).collect()}
    total = sum(exact.values())
    for item, u in exact.items():
        if u > 0.005 * total:
            assert item in got
        if u < 0.004 * total:
            assert item not in got
    for item, a in got.items():
        assert abs(a - exact[item]) <= 0.001 * total


def test_merge_equals_full_load_and_is_idempotent(spark, sf001, scratch):
    raw = read_table(spark, sf001, "brand_lines")
    at = datetime(2025, 8, 1, tzinfo=timezone.utc)
    before, batch = ingest.split_at(raw, "ingested_at", at)
    table = f"{scratch}/lines"
    ingest.write_clean_brand_lines(before, table)
    ingest.merge_brand_lines(spark, table, batch)
    once = ingest.read_clean_brand_lines(spark, table).collect()
    ingest.merge_brand_lines(spark, table, batch)
    twice = ingest.read_clean_brand_lines(spark, table).collect()
    full = jobs.ingest_brand_lines(spark, sf001).collect()
    assert_same_rows(once, full)
    assert_same_rows(twice, full)


def test_market_merge_equals_full_load(spark, sf001, scratch):
    raw = read_table(spark, sf001, "market_daily")
    before, batch = ingest.split_at(raw, "snapshot_at", datetime(2025, 8, 1, tzinfo=timezone.utc))
    ingest.write_clean_market_daily(before, scratch)
    ingest.merge_market_daily(spark, scratch, batch)
    ingest.merge_market_daily(spark, scratch, batch)
    assert_same_rows(ingest.read_clean_market_daily(spark, scratch).collect(),
                     jobs.ingest_market_daily(spark, sf001).collect())


def test_backfill_last_run_date_equals_report_on_data_loaded_before(spark, sf001, scratch):
    inputs = ReportInputs.load(spark, sf001)
    cut = datetime(2025, 9, 17, tzinfo=timezone.utc)
    last = backfill.ytd_share_backfill(inputs.raw.brand_lines, inputs.raw.market_daily,
                                       inputs.taxonomy(FULL), inputs.sub_map, PUBLISHED,
                                       jobs.BACKFILL_FIRST, PUBLISHED.as_of,
                                       only=[PUBLISHED.as_of]).drop("as_of")
    seen = ReportInputs.from_raw(type(inputs.raw)(
        **{**inputs.raw.__dict__,
           "brand_lines": inputs.raw.brand_lines.filter(F.col("ingested_at") < F.lit(cut)),
           "market_daily": inputs.raw.market_daily.filter(F.col("snapshot_at") < F.lit(cut))}))
    report = reports.ytd_category_share_all(Cubes.build(seen, PUBLISHED), PUBLISHED)
    assert_same_rows(last.collect(), report.collect())


def test_backfill_resumes_without_redoing_finished_dates(spark, sf001, scratch):
    inputs = ReportInputs.load(spark, sf001)
    args = (inputs.raw.brand_lines, inputs.raw.market_daily, inputs.taxonomy(FULL),
            inputs.sub_map, PUBLISHED)
    first_stop = backfill.write_ytd_share_backfill(spark, *args, jobs.BACKFILL_FIRST,
                                                   jobs.BACKFILL_FIRST.replace(month=6), scratch)
    resumed = backfill.write_ytd_share_backfill(spark, *args, jobs.BACKFILL_FIRST,
                                                PUBLISHED.as_of, scratch)
    assert set(first_stop).isdisjoint(resumed)
    assert backfill.write_ytd_share_backfill(spark, *args, jobs.BACKFILL_FIRST,
                                             PUBLISHED.as_of, scratch) == []
    whole = backfill.ytd_share_backfill(*args, jobs.BACKFILL_FIRST, PUBLISHED.as_of)
    assert_same_rows(backfill.read_ytd_share_backfill(spark, scratch).collect(), whole.collect())


def test_channel_reports_share_one_numerator(spark, sf001):
    g = {r.time_period: r.brand_sales for r in jobs.ytd_grocery_share(spark, sf001).collect()}
    c = {r.time_period: r.brand_sales for r in jobs.ytd_convenience_share(spark, sf001).collect()}
    assert g and g == c


def test_cube_laws(spark, sf001):
    cubes = Cubes.build(ReportInputs.load(spark, sf001), PUBLISHED)
    by_month = {r.month: r.s for r in cubes.brand.groupBy("month").agg(F.sum("sales").alias("s")).collect()}
    for r in reports.monthly_channel_share_all(cubes, PUBLISHED).collect():
        assert abs(by_month[r.month] - r.brand_sales) <= 0.5
    rolled = {(r.category, r.month): r for r in analytics.monthly_share_rolling_3m(cubes, PUBLISHED).collect()}
    monthly = reports.monthly_category_share_all(cubes, PUBLISHED).collect()
    assert len(rolled) == len(monthly)
    for r in analytics.monthly_share_anomalies(cubes, PUBLISHED).collect():
        assert r.flagged == (r.z is not None and math.fabs(r.z) > 3)
