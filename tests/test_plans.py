"""Physical plans: no Cartesian products or Python on the data path; pushdown and pruning happen."""

import pytest

from shelfshare import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WRITING_JOBS = {"ingest_brand_lines", "ingest_market_daily", "ingest_cities", "upsert_brand_lines",
                "upsert_market_daily", "weekly_refresh", "run_report_by_key", "ytd_share_backfill",
                "load_clean_inputs", "quarantine_brand_lines"}
READ_ONLY_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__
    and not name.startswith("_") and name not in WRITING_JOBS)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan contains {op}"


def test_market_window_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.market_by_category(spark, sf0001))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "market_daily" in ln]
    assert scan and "PushedFilters: [Or(And(GreaterThanOrEqual(processed_date" in scan[0]


def test_line_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.ytd_channel_share_all(spark, sf0001))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "brand_lines" in ln][0]
    for unused in ("order_id", "store_id", "city_id", "merchant_segment"):
        assert unused not in scan
