"""The estimates on the tables, and at the calendar's edges."""

from dataclasses import replace
from datetime import date

import pytest

from shelfshare import jobs
from shelfshare.config import PUBLISHED
from shelfshare.plans import estimates
from shelfshare.plans.inputs import ReportInputs


def test_suggester_recovers_held_out_brands(spark, sf001):
    found = jobs.brand_category_suggester_accuracy(spark, sf001).collect()
    right = sum(r.lines for r in found if r.correct)
    assert found and right >= 0.9 * sum(r.lines for r in found)


def test_suggestions_for_unlisted_brands(spark, sf001):
    found = {r.brand: r for r in jobs.brand_category_suggester(spark, sf001).collect()}
    assert found["LOOPS"].suggested_category == "Cereal"
    assert all(0 < r.support <= 1 for r in found.values() if r.suggested_category)


@pytest.mark.parametrize("as_of", [date(2025, 9, 1), date(2025, 8, 31), date(2025, 3, 30)])
def test_nowcast_has_every_category_on_any_day(spark, sf001, as_of):
    inputs = ReportInputs.load(spark, sf001)
    found = estimates.market_month_nowcast(inputs, PUBLISHED.with_as_of(as_of)).collect()
    assert [r.category for r in sorted(found, key=lambda r: r.category)] == ["Bars", "Cereal", "Fruit Snacks", "Yogurt"]
    assert all(r.estimated_sales > 0 for r in found)


def test_nowcast_ignores_later_snapshots(spark, sf001):
    inputs = ReportInputs.load(spark, sf001)
    before = inputs.raw.market_daily.where("snapshot_at < timestamp'2025-06-17 00:00:00'")
    cut = replace(inputs, raw=replace(inputs.raw, market_daily=before))
    cfg = PUBLISHED.with_as_of(date(2025, 6, 17))
    assert (sorted(estimates.market_month_nowcast(inputs, cfg).collect())
            == sorted(estimates.market_month_nowcast(cut, cfg).collect()))
