"""Breakpoints against trying every segmentation; forecasts against last year's figures."""

import os
from dataclasses import replace
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.config import PUBLISHED
from shelfshare.plans import series
from shelfshare.plans.inputs import ReportInputs


@pytest.mark.parametrize("seed", range(20))
def test_segments_are_the_cheapest_of_all(seed):
    draw = np.random.default_rng(seed)
    values = draw.normal(0, 1, draw.integers(1, 13)) + np.repeat(draw.normal(0, 3, 13), 4)[:1]
    n, least = len(values), 3
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0

    def cost(ends):
        parts = np.split(values, ends[:-1])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * noise * np.log(n) * len(parts)

    ways = [[*cut, n] for k in range(n) for cut in combinations(range(1, n), k)
            if k == 0 or min(np.diff([0, *cut, n])) >= least]
    found = series.segment_ends(values, least)
    assert found in ways and cost(found) == pytest.approx(min(map(cost, ways)))


def test_planted_level_change():
    noise = np.random.default_rng(1).normal(0, 0.1, 300)
    assert series.segment_ends(noise + np.where(np.arange(300) < 120, 0, 0.5)) == [120, 300]
    assert series.segment_ends(np.ones(200)) == [200]


@pytest.fixture(scope="module")
def growing(spark, sf001):
    """A made-up market: two cities, a yearly pattern, and 30% more sales in the second year."""
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(609)]
    rows = [(d, "Northland", "Bars", city, float(size * (1 + d.month % 5) * (1.3 if d.year == 2025 else 1)))
            for d in days for city, size in ((1, 10), (None, 30))]
    market = spark.createDataFrame(rows, "processed_date date, country_name string, sub_category string, "
                                         "city_id long, sales double")
    return replace(ReportInputs.load(spark, sf001), market=market)


def test_forecast_follows_growth_and_adds_up(growing):
    def forecast(inputs):
        return {(r.month, r.level, r.city_id): r for r in series.category_sales_forecast(
            inputs, PUBLISHED, date(2025, 6, 1)).collect()}

    found = forecast(growing)
    for month in (date(2025, 6, 1), date(2025, 7, 1), date(2025, 8, 1)):
        whole = found[month, "country", None]
        assert whole.forecast == pytest.approx(float(whole.actual), rel=0.02)
        assert found[month, "city", 1].forecast == pytest.approx(whole.forecast / 4)
        assert found[month, "city", 1].forecast + found[month, "city", None].forecast == pytest.approx(whole.forecast)
    later = F.when(F.col("processed_date") >= date(2025, 6, 1), 0.0).otherwise(F.col("sales"))
    changed = forecast(replace(growing, market=growing.market.withColumn("sales", later)))
    assert {k: r.forecast for k, r in changed.items()} == {k: r.forecast for k, r in found.items()}


def test_replayed_forecasts_equal_those_made_at_the_time(growing):
    replayed = series.category_sales_forecast_accuracy(growing, PUBLISHED, date(2025, 1, 1)).collect()
    assert len(replayed) == 6 * 3 + 2 + 1  # the months after August are still open
    for start in (date(2025, 2, 1), date(2025, 7, 1)):
        made = {r.month: r for r in series.category_sales_forecast(growing, PUBLISHED, start)
                .where("level = 'country'").collect()}
        for r in (r for r in replayed if r.start == start):
            assert r.forecast == pytest.approx(made[r.month].forecast) and r.actual == made[r.month].actual
            assert float(r.last_year) * 1.3 == pytest.approx(float(r.actual), rel=0.05)
            assert r.last_year_missed_pct == pytest.approx(100 - 100 * float(r.last_year / r.actual))


def test_forecast_beats_last_year(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = jobs.category_sales_forecast(spark, base).where("level = 'country'").collect()
    last_year = {(r.month, r.category): float(r.market_sales) for r in jobs.market_by_category(spark, base).collect()}
    missed = sum(abs(r.forecast - float(r.actual)) for r in rows)
    naive = sum(abs(last_year[r.month.replace(year=2024), r.category] - float(r.actual)) for r in rows)
    assert len(rows) == 12 and missed <= naive
