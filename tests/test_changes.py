"""Figures that change between two refreshes."""

from datetime import datetime, timezone

import pytest

from shelfshare.plans import changes
from shelfshare.plans.inputs import ReportInputs
from tests import fixtures
from tests.fixtures import CFG

MARCH_FIFTH = datetime(2025, 3, 5, 8, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def figures(spark, tmp_path_factory):
    new = ReportInputs.load(spark, fixtures.write_tables(spark, str(tmp_path_factory.mktemp("changes"))))
    old = ReportInputs.from_raw(changes.tables_at(new.raw, MARCH_FIFTH))
    return changes.published_figures(old, CFG.with_as_of(MARCH_FIFTH.date())), changes.published_figures(new, CFG)


def test_only_later_deliveries_change_figures(figures):
    # Line 11 and market row 10 were loaded after the first refresh, both for Bars in March 2025.
    found = {(r[0], tuple(r.row_key), *r[2:]) for r in changes.changed_figures(*figures).collect()}
    march = "2025-03-01"
    assert found == {
        ("market_by_category", (march, "Bars"), "market_sales", None, "80.00"),
        ("monthly_share_bars", (march,), "brand_sales", None, "20.00"),
        ("monthly_share_bars", (march,), "market_sales", None, "80.00"),
        ("monthly_share_bars", (march,), "share", None, "25.00%"),
    }


def test_equal_runs_change_nothing_and_swapped_runs_swap_values(figures):
    old, new = figures
    assert changes.changed_figures(new, new).isEmpty()
    there = {(r[0], *r.row_key, r[2], r[3], r[4]) for r in changes.changed_figures(old, new).collect()}
    back = {(r[0], *r.row_key, r[2], r[4], r[3]) for r in changes.changed_figures(new, old).collect()}
    assert there == back


def test_null_keys_match_and_a_missing_row_counts_as_nulls(spark):
    schema = "report_key string, row_key array<string>, figure string, value string"
    old = spark.createDataFrame([("r", ["a", None], "sales", "1.00"), ("r", [None, "a"], "sales", "2.00"),
                                 ("r", ["gone"], "sales", "3.00"), ("r", ["gone"], "share", None)], schema)
    new = spark.createDataFrame([("r", ["a", None], "sales", "1.50"), ("r", [None, "a"], "sales", "2.00"),
                                 ("s", ["a", None], "sales", "1.00")], schema)
    found = sorted(map(tuple, changes.changed_figures(old, new).collect()), key=repr)
    assert found == [("r", ["a", None], "sales", "1.00", "1.50"), ("r", ["gone"], "sales", "3.00", None),
                     ("s", ["a", None], "sales", None, "1.00")]
