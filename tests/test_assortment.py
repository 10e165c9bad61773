"""Distribution and common orders on a few made-up rows."""

from dataclasses import replace
from datetime import date

import pytest

from shelfshare.plans import assortment
from shelfshare.plans.inputs import ReportInputs
from tests import fixtures
from tests.fixtures import CFG


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    whole = ReportInputs.load(spark, fixtures.write_tables(spark, str(tmp_path_factory.mktemp("assortment"))))
    day = date(2025, 1, 5)
    lines = [("s1", "o1", "Loops"), ("s1", "o1", "Trail"), ("s1", "o1", "Loops"), ("s2", "o2", "Loops"),
             ("s9", "o3", "Loops"), ("s2", "o4", "Trail"), ("s2", None, "Trail"), ("s1", "o5", "Unlisted")]
    market = [("s1", "Cold Cereal", 30), ("s2", "Hot Cereal", 50), ("s3", "Cold Cereal", 20), ("s4", "Bars", None),
              (None, "Bars", 5)]
    return replace(
        whole,
        lines=spark.createDataFrame([(day, "SNACKS_N", b, "item", o, s) for s, o, b in lines],
                                    "sale_date date, portfolio string, brand string, item_name string, "
                                    "order_id string, store_id string"),
        market=spark.createDataFrame([(day, "Northland", c, s, a) for s, c, a in market],
                                     "processed_date date, country_name string, sub_category string, "
                                     "store_id string, sales int").selectExpr(
            "processed_date", "country_name", "sub_category", "store_id", "cast(sales as decimal(18,2)) sales"))


def test_distribution(inputs):
    found = {r.brand: r for r in assortment.brand_distribution_by_month(inputs, CFG).collect()}
    loops, trail = found["Loops"], found["Trail"]
    assert (loops.stores, loops.category_stores) == (2, 3)  # s9 sells no cereal
    assert loops.numeric_pct == pytest.approx(200 / 3) and loops.weighted_pct == pytest.approx(80)
    assert (trail.stores, trail.category_stores, trail.weighted_pct) == (0, 1, None)


def test_white_space(inputs):
    found = {(r.store_id, r.category, r.buys_other) for r in
             assortment.category_white_space_stores(inputs, CFG).collect()}
    assert found == {("s3", "Cereal", False), ("s4", "Bars", False)}


def test_bought_together(inputs):
    found = assortment.brands_bought_together(inputs, CFG).collect()
    assert [tuple(r) for r in found] == [("Loops", "Trail", 1, 3, 2, pytest.approx(4 / 6))]
