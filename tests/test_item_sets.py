"""Items that orders contain together."""

from datetime import date
from types import SimpleNamespace

from shelfshare.plans.assortment import items_bought_together
from tests.fixtures import CFG


def sets_of(spark, *orders):
    rows = [(CFG.portfolios[0], date(CFG.curr_year, 1, 5), f"o{i}", item) for i, o in enumerate(orders) for item in o]
    lines = spark.createDataFrame(rows, "portfolio string, sale_date date, order_id string, item_name string")
    return [tuple(r) for r in items_bought_together(SimpleNamespace(lines=lines), CFG).collect()]


def test_few_orders_never_make_a_set(spark):
    assert sets_of(spark, "ab") == []


def test_orders_of_one_item_count_for_its_share(spark):
    assert sets_of(spark, "ab", "ab", "ab", "a", "c", "c") == [(["a", "b"], 3, 3 / 6 / (4 / 6 * 3 / 6))]
