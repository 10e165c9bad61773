"""Reach, suggestions, item sets and brand matches against counting one by one."""

import os
import random
import unicodedata
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.config import PUBLISHED
from shelfshare.plans import analytics, assortment, audits, pricing, reach
from shelfshare.plans.inputs import CORE, FULL, ReportInputs
from tests.compare import assert_same_rows

LINES = ("sale_date date, brand string, store_id string, item_name string, order_id string, portfolio string, "
         "units long, sales_amount decimal(18,2)")


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return ReportInputs.load(spark, sf001)


def with_lines(inputs, spark, rows):
    """Inputs with other lines; each row is a day, brand, store, item and order, and may go on with units and amount."""
    return replace(inputs, lines=spark.createDataFrame(
        [(*r[:5], "FOODSNACKS_NL", *(r[5:] or (1, None))) for r in rows], LINES))


def test_reach_of_new_and_corrected_days(spark, scratch):
    draw, day = random.Random(2), date(2025, 1, 1)
    rows = {(day + timedelta(days=draw.randrange(60)), draw.choice("AB"), f"s{draw.randrange(40)}") for _ in range(500)}
    changed = [day + timedelta(days=3), day + timedelta(days=40), day + timedelta(days=75)]
    later = {r for r in rows if r[0] not in changed} | {(d, "A", f"new{i}") for i, d in enumerate(changed[1:])}
    schema = "sale_date date, brand string, store_id string"
    reach.write_daily_reach(spark.createDataFrame([*rows, (day, "A", None)], schema), scratch)
    before = {(r.sale_date, r.brand): bytes(r.stores) for r in reach.daily_reach(spark, scratch).collect()}
    reach.update_daily_reach(spark.createDataFrame(list(later), schema), changed, scratch)
    after = {(r.sale_date, r.brand): bytes(r.stores) for r in reach.daily_reach(spark, scratch).collect()}
    assert {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)} <= {
        (d, b) for d in changed for b in "AB"}

    periods = [(day + timedelta(days=e), n) for e, n in ((3, 1), (40, 38), (59, 60), (90, 30), (90, 91), (200, 5))]
    got = reach.stores_in_periods(reach.daily_reach(spark, scratch),
                                  spark.createDataFrame(periods, "period_end date, days int"))
    expected = [(b, end, n, len(found)) for end, n in periods for b in "AB"
                if (found := {s for d, x, s in later if x == b and end - timedelta(days=n) < d <= end})]
    assert_same_rows(got.select("brand", "period_end", "days", "stores").collect(), expected)


def test_suggestions_stay_within_groups_of_stores(inputs, spark):
    # Made up: two groups of stores whose brands have nothing in common; each store lacks one of its group.
    brands = inputs.taxonomy(FULL).allow_list
    groups, day = (brands[:4], brands[4:12]), date(2024, 5, 1)
    rows = [(day, b, f"{g}-{i}", None, None) for g, group in enumerate(groups) for i in range(100)
            for n, b in enumerate(group) if n != i % len(group)]
    rows += [(date(2025, 7, 5), groups[0][0], "0-0", None, None), (day, None, "x", None, None)]
    found = assortment.store_brand_suggestions(with_lines(inputs, spark, rows), PUBLISHED, date(2024, 1, 1),
                                               date(2025, 6, 30), date(2025, 8, 31)).collect()
    first = {r.store_id: r.brand for r in found if r["rank"] == 1}
    assert first == {f"{g}-{i}": group[i % len(group)] for g, group in enumerate(groups) for i in range(100)}
    assert Counter(r.store_id for r in found) == dict.fromkeys(first, 5)
    assert [(r.store_id, r["rank"]) for r in found if r.bought] == [("0-0", 1)]


def test_suggestions_hold_against_the_most_popular_brands(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    got = jobs.store_brand_suggestions(spark, base)
    tax = ReportInputs.load(spark, base)
    sold = (tax.lines.where(F.col("portfolio").isin(*PUBLISHED.portfolios) & F.col("store_id").isNotNull())
            .where(tax.taxonomy(FULL).listed(F.col("brand"))).select("store_id", "brand", "sale_date").collect())
    has, later = {}, set()
    for r in sold:
        if date(2024, 1, 1) <= r.sale_date <= date(2025, 6, 30):
            has.setdefault(r.store_id, set()).add(r.brand)
        elif date(2025, 7, 1) <= r.sale_date <= date(2025, 8, 31):
            later.add((r.store_id, r.brand))
    popular = [b for b, _ in Counter(b for brands in has.values() for b in brands).most_common()]
    by_popularity = sum((s, b) in later for s, own in has.items() for b in [b for b in popular if b not in own][:5])
    assert got.where("bought").count() >= 0.9 * by_popularity


def test_item_sets_equal_counting_all(inputs, spark):
    draw = random.Random(5)
    orders = [draw.sample("abcdefg", draw.randint(1, 5)) for _ in range(60)] + [["é", "Z", "a"]] * 3
    rows = [(date(2025, 1, 1), None, None, item, str(i)) for i, items in enumerate(orders) for item in items * 2]
    rows += [(date(2025, 1, 1), None, None, None, "1"), (date(2025, 1, 1), None, None, "a", None)]
    found = assortment.items_bought_together(with_lines(inputs, spark, rows), PUBLISHED, least_orders=4, least_share=0.05)
    counts = Counter(s for items in orders for n in range(1, 6) for s in combinations(sorted(items), n))
    expected = []
    for items, n in counts.items():
        if len(items) > 1 and n >= 4:
            chance = 1.0
            for item in items:
                chance *= counts[item,] / len(orders)
            expected.append((items, n, pytest.approx(n / len(orders) / chance)))
    assert sorted((tuple(r["items"]), r.orders, r.lift) for r in found.collect()) == sorted(expected, key=lambda x: x[0])


def edits(a, b):
    """Insertions, deletions and substitutions between two texts, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_brand_matches_equal_comparing_all(inputs, spark):
    draw, texts = random.Random(6), inputs.taxonomy(FULL).allow_list
    typed = {"", "x", "CRÉMEUX", "L" * 400}
    for text in texts * 6:  # misspelt on purpose
        letters = list(text)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "é", " "])
        typed.add("".join(letters))
    typed -= set(texts)
    rows = [(date(2025, 1, 1), b, "s", "i", "o") for b in [*typed, None]]
    found = audits.unlisted_brand_matches(with_lines(inputs, spark, rows), PUBLISHED).collect()
    plain = {b: unicodedata.normalize("NFC", b.lower()) for b in [*typed, *texts]}
    expected = {(b, t, d) for b in typed for t in texts if (d := edits(plain[b], plain[t])) <= 2}
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(expected)


def test_planted_elasticity(inputs, spark):
    brand, rows = inputs.taxonomy(FULL).allow_list[0], []
    for store in range(30):
        for month in range(1, 13):
            price = 2 + (store * month) % 5
            units = round(10_000 * (store + 1) * price ** -1.5)
            rows.append((date(2024, month, 1), brand, f"s{store}", "i", "o", units, Decimal(price * units)))
    found = pricing.brand_price_elasticity(with_lines(inputs, spark, rows), PUBLISHED).first()
    assert (found.observations, found.stores) == (360, 30)
    assert found.elasticity == pytest.approx(-1.5, abs=0.01) and found.std_error < 0.01


def test_units_around_price_changes(inputs, spark):
    change = date(2024, 6, 10)
    sold = [(-29, 5, 10), (-28, 3, 6), (-1, 2, 4), (-1, 4, None), (0, 1, 3), (0, 1, 3), (27, 7, 21), (28, 9, 27)]
    rows = [(change + timedelta(days=d), "b", "s", "i", "o", units, None if amount is None else Decimal(amount))
            for d, units, amount in sold]
    rows += [(change, "b", None, "i", "o", 1, Decimal(9)), (change, "b", "s", None, "o", 1, Decimal(9)),
             (change, "b", "free", "i", "o", 1, Decimal(0)), (change + timedelta(days=1), "b", "free", "i", "o", 1, Decimal(1)),
             (date(2024, 1, 5), "b", "early", "i", "o", 1, Decimal(1)), (date(2024, 1, 28), "b", "early", "i", "o", 1, Decimal(2)),
             (date(2025, 8, 1), "b", "late", "i", "o", 1, Decimal(1)), (date(2025, 8, 22), "b", "late", "i", "o", 1, Decimal(2))]
    found = pricing.price_change_response(with_lines(inputs, spark, rows), PUBLISHED).collect()
    assert [tuple(r) for r in found] == [("s", "i", change, 2.0, 3.0, 9, 9)]


def test_share_by_city_size(inputs, spark):
    # Made up: four cities that sell one listed brand, with a market of a tracked sub-category in each.
    brand = next(b for b in inputs.taxonomy(CORE).allow_list if b.startswith("Loops"))
    people = spark.createDataFrame([(1, 500_000), (2, 100_000), (3, 99_999), (4, None)], "city_id long, population long")
    day, cities = date(2024, 5, 20), (1, 2, 3, 4, 99, None)
    lines = spark.createDataFrame([(day, brand, "x", c, "FOODSNACKS_NL", Decimal(10 * n)) for n, c in enumerate(cities, 1)],
                                  "sale_date date, brand string, item_name string, city_id long, portfolio string, "
                                  "sales_amount decimal(18,2)")
    market = spark.createDataFrame([(day, "Northland", "Cold Cereal", c, Decimal(100)) for c in cities],
                                   "processed_date date, country_name string, sub_category string, city_id long, "
                                   "sales decimal(18,2)")
    found = analytics.monthly_share_by_city_tier(replace(inputs, lines=lines, market=market), people, PUBLISHED)
    assert {(r.month, r.tier, r.share) for r in found.collect()} == {
        (date(2024, 5, 1), "large", "10.00%"), (date(2024, 5, 1), "medium", "20.00%"),
        (date(2024, 5, 1), "small", "30.00%"), (date(2024, 5, 1), "unknown", "50.00%")}
