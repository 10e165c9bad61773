"""Year-to-date shares on calendar edges, against a brute-force Python version."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelfshare.plans import reports
from shelfshare.plans.inputs import Cubes, ReportInputs
from tests import fixtures
from tests.fixtures import CFG

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = fixtures.write_tables(spark, str(tmp_path_factory.mktemp("calendar")))
    return ReportInputs.load(spark, folder)


def _category(brand, item, taxonomy):
    rules = sorted((r for r in fixtures.RULES if r[1] == taxonomy), key=lambda r: (r[2], r[0]))
    if brand not in {r[4] for r in rules}:
        return None
    for _, _, _, kind, text, cat, keyword, keyword_cat in rules:
        if kind == "exact" and brand == text:
            return cat
        if kind == "contains" and text in brand:
            return keyword_cat if item is not None and keyword in item.lower() else cat
    return None


def _valid(text):
    try:
        return date.fromisoformat(text) if text and len(text) == 10 and text[4] == "-" else None
    except ValueError:
        return None


def brute_force_ytd(as_of, years):
    newest = {}
    for row in fixtures.LINES:
        if row[0] not in newest or row[13] > newest[row[0]][13]:
            newest[row[0]] = row
    latest = {}
    for row in fixtures.MARKET:
        key = (row[1], row[5], row[4])
        if key not in latest or (row[9], row[0]) > (latest[key][9], latest[key][0]):
            latest[key] = row
    def in_window(d):
        return d.year in years and d.month < as_of.month

    brand, market = {}, {}
    for row in newest.values():
        d = _valid(row[1])
        cat = _category(row[7], row[8], "full")
        if d and row[2] in CFG.portfolios and cat and in_window(d):
            brand[(cat, d.year)] = brand.get((cat, d.year), 0) + row[12]
    mapping = dict(fixtures.SUB_MAP)
    for row in latest.values():
        if row[2] == CFG.country and row[4] in mapping and in_window(row[1]):
            k = (mapping[row[4]], row[1].year)
            market[k] = market.get(k, 0) + row[8]
    prev = MONTHS[(as_of.month - 2) % 12]
    out = []
    for (cat, year) in sorted(set(brand) & set(market)):
        b, m = brand[(cat, year)], market[(cat, year)]
        share = None
        if m != 0:
            h = int((b * 10000 / m).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            share = f"{h // 100}.{h % 100:02d}%"
        yy = f"{year % 100:02d}"
        out.append((cat, f"Jan {yy} - {prev} {yy}", b, m, share))
    return out


@pytest.mark.parametrize("as_of", [date(2024, 2, 29), date(2025, 1, 15), date(2025, 2, 10),
                                   date(2025, 3, 12), date(2025, 12, 1), date(2026, 3, 1)])
def test_ytd_category_share_on_calendar_edges(inputs, as_of):
    cfg = CFG.with_as_of(as_of)
    got = [tuple(r) for r in reports.ytd_category_share_all(Cubes.build(inputs, cfg), cfg).collect()]
    assert got == brute_force_ytd(as_of, cfg.years)


def test_monthly_totals_add_up_to_ytd_under_one_list(inputs):
    """Before the join drops unmatched months, monthly totals sum to the year-to-date ones."""
    cubes = Cubes.build(inputs, CFG)
    brand, market = reports.monthly_category_totals(cubes, CFG, "category_full")
    in_ytd = F.month("month") < CFG.as_of.month
    b = {(r.category, r.y): r.s for r in brand.filter(in_ytd)
         .groupBy("category", F.year("month").alias("y")).agg(F.sum("brand_sales").alias("s")).collect()}
    m = {(r.category, r.y): r.s for r in market.filter(in_ytd)
         .groupBy("category", F.year("month").alias("y")).agg(F.sum("market_sales").alias("s")).collect()}
    rows = reports.ytd_category_share_all(cubes, CFG).collect()
    assert rows
    for r in rows:
        key = (r.category, 2000 + int(r.time_period[4:6]))
        assert (r.brand_sales, r.market_sales) == (b[key], m[key])


def test_repartitioning_changes_nothing(spark, inputs):
    shuffled = ReportInputs(lines=inputs.lines.repartition(7, "brand"),
                            market=inputs.market.repartition(5), cities=inputs.cities,
                            taxonomies=inputs.taxonomies, sub_map=inputs.sub_map)
    for build in (lambda i: reports.ytd_channel_share_all(Cubes.build(i, CFG), CFG),
                  lambda i: reports.brand_detail(i, CFG),
                  lambda i: reports.monthly_category_share_all(Cubes.build(i, CFG), CFG)):
        assert build(shuffled).collect() == build(inputs).collect()
