"""The seven report shapes on hand-built rows, against hand-computed results."""

from datetime import date
from decimal import Decimal as D

import pytest

from shelfshare.plans import reports
from shelfshare.plans.inputs import Cubes, ReportInputs
from tests import fixtures
from tests.fixtures import CFG


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = fixtures.write_tables(spark, str(tmp_path_factory.mktemp("golden")))
    return ReportInputs.load(spark, folder)


@pytest.fixture(scope="module")
def cubes(inputs):
    return Cubes.build(inputs, CFG)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_brand_detail(inputs):
    got = rows(reports.brand_detail(inputs, CFG))
    m = date
    assert got == [
        ("Northland", "Alder", "GROCERY", "SMB", "Loops", "Cereal", 2, 2, 2, 3, D("25.00"), m(2024, 1, 1)),
        ("Northland", "Birch", "CONVENIENCE", "Enterprise", "Loops Plus", "Cereal", 1, 1, 1, 1, D("5.00"), m(2024, 1, 1)),
        ("Northland", "Alder", "GROCERY", "Enterprise", "Crunch", "Bars", 1, 1, 1, 1, D("8.00"), m(2024, 2, 1)),
        ("Northland", None, "UNKNOWN", "Enterprise", "Crunch", "Cereal", 0, 1, 1, 1, D("4.00"), m(2024, 2, 1)),
        ("Northland", "Alder", "GROCERY", "Enterprise", "Loops", "Cereal", 1, 1, 1, 1, D("30.00"), m(2024, 3, 1)),
        ("Northland", "Alder", "GROCERY", "Enterprise", "Crémeux", "Yogurt", 1, 1, 1, 3, D("12.50"), m(2025, 1, 1)),
        ("Northland", "Birch", "CONVENIENCE", "Enterprise", "Chewy's", "Fruit Snacks", 1, 1, 1, 1, D("6.00"), m(2025, 1, 1)),
        ("Northland", "Alder", "GROCERY", "Enterprise", "Crunch", "Bars", 1, 1, 1, 1, D("9.00"), m(2025, 2, 1)),
    ]


def test_market_by_category(cubes):
    assert rows(reports.market_by_category(cubes, CFG)) == [
        (date(2024, 1, 1), "Cereal", D("200.00")), (date(2024, 2, 1), "Bars", D("24.00")),
        (date(2024, 3, 1), "Cereal", D("120.00")), (date(2025, 1, 1), "Fruit Snacks", D("0.00")),
        (date(2025, 1, 1), "Yogurt", D("100.00")), (date(2025, 2, 1), "Bars", D("36.00")),
        (date(2025, 2, 1), "Yogurt", D("10.00")), (date(2025, 3, 1), "Bars", D("80.00")),
    ]


def test_market_by_channel(cubes):
    assert rows(reports.market_by_channel(cubes, CFG)) == [
        (date(2024, 1, 1), "Northland", "CONVENIENCE", D("50.00")),
        (date(2024, 1, 1), "Northland", "GROCERY", D("150.00")),
        (date(2024, 2, 1), "Northland", "GROCERY", D("24.00")),
        (date(2025, 1, 1), "Northland", "CONVENIENCE", D("0.00")),
        (date(2025, 1, 1), "Northland", "GROCERY", D("100.00")),
        (date(2025, 2, 1), "Northland", "CONVENIENCE", D("10.00")),
        (date(2025, 2, 1), "Northland", None, D("36.00")),
    ]


def test_ytd_category_share(cubes):
    assert rows(reports.ytd_category_share_all(cubes, CFG)) == [
        ("Bars", "Jan 24 - Feb 24", D("8.00"), D("24.00"), "33.33%"),
        ("Bars", "Jan 25 - Feb 25", D("9.00"), D("36.00"), "25.00%"),
        ("Cereal", "Jan 24 - Feb 24", D("34.00"), D("200.00"), "17.00%"),
        ("Fruit Snacks", "Jan 25 - Feb 25", D("6.00"), D("0.00"), None),
        ("Yogurt", "Jan 25 - Feb 25", D("12.50"), D("110.00"), "11.36%"),
    ]


def test_ytd_channel_share(cubes):
    assert rows(reports.ytd_channel_share_all(cubes, CFG)) == [
        ("CONVENIENCE", "Jan 24 - Feb 24", D("42.00"), D("50.00"), "84.00%"),
        ("CONVENIENCE", "Jan 25 - Feb 25", D("34.50"), D("10.00"), "345.00%"),
        ("GROCERY", "Jan 24 - Feb 24", D("42.00"), D("424.00"), "9.91%"),
        ("GROCERY", "Jan 25 - Feb 25", D("34.50"), D("100.00"), "34.50%"),
    ]


def test_monthly_category_share(cubes):
    assert rows(reports.monthly_category_share_all(cubes, CFG)) == [
        ("Bars", date(2024, 2, 1), D("8.00"), D("24.00"), "33.33%"),
        ("Bars", date(2025, 2, 1), D("9.00"), D("36.00"), "25.00%"),
        ("Bars", date(2025, 3, 1), D("20.00"), D("80.00"), "25.00%"),
        ("Cereal", date(2024, 1, 1), D("25.00"), D("200.00"), "12.50%"),
        ("Cereal", date(2024, 3, 1), D("30.00"), D("120.00"), "25.00%"),
        ("Fruit Snacks", date(2025, 1, 1), D("6.00"), D("0.00"), None),
        ("Yogurt", date(2025, 1, 1), D("12.50"), D("100.00"), "12.50%"),
    ]


def test_monthly_channel_share(cubes):
    assert rows(reports.monthly_channel_share_all(cubes, CFG)) == [
        ("CONVENIENCE", date(2024, 1, 1), D("30"), D("50"), "60.00%"),
        ("CONVENIENCE", date(2025, 1, 1), D("19"), D("0"), None),
        ("CONVENIENCE", date(2025, 2, 1), D("16"), D("10"), "160.00%"),
        ("GROCERY", date(2024, 1, 1), D("30"), D("400"), "7.50%"),
        ("GROCERY", date(2024, 2, 1), D("12"), D("24"), "50.00%"),
        ("GROCERY", date(2024, 3, 1), D("30"), D("120"), "25.00%"),
        ("GROCERY", date(2025, 1, 1), D("19"), D("100"), "18.50%"),
        ("GROCERY", date(2025, 3, 1), D("20"), D("80"), "25.00%"),
    ]


def test_january_run_gives_empty_year_to_date_reports(cubes):
    jan = CFG.with_as_of(date(2025, 1, 15))
    for df in (reports.market_by_channel(cubes, jan), reports.ytd_category_share_all(cubes, jan),
               reports.ytd_channel_share_all(cubes, jan)):
        assert df.count() == 0
        assert len(df.columns) >= 4
