"""Results worked out by hand on the small tables of :mod:`tests.fixtures`."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shelfshare.operators.classify import classify_lines, classify_market
from shelfshare.operators.versions import newest_line_versions
from shelfshare.plans import analytics, assortment, audits
from shelfshare.plans.inputs import CORE, FULL, Cubes, ReportInputs
from tests import fixtures
from tests.fixtures import CFG

# Dates and amounts as text; ratios to four places.
EXPECTED = {
    "like_for_like_channel_share": [
        ('CONVENIENCE', '2024-01-01', '5.00', '50.00', '10.00%'), ('CONVENIENCE', '2025-01-01', '6.00', '0.00', None),
        ('GROCERY', '2024-01-01', '25.00', '150.00', '16.67%'), ('GROCERY', '2024-02-01', '8.00', '24.00', '33.33%'),
        ('GROCERY', '2024-03-01', '30.00', '120.00', '25.00%'),
        ('GROCERY', '2025-01-01', '12.50', '100.00', '12.50%'), ('GROCERY', '2025-03-01', '20.00', '80.00', '25.00%'),
    ],
    "ytd_like_for_like_channel_share": [
        ('CONVENIENCE', 'Jan 24 - Feb 24', '5.00', '50.00', '10.00%'),
        ('CONVENIENCE', 'Jan 25 - Feb 25', '6.00', '10.00', '60.00%'),
        ('GROCERY', 'Jan 24 - Feb 24', '33.00', '174.00', '18.97%'),
        ('GROCERY', 'Jan 25 - Feb 25', '21.50', '100.00', '21.50%'),
    ],
    "ytd_category_channel_share": [
        ('CONVENIENCE', 'Cereal', 'Jan 24 - Feb 24', '5.00', '50.00', '10.00%'),
        ('CONVENIENCE', 'Fruit Snacks', 'Jan 25 - Feb 25', '6.00', '0.00', None),
        ('GROCERY', 'Bars', 'Jan 24 - Feb 24', '8.00', '24.00', '33.33%'),
        ('GROCERY', 'Cereal', 'Jan 24 - Feb 24', '25.00', '150.00', '16.67%'),
        ('GROCERY', 'Yogurt', 'Jan 25 - Feb 25', '12.50', '100.00', '12.50%'),
    ],
    "ytd_share_yoy_change": [
        ('Bars', '8.00', '9.00', 12.5, 50.0, 33.3333, 25.0, -8.3333),
    ],
    "monthly_share_rolling_3m": [
        ('Bars', '2024-02-01', '8.00', '24.00', 33.3333), ('Bars', '2025-02-01', '9.00', '36.00', 25.0),
        ('Bars', '2025-03-01', '29.00', '116.00', 25.0), ('Cereal', '2024-01-01', '25.00', '200.00', 12.5),
        ('Cereal', '2024-03-01', '59.00', '320.00', 18.4375), ('Fruit Snacks', '2025-01-01', '6.00', '0.00', None),
        ('Yogurt', '2025-01-01', '12.50', '100.00', 12.5),
    ],
    "monthly_share_mom_change": [
        ('Bars', '2024-02-01', 33.3333, None, None), ('Bars', '2025-02-01', 25.0, None, None),
        ('Bars', '2025-03-01', 25.0, 25.0, 0.0), ('Cereal', '2024-01-01', 12.5, None, None),
        ('Cereal', '2024-03-01', 25.0, None, None), ('Fruit Snacks', '2025-01-01', None, None, None),
        ('Yogurt', '2025-01-01', 12.5, None, None),
    ],
    "monthly_channel_share_every_channel": [
        ('CONVENIENCE', '2024-01-01', '30', '50', '60.00%'), ('CONVENIENCE', '2025-01-01', '19', '0', None),
        ('CONVENIENCE', '2025-02-01', '16', '10', '160.00%'), ('GROCERY', '2024-01-01', '30', '400', '7.50%'),
        ('GROCERY', '2024-02-01', '12', '24', '50.00%'), ('GROCERY', '2024-03-01', '30', '120', '25.00%'),
        ('GROCERY', '2025-01-01', '19', '100', '18.50%'), ('GROCERY', '2025-03-01', '20', '80', '25.00%'),
    ],
    "brand_mix_within_category": [
        ('2024-01-01', 'Cereal', 'Loops', '25.00', 83.3333), ('2024-01-01', 'Cereal', 'Loops Plus', '5.00', 16.6667),
        ('2024-02-01', 'Bars', 'Crunch', '8.00', 100.0), ('2024-02-01', 'Cereal', 'Crunch', '4.00', 100.0),
        ('2024-03-01', 'Cereal', 'Loops', '30.00', 100.0), ('2025-01-01', 'Fruit Snacks', "Chewy's", '6.00', 100.0),
        ('2025-01-01', 'Yogurt', 'Crémeux', '12.50', 100.0), ('2025-02-01', 'Bars', 'Crunch', '9.00', 100.0),
        ('2025-03-01', 'Bars', 'Trail', '20.00', 100.0),
    ],
    "top_brands_by_category_month": [
        ('2024-01-01', 'Cereal', 1, 'Loops', '25.00'), ('2024-01-01', 'Cereal', 2, 'Loops Plus', '5.00'),
        ('2024-02-01', 'Bars', 1, 'Crunch', '8.00'), ('2024-02-01', 'Cereal', 1, 'Crunch', '4.00'),
        ('2024-03-01', 'Cereal', 1, 'Loops', '30.00'), ('2025-01-01', 'Fruit Snacks', 1, "Chewy's", '6.00'),
        ('2025-01-01', 'Yogurt', 1, 'Crémeux', '12.50'), ('2025-02-01', 'Bars', 1, 'Crunch', '9.00'),
        ('2025-03-01', 'Bars', 1, 'Trail', '20.00'),
    ],
    "taxonomy_gap_full_vs_core": [
        ('2024-01-01', 'Cereal', '30.00', '25.00', '5.00'), ('2024-02-01', 'Bars', '8.00', '8.00', '0.00'),
        ('2024-02-01', 'Cereal', '4.00', '4.00', '0.00'), ('2024-03-01', 'Cereal', '30.00', '30.00', '0.00'),
        ('2025-01-01', 'Fruit Snacks', '6.00', '6.00', '0.00'), ('2025-01-01', 'Yogurt', '12.50', '12.50', '0.00'),
        ('2025-02-01', 'Bars', '9.00', '9.00', '0.00'), ('2025-03-01', 'Bars', '20.00', '20.00', '0.00'),
    ],
    "share_change_drivers": [
        ('Bars', 'GROCERY', -8.3333, 0.0, -8.3333), ('Bars', 'UNKNOWN', 0.0, 0.0, 0.0),
    ],
    "city_category_share": [
        ('2024-01-01', 1, 'Alder', 'Cereal', '25.00', '200.00', 12.5),
        ('2024-02-01', 1, 'Alder', 'Bars', '8.00', '24.00', 33.3333),
        ('2024-03-01', 1, 'Alder', 'Cereal', '30.00', '120.00', 25.0),
        ('2025-01-01', 1, 'Alder', 'Yogurt', '12.50', '100.00', 12.5),
        ('2025-02-01', 1, 'Alder', 'Bars', '9.00', '36.00', 25.0),
        ('2025-03-01', 1, 'Alder', 'Bars', '20.00', '80.00', 25.0),
    ],
    "ytd_category_share_by_country": [
        ('Northland', 'Bars', 'Jan 24 - Feb 24', '8.00', '24.00', '33.33%'),
        ('Northland', 'Bars', 'Jan 25 - Feb 25', '9.00', '36.00', '25.00%'),
        ('Northland', 'Cereal', 'Jan 24 - Feb 24', '34.00', '200.00', '17.00%'),
        ('Northland', 'Fruit Snacks', 'Jan 25 - Feb 25', '6.00', '0.00', None),
        ('Northland', 'Yogurt', 'Jan 25 - Feb 25', '12.50', '110.00', '11.36%'),
        ('Southland', 'Cereal', 'Jan 24 - Feb 24', '100.00', '999.00', '10.01%'),
    ],
    "top_cities_by_sales": [
        ('2024-01-01', 1, 1, 'Alder', '25.00'), ('2024-01-01', 2, 2, 'Birch', '5.00'),
        ('2024-02-01', 1, 1, 'Alder', '8.00'), ('2024-02-01', 2, 99, None, '4.00'),
        ('2024-03-01', 1, 1, 'Alder', '30.00'), ('2025-01-01', 1, 1, 'Alder', '12.50'),
        ('2025-01-01', 2, 2, 'Birch', '6.00'), ('2025-02-01', 1, 1, 'Alder', '16.00'),
        ('2025-03-01', 1, 1, 'Alder', '20.00'),
    ],
    "distinct_stores_by_brand_month": [
        ('2024-01-01', 'Loops', 2, 1, 1), ('2024-01-01', 'Loops Plus', 1, 1, 1), ('2024-02-01', 'Crunch', 2, 2, 1),
        ('2024-03-01', 'Loops', 1, 1, 1), ('2025-01-01', "Chewy's", 1, 1, 1), ('2025-01-01', 'Crémeux', 1, 1, 1),
        ('2025-02-01', 'Crunch', 1, 1, 1), ('2025-03-01', 'Trail', 1, 1, 1),
    ],
    "order_basket_summary": [
        ('o1', 2, 3, '25.00', 1, '2024-01-05', 's1'), ('o10', 1, 1, '100.00', 1, '2023-12-31', 's1'),
        ('o2', 1, 1, '5.00', 1, '2024-01-20', 's2'), ('o3', 1, 1, '8.00', 1, '2024-02-29', 's1'),
        ('o4', 1, 1, '30.00', 1, '2024-03-01', 's1'), ('o5', 1, 3, '12.50', 1, '2025-01-15', 's1'),
        ('o6', 1, 1, '6.00', 1, '2025-01-16', 's2'), ('o7', 1, 1, '9.00', 1, '2025-02-28', 's1'),
        ('o8', 1, 1, '7.00', 1, '2025-02-03', 's1'), ('o9', 1, 1, '20.00', 1, '2025-03-05', 's1'),
    ],
    "segment_channel_mix": [
        ('2024-01-01', 'CONVENIENCE', 'Enterprise', '5.00', 16.6667),
        ('2024-01-01', 'GROCERY', 'SMB', '25.00', 83.3333), ('2024-02-01', 'GROCERY', 'Enterprise', '8.00', 66.6667),
        ('2024-02-01', 'UNKNOWN', 'Enterprise', '4.00', 33.3333),
        ('2024-03-01', 'GROCERY', 'Enterprise', '30.00', 100.0),
        ('2025-01-01', 'CONVENIENCE', 'Enterprise', '6.00', 32.4324),
        ('2025-01-01', 'GROCERY', 'Enterprise', '12.50', 67.5676),
        ('2025-02-01', 'GROCERY', 'Enterprise', '16.00', 100.0),
        ('2025-03-01', 'GROCERY', 'Enterprise', '20.00', 100.0),
    ],
    "price_per_unit_by_brand_month": [
        ('2024-01-01', 'Loops', 3, '25.00', 8.3333), ('2024-01-01', 'Loops Plus', 1, '5.00', 5.0),
        ('2024-02-01', 'Crunch', 2, '12.00', 6.0), ('2024-03-01', 'Loops', 1, '30.00', 30.0),
        ('2025-01-01', "Chewy's", 1, '6.00', 6.0), ('2025-01-01', 'Crémeux', 3, '12.50', 4.1667),
        ('2025-02-01', 'Crunch', 1, '9.00', 9.0), ('2025-03-01', 'Trail', 1, '20.00', 20.0),
    ],
    "store_retention_ytd": [
        ('s1', '33.00', '28.50', 'retained'), ('s2', '5.00', '6.00', 'retained'), ('s3', '4.00', '0.00', 'lost'),
    ],
    "unlisted_brand_audit": [
        ('Crunch Minis', 1, '7.00', '2025-02-03', '2025-02-03', True),
    ],
    "unmapped_sub_category_audit": [
        ('Soda', 1, '250.00', None),
    ],
    "unknown_city_audit": [
        (99, 1, '4.00', 1),
    ],
    "duplicate_delivery_report": [
        (14, 2, 2, 0, '2024-01-08 06:00:00', '2024-01-09 06:00:00'),
        (6, 2, 2, 0, '2024-03-01 01:00:00', '2024-03-02 06:00:00'),
        (1, 2, 1, 1, '2024-01-06 06:00:00', '2024-01-06 06:00:00'),
    ],
    "column_profile": [
        ('line_id', 17, 0, 14, 0), ('datestr', 17, 0, 13, 0), ('portfolio', 17, 0, 2, 0),
        ('country_name', 17, 0, 2, 0), ('city_id', 17, 0, 3, 0), ('merchant_type', 17, 1, 2, 0),
        ('merchant_segment', 17, 1, 3, 0), ('brand', 17, 0, 7, 0), ('item_name', 17, 1, 10, 0),
        ('order_id', 17, 1, 12, 0), ('store_id', 17, 0, 4, 0), ('units', 17, 0, 4, 0), ('sales_amount', 17, 0, 14, 0),
        ('ingested_at', 17, 0, 14, 0),
    ],
    "market_restatement_changes": [

        ('2024-03-01', 'm5', 'Cold Cereal', 2, '75.00', '120.00', '45.00', '2024-03-01 20:00:00', '2024-03-01 23:00:00'),
    ],
    "late_row_impact": [
        ('2024-01-01', '30.00', '30.00', '0.00', 0), ('2024-02-01', '12.00', '12.00', '0.00', 0),
        ('2024-03-01', '30.00', '30.00', '0.00', 0), ('2025-01-01', '18.50', '18.50', '0.00', 0),
        ('2025-02-01', '16.00', '16.00', '0.00', 0), ('2025-03-01', '20.00', '20.00', '0.00', 0),
    ],
    "category_white_space_stores": [
        ('m8', 'Bars', '36.00', False), ('m7', 'Fruit Snacks', '0.00', False), ('m6', 'Yogurt', '100.00', False),
        ('m9', 'Yogurt', '10.00', False),
    ],
    "classify_lines": [
        (1, 'Cereal', 'Cereal', True, True, 'GROCERY', 'SMB'), (2, 'Cereal', 'Cereal', True, True, 'GROCERY', 'SMB'),
        (3, 'Cereal', None, True, False, 'CONVENIENCE', 'Enterprise'),
        (4, 'Bars', 'Bars', True, True, 'GROCERY', 'Enterprise'),
        (5, 'Cereal', 'Cereal', True, True, 'UNKNOWN', 'Enterprise'),
        (6, 'Cereal', 'Cereal', True, True, 'GROCERY', 'Enterprise'),
        (7, 'Yogurt', 'Yogurt', True, True, 'GROCERY', 'Enterprise'),
        (8, 'Fruit Snacks', 'Fruit Snacks', True, True, 'CONVENIENCE', 'Enterprise'),
        (9, 'Bars', 'Bars', True, True, 'GROCERY', 'Enterprise'),
        (10, 'Bars', 'Bars', False, False, 'GROCERY', 'Enterprise'),
        (11, 'Bars', 'Bars', True, True, 'GROCERY', 'Enterprise'),
        (12, 'Cereal', 'Cereal', True, True, 'GROCERY', 'Enterprise'),
        (13, 'Cereal', 'Cereal', True, True, 'GROCERY', 'Enterprise'),
        (14, 'Cereal', 'Cereal', True, True, 'GROCERY', 'Enterprise'),
    ],
    "classify_market": [
        (12, 'Cereal', True), (1, 'Cereal', True), (11, 'Cereal', True), (2, 'Cereal', True), (3, None, False),
        (4, 'Bars', True), (5, 'Cereal', True), (6, 'Yogurt', True), (7, 'Fruit Snacks', True), (9, 'Yogurt', True),
        (8, 'Bars', True), (10, 'Bars', True),
    ],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return ReportInputs.load(spark, fixtures.write_tables(spark, str(tmp_path_factory.mktemp("worked"))))


@pytest.fixture(scope="module")
def cubes(inputs):
    return Cubes.build(inputs, CFG).persist()


def result(name, inputs, cubes):
    raw = inputs.raw
    if name == "classify_lines":
        return classify_lines(newest_line_versions(raw.brand_lines), inputs.taxonomy(FULL), inputs.taxonomy(CORE))
    if name == "classify_market":
        return classify_market(inputs.market, inputs.sub_map)
    if name in ("duplicate_delivery_report", "column_profile"):
        return getattr(audits, name)(raw.brand_lines)
    if name == "market_restatement_changes":
        return audits.market_restatement_changes(raw.market_daily)
    if name == "late_row_impact":
        return audits.late_row_impact(raw.brand_lines, CFG)
    module = next(m for m in (analytics, assortment, audits) if hasattr(m, name))
    build = getattr(module, name)
    wants = next(iter(build.__annotations__.values()))
    return build(cubes if wants == "Cubes" else inputs, CFG)


def plain(value):
    if isinstance(value, (date, Decimal)):
        return str(value)
    return round(value, 4) if isinstance(value, float) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(inputs, cubes, name):
    found = [tuple(map(plain, row)) for row in result(name, inputs, cubes).collect()]
    assert sorted(found, key=repr) == sorted(EXPECTED[name], key=repr)
