"""A small hand-built table set with expected report rows worked out by hand.

All brands, places and amounts are invented for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from shelfshare.config import ReportConfig
from shelfshare.sources.tables import (
    BRAND_LINES_SCHEMA, BRAND_RULES_SCHEMA, CITIES_SCHEMA, MARKET_DAILY_SCHEMA,
    REPORT_TARGETS_SCHEMA, SUB_CATEGORY_MAP_SCHEMA,
)
from decimal import Decimal as D

CFG = ReportConfig(as_of=date(2025, 3, 12), years=(2024, 2025), start=date(2024, 1, 1),
                   country="Northland", portfolios=("SNACKS_N",))


def ts(day: str, hour: int = 6) -> datetime:
    y, m, d = map(int, day.split("-"))
    return datetime(y, m, d, hour, tzinfo=timezone.utc)


def _line(i, datestr, portfolio, city, channel, segment, brand, item, order, store, units,
          amount, loaded):
    return (i, datestr, portfolio, "Northland" if portfolio == "SNACKS_N" else "Southland", city,
            channel, segment, brand, item, order, store, units,
            None if amount is None else D(amount), loaded)


LINES = [
    _line(1, "2024-01-05", "SNACKS_N", 1, "GROCERY", "Local SMB", "Loops", "Loops 300g", "o1", "s1", 2, "10.00", ts("2024-01-06")),
    _line(2, "2024-01-05", "SNACKS_N", 1, "GROCERY", "Local SMB", "Loops", "Loops 500g", "o1", "s1", 1, "15.00", ts("2024-01-06")),
    _line(3, "2024-01-20", "SNACKS_N", 2, "CONVENIENCE", "Chain", "Loops Plus", "Plus 300g", "o2", "s2", 1, "5.00", ts("2024-01-21")),
    _line(4, "2024-02-29", "SNACKS_N", 1, "GROCERY", "Chain", "Crunch", "Crunch BAR", "o3", "s1", 1, "8.00", ts("2024-03-01")),
    _line(5, "2024-02-10", "SNACKS_N", 99, None, None, "Crunch", None, None, "s3", 1, "4.00", ts("2024-02-11")),
    _line(6, "2024-03-01", "SNACKS_N", 1, "GROCERY", "Chain", "Loops", "Loops 1kg", "o4", "s1", 1, "30.00", ts("2024-03-02")),
    _line(7, "2025-01-15", "SNACKS_N", 1, "GROCERY", "smb", "Crémeux", "Vanilla", "o5", "s1", 3, "12.50", ts("2025-01-16")),
    _line(8, "2025-01-16", "SNACKS_N", 2, "CONVENIENCE", "Chain", "Chewy's", "Berry", "o6", "s2", 1, "6.00", ts("2025-01-17")),
    _line(9, "2025-02-28", "SNACKS_N", 1, "GROCERY", "Chain", "Crunch", "Rhubarb mix", "o7", "s1", 1, "9.00", ts("2025-03-01")),
    _line(10, "2025-02-03", "SNACKS_N", 1, "GROCERY", "Chain", "Crunch Minis", "Mini bar", "o8", "s1", 1, "7.00", ts("2025-02-04")),
    _line(11, "2025-03-05", "SNACKS_N", 1, "GROCERY", "Chain", "Trail", "Oat", "o9", "s1", 1, "20.00", ts("2025-03-06")),
    _line(12, "2023-12-31", "SNACKS_N", 1, "GROCERY", "Chain", "Loops", "Loops 300g", "o10", "s1", 1, "100.00", ts("2024-01-01")),
    _line(13, "2024-01-05", "SNACKS_S", 1, "GROCERY", "Chain", "Loops", "Loops 300g", "o11", "s4", 1, "100.00", ts("2024-01-06")),
    # Odd rows: an exact re-delivery of line 1 (counts once) ...
    _line(1, "2024-01-05", "SNACKS_N", 1, "GROCERY", "Local SMB", "Loops", "Loops 300g", "o1", "s1", 2, "10.00", ts("2024-01-06")),
    # ... an old version of line 6, superseded by the row above ...
    _line(6, "2024-03-01", "SNACKS_N", 1, "GROCERY", "Chain", "Loops", "Loops 1kg", "o4", "s1", 9, "999.00", ts("2024-03-01", 1)),
    # ... and a line whose newest version has a malformed date (left out, never replaced).
    _line(14, "2024-01-07", "SNACKS_N", 1, "GROCERY", "Chain", "Loops", "Loops 300g", "o12", "s1", 1, "50.00", ts("2024-01-08")),
    _line(14, "2024/01/07", "SNACKS_N", 1, "GROCERY", "Chain", "Loops", "Loops 300g", "o12", "s1", 1, "50.00", ts("2024-01-09")),
]


def _market(i, day, country, channel, sub, amount, store=None, snap=None):
    return (i, date.fromisoformat(day), country, channel, sub, store or f"m{i}", 1, 1,
            None if amount is None else D(amount), snap or ts(day, 23))


MARKET = [
    _market(1, "2024-01-05", "Northland", "GROCERY", "Cold Cereal", "150.00"),
    _market(2, "2024-01-06", "Northland", "CONVENIENCE", "Hot Cereal", "50.00"),
    _market(3, "2024-01-07", "Northland", "GROCERY", "Soda", "250.00"),
    _market(4, "2024-02-29", "Northland", "GROCERY", "Bars", "24.00"),
    _market(5, "2024-03-01", "Northland", "GROCERY", "Cold Cereal", "120.00"),
    _market(6, "2025-01-15", "Northland", "GROCERY", "Yogurt", "100.00"),
    _market(7, "2025-01-16", "Northland", "CONVENIENCE", "Fruit Snacks", "0.00"),
    _market(8, "2025-02-28", "Northland", None, "Bars", "36.00"),
    _market(9, "2025-02-10", "Northland", "CONVENIENCE", "Yogurt", "10.00"),
    _market(10, "2025-03-05", "Northland", "GROCERY", "Bars", "80.00"),
    _market(11, "2024-01-05", "Southland", "GROCERY", "Cold Cereal", "999.00"),
    _market(12, "2023-12-31", "Northland", "GROCERY", "Cold Cereal", "999.00"),
    # Odd rows: an exact duplicate load of row 1, and an earlier snapshot of row 5's key
    # that the later one restates.
    _market(1, "2024-01-05", "Northland", "GROCERY", "Cold Cereal", "150.00"),
    _market(15, "2024-03-01", "Northland", "GROCERY", "Cold Cereal", "75.00", store="m5",
            snap=ts("2024-03-01", 20)),
]

CITIES = [(1, "Alder", "P1", "Northland"), (2, "Birch", "P2", "Northland")]

_CORE = [("exact", "Chewy's", "Fruit Snacks", 1), ("exact", "Loops", "Cereal", 2),
         ("exact", "Crémeux", "Yogurt", 3), ("exact", "Trail", "Bars", 4)]
RULES = []
for tax, extra in (("core", []), ("full", [("exact", "Loops Plus", "Cereal", 2)])):
    for kind, text, cat, prio in _CORE + extra:
        RULES.append((len(RULES) + 1, tax, prio, kind, text, cat, None, None))
    RULES.append((len(RULES) + 1, tax, 5, "contains", "Crunch", "Cereal", "bar", "Bars"))

SUB_MAP = [("Cold Cereal", "Cereal"), ("Hot Cereal", "Cereal"), ("Bars", "Bars"),
           ("Fruit Snacks", "Fruit Snacks"), ("Yogurt", "Yogurt")]

TARGETS = [
    ("brand_detail", "brand_detail", None, "full", "Detail", "A2"),
    ("market_by_category", "market_by_category", None, None, "Market", "A2"),
    ("market_by_channel", "market_by_channel", None, None, "Market", "H2"),
    ("ytd_share_cereal", "ytd_category_share", "Cereal", "full", "Share", "A8"),
    ("ytd_share_grocery", "ytd_channel_share", "GROCERY", None, "Share", "F2"),
    ("monthly_share_bars", "monthly_category_share", "Bars", "core", "Share", "Z2"),
    ("monthly_share_convenience", "monthly_channel_share", "CONVENIENCE", None, "Share", "AE2"),
]


def write_tables(spark, folder: str) -> str:
    for name, rows, schema in (("brand_lines", LINES, BRAND_LINES_SCHEMA),
                               ("market_daily", MARKET, MARKET_DAILY_SCHEMA),
                               ("cities", CITIES, CITIES_SCHEMA),
                               ("brand_rules", RULES, BRAND_RULES_SCHEMA),
                               ("sub_category_map", SUB_MAP, SUB_CATEGORY_MAP_SCHEMA),
                               ("report_targets", TARGETS, REPORT_TARGETS_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
