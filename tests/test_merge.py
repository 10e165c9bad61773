"""Merging later deliveries into the clean tables equals a full load."""

import itertools
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from shelfshare.plans import ingest
from shelfshare.sources import swap
from shelfshare.sources.tables import BRAND_LINES_SCHEMA, MARKET_DAILY_SCHEMA
from tests.fixtures import MARKET


def line(i, datestr, loaded_day, amount="1.00", portfolio="P1"):
    loaded = datetime(2025, 1, loaded_day, tzinfo=timezone.utc)
    return (i, datestr, portfolio, "Northland", 1, "GROCERY", "Chain", "Loops", "item", "o", "s", 1,
            Decimal(amount), loaded)


# Made-up deliveries: line 1 is alone in March and is corrected into April,
# line 2 gets a newest version with a malformed date, line 3 is new, line 4 is untouched.
FIRST = [line(1, "2024-03-05", 1), line(2, "2024-04-01", 1), line(4, "2024-04-02", 1)]
LATER = [line(1, "2024-04-09", 5, "2.00"), line(2, "2024/04/01", 6), line(3, "2024-05-01", 7),
         line(3, "2024-05-01", 7)]


def stored(spark, table):
    return sorted(tuple(r) for r in ingest.read_clean_brand_lines(spark, table).collect())


def full_load(spark, rows, table):
    ingest.write_clean_brand_lines(spark.createDataFrame(rows, BRAND_LINES_SCHEMA), table)
    return stored(spark, table)


def test_merge_handles_moves_removals_and_repeats(spark, scratch):
    batch = spark.createDataFrame(LATER, BRAND_LINES_SCHEMA)
    full_load(spark, FIRST, f"{scratch}/lines")
    ingest.merge_brand_lines(spark, f"{scratch}/lines", batch, f"{scratch}/quarantine")
    ingest.merge_brand_lines(spark, f"{scratch}/lines", batch, f"{scratch}/quarantine")
    merged = stored(spark, f"{scratch}/lines")
    assert merged == full_load(spark, FIRST + LATER, f"{scratch}/full")
    assert [r[0] for r in merged] == [1, 3, 4]
    assert merged[0][12] == Decimal("2.00")
    quarantined = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r.line_id, r.reason) for r in quarantined] == [(2, "bad_date")]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_any_order_of_versions_gives_the_full_load(spark, scratch, order):
    # Made up: a valid version, a newer one with a bad date, and a late copy of the valid one.
    versions = [line(1, "2024-03-05", 1), line(1, "bad", 5), line(1, "2024-03-05", 1)]
    full_load(spark, [versions[order[0]]], f"{scratch}/lines")
    for i in order[1:]:
        ingest.merge_brand_lines(spark, f"{scratch}/lines", spark.createDataFrame([versions[i]], BRAND_LINES_SCHEMA))
    assert stored(spark, f"{scratch}/lines") == []


def test_interrupted_merge_is_finished_by_the_next(spark, scratch, monkeypatch):
    table = f"{scratch}/lines"
    full_load(spark, FIRST, table)

    def stop(*args):
        raise RuntimeError("stopped before the swap")

    with monkeypatch.context() as m:
        m.setattr(swap, "_swap_in", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.merge_brand_lines(spark, table, spark.createDataFrame(LATER, BRAND_LINES_SCHEMA))
    # Spark had already deleted a partition that it was going to replace.
    fs, april = swap._hadoop(spark, f"{table}/portfolio=P1/sale_month=2024-04-01")
    assert fs.delete(april, True)
    ingest.merge_brand_lines(spark, table, spark.createDataFrame([], BRAND_LINES_SCHEMA))
    assert stored(spark, table) == full_load(spark, FIRST + LATER, f"{scratch}/full")


def test_market_merge_reads_and_changes_its_months_only(spark, scratch):
    rows = spark.createDataFrame(MARKET, MARKET_DAILY_SCHEMA)
    before, batch = rows.where("row_id <> 5"), rows.where("row_id = 5")
    ingest.write_clean_market_daily(before, f"{scratch}/market")
    untouched = {f for f in spark.read.parquet(f"{scratch}/market").inputFiles() if "month=2024-03-01" not in f}
    ingest.merge_market_daily(spark, f"{scratch}/market", batch)
    ingest.write_clean_market_daily(rows, f"{scratch}/full")
    merged, full = (sorted(tuple(r) for r in ingest.read_clean_market_daily(spark, f"{scratch}/{t}").collect())
                    for t in ("market", "full"))
    assert merged == full
    assert untouched <= set(spark.read.parquet(f"{scratch}/market").inputFiles())


def test_rows_without_portfolio_date_or_store_survive_a_merge(spark, scratch):
    # Made up: lines without a portfolio, one of them corrected, and snapshots without a date or store.
    lines = [line(1, "2024-03-05", 1, portfolio=None), line(2, "2024-03-06", 1, portfolio=None), line(3, "bad", 1)]
    later = [line(2, "2024-03-07", 2, portfolio=None), line(4, "2024-03-07", 2, portfolio=None), line(3, "2024-03-08", 2)]
    full_load(spark, lines, f"{scratch}/lines")
    ingest.merge_brand_lines(spark, f"{scratch}/lines", spark.createDataFrame(later, BRAND_LINES_SCHEMA))
    assert stored(spark, f"{scratch}/lines") == full_load(spark, lines + later, f"{scratch}/full-lines")
    assert len(stored(spark, f"{scratch}/lines")) == 4

    def snapshot(i, day, store, sub="Bars"):
        return (i, day, *MARKET[0][2:4], sub, store, *MARKET[0][6:9], datetime(2025, 1, i, tzinfo=timezone.utc))

    day = MARKET[0][1]
    old = [snapshot(1, None, "s1"), snapshot(2, None, None), snapshot(3, day, None), snapshot(4, day, "s1", None)]
    new = [snapshot(5, None, "s2"), snapshot(6, day, None), snapshot(7, day, "s2", None)]
    tables = {name: spark.createDataFrame(rows, MARKET_DAILY_SCHEMA)
              for name, rows in (("merged", old), ("batch", new), ("full", old + new))}
    for name in ("merged", "full"):
        ingest.write_clean_market_daily(tables[name], f"{scratch}/{name}")
    ingest.merge_market_daily(spark, f"{scratch}/merged", tables["batch"])
    merged, full = (sorted(r.row_id for r in ingest.read_clean_market_daily(spark, f"{scratch}/{name}").collect())
                    for name in ("merged", "full"))
    assert merged == full == [1, 2, 4, 5, 6, 7]
