"""Publishing behaviour of the weekly refresh on the hand-built tables."""

import os
from dataclasses import replace

import pytest

from shelfshare.config import PUBLISHED
from shelfshare.plans import publish, refresh
from shelfshare.plans.inputs import ReportInputs
from tests import fixtures
from tests.fixtures import CFG


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = fixtures.write_tables(spark, str(tmp_path_factory.mktemp("refresh")))
    return ReportInputs.load(spark, folder)


def published(spark, out, key):
    targets = {t.report_key: t for t in refresh.load_catalog(fixtures_targets(spark))}
    path = refresh.destination(out, targets[key])
    return [tuple(r) for r in spark.read.option("header", False).csv(path).collect()]


def fixtures_targets(spark):
    return spark.createDataFrame(fixtures.TARGETS, "report_key string, shape string, "
                                 "subject string, taxonomy string, sheet_tab string, "
                                 "anchor_cell string")


def test_refresh_publishes_every_report(spark, inputs, scratch):
    statuses = refresh.weekly_refresh(inputs, CFG, scratch).collect()
    assert [s.status for s in statuses] == ["ok"] * len(fixtures.TARGETS)
    counts = {s.report_key: s.rows_written for s in statuses}
    assert counts["ytd_share_grocery"] == 2
    manifest = {r.report_key: r for r in spark.read.parquet(f"{scratch}/_manifest").collect()}
    assert manifest["monthly_share_bars"].anchor_cell == "Z2"
    assert manifest["monthly_share_bars"].rows_written == 3
    assert published(spark, scratch, "monthly_share_bars") == [
        ("2024-02-01", "8.00", "24.00", "33.33%"), ("2025-02-01", "9.00", "36.00", "25.00%"),
        ("2025-03-01", "20.00", "80.00", "25.00%")]


def test_empty_rewrite_leaves_no_old_rows(spark, inputs, scratch):
    refresh.weekly_refresh(inputs, CFG, scratch)
    january = CFG.with_as_of(CFG.as_of.replace(month=1))
    statuses = {s.report_key: s for s in refresh.weekly_refresh(inputs, january, scratch).collect()}
    assert statuses["ytd_share_grocery"].rows_written == 0
    assert published(spark, scratch, "ytd_share_grocery") == []


def test_restart_replaces_partial_and_stale_destinations(spark, inputs, scratch):
    first = refresh.weekly_refresh(inputs, CFG, scratch).collect()
    target = {t.report_key: t for t in refresh.load_catalog(inputs.targets)}["market_by_category"]
    stale = spark.createDataFrame([("stale", "row", "x")], "a string, b string, c string")
    stale.write.mode("overwrite").csv(refresh.destination(scratch, target))
    again = refresh.weekly_refresh(inputs, CFG, scratch).collect()
    assert first == again
    assert ("stale", "row", "x") not in published(spark, scratch, "market_by_category")


def test_failed_write_does_not_block_others(spark, inputs, scratch, monkeypatch):
    real = publish.write_report

    def flaky(df, dest, fmt="csv"):
        if dest.endswith("market_by_channel"):
            raise IOError("destination unavailable")
        return real(df, dest, fmt)

    monkeypatch.setattr(refresh, "write_report", flaky)
    with pytest.raises(refresh.RefreshFailed) as err:
        refresh.weekly_refresh(inputs, CFG, scratch)
    statuses = {s[0]: s[4] for s in err.value.statuses}
    assert statuses["market_by_channel"].startswith("failed")
    assert sum(v == "ok" for v in statuses.values()) == len(fixtures.TARGETS) - 1
    assert os.path.isdir(os.path.join(scratch, "Share", "ytd_share_cereal"))


def test_stringify_keeps_nulls_and_other_columns(spark):
    from datetime import date, datetime, timezone
    df = spark.createDataFrame(
        [(date(2024, 2, 29), datetime(2024, 1, 1, 23, 30, tzinfo=timezone.utc), 1),
         (None, None, 2)], "d date, t timestamp, n int")
    out = publish.stringify_temporal(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "int"]
    assert [tuple(r) for r in out.collect()] == [("2024-02-29", "2024-01-01 23:30:00", 1),
                                                 (None, None, 2)]


def test_channel_report_without_a_subject_has_the_published_channels(spark, inputs, scratch):
    extra = [("all_channels", "monthly_channel_share", None, None, "Share", "AZ2"),
             ("pharmacy", "monthly_channel_share", "PHARMACY", None, "Share", "BA2")]
    both = replace(inputs, targets=fixtures_targets(spark).limit(0).union(
        spark.createDataFrame(extra, fixtures_targets(spark).schema)))
    refresh.weekly_refresh(both, replace(CFG, channels=("GROCERY",)), scratch)
    rows = refresh.published_rows(spark, refresh.load_catalog(both.targets), scratch).collect()
    assert {r.cells[0] for r in rows} == {"GROCERY"}
    assert len(rows) == 5


def test_text_is_published_unchanged(spark, scratch):
    # Made-up text with everything that a CSV file could change.
    texts = ["  padded ", 'a "quoted", part', "two\nlines", "back\\slash", "Crémeux", None, ""]
    target = refresh.Target("odd", "brand_detail", None, None, "Odd", "A1")
    report = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string").repartition(3).orderBy("n")
    publish.write_report(report, refresh.destination(scratch, target))
    found = refresh.published_rows(spark, [target], scratch).orderBy("row_no").collect()
    assert [r.cells for r in found] == [[str(i), t or None] for i, t in enumerate(texts)]


def test_every_destination_holds_its_report(spark, sf001, scratch):
    inputs = ReportInputs.load(spark, sf001)
    targets = refresh.load_catalog(inputs.targets)
    statuses = refresh.weekly_refresh(inputs, PUBLISHED, scratch).collect()
    held = refresh.published_rows(spark, targets, scratch).orderBy("report_key", "row_no").collect()
    computed = refresh.compute_reports(inputs, PUBLISHED, targets)
    for status in statuses:
        lines = [r.cells for r in held if r.report_key == status.report_key]
        wanted = [[None if v in (None, "") else str(v) for v in row] for row in computed[status.report_key].collect()]
        assert lines == wanted and len(lines) == status.rows_written, status.report_key


def test_failed_query_writes_nothing(spark, inputs, scratch, monkeypatch):
    def broken(i, c, cfg, t):
        raise RuntimeError("query failed")

    shapes = dict(refresh.SHAPES)
    shapes["market_by_channel"] = refresh.Shape(broken)
    monkeypatch.setattr(refresh, "SHAPES", shapes)
    with pytest.raises(RuntimeError, match="query failed"):
        refresh.weekly_refresh(inputs, CFG, scratch)
    assert os.listdir(scratch) == []


def test_one_report_on_demand(spark, inputs, scratch):
    rows = refresh.run_report_by_key(inputs, CFG, scratch, "ytd_share_cereal").collect()
    assert rows and [tuple(map(str, r)) for r in rows] == published(spark, scratch, "ytd_share_cereal")
    with pytest.raises(KeyError, match="no_such_report"):
        refresh.run_report_by_key(inputs, CFG, scratch, "no_such_report")
