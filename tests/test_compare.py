"""Differences between two versions of the clean sales table."""

from shelfshare.plans import audits, compare, ingest
from shelfshare.sources.tables import BRAND_LINES_SCHEMA
from tests.test_merge import line


def test_a_value_that_changes_its_column_is_a_difference(spark, scratch):
    # Made up: the text of one column moves to the next, which was empty.
    before, same = list(line(1, "2024-03-05", 1)), line(2, "2024-03-05", 1)
    at = BRAND_LINES_SCHEMA.fieldNames().index("merchant_type")
    before[at:at + 2] = ["GROCERY", None]
    after = [*before[:at], None, "GROCERY", *before[at + 2:]]
    for name, row in (("old", before), ("new", after)):
        ingest.write_clean_brand_lines(spark.createDataFrame([tuple(row), same], BRAND_LINES_SCHEMA), f"{scratch}/{name}")
    old, new = (ingest.read_clean_brand_lines(spark, f"{scratch}/{name}") for name in ("old", "new"))
    assert [tuple(r) for r in compare.line_differences(old, new).collect()] == [
        (1, "changed", ["merchant_type", "merchant_segment"])]


def test_delivery_report_spares_lines_delivered_once(spark):
    once = [line(i, "2024-03-05", 1) for i in range(5, 200)]
    rows = [line(1, "2024-03-05", 1), line(1, "2024-03-05", 1), line(1, "2024-03-06", 2), *once]  # made up
    report = audits.duplicate_delivery_report(spark.createDataFrame(rows, BRAND_LINES_SCHEMA))
    assert [tuple(r)[:4] for r in report.collect()] == [(1, 3, 2, 1)]
    assert "BroadcastHashJoin" in report._jdf.queryExecution().executedPlan().toString()
