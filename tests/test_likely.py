"""Narrowing a table down to listed keys, and what it spares."""

from datetime import date, datetime, timezone

from shelfshare.operators.likely import likely_among, repeated
from tests.fixtures import MARKET


def test_every_listed_row_and_few_others_stay(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, id) as id")
    wanted = {None, *range(7, 20_000, 100)}
    found = [r.id for r in likely_among(rows, rows.filter("id is null or id % 100 = 7"), "id").collect()]
    assert wanted <= set(found) and len(found) < len(wanted) + 20


def test_repeated_keys(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "id int")
    assert {r.id for r in repeated(rows, "id").collect()} == {2, None}
