"""The declared schemas agree with the stored tables."""

import os

import pytest

from shelfshare.sources.tables import SCHEMAS, table_path


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_declared_schema_matches_files(spark, sf0001, name):
    stored = spark.read.parquet(table_path(sf0001, name)).schema
    declared = SCHEMAS[name]
    assert [f.name for f in stored.fields] == [f.name for f in declared.fields]
    assert [f.dataType for f in stored.fields] == [f.dataType for f in declared.fields]


def test_tables_exist_at_every_scale(data_dir):
    for sf in ("sf0.001", "sf0.01"):
        for name in SCHEMAS:
            assert os.path.exists(table_path(os.path.join(data_dir, sf), name))


def test_sale_dates_and_timestamp_text(spark):
    from pyspark.sql import functions as F

    from shelfshare.functions.dates import parse_sale_date, timestamp_text_utc
    texts = ["2024-02-29", "+12024-01-01", "-2024-01-01", "2024-1-01", "2024-01-01\n", "2023-02-29", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_sale_date(F.col("t")).isNotNull())
    assert [r[0] for r in df.collect()] == [True] + [False] * 6
    # 02:30 doesn't exist on New York's clocks that day.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moment = spark.range(1).select(timestamp_text_utc(F.timestamp_seconds(F.lit(1710037800))))
        assert moment.first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
