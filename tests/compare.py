"""Row comparison between a Spark result and a reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ("brand_lines", "market_daily", "cities", "brand_rules", "sub_category_map",
          "report_targets", "city_population")


def duckdb_rows(base: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return ("x", v)


def _key(row):
    return tuple((n[0], round(n[1], 6)) if n[0] == "f" else n if n[1] is not None else ("0",)
                 for n in row)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, ref_rows, spark_cols=None, ref_cols=None):
    if spark_cols is not None and ref_cols is not None:
        assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=lambda r: repr(_key(r)))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
