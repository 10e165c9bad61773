"""Each job with a reference statement returns the same rows as that statement.

Checked on the regular tables and on the odd ones (NULLs, repeated rows,
repeated keys).
"""

import os

import pytest

from shelfshare import jobs
from shelfshare.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, tables, name):
    base = os.path.join(data_dir, tables)
    if not os.path.isdir(base):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, base)
    ref_cols, ref_rows = duckdb_rows(base, reference_sql(name))
    assert_same_rows(df.collect(), ref_rows, df.columns, ref_cols)
