"""The command line: load the clean tables, then refresh from them."""

import os

from shelfshare.__main__ import main
from tests import fixtures


def test_load_then_refresh_from_clean_tables(spark, scratch, capsys):
    tables = fixtures.write_tables(spark, os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "out")
    main(["load", "--tables", tables, "--out", out])
    assert os.path.isdir(os.path.join(out, "clean", "lines"))
    main(["refresh", "--reuse-clean", "--tables", tables, "--out", out, "--as-of", "2025-03-12",
          "--country", "Northland", "--portfolio", "SNACKS_N"])
    printed = capsys.readouterr().out
    assert printed.count("|ok    |") == len(fixtures.TARGETS)
    block = spark.read.csv(os.path.join(out, "reports", "Share", "ytd_share_grocery")).collect()
    assert sorted(tuple(r) for r in block) == [("Jan 24 - Feb 24", "42.00", "424.00", "9.91%"),
                                               ("Jan 25 - Feb 25", "34.50", "100.00", "34.50%")]
