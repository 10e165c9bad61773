"""Command line: ``python -m shelfshare <command> --tables DIR ...``.

Commands
  load      full load of the clean tables (current versions, checked city lookup, quarantines)
  merge     merge a folder of newly delivered brand_lines/market_daily files into them
  refresh   compute and publish every catalogued report for one run date
  report    compute and publish one catalogued report by its key
  backfill  rebuild the year-to-date category shares for past weekly run dates

The session comes from ``spark-submit``/the environment; outputs go to
``--out`` (a shared folder on a cluster).
"""

from __future__ import annotations

import argparse
import uuid
from dataclasses import replace
from datetime import date

from shelfshare.config import PUBLISHED
from shelfshare.plans import backfill, refresh
from shelfshare.plans.inputs import FULL, ReportInputs
from shelfshare.session import build_session


def _config(args):
    as_of = date.fromisoformat(args.as_of) if args.as_of else date.today()
    cfg = PUBLISHED.with_as_of(as_of, (as_of.year - 1, as_of.year))
    if args.country:
        cfg = replace(cfg, country=args.country)
    if args.portfolio:
        cfg = replace(cfg, portfolios=tuple(args.portfolio))
    return cfg


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfshare")
    parser.add_argument("command", choices=["load", "merge", "refresh", "report", "backfill"])
    parser.add_argument("--tables", required=True, help="folder with the input tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", help="run date, yyyy-MM-dd (default: today)")
    parser.add_argument("--country")
    parser.add_argument("--portfolio", action="append")
    parser.add_argument("--key", help="report key, for the report command")
    parser.add_argument("--first", help="first run date of the backfill, yyyy-MM-dd")
    parser.add_argument("--batch", help="folder with new deliveries, for the merge command")
    parser.add_argument("--reuse-clean", action="store_true",
                        help="refresh from the clean tables under --out instead of reloading them")
    args = parser.parse_args(argv)

    spark = build_session()
    cfg = _config(args)
    clean = f"{args.out}/clean"
    if args.command == "load":
        from shelfshare.jobs import load_clean_inputs
        load_clean_inputs(spark, args.tables, clean)
    elif args.command == "merge":
        if not args.batch:
            parser.error("merge needs --batch")
        from shelfshare.plans import ingest
        from shelfshare.sources.tables import read_table
        ingest.merge_brand_lines(spark, f"{clean}/lines", read_table(spark, args.batch, "brand_lines"),
                                 f"{clean}/lines_quarantine/merge={uuid.uuid4().hex}")
        ingest.merge_market_daily(spark, f"{clean}/market", read_table(spark, args.batch, "market_daily"))
    elif args.command == "refresh":
        from shelfshare.jobs import load_clean_inputs
        if args.reuse_clean:
            inputs = ReportInputs.from_clean_tables(spark, f"{clean}/lines", f"{clean}/market",
                                                    args.tables)
            inputs.cities = spark.read.parquet(f"{clean}/cities")
        else:
            inputs = load_clean_inputs(spark, args.tables, clean)
        refresh.weekly_refresh(inputs, cfg, f"{args.out}/reports").show(100, truncate=False)
    elif args.command == "report":
        if not args.key:
            parser.error("report needs --key")
        inputs = ReportInputs.load(spark, args.tables)
        refresh.run_report_by_key(inputs, cfg, f"{args.out}/reports", args.key).show(100, False)
    else:
        if not args.first:
            parser.error("backfill needs --first")
        inputs = ReportInputs.load(spark, args.tables)
        written = backfill.write_ytd_share_backfill(
            spark, inputs.raw.brand_lines, inputs.raw.market_daily, inputs.taxonomy(FULL),
            inputs.sub_map, cfg, date.fromisoformat(args.first), cfg.as_of, f"{args.out}/backfill")
        print(f"wrote {len(written)} run dates")


if __name__ == "__main__":
    main()
