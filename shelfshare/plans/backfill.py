"""Rebuilding the year-to-date category shares for every past weekly run date.

Each run date ``w`` sees only rows loaded before ``w`` 00:00 UTC. Rather
than re-running the report once per week, each delivered version is turned
into the range of run dates at which it was the newest visible version of its
key: from the first run date after its own load up to the first run date
after the next version's load. One window over the versions of each key
(sorted by load time) gives that range. Each version then adds its amount at
the start of its range and removes it after the end; a running sum over run
dates per (category, sale month) yields every week's totals. The expensive
part is one shuffle of the versions; everything after it is bounded by
categories x months x run dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import month_start, parse_sale_date, utc_midnight
from shelfshare.functions.shares import money, share_text
from shelfshare.operators.versions import MARKET_KEY
from shelfshare.functions.taxonomy import SubCategoryMap, Taxonomy

WEEK = 7


def run_dates(first: date, last: date, step_days: int = WEEK) -> list[date]:
    """Evenly spaced run dates from ``first`` through ``last`` (a calendar, not data)."""
    n = (last - first).days // step_days + 1
    return [first + timedelta(days=step_days * k) for k in range(n)]


def _active_range(loaded_at: Column, next_loaded_at: Column, first: date, n_dates: int,
                  step_days: int) -> tuple[Column, Column]:
    """Indexes of the first and last run date at which a version is the newest visible one."""
    origin = int(utc_midnight(first).timestamp())
    period = step_days * 86400
    lo = F.greatest(F.lit(0), F.floor((F.unix_seconds(loaded_at) - origin) / period) + 1)
    hi = F.when(next_loaded_at.isNull(), F.lit(n_dates - 1)).otherwise(
        F.least(F.lit(n_dates - 1), F.floor((F.unix_seconds(next_loaded_at) - origin) / period)))
    return lo.cast("int"), hi.cast("int")


def _weekly_totals(versions: DataFrame, order: list[str], key: list[str], load_col: str,
                   keep: Column, category: Column, month: Column, amount: Column,
                   first: date, n_dates: int, step_days: int) -> DataFrame:
    """Per (run date index, category, sale month): rows present, non-NULL amounts and their sum."""
    w = Window.partitionBy(*key).orderBy(*order)
    lo, hi = _active_range(F.col(load_col), F.col("_next"), first, n_dates, step_days)
    v = (versions.withColumn("_next", F.lead(load_col).over(w))
         .filter(keep)
         .select(category.alias("category"), month.alias("month"), lo.alias("_lo"),
                 hi.alias("_hi"), F.coalesce(amount, F.lit(0)).alias("_a"),
                 F.when(amount.isNotNull(), 1).otherwise(0).alias("_nn"))
         .filter(F.col("_lo") <= F.col("_hi")))
    start = F.struct(F.col("_lo").alias("k"), F.lit(1).alias("n"), F.col("_a").alias("a"),
                     F.col("_nn").alias("nn"))
    stop = F.struct((F.col("_hi") + 1).alias("k"), F.lit(-1).alias("n"), (-F.col("_a")).alias("a"),
                    (-F.col("_nn")).alias("nn"))
    deltas = (v.select("category", "month",
                       F.explode(F.when(F.col("_hi") + 1 < n_dates, F.array(start, stop))
                                 .otherwise(F.array(start))).alias("_d"))
              .groupBy("category", "month", F.col("_d.k").alias("k"))
              .agg(F.sum("_d.n").alias("dn"), F.sum("_d.a").alias("da"),
                   F.sum("_d.nn").alias("dnn")))
    running = Window.partitionBy("category", "month").orderBy("k")
    upto = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = (deltas.withColumn("n", F.sum("dn").over(upto))
                .withColumn("a", F.sum("da").over(upto))
                .withColumn("nn", F.sum("dnn").over(upto))
                .withColumn("_end", F.coalesce(F.lead("k").over(running) - 1, F.lit(n_dates - 1)))
                .filter(F.col("n") > 0))
    return segments.select("category", "month", "n", "a", "nn",
                           F.explode(F.sequence(F.col("k"), F.col("_end"))).alias("k"))


def _ytd_by_run_date(weekly: DataFrame, first: date, step_days: int, name: str) -> DataFrame:
    as_of = F.date_add(F.lit(first), F.col("k") * step_days)
    in_window = ((F.year("month") >= F.year(as_of) - 1) & (F.year("month") <= F.year(as_of))
                 & (F.month("month") < F.month(as_of)))
    return (weekly.filter(in_window)
            .groupBy("k", "category", F.year("month").alias("year"))
            .agg(F.sum("nn").alias("_nn"), F.sum("a").alias("_a"))
            .select("k", "category", "year",
                    F.when(F.col("_nn") > 0, F.col("_a")).alias(name)))


def ytd_share_backfill(brand_lines: DataFrame, market_daily: DataFrame, full: Taxonomy,
                       sub_map: SubCategoryMap, cfg: ReportConfig, first: date, last: date,
                       only: list[date] | None = None, step_days: int = WEEK) -> DataFrame:
    """Year-to-date category shares (full list) as they would have been published on each run date.

    For run date ``w`` the years are ``year(w) - 1`` and ``year(w)``; run
    dates in January give no rows. ``only`` restricts the output to some run dates.
    """
    dates = run_dates(first, last, step_days)
    n = len(dates)
    d = parse_sale_date(F.col("datestr"))
    brand, item = F.col("brand"), F.col("item_name")
    # Copies collapse map-side (partial aggregation) before the per-key windows.
    lines_weekly = _weekly_totals(
        brand_lines.dropDuplicates(["line_id", "ingested_at"]), ["ingested_at"], ["line_id"],
        "ingested_at",
        keep=(d.isNotNull() & F.col("portfolio").isin(list(cfg.portfolios)) & full.listed(brand)),
        category=full.category(brand, item), month=month_start(d), amount=F.col("sales_amount"),
        first=first, n_dates=n, step_days=step_days)
    sub = F.col("sub_category")
    market_weekly = _weekly_totals(
        market_daily.dropDuplicates(["row_id"]), ["snapshot_at", "row_id"], list(MARKET_KEY),
        "snapshot_at",
        keep=(F.col("country_name") == F.lit(cfg.country)) & sub_map.tracked(sub),
        category=sub_map.category(sub), month=month_start(F.col("processed_date")),
        amount=F.col("sales"), first=first, n_dates=n, step_days=step_days)
    if only is not None:
        wanted = [dates.index(x) for x in only if x in dates]
        lines_weekly = lines_weekly.filter(F.col("k").isin(wanted))
        market_weekly = market_weekly.filter(F.col("k").isin(wanted))
    b = _ytd_by_run_date(lines_weekly, first, step_days, "brand_sales")
    m = _ytd_by_run_date(market_weekly, first, step_days, "market_sales")
    as_of = F.date_add(F.lit(first), F.col("k") * step_days)
    yy = F.lpad(F.pmod(F.col("year"), F.lit(100)).cast("string"), 2, "0")
    label = F.concat(F.lit("Jan "), yy, F.lit(" - "),
                     F.date_format(F.add_months(as_of, -1), "MMM"), F.lit(" "), yy)
    return (b.join(m, ["k", "category", "year"], "inner")
            .select(as_of.alias("as_of"), "category", label.alias("time_period"),
                    money(F.col("brand_sales")).alias("brand_sales"),
                    money(F.col("market_sales")).alias("market_sales"),
                    share_text(F.col("brand_sales"), F.col("market_sales")).alias("share"),
                    "year")
            .orderBy("as_of", "category", "year")
            .drop("year"))


def finished_run_dates(spark: SparkSession, out: str) -> set[date]:
    """Run dates already written under ``out`` (from its small run manifest)."""
    try:
        return {r["as_of"] for r in spark.read.schema("as_of date").parquet(f"{out}/_runs").collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def write_ytd_share_backfill(spark: SparkSession, brand_lines: DataFrame,
                             market_daily: DataFrame, full: Taxonomy, sub_map: SubCategoryMap,
                             cfg: ReportConfig, first: date, last: date, out: str) -> list[date]:
    """Write one partition per run date under ``out/data``; resume by skipping finished dates.

    A run date counts as finished once it is in the manifest ``out/_runs``,
    which is appended only after its partition was committed. Returns the
    run dates written by this call.
    """
    todo = [x for x in run_dates(first, last) if x not in finished_run_dates(spark, out)]
    if not todo:
        return []
    rows = ytd_share_backfill(brand_lines, market_daily, full, sub_map, cfg, first, last, only=todo)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(f"{out}/data"))
    spark.createDataFrame([(x,) for x in todo], "as_of date").write.mode("append") \
        .parquet(f"{out}/_runs")
    return todo


def read_ytd_share_backfill(spark: SparkSession, out: str) -> DataFrame:
    schema = ("category string, time_period string, brand_sales decimal(38,2), "
              "market_sales decimal(38,2), share string, as_of date")
    return (spark.read.schema(schema).parquet(f"{out}/data")
            .select("as_of", "category", "time_period", "brand_sales", "market_sales", "share"))


