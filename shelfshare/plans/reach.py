"""How many different stores bought a brand in any period, from stored daily results.

Distinct counts can't be added up over days, but sets of stores can be united.
Every store has a number, and each day keeps one bitmap of store numbers per
brand. A period unites the bitmaps of its days, so it never reads sales lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.functions.dates import month_start
from shelfshare.session import checkpoint_root
from shelfshare.sources.swap import exists, finish_swaps, replace_partitions

PARTITIONS = ("sale_month",)
DAILY = "sale_date date, brand string, bucket long, stores binary, sale_month date"
NUMBERS = "store_id string, store_no long"


def store_numbers(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(NUMBERS).parquet(f"{root}/store_numbers")


def number_new_stores(lines: DataFrame, root: str) -> None:
    """Give each store of ``lines`` without a number the next free one; numbers start at 1 and never change."""
    spark = lines.sparkSession
    checkpoint_root(spark)
    new, used = lines.select("store_id").distinct(), 0
    if exists(spark, f"{root}/store_numbers"):
        known = store_numbers(spark, root)
        new, used = new.join(known, "store_id", "left_anti"), known.agg(F.max("store_no")).first()[0] or 0
    # rows are numbered within their partition, which the upper bits name
    rows = new.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, offset = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    (rows.withColumn("part", part).join(F.broadcast(starts), "part")
     .select("store_id", (F.col("start") + offset + used + 1).alias("store_no"))
     .write.mode("append").parquet(f"{root}/store_numbers"))


def _daily(lines: DataFrame, root: str) -> DataFrame:
    """One bitmap per day, brand and 32,768 store numbers."""
    number = F.col("store_no")
    return (lines.join(store_numbers(lines.sparkSession, root), "store_id")
            .groupBy("sale_date", "brand", F.bitmap_bucket_number(number).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("stores"))
            .withColumn("sale_month", month_start(F.col("sale_date"))))


def write_daily_reach(lines: DataFrame, root: str) -> None:
    """Build the daily results under ``root`` from ``sale_date``, ``brand`` and ``store_id`` of all lines."""
    lines = lines.filter(F.col("store_id").isNotNull())
    number_new_stores(lines, root)
    (_daily(lines, root).repartition("sale_month").write.mode("overwrite").partitionBy(*PARTITIONS)
     .parquet(f"{root}/daily"))


def update_daily_reach(lines: DataFrame, days: list[date], root: str) -> None:
    """Recompute the listed days from the current ``lines``; all other days keep their results."""
    spark, table = lines.sparkSession, f"{root}/daily"
    lines = lines.filter(F.col("sale_date").isin(days) & F.col("store_id").isNotNull())
    number_new_stores(lines, root)
    finish_swaps(spark, table, PARTITIONS, "sale_date")
    months = sorted({d.replace(day=1) for d in days})
    kept = daily_reach(spark, root).filter(F.col("sale_month").isin(months) & ~F.col("sale_date").isin(days))
    # an emptied month keeps a row that has nothing but its month
    marks = spark.createDataFrame([(m,) for m in months], "sale_month date")
    replace_partitions(kept.unionByName(_daily(lines, root)).unionByName(marks, allowMissingColumns=True),
                       table, PARTITIONS, "sale_date")


def daily_reach(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DAILY).parquet(f"{root}/daily").filter(F.col("sale_date").isNotNull())


def stores_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct stores per brand for each period, given by ``period_end`` and its number of ``days``.

    Days that no period parts are united first, once for all periods.
    """
    periods = periods.distinct().withColumn("first", F.date_sub("period_end", F.col("days") - 1))
    borders = (periods.select(F.col("first").alias("day")).union(periods.select(F.date_add("period_end", 1)))
               .distinct().withColumn("border", F.col("day")))
    calendar = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    spans = (daily.select(F.col("sale_date").alias("day")).distinct().join(borders, "day", "full")
             .select("day", F.last("border", ignorenulls=True).over(calendar).alias("span")))
    united = (daily.join(spans, F.col("sale_date") == F.col("day")).groupBy("span", "brand", "bucket")
              .agg(F.bitmap_or_agg("stores").alias("stores")))
    return (periods.select("period_end", "days", F.explode(F.sequence("first", "period_end")).alias("span"))
            .join(united, "span").groupBy("brand", "period_end", "days", "bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("stores")).alias("stores"))
            .groupBy("brand", "period_end", "days").agg(F.sum("stores").alias("stores")))
