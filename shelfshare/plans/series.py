"""Daily and monthly series: lasting changes of a share, and sales to come."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import in_years, month_start
from shelfshare.functions.labels import channel_or_unknown
from shelfshare.functions.shares import money
from shelfshare.operators.cubes import portfolio_lines
from shelfshare.operators.share import align
from shelfshare.plans.inputs import CORE, ReportInputs

LEAST_DAYS = 28
SMOOTHING = 0.7  # weight of a month against the next one


def segment_ends(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where to cut a series into levels: the end of each segment, at the lowest total cost.

    A segment costs its squared deviations from its mean and a penalty that
    grows with the series' day-to-day noise. Of equally good ways, the one
    with the fewest segments and then the earliest cuts is taken.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    penalty = 2 * noise * np.log(n)
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    best, cuts = np.full(n + 1, np.inf), {0: ()}
    best[0] = 0.0
    for end in [*range(least, n), n]:
        starts = np.arange(max(end - least, 0) + 1)
        size = end - starts
        spread = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / size
        cost = best[starts] + np.maximum(spread, 0) + penalty
        lowest = cost.min()
        if np.isfinite(lowest):
            equal = np.flatnonzero(cost <= lowest + 1e-9 * max(1.0, squares[-1]))
            best[end] = lowest
            cuts[end] = min((cuts[int(s)] + (end,) for s in equal), key=lambda c: (len(c), c))
    return list(cuts[n])


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day")
    brand, market = (series[c].to_numpy(float) for c in ("brand_sales", "market_sales"))
    ends = segment_ends(np.log(brand / market))
    rows = [(series["category"].iat[0], series["channel"].iat[0], series["day"].iat[a], series["day"].iat[b - 1],
             b - a, brand[a:b].sum() / market[a:b].sum() * 100) for a, b in zip([0, *ends], ends)]
    return pd.DataFrame(rows, columns=["category", "channel", "first_day", "last_day", "days", "share_pct"])


def share_breakpoints(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """The lasting levels of each category's daily share in each channel.

    Sales are totalled per day first; a series has one value per day at most.
    """
    tax, m = inputs.taxonomy(CORE), inputs.sub_map
    key = ["category", "channel", "day"]
    brand = (portfolio_lines(inputs.lines, cfg).filter(in_years(F.col("sale_date"), cfg.years))
             .groupBy(tax.listed_category(F.col("brand"), F.col("item_name")).alias("category"),
                      channel_or_unknown(F.col("merchant_type")).alias("channel"), F.col("sale_date").alias("day"))
             .agg(F.sum("sales_amount").cast("double").alias("brand_sales")).filter(F.col("category").isNotNull()))
    market = (inputs.market.filter(in_years(F.col("processed_date"), cfg.years) & m.tracked(F.col("sub_category"))
                                   & (F.col("country_name") == cfg.country))
              .groupBy(m.category(F.col("sub_category")).alias("category"),
                       channel_or_unknown(F.col("business_type")).alias("channel"),
                       F.col("processed_date").alias("day"))
              .agg(F.sum("sales").cast("double").alias("market_sales")))
    return (align(brand, market, key).filter((F.col("brand_sales") > 0) & (F.col("market_sales") > 0))
            .groupBy("category", "channel").applyInPandas(
                _levels, "category string, channel string, first_day date, last_day date, days long, share_pct double"))


def _country_forecasts(monthly: DataFrame, n_months: int) -> DataFrame:
    """The ``whole`` sales of each ``category`` in the ``n_months`` from each ``start`` on.

    ``monthly`` has the sales of the months before a start; ``age`` is 1 for the last one.
    """
    history = monthly.groupBy("start", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("age", "sales"))).alias("sales"))  # one entry per month
    ages = F.sequence(F.lit(1), F.lit(12))
    known = F.filter(ages, lambda a: F.col("sales")[a].isNotNull() & (F.col("sales")[a + 12] > 0))

    def smoothed(over: Column, back: int = 0) -> Column:
        return F.aggregate(over, F.lit(0.0), lambda total, a: total + F.coalesce(
            F.col("sales")[a + back], F.lit(0.0)) * F.pow(F.lit(SMOOTHING), a))

    growth = F.when(F.size(known) > 0, smoothed(known) / smoothed(known, 12))
    level = smoothed(ages) / sum(SMOOTHING ** a for a in range(1, 13))
    return (history.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))))
            .select("start", "category", F.add_months("start", F.col("ahead")).alias("month"), F.coalesce(
                F.col("sales")[F.lit(12) - F.col("ahead")] * growth, level).alias("whole")))


def category_sales_forecast(inputs: ReportInputs, cfg: ReportConfig, start: date, n_months: int = 3) -> DataFrame:
    """Marketplace sales of the months from ``start`` on, per tracked category and city, beside the actual ones.

    A category's forecast is last year's figure times its growth since then, in
    which recent months weigh more. Without a figure for last year it is the
    smoothed level of the months so far. Cities divide it by their recent sales,
    so both levels agree. Only rows before ``start`` are used.
    """
    m, first = inputs.sub_map, F.lit(start)
    age = F.months_between(first, F.col("month")).cast("int")  # 1 for the last month before the start
    monthly = (inputs.market.filter((F.col("country_name") == cfg.country) & m.tracked(F.col("sub_category")))
               .groupBy(m.category(F.col("sub_category")).alias("category"), "city_id",
                        month_start(F.col("processed_date")).alias("month"))
               .agg(F.sum("sales").alias("sales")).withColumn("age", age))
    past = monthly.filter(F.col("age") > 0).withColumn("sales", F.coalesce(F.col("sales").cast("double"), F.lit(0.0)))
    weight = F.pow(F.lit(SMOOTHING), F.col("age"))

    totals = past.groupBy("category", "age").agg(F.sum("sales").alias("sales")).withColumn("start", first)
    country = _country_forecasts(totals, n_months).drop("start")
    cities = past.groupBy("category", "city_id").agg(F.sum(F.col("sales") * weight).alias("recent"))
    sums = cities.groupBy("category").agg(F.sum("recent").alias("all"), F.count("*").alias("n"))
    part = F.when(F.col("all") > 0, F.col("recent") / F.col("all")).otherwise(1 / F.col("n"))
    forecast = country.select("month", "category", F.lit("country").alias("level"),
                              F.lit(None).cast("long").alias("city_id"), F.col("whole").alias("forecast")).unionByName(
        country.join(cities, "category").join(sums, "category").select(
            "month", "category", F.lit("city").alias("level"), "city_id", (F.col("whole") * part).alias("forecast")))

    later = monthly.filter((F.col("age") <= 0) & (F.col("age") > -n_months))
    actual = (later.select("month", "category", F.lit("city").alias("level"), "city_id", "sales").unionByName(
                  later.groupBy("month", "category").agg(F.sum("sales").alias("sales"))
                  .withColumns({"level": F.lit("country"), "city_id": F.lit(None).cast("long")})))
    key = F.struct("month", "category", "level", F.coalesce(F.col("city_id").cast("string"), F.lit("")))
    return (forecast.withColumn("key", key).join(actual.select(key.alias("key"), "sales"), "key", "left")
            .select("month", "category", "level", "city_id", "forecast",
                    money(F.coalesce("sales", F.lit(0))).alias("actual")))


def category_sales_forecast_accuracy(inputs: ReportInputs, cfg: ReportConfig, first: date,
                                     n_months: int = 3) -> DataFrame:
    """The country forecasts of every month from ``first`` on, beside the sales that followed and last year's.

    Each forecast sees only the months before its ``start``. The market is read
    once; its monthly totals serve all forecasts. Open months are left out.
    """
    m, end = inputs.sub_map, cfg.as_of.replace(day=1)
    monthly = (inputs.market.filter((F.col("country_name") == cfg.country) & m.tracked(F.col("sub_category"))
                                    & (F.col("processed_date") < F.lit(end)))
               .groupBy(m.category(F.col("sub_category")).alias("category"),
                        month_start(F.col("processed_date")).alias("month"))
               .agg(money(F.coalesce(F.sum("sales"), F.lit(0))).alias("actual")))
    starts = F.explode(F.sequence(F.lit(first), F.lit(end), F.expr("interval 1 month")))
    age = F.months_between("start", "month").cast("int")
    past = monthly.withColumn("start", starts).select(
        "start", "category", age.alias("age"), F.col("actual").cast("double").alias("sales")).filter(F.col("age") > 0)
    last_year = monthly.select("category", F.add_months("month", 12).alias("month"), F.col("actual").alias("last_year"))

    def missed_pct(guess: str) -> Column:
        actual = F.col("actual").cast("double")
        return F.when(actual > 0, F.abs(F.col(guess).cast("double") - actual) / actual * 100)

    return (_country_forecasts(past, n_months).filter(F.col("month") < F.lit(end))
            .join(monthly, ["category", "month"], "left").join(last_year, ["category", "month"], "left")
            .select("start", "month", "category", F.col("whole").alias("forecast"), "last_year",
                    money(F.coalesce("actual", F.lit(0))).alias("actual"),
                    missed_pct("whole").alias("forecast_missed_pct"),
                    missed_pct("last_year").alias("last_year_missed_pct")))
