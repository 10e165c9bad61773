"""Estimates that help read the reports early or maintain the rule tables.

Both are plain aggregates and equi-joins: the model parameters are counts
computed in Spark. Each has a job that holds it against known outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import month_start
from shelfshare.functions.shares import money
from shelfshare.functions.taxonomy import SubCategoryMap
from shelfshare.operators.cubes import portfolio_lines
from shelfshare.operators.versions import MARKET_KEY
from shelfshare.plans.inputs import CORE, FULL, ReportInputs

HISTORY_MONTHS = 12


def _month_no(d: Column) -> Column:
    """Months counted through the years, so that they can be subtracted."""
    return F.year(d) * 12 + F.month(d) - 1


def _cutoff(month: Column, day: int) -> Column:
    """The day of a month at which it is estimated; in shorter months the last one."""
    return F.least(F.date_add(month, day - 1), F.last_day(month))


def known_sales(market_daily: DataFrame, sub_map: SubCategoryMap, cfg: ReportConfig, day: int) -> DataFrame:
    """Tracked sales per category and month, as they were known at each later cutoff.

    The cutoff of a month is 00:00 UTC on its ``day``. A snapshot counts from
    the first cutoff after it was taken until a later one of its key does.
    Columns: ``category``, ``month_no``, ``cutoff_no``, ``sales``, for the
    month's own cutoff and the ``HISTORY_MONTHS`` after it.
    """
    taken = F.date_from_unix_date(F.floor(F.unix_seconds("snapshot_at") / 86400).cast("int"))
    first = _month_no(taken) + (taken >= _cutoff(month_start(taken), day)).cast("int")
    later = Window.partitionBy(*MARKET_KEY).orderBy("snapshot_at", "row_id")
    spans = (market_daily.withColumn("first", first)
             .withColumn("next", F.lead("first").over(later))
             .filter((F.col("country_name") == cfg.country) & sub_map.tracked(F.col("sub_category")))
             .groupBy(sub_map.category(F.col("sub_category")).alias("category"),
                      _month_no(F.col("processed_date")).alias("month_no"), "first", "next")
             .agg(F.sum("sales").alias("sales")))
    start = F.greatest("first", "month_no")
    end = F.least(F.coalesce(F.col("next") - 1, F.lit(10**6)), F.col("month_no") + HISTORY_MONTHS)
    return (spans.filter(start <= end).withColumn("cutoff_no", F.explode(F.sequence(start, end)))
            .groupBy("category", "month_no", "cutoff_no").agg(F.sum("sales").alias("sales")))


def month_estimates(known: DataFrame, categories: list[str], first: date, last: date) -> DataFrame:
    """Full-month sales per category and month, estimated at the month's cutoff.

    What is known of the month is scaled by the months before it: what is known
    of them now, over what was known at their own cutoffs. If nothing was
    known by then, as on the first day of a month, ``estimate`` is NULL.
    """
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    wanted = (known.sparkSession.range(1).select(months.alias("month"))
              .select("month", F.explode(F.array(*map(F.lit, categories))).alias("category")))
    own = F.col("month_no") == F.col("cutoff_no")
    so_far = known.filter(own).select("category", F.col("cutoff_no").alias("at"), F.col("sales").alias("so_far"))
    seen = known.filter(own).select("category", F.explode(F.sequence(
        F.col("month_no") + 1, F.col("month_no") + HISTORY_MONTHS)).alias("at"), "sales")
    history = (seen.groupBy("category", "at").agg(F.sum("sales").alias("seen")).join(
        known.filter(~own).groupBy("category", F.col("cutoff_no").alias("at")).agg(F.sum("sales").alias("full")),
        ["category", "at"], "full"))
    zero = F.lit(0).cast("decimal(38,2)")
    return (wanted.withColumn("at", _month_no(F.col("month")))
            .join(so_far, ["category", "at"], "left").join(history, ["category", "at"], "left")
            .select("month", "category", F.coalesce(money(F.col("so_far")), zero).alias("sales_so_far"),
                    F.coalesce(money(F.col("full")), zero).alias("full"),
                    F.coalesce(money(F.col("seen")), zero).alias("seen"))
            .withColumn("estimate", F.when(F.col("seen") != 0, F.col("sales_so_far").cast("double")
                                           * F.col("full").cast("double") / F.col("seen").cast("double"))))


def _categories(sub_map: SubCategoryMap) -> list[str]:
    return sorted({category for _, category in sub_map.mapping})


def market_month_nowcast(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Full-month market sales per tracked category for the open month of ``cfg.as_of``.

    Only what was snapshotted before ``as_of`` counts. Without anything to
    scale, the estimate is the mean of the months before.
    """
    known = known_sales(inputs.raw.market_daily, inputs.sub_map, cfg, cfg.as_of.day)
    month = cfg.as_of.replace(day=1)
    mean = F.col("full").cast("double") / HISTORY_MONTHS
    return month_estimates(known, _categories(inputs.sub_map), month, month).select(
        "month", "category", "sales_so_far",
        F.coalesce("estimate", F.when(F.col("full") != 0, mean)).alias("estimated_sales"))


def market_month_nowcast_accuracy(inputs: ReportInputs, cfg: ReportConfig, first: date, last: date,
                                  bound_pct: float = 10.0) -> DataFrame:
    """The estimate of every closed month as of its own cutoff, against the month's sales."""
    m = inputs.sub_map
    known = known_sales(inputs.raw.market_daily, m, cfg, cfg.as_of.day)
    actual = (inputs.market.filter((F.col("country_name") == cfg.country) & m.tracked(F.col("sub_category")))
              .groupBy(month_start(F.col("processed_date")).alias("month"),
                       m.category(F.col("sub_category")).alias("category"))
              .agg(money(F.sum("sales")).alias("actual")))
    error = F.when(F.col("actual") != 0, (F.col("estimate") - F.col("actual").cast("double"))
                   / F.col("actual").cast("double") * 100)
    return (month_estimates(known, _categories(m), first, last).join(actual, ["month", "category"], "left")
            .withColumn("actual", F.coalesce("actual", F.lit(0).cast("decimal(38,2)")))
            .withColumn("error_pct", error)
            .select("month", "category", "sales_so_far", "estimate", "actual", "error_pct",
                    F.col("error_pct").between(-bound_pct, bound_pct).alias("within_bound")))


WORD_BREAK = r"[^\p{L}\p{N}]+"
SMOOTHING = 0.01


def _words(items: DataFrame) -> DataFrame:
    """One row per item name and distinct word."""
    words = F.array_distinct(F.array_remove(F.split(F.lower("item_name"), WORD_BREAK), ""))
    return items.withColumn("word", F.explode(words))


def suggested_categories(learned: DataFrame, unknown: DataFrame) -> DataFrame:
    """A category for each brand of ``unknown``, from the words of its item names.

    ``learned`` has ``category``, ``item_name`` and ``n`` (lines), ``unknown``
    has ``brand``, ``item_name`` and ``n``. Naive Bayes gives each item name a
    category; the one with most of a brand's lines is suggested, and
    ``support`` is its part of them. Little smoothing lets a word that only
    one category uses decide. Brands without any item name are left out.
    """
    counts = _words(learned).groupBy("category", "word").agg(F.sum("n").alias("n"))
    sizes = counts.groupBy("category").agg(F.sum("n").alias("words")).join(
        learned.groupBy("category").agg(F.sum("n").alias("lines")), "category").collect()  # the few categories
    vocabulary = counts.select("word").distinct().count()
    if not sizes:
        return unknown.sparkSession.createDataFrame([], "brand string, suggested string, support double")
    kinds = F.array(*(F.struct(
        F.lit(r["category"]).alias("category"), F.log(F.lit(float(r["lines"]))).alias("prior"),
        F.log(F.lit(SMOOTHING / (r["words"] + SMOOTHING * vocabulary))).alias("unseen")) for r in sizes))
    gains = (_words(unknown.select("item_name").distinct()).join(counts, "word")
             .groupBy("item_name", "category").agg(F.sum(F.log(F.col("n") / SMOOTHING + 1)).alias("gain")))
    n_words = F.size(F.array_distinct(F.array_remove(F.split(F.lower("item_name"), WORD_BREAK), "")))
    items = (unknown.filter(F.col("item_name").isNotNull()).withColumn("kind", F.explode(kinds))
             .select("brand", "item_name", "n", "kind.*").join(gains, ["item_name", "category"], "left")
             .withColumn("score", F.col("prior") + n_words * F.col("unseen") + F.coalesce("gain", F.lit(0.0)))
             .groupBy("brand", "item_name", "n")
             .agg(F.max(F.struct("score", "category")).alias("best")))
    votes = items.groupBy("brand", "best.category").agg(F.sum("n").alias("votes"))
    return (votes.groupBy("brand").agg(F.max(F.struct("votes", "category")).alias("best"),
                                       F.sum("votes").alias("all"))
            .select("brand", F.col("best.category").alias("suggested"),
                    (F.col("best.votes") / F.col("all")).alias("support")))


def _item_counts(inputs: ReportInputs, lines: DataFrame, cfg: ReportConfig, learned_from: str
                 ) -> tuple[DataFrame, DataFrame]:
    """Lines per item name: of the brands on a list with their category, and of all others."""
    tax, brand = inputs.taxonomy(learned_from), F.col("brand")
    listed = F.coalesce(tax.listed(brand), F.lit(False))
    items = portfolio_lines(lines, cfg).groupBy("brand", "item_name").agg(F.count("*").alias("n"))
    learned = (items.filter(listed).select(tax.category(brand, F.col("item_name")).alias("category"),
                                           "item_name", "n").filter(F.col("category").isNotNull()))
    return learned, items.filter(~listed & brand.isNotNull())


def brand_category_suggester(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """A category for every brand that the full list doesn't name, and its lines."""
    learned, unknown = _item_counts(inputs, inputs.lines, cfg, FULL)
    lines = unknown.groupBy("brand").agg(F.sum("n").alias("lines"))
    return lines.join(suggested_categories(learned, unknown), "brand", "left").select(
        "brand", F.col("suggested").alias("suggested_category"), "support", "lines")


def brand_category_suggester_accuracy(inputs: ReportInputs, lines: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Suggestions for the brands that only the full list names, learned from the core list.

    ``lines`` has the newest version of every line, whatever its sale date.
    """
    full, core = inputs.taxonomy(FULL), inputs.taxonomy(CORE)
    held_out = sorted(set(full.allow_list) - set(core.allow_list))
    learned, unknown = _item_counts(inputs, lines, cfg, CORE)
    unknown = unknown.filter(F.col("brand").isin(held_out))
    first = {r.brand_text: r.category for r in sorted(full.rules, key=lambda r: (-r.priority, -r.rule_id))}
    category = F.create_map(*(F.lit(x) for b in held_out for x in (b, first[b])))[F.col("brand")]
    return (unknown.groupBy("brand").agg(F.sum("n").alias("lines"))
            .join(suggested_categories(learned, unknown), "brand", "left")
            .select("brand", "lines", category.alias("category"), "suggested",
                    F.coalesce(F.col("suggested") == category, F.lit(False)).alias("correct")))
