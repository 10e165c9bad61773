"""Which published figures change from one refresh to the next."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.plans.ingest import split_at, unique_cities
from shelfshare.plans.inputs import ReportInputs
from shelfshare.plans.publish import stringify_temporal
from shelfshare.plans.refresh import compute_reports, load_catalog
from shelfshare.sources.tables import RawTables

# The other columns of a report say which row it is.
FIGURES = ("brand_orders", "total_stores", "total_store", "total_units_sold", "total_sales",
           "brand_sales", "market_sales", "share")


def tables_at(raw: RawTables, moment: datetime) -> RawTables:
    """The tables with only those deliveries and snapshots that were loaded before ``moment``."""
    return replace(raw, brand_lines=split_at(raw.brand_lines, "ingested_at", moment)[0],
                   market_daily=split_at(raw.market_daily, "snapshot_at", moment)[0])


def published_figures(inputs: ReportInputs, cfg: ReportConfig) -> DataFrame:
    """Every figure of every catalogued report: ``report_key``, ``row_key``, ``figure``, ``value``."""
    inputs = replace(inputs, cities=unique_cities(inputs.cities))

    def figures(report_key: str, report: DataFrame) -> DataFrame:
        text = stringify_temporal(report)
        keys = [F.col(c).cast("string") for c in text.columns if c not in FIGURES]
        values = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("string").alias("value"))
                  for c in text.columns if c in FIGURES]
        return text.select(F.lit(report_key).alias("report_key"), F.array(*keys).alias("row_key"),
                           F.inline(F.array(*values)))

    reports = compute_reports(inputs, cfg, load_catalog(inputs.targets))
    return reduce(DataFrame.union, (figures(key, report) for key, report in reports.items()))


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures that differ between two results of :func:`published_figures`.

    A row that only one of them has counts as a row of NULLs in the other.
    Both sides meet in one aggregation, in which NULL keys match.
    """
    sides = old.withColumn("is_new", F.lit(False)).union(new.withColumn("is_new", F.lit(True)))
    return (sides.groupBy("report_key", "row_key", "figure")
            .agg(F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
                 F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))
