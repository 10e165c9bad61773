"""The weekly refresh: compute every catalogued report for one run date, then publish.

The catalog (``report_targets``) names each report's shape, subject,
brand list and destination. The refresh

1. picks the current lines of the report portfolio once, reduces both fact
   tables to monthly cubes and checkpoints them, so the reports read a few
   thousand rows instead of rescanning the facts;
2. computes and checkpoints **every** report before the first write, so a
   failing query writes nothing;
3. replaces each destination completely, even with zero rows; a failed
   write is recorded and the other reports still publish;
4. raises :class:`RefreshFailed` at the end, with all statuses, if anything failed.

Because every write is a whole-destination overwrite of a deterministic
result, re-running the refresh with the same run date after a stop leaves
every destination as an uninterrupted run would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.config import ReportConfig
from shelfshare.functions.dates import closed_months, in_years
from shelfshare.operators.cubes import portfolio_lines, prune_sale_months
from shelfshare.plans import reports
from shelfshare.plans.inputs import Cubes, ReportInputs
from shelfshare.plans.publish import CSV_AS_IS, stringify_temporal, write_report
from shelfshare.session import checkpoint_root

STATUS_SCHEMA = ("report_key string, sheet_tab string, anchor_cell string, "
                 "rows_written bigint, status string")


@dataclass(frozen=True)
class Target:
    report_key: str
    shape: str
    subject: str | None
    taxonomy: str | None
    sheet_tab: str
    anchor_cell: str


class RefreshFailed(RuntimeError):
    def __init__(self, statuses: list[tuple]):
        failed = [s for s in statuses if s[4] != "ok"]
        super().__init__(f"{len(failed)} of {len(statuses)} reports failed: {failed}")
        self.statuses = statuses


def load_catalog(report_targets: DataFrame) -> list[Target]:
    """The report catalog (a small configuration table), ordered by key."""
    return sorted((Target(**r.asDict()) for r in report_targets.collect()), key=lambda t: t.report_key)


def _category_column(taxonomy: str | None, default: str) -> str:
    return f"category_{taxonomy or default}"


ShapeFn = Callable[[ReportInputs, Cubes, ReportConfig, Target], DataFrame]


@dataclass(frozen=True)
class Shape:
    """How the whole report of a shape is built, its subject column, and the cubes it reads."""

    build: ShapeFn
    subject: str | None = None
    brand_cube: bool = False
    market_cube: bool = False


def _share(build: ShapeFn, subject: str) -> Shape:
    return Shape(build, subject, brand_cube=True, market_cube=True)


SHAPES: dict[str, Shape] = {
    "brand_detail": Shape(lambda i, c, cfg, t: reports.brand_detail(i, cfg, t.taxonomy or "full")),
    "market_by_category": Shape(lambda i, c, cfg, t: reports.market_by_category(c, cfg), market_cube=True),
    "market_by_channel": Shape(lambda i, c, cfg, t: reports.market_by_channel(c, cfg), market_cube=True),
    "ytd_category_share": _share(lambda i, c, cfg, t: reports.ytd_category_share_all(
        c, cfg, _category_column(t.taxonomy, "full")), "category"),
    "ytd_channel_share": _share(lambda i, c, cfg, t: reports.ytd_channel_share_all(c, cfg), "channel"),
    "monthly_category_share": _share(lambda i, c, cfg, t: reports.monthly_category_share_all(
        c, cfg, _category_column(t.taxonomy, "core")), "category"),
    # every channel, so that a target may name one that isn't published as a whole
    "monthly_channel_share": _share(lambda i, c, cfg, t: reports.monthly_channel_share_all(
        c, cfg, None), "channel"),
}


def _shape_key(target: Target) -> tuple:
    """Reports with the same key differ only by subject and share one computation."""
    if target.shape not in SHAPES:
        raise ValueError(f"unknown report shape {target.shape!r} for {target.report_key}")
    return (target.shape, None if target.shape == "monthly_channel_share" else target.taxonomy)


def subject_of(target: Target, whole: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One catalogued report cut from its shape: its subject's rows, subject column dropped.

    A channel report without a subject has the published channels.
    """
    subject = SHAPES[target.shape].subject
    if subject is not None and target.subject is not None:
        return reports.one_subject(whole, subject, target.subject)
    if subject == "channel":
        return whole.filter(F.col("channel").isin(list(cfg.channels)))
    return whole


def destination(out_root: str, target: Target) -> str:
    return f"{out_root.rstrip('/')}/{target.sheet_tab}/{target.report_key}"


def _report_lines(inputs: ReportInputs, cfg: ReportConfig) -> ReportInputs:
    """``inputs`` with the current lines that any report reads, computed once and kept."""
    month = F.col("sale_date")
    lines = prune_sale_months(inputs.lines, lambda m: in_years(m, cfg.years) | closed_months(
        m, cfg.start.replace(day=1), cfg.as_of))
    lines = (portfolio_lines(lines, cfg)
             .filter(in_years(month, cfg.years) | closed_months(month, cfg.start, cfg.as_of))
             .drop("line_id", "ingested_at"))
    return replace(inputs, lines=lines.checkpoint())


def compute_reports(inputs: ReportInputs, cfg: ReportConfig,
                    targets: list[Target]) -> dict[str, DataFrame]:
    """Materialise every report (checkpointed) before anything is published.

    Only the cubes that the targets' shapes read are built. Each shape is
    computed once over all its subjects and checkpointed; the catalogued
    reports are cut from those small results.
    """
    checkpoint_root(inputs.lines.sparkSession)
    keys = {_shape_key(t): t for t in targets}
    shapes = [SHAPES[t.shape] for t in targets]
    brand_cube = any(s.brand_cube for s in shapes)
    if brand_cube and any(t.shape == "brand_detail" for t in targets):
        inputs = _report_lines(inputs, cfg)
    cubes = Cubes.build(inputs, cfg).persist(brand_cube, any(s.market_cube for s in shapes))
    whole = {key: SHAPES[t.shape].build(inputs, cubes, cfg, t).checkpoint() for key, t in keys.items()}
    return {t.report_key: subject_of(t, whole[_shape_key(t)], cfg) for t in targets}


def publish_reports(computed: dict[str, DataFrame], targets: list[Target],
                    out_root: str) -> list[tuple]:
    """Write each report to its destination; one failure does not stop the others."""
    statuses = []
    for t in targets:
        df = computed[t.report_key]
        try:
            rows = write_report(df, destination(out_root, t))
            statuses.append((t.report_key, t.sheet_tab, t.anchor_cell, rows, "ok"))
        except Exception as exc:  # the status records the failure; the run raises at the end
            statuses.append((t.report_key, t.sheet_tab, t.anchor_cell, None,
                             f"failed: {type(exc).__name__}: {exc}"))
    return statuses


def weekly_refresh(inputs: ReportInputs, cfg: ReportConfig, out_root: str,
                   keys: list[str] | None = None) -> DataFrame:
    """Compute all catalogued reports for ``cfg.as_of``, publish them, return one status per report."""
    if inputs.targets is None:
        raise ValueError("the refresh needs the report catalog (report_targets)")
    targets = load_catalog(inputs.targets)
    if keys is not None:
        unknown = set(keys) - {t.report_key for t in targets}
        if unknown:
            raise KeyError(f"not in the report catalog: {sorted(unknown)}")
        targets = [t for t in targets if t.report_key in keys]
    computed = compute_reports(inputs, cfg, targets)
    statuses = publish_reports(computed, targets, out_root)
    spark: SparkSession = inputs.lines.sparkSession
    result = spark.createDataFrame(statuses, STATUS_SCHEMA).orderBy("report_key")
    # The manifest tells a downstream placer where each block goes and how long it is.
    (result.withColumn("run_date", F.lit(cfg.as_of))
     .withColumn("path", F.concat(F.lit(out_root.rstrip("/") + "/"), F.col("sheet_tab"),
                                  F.lit("/"), F.col("report_key")))
     .coalesce(1).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/_manifest"))
    if any(s[4] != "ok" for s in statuses):
        raise RefreshFailed(statuses)
    return result


def run_report_by_key(inputs: ReportInputs, cfg: ReportConfig, out_root: str,
                      key: str) -> DataFrame:
    """Compute and publish one catalogued report on demand; returns its rows as published."""
    targets = [t for t in load_catalog(inputs.targets) if t.report_key == key]
    if not targets:
        raise KeyError(f"not in the report catalog: {key!r}")
    computed = compute_reports(inputs, cfg, targets)
    statuses = publish_reports(computed, targets, out_root)
    if any(s[4] != "ok" for s in statuses):
        raise RefreshFailed(statuses)
    return stringify_temporal(computed[key])


def published_rows(spark: SparkSession, targets: list[Target], out_root: str) -> DataFrame:
    """Every line that the destinations hold: ``report_key``, ``row_no`` (from 1) and ``cells``.

    Empty cells are NULL. A destination's files are read in the order in which
    the report was written.
    """

    def lines(t: Target) -> DataFrame:
        found = spark.read.options(**CSV_AS_IS).csv(destination(out_root, t))
        cells = F.array(*(F.nullif(F.col(c), F.lit("")) for c in found.columns)) if found.columns else F.array(F.lit(""))
        place = Window.partitionBy("report_key").orderBy("file", "line")
        return (found.select(F.lit(t.report_key).alias("report_key"), F.col("_metadata.file_name").alias("file"),
                             F.monotonically_increasing_id().alias("line"), cells.alias("cells"))
                .select("report_key", F.row_number().over(place).cast("bigint").alias("row_no"), "cells"))

    return reduce(DataFrame.union, map(lines, targets))
