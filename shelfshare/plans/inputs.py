"""The inputs of one refresh, with the fact tables reduced to their current versions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import ReportConfig
from shelfshare.functions.taxonomy import (
    SubCategoryMap, Taxonomy, load_sub_category_map, load_taxonomies,
)
from shelfshare.operators.cubes import brand_monthly_cube, market_monthly_cube
from shelfshare.operators.versions import clean_brand_lines, current_market_rows
from shelfshare.session import checkpoint_root
from shelfshare.sources.tables import RawTables, load_tables

FULL = "full"
CORE = "core"


@dataclass
class ReportInputs:
    """Clean facts plus parsed rule tables.

    lines   clean sales table: newest valid version per line, with ``sale_date``.
    market  current market rows: latest snapshot per natural key.
    """

    lines: DataFrame
    market: DataFrame
    cities: DataFrame
    taxonomies: dict[str, Taxonomy]
    sub_map: SubCategoryMap
    targets: DataFrame | None = None
    raw: RawTables | None = field(default=None, repr=False)

    @classmethod
    def from_raw(cls, raw: RawTables) -> "ReportInputs":
        return cls(lines=clean_brand_lines(raw.brand_lines),
                   market=current_market_rows(raw.market_daily),
                   cities=raw.cities,
                   taxonomies=load_taxonomies(raw.brand_rules),
                   sub_map=load_sub_category_map(raw.sub_category_map),
                   targets=raw.report_targets,
                   raw=raw)

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "ReportInputs":
        return cls.from_raw(load_tables(spark, base))

    @classmethod
    def from_clean_tables(cls, spark: SparkSession, lines_table: str, market_table: str,
                          base: str) -> "ReportInputs":
        """Inputs over stored clean tables (see :mod:`shelfshare.plans.ingest`).

        Reports then read only the partitions and columns they need: the
        clean lines are partitioned by portfolio, the market rows by month.
        The small rule tables and the catalog are read from ``base``.
        """
        from shelfshare.plans.ingest import read_clean_brand_lines, read_clean_market_daily
        raw = load_tables(spark, base)
        return cls(lines=read_clean_brand_lines(spark, lines_table, keep_month=True),
                   market=read_clean_market_daily(spark, market_table, keep_month=True),
                   cities=raw.cities,
                   taxonomies=load_taxonomies(raw.brand_rules),
                   sub_map=load_sub_category_map(raw.sub_category_map),
                   targets=raw.report_targets,
                   raw=raw)

    def taxonomy(self, name: str) -> Taxonomy:
        try:
            return self.taxonomies[name]
        except KeyError:
            raise KeyError(f"brand_rules has no taxonomy {name!r}") from None


@dataclass
class Cubes:
    """Monthly brand and market aggregates of one refresh, plus the sub-category map."""

    brand: DataFrame
    market: DataFrame
    sub_map: SubCategoryMap

    @classmethod
    def build(cls, inputs: ReportInputs, cfg: ReportConfig) -> "Cubes":
        return cls(brand=brand_monthly_cube(inputs.lines, inputs.taxonomy(FULL),
                                            inputs.taxonomy(CORE), cfg),
                   market=market_monthly_cube(inputs.market, cfg),
                   sub_map=inputs.sub_map)

    def persist(self, brand: bool = True, market: bool = True) -> "Cubes":
        """Materialise the wanted cubes reliably so every report reuses them.

        ``checkpoint`` writes them to the session's checkpoint directory, so a
        lost executor does not send the reports back to the fact tables.
        """
        checkpoint_root(self.brand.sparkSession)
        return Cubes(brand=self.brand.checkpoint() if brand else self.brand,
                     market=self.market.checkpoint() if market else self.market,
                     sub_map=self.sub_map)
