"""Brand and sub-category classification built from the rule tables.

The rule tables are small configuration (tens of rows that do not grow with
the sales data). They are read once per run and turned into a single ``CASE``
expression, so classification runs inside whole-stage codegen with no join and
no Python on the data path.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing white space, including Unicode space separators.
SURROUNDING_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


@dataclass(frozen=True)
class BrandRule:
    rule_id: int
    priority: int
    match_kind: str          # "exact" or "contains"
    brand_text: str
    category: str
    item_keyword: str | None = None
    keyword_category: str | None = None

    def matches(self, brand: Column) -> Column:
        if self.match_kind == "exact":
            return brand == F.lit(self.brand_text)
        if self.match_kind == "contains":
            return brand.contains(F.lit(self.brand_text))
        raise ValueError(f"unknown match_kind {self.match_kind!r} in rule {self.rule_id}")

    def category_for(self, item_name: Column) -> Column:
        if self.match_kind == "contains" and self.item_keyword is not None:
            # A NULL item name falls through to the rule's own category.
            return (F.when(F.lower(item_name).contains(F.lit(self.item_keyword)),
                           F.lit(self.keyword_category))
                    .otherwise(F.lit(self.category)))
        return F.lit(self.category)


@dataclass(frozen=True)
class Taxonomy:
    """One ordered brand list: rules tried by ascending priority, first match wins.

    Its allow-list is exactly the rules' brand texts, compared exactly: no
    trimming, case folding or Unicode normalisation. A brand that only fits a
    ``contains`` rule's pattern is classified but not allow-listed.
    """

    name: str
    rules: tuple[BrandRule, ...]

    @property
    def allow_list(self) -> tuple[str, ...]:
        return tuple(sorted({r.brand_text for r in self.rules}))

    def listed(self, brand: Column) -> Column:
        return brand.isin(list(self.allow_list))

    def category(self, brand: Column, item_name: Column) -> Column:
        """Category of the first matching rule, NULL when none matches."""
        expr = None
        ordered = sorted(self.rules, key=lambda r: (r.priority, r.rule_id))
        # Consecutive exact rules with one category collapse into one IN test.
        for (kind, cat), group in groupby(ordered, key=lambda r: (r.match_kind, r.category)):
            group = list(group)
            if kind == "exact":
                conds = [(brand.isin([r.brand_text for r in group]), F.lit(cat))]
            else:
                conds = [(r.matches(brand), r.category_for(item_name)) for r in group]
            for cond, value in conds:
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr if expr is not None else F.lit(None).cast("string")

    def listed_category(self, brand: Column, item_name: Column) -> Column:
        """Category for allow-listed brands, NULL for every other brand."""
        return F.when(self.listed(brand), self.category(brand, item_name))

    def contains_texts(self) -> tuple[str, ...]:
        return tuple(r.brand_text for r in self.rules if r.match_kind == "contains")


def load_taxonomies(brand_rules: DataFrame) -> dict[str, Taxonomy]:
    """All taxonomies of the brand rule table, keyed by name."""
    rows = brand_rules.collect()
    by_name: dict[str, list[BrandRule]] = {}
    for r in rows:
        by_name.setdefault(r["taxonomy"], []).append(BrandRule(
            rule_id=r["rule_id"], priority=r["priority"], match_kind=r["match_kind"],
            brand_text=r["brand_text"], category=r["category"],
            item_keyword=r["item_keyword"], keyword_category=r["keyword_category"]))
    return {name: Taxonomy(name, tuple(rules)) for name, rules in by_name.items()}


@dataclass(frozen=True)
class SubCategoryMap:
    """Tracked market sub-categories, matched by exact spelling, onto categories."""

    mapping: tuple[tuple[str, str], ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(k for k, _ in self.mapping)

    def tracked(self, sub_category: Column) -> Column:
        return sub_category.isin(list(self.keys))

    def category(self, sub_category: Column) -> Column:
        expr = None
        by_cat: dict[str, list[str]] = {}
        for k, cat in self.mapping:
            by_cat.setdefault(cat, []).append(k)
        for cat, keys in sorted(by_cat.items()):
            cond = sub_category.isin(keys)
            expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
        return expr if expr is not None else F.lit(None).cast("string")

    def near_key(self, sub_category: Column) -> Column:
        """The tracked key equal to the text after trimming and lower-casing both sides."""
        folded = F.lower(F.regexp_replace(sub_category, SURROUNDING_SPACE, ""))
        expr = None
        for k in self.keys:
            cond = folded == F.lower(F.regexp_replace(F.lit(k), SURROUNDING_SPACE, ""))
            expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        return expr if expr is not None else F.lit(None).cast("string")


def load_sub_category_map(sub_category_map: DataFrame) -> SubCategoryMap:
    rows = sub_category_map.collect()
    return SubCategoryMap(tuple(sorted((r["sub_category"], r["category"]) for r in rows)))
