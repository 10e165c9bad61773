from shelfshare.sources.tables import (
    BRAND_LINES_SCHEMA, BRAND_RULES_SCHEMA, CITIES_SCHEMA, MARKET_DAILY_SCHEMA,
    REPORT_TARGETS_SCHEMA, SUB_CATEGORY_MAP_SCHEMA, RawTables, load_tables, read_table,
)

__all__ = [
    "BRAND_LINES_SCHEMA", "BRAND_RULES_SCHEMA", "CITIES_SCHEMA", "MARKET_DAILY_SCHEMA",
    "REPORT_TARGETS_SCHEMA", "SUB_CATEGORY_MAP_SCHEMA", "RawTables", "load_tables", "read_table",
]
