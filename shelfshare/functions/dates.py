"""Date parsing and the reports' time windows, as pushdown-friendly Columns.

Windows are written as OR-ed half-open date ranges rather than
``year(d) IN (...)`` or ``month(d) BETWEEN ...``: a range on a date column
reaches the Parquet reader as a pushed filter, a function of the column does not.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# English short month names used in the year-to-date period labels.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def parse_sale_date(text: Column) -> Column:
    """Text that is exactly a valid ``yyyy-MM-dd`` calendar date, as a date; else NULL.

    Slash forms, signed or longer years, time suffixes, surrounding spaces,
    empty text and impossible days such as 2025-02-30 all give NULL.
    """
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(d: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(d, "month")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def in_years(d: Column, years: tuple[int, ...]) -> Column:
    """``d`` lies in one of the listed whole calendar years."""
    return _any([(d >= F.lit(date(y, 1, 1))) & (d < F.lit(date(y + 1, 1, 1)))
                 for y in sorted(set(years))])


def year_to_date(d: Column, years: tuple[int, ...], as_of: date) -> Column:
    """Months 1 .. month(as_of) - 1 of each listed year; nothing when as_of is in January."""
    if as_of.month == 1:
        return F.lit(False)
    return _any([(d >= F.lit(date(y, 1, 1))) & (d < F.lit(date(y, as_of.month, 1)))
                 for y in sorted(set(years))])


def closed_months(d: Column, start: date, as_of: date) -> Column:
    """From ``start`` up to the last day of the month before ``as_of``."""
    return (d >= F.lit(start)) & (d < F.lit(as_of.replace(day=1)))


def previous_month_abbr(as_of: date) -> str:
    return MONTH_ABBREVIATIONS[(as_of.month - 2) % 12]


def two_digit_year(year: Column) -> Column:
    return F.lpad((F.pmod(year, F.lit(100))).cast("string"), 2, "0")


def ytd_label(year: Column, as_of: date) -> Column:
    """``Jan 25 - Aug 25``: the row's year with the month before ``as_of``."""
    yy = two_digit_year(year)
    return F.concat(F.lit("Jan "), yy, F.lit(f" - {previous_month_abbr(as_of)} "), yy)


def utc_midnight(d: date) -> datetime:
    """00:00 UTC of a calendar day, as an aware datetime literal."""
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def timestamp_text_utc(ts: Column) -> Column:
    """A timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone.

    The text is built from seconds since the epoch. Functions that go through
    the session's time zone shift times that its clock changes skip or repeat.
    """
    seconds = F.unix_seconds(ts)
    clock = [F.lpad(F.floor(F.pmod(seconds, F.lit(size)) / unit).cast("string"), 2, "0")
             for size, unit in ((86400, 3600), (3600, 60), (60, 1))]
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.concat(day.cast("string"), F.lit(" "), F.concat_ws(":", *clock))
