"""Share arithmetic.

Published shares are ``round(part / whole * 100, 2)`` with ties away from
zero, shown as text such as ``12.50%``. Computing that through a decimal
division would round twice (Spark keeps six fractional digits of the
quotient), so the hundredths of a percent are computed exactly from
integer cents: ``floor((20000 * |p| + |w|) / (2 * |w|))`` with the sign of
``p * w``. A zero or NULL whole gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cents(amount: Column) -> Column:
    return (amount * F.lit(100)).cast("decimal(38,0)")


def share_hundredths(part: Column, whole: Column) -> Column:
    """Share in hundredths of a percent (bigint), rounded half away from zero."""
    p, w = _cents(part), _cents(whole)
    num = (F.lit(20000) * F.abs(p) + F.abs(w)).cast("decimal(38,0)")
    den = (F.lit(2) * F.abs(w)).cast("decimal(38,0)")
    # (num - num mod den) is a multiple of den, so this division is exact.
    magnitude = ((num - F.pmod(num, den)) / den).cast("bigint")
    negative = (p < 0) != (w < 0)
    return F.when(w != 0, F.when(negative, -magnitude).otherwise(magnitude))


def percent_text_from_hundredths(h: Column) -> Column:
    """Hundredths of a percent as text with two decimals and a ``%`` sign."""
    a = F.abs(h)
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, (a / F.lit(100)).cast("bigint").cast("string"), F.lit("."),
                    F.lpad(F.pmod(a, F.lit(100)).cast("string"), 2, "0"), F.lit("%"))


def share_text(part: Column, whole: Column) -> Column:
    """``round(part / whole * 100, 2)`` as text like ``12.50%``; NULL when whole is 0 or NULL."""
    return percent_text_from_hundredths(share_hundredths(part, whole))


def share_pct(part: Column, whole: Column) -> Column:
    """Unrounded ``part / whole * 100`` as a double; NULL when whole is 0 or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))


def growth_pct(prev: Column, curr: Column) -> Column:
    """``(curr - prev) / prev * 100`` as a double; NULL when prev is 0 or NULL."""
    return F.when(prev != 0, (curr - prev).cast("double") / prev.cast("double") * F.lit(100.0))


def money(amount: Column, scale: int = 2) -> Column:
    """Widen a summed amount to the report's decimal type."""
    return amount.cast(f"decimal(38,{scale})")


def whole_units(amount: Column) -> Column:
    """Round an amount to whole units, half away from zero."""
    return F.round(amount, 0).cast("decimal(38,0)")
