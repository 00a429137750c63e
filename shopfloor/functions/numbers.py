"""Exact money arithmetic, rounding and text formatting.

Money stays decimal end to end. Rounding is half away from zero, applied to
the exact value: Spark rounds decimals that way. Ratios are computed on
decimals narrowed to a width that leaves Spark at least 16 fractional
digits, far more than any rounding here needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
# Width for ratios: 20 digits hold any realistic total, and division then
# keeps 16 fractional digits.
_RATIO_INPUT = "decimal(20,2)"


def money_sum(amount: Column) -> Column:
    """Sum of a money expression as decimal(38,2); NULL when there are no rows."""
    return F.sum(amount).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a decimal, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast(_RATIO_INPUT), denominator.cast(_RATIO_INPUT))


def percent_change(cur: Column, prev: Column, scale: int = 1) -> Column:
    """(cur − prev) / prev × 100 rounded half away from zero; NULL when prev is 0."""
    return F.round(ratio((cur - prev) * 100, prev), scale).cast(f"decimal(38,{scale})")


def percent_of(part: Column, whole: Column, scale: int = 1) -> Column:
    """100 × part / whole rounded half away from zero; NULL when whole is 0."""
    return F.round(ratio(part * 100, whole), scale).cast(f"decimal(38,{scale})")


def round_to(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero to ``scale`` digits as decimal(38,scale)."""
    return F.round(value, scale).cast(f"decimal(38,{scale})")


def money_text(amount: Column) -> Column:
    """'₹ 1,912.00': rupee sign, thousands separators, two decimals."""
    return F.concat(F.lit("₹ "), F.format_number(F.round(amount, 2), 2))


def grouped_number(amount: Column, scale: int = 2) -> Column:
    """A number with thousands separators and ``scale`` decimals."""
    return F.format_number(F.round(amount, scale), scale)


def hour_label(hour: Column) -> Column:
    """Two-digit 12-hour clock hour and AM/PM: 0 → '12 AM', 20 → '08 PM'."""
    twelve = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    suffix = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.concat(F.lpad(twelve.cast("string"), 2, "0"), F.lit(" "), suffix)


def hour_range_label(hour: Column) -> Column:
    """'03 PM - 04 PM' for hour 15; hour 23 ends at '12 AM'."""
    return F.concat(hour_label(hour), F.lit(" - "), hour_label((hour + 1) % 24))
