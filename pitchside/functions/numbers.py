"""Money formatting, exact rounding of means and lenient whole-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a whole number: optional minus, digits, optionally a
# fraction made only of zeros ("8.0" reads as 8).
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0+)?$"

ROUNDING_MODES = ("half_up", "half_even")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(amount: Column | str) -> Column:
    """Whole amount with comma thousands separators and no decimals."""
    return F.format_number(_col(amount), 0)


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 0,
                  mode: str = "half_up", divisor: int = 1) -> Column:
    """numerator / (denominator * divisor), rounded to ``scale`` places exactly.

    Means are rounded from the exact total and count with decimal(38, 0)
    arithmetic rather than from a floating-point average, so a tie such as
    24.5 or 2.7925 rounds the same way whatever the row order or partitioning.
    ``mode`` is ``half_up`` (ties away from zero) or ``half_even``. Null when
    the denominator is zero or null.
    """
    if mode not in ROUNDING_MODES:
        raise ValueError(f"unknown rounding mode {mode!r}")
    num = _col(numerator).cast("decimal(38,0)")
    den = (_col(denominator).cast("decimal(38,0)") * F.lit(divisor)).cast("decimal(38,0)")
    scaled = (F.abs(num) * F.lit(10 ** scale)).cast("decimal(38,0)")
    remainder = F.pmod(scaled, den)
    # An exact multiple of den divides exactly, so this is integer division.
    quotient = ((scaled - remainder) / den).cast("decimal(38,0)")
    twice_rem = remainder * 2
    if mode == "half_up":
        bump = F.when(twice_rem >= den, 1).otherwise(0)
    else:
        bump = (F.when(twice_rem > den, 1)
                .when((twice_rem == den) & (F.pmod(quotient, F.lit(2)) == 1), 1)
                .otherwise(0))
    magnitude = quotient + bump
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("double") / F.lit(float(10 ** scale))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(value)


def rounded_mean(total: Column | str, count: Column | str, scale: int = 0,
                 mode: str = "half_up") -> Column:
    """Mean from an exact total and count, rounded to ``scale`` places."""
    return rounded_ratio(total, count, scale, mode)


def whole_number(text: Column | str, to: str = "bigint") -> Column:
    """Parse text as a whole number; junk, fractions and overflow give null.

    The text ``null`` and the empty string are null too. No trimming: " 27"
    is not a number.
    """
    t = _col(text)
    digits = F.regexp_replace(t, r"\.0+$", "")
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast(to))
