"""Numeric coercion and rounding expressions.

Rounding follows binary floating point half-to-even on the scaled value
(``rint(x * 100) / 100``), which is neither ``F.round`` (half-up on the decimal
value) nor ``F.bround``; for 1.015 it gives 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_unicode

# A decimal numeral: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Infinity, NaN and type suffixes are not numerals.
NUMERAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a decimal numeral after stripping white space, else null."""
    s = strip_unicode(_col(c))
    return F.when(s.rlike(NUMERAL_PATTERN), s.try_cast("double"))


def truncate_to_long(c: Column | str) -> Column:
    """Double to long toward zero; null when null or outside the long range."""
    return _col(c).try_cast("long")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals: scale, round half to even, scale back."""
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def r2(c: Column | str) -> Column:
    """Two-place money rounding."""
    return round_half_even(c, 2)


def r1(c: Column | str) -> Column:
    """One-place percentage rounding."""
    return round_half_even(c, 1)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """r1(100 * part / whole) on doubles; null when the whole is 0 or null."""
    part, whole = _col(part).cast("double"), _col(whole).cast("double")
    return r1(F.try_divide(part * F.lit(100.0), F.when(whole != 0, whole)))


def ratio_2dp(numerator: Column | str, denominator: Column | str) -> Column:
    """r2(numerator / denominator); null when the denominator is 0 or null."""
    num, den = _col(numerator).cast("double"), _col(denominator).cast("double")
    return r2(F.try_divide(num, F.when(den != 0, den)))
