"""Date parsing and bucketing expressions.

Feed dates arrive as text in a per-feed order of year, month and day, joined
by '-', with one- or two-digit months and days. A value that does not match
the whole pattern, or names no real calendar date, becomes null and the row
stays. ``try_to_date`` alone is too lenient (it accepts three-digit months),
so the shape is checked with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_FIRST = "ymd"
DAY_FIRST = "dmy"

_SHAPES = {
    YEAR_FIRST: (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d", r"^0000-"),
    DAY_FIRST: (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy", r"-0000$"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(c: Column | str, order: str) -> Column:
    """Parse '-'-joined date text in ``order`` ('ymd' or 'dmy'); null when invalid.

    The shape check admits only one- or two-digit months and days and a
    four-digit year other than 0000; the strict parser then rejects dates that
    do not exist (2023-02-30).
    """
    shape, pattern, year_zero = _SHAPES[order]
    c = _col(c)
    return F.when(c.rlike(shape) & ~c.rlike(year_zero), F.try_to_date(c, pattern))


def month_label(c: Column | str) -> Column:
    """Date to 'yyyy-MM' text; null when the date is null."""
    return F.date_format(_col(c), "yyyy-MM")


def month_bucket(c: Column | str) -> Column:
    """Date to 'yyyy-MM', with undated rows in their own 'NaT' bucket."""
    return F.coalesce(month_label(c), F.lit("NaT"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def month_index(c: Column | str, base_year: int = 2023) -> Column:
    """Months since January of ``base_year``: 12 * (year - base_year) + month - 1."""
    c = _col(c)
    return (F.year(c) - F.lit(base_year)) * 12 + F.month(c) - 1
