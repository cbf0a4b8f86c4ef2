"""Text cleaning expressions: missing-value tokens and Unicode-aware trimming.

All functions return Column expressions built from ``pyspark.sql.functions`` so
they stay inside whole-stage codegen; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that spreadsheet-style CSV readers treat as a missing value,
# compared exactly (case and padding matter).
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Every character that Python's str.isspace() accepts: ASCII white space,
# the information separators U+001C..U+001F, NEL, no-break space, the
# Unicode space separators and the line/paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the text is empty or exactly one of ``NA_TOKENS``; null stays null."""
    c = _col(c)
    return (c == F.lit("")) | c.isin(*NA_TOKENS)


def is_missing_text(c: Column | str) -> Column:
    """True when the value is null, empty or an NA token (never null itself)."""
    c = _col(c)
    return c.isNull() | is_missing_token(c)


def null_if_missing(c: Column | str) -> Column:
    """The text itself, or null when it is null, empty or an NA token."""
    c = _col(c)
    return F.when(~is_missing_text(c), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``F.trim`` only removes the ASCII space; ``btrim`` with an explicit character
    set removes tabs, line breaks, no-break spaces and the other Unicode spaces
    while leaving inner text untouched.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))
