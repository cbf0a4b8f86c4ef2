"""Vocabulary lookups: many-to-one left equi-joins with a default.

A vocabulary map is small by nature, but its size is checked before it is
broadcast: a map over ``BROADCAST_ROW_LIMIT`` rows is joined with an ordinary
shuffle join instead, so a mistakenly large map cannot exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only when its row count is within ``row_limit``."""
    n = small.limit(row_limit + 1).count()
    return F.broadcast(small) if n <= row_limit else small


def map_values(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    key: str,
    value: str,
    output: str,
    default: str,
    matched_flag: str | None = None,
) -> DataFrame:
    """Add ``output`` = mapping[value] where mapping[key] equals ``column`` exactly, else ``default``.

    Keys compare exactly (case, padding and Unicode spaces matter); a null
    never matches. The map must have unique keys, so the row count is unchanged.
    ``matched_flag``, when given, names a boolean column telling whether a key matched.
    """
    m = mapping.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_value")).where(
        F.col("_lk_key").isNotNull()
    )
    joined = df.join(bounded_broadcast(m), df[column] == F.col("_lk_key"), "left")
    if matched_flag:
        joined = joined.withColumn(matched_flag, F.col("_lk_key").isNotNull())
    return joined.withColumn(output, F.coalesce(F.col("_lk_value"), F.lit(default))).drop("_lk_key", "_lk_value")
