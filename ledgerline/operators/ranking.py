"""Sorting, top-k and per-group top-k.

Top-k over a whole table plans as ``TakeOrderedAndProject``: each task keeps
its own best k and only those cross to the final merge. Per-group top-k uses a
ranking window with a rank filter, which Spark turns into a
``WindowGroupLimit`` that trims each group to k rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(measure: str, tie_keys: list[str] | tuple[str, ...], descending: bool = True) -> list[Column]:
    first = F.desc(measure) if descending else F.asc(measure)
    return [first, *[F.asc(k) for k in tie_keys]]


def sort_summary(df: DataFrame, measure: str, tie_keys: list[str] | tuple[str, ...], descending: bool = True) -> DataFrame:
    """Order a summary by a measure, ties broken by its keys ascending."""
    return df.orderBy(*order_columns(measure, tie_keys, descending))


def top_k(df: DataFrame, k: int, measure: str, tie_keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Exactly the first ``k`` rows by ``measure`` descending; ties at the cut are not extended."""
    return df.orderBy(*order_columns(measure, tie_keys)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: list[str] | tuple[str, ...],
    k: int,
    measure: str,
    tie_keys: list[str] | tuple[str, ...],
    rank_col: str = "rank",
) -> DataFrame:
    """Ranks 1..k within each group by ``measure`` descending, ties by ``tie_keys``; no tie extension."""
    w = Window.partitionBy(*group).orderBy(*order_columns(measure, tie_keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
