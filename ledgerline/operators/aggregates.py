"""Grouped sales totals and shares.

The summary conventions: a group with a null key is left out; orders count
non-null order ids; revenue is the exact decimal sum of non-null line totals,
0 when there is none, returned as double; average order value is rounded
revenue over orders (a row without a price counts as an order but adds no
revenue, so this is not the mean of line totals).

Every aggregate here is a plain ``groupBy().agg()``: partial aggregation runs
map-side, so only one row per key and map task crosses the shuffle, and a hot
key does not concentrate raw rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import percent_of, ratio_2dp


def orders_count(id_col: str = "order_id") -> Column:
    return F.count(id_col)


def revenue_sum(total_col: str = "line_total_inr") -> Column:
    """Exact decimal sum of the line totals, 0 for none, as double."""
    return F.coalesce(F.sum(total_col), F.lit(0)).cast("double")


def units_sum(qty_col: str = "quantity") -> Column:
    return F.coalesce(F.sum(qty_col), F.lit(0)).cast("long")


def without_null_keys(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def grouped_totals(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    orders: str | None = "total_orders",
    units: str | None = None,
    revenue: str | None = "total_revenue_inr",
) -> DataFrame:
    """Per non-null key tuple: order count, unit sum and revenue under the given output names."""
    aggs = []
    if orders:
        aggs.append(orders_count().alias(orders))
    if units:
        aggs.append(units_sum().alias(units))
    if revenue:
        aggs.append(revenue_sum().alias(revenue))
    return without_null_keys(df, keys).groupBy(*keys).agg(*aggs)


def with_avg_order_value(df: DataFrame, revenue: str = "total_revenue_inr", orders: str = "total_orders",
                         output: str = "avg_order_value_inr") -> DataFrame:
    return df.withColumn(output, ratio_2dp(revenue, orders))


def share_within(df: DataFrame, measure: str, output: str, partition: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """r1 percentage of ``measure`` over the sum of ``measure`` within ``partition`` (all rows when empty).

    Runs over already-aggregated rows. With a partition the window is keyed;
    for the whole-table share the denominator is a one-row aggregate joined
    back by broadcast (it is one row by construction), so no single-partition
    window gathers the summary rows into one task.
    """
    if partition:
        w = Window.partitionBy(*partition)
        return df.withColumn(output, percent_of(F.col(measure), F.sum(measure).over(w)))
    joined = attach_one_row(df, df.agg(F.sum(measure).alias("_share_total")))
    return joined.withColumn(output, percent_of(F.col(measure), F.col("_share_total"))).drop("_share_total")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The one-row side is a global aggregate, so its size is fixed at one row
    and it is broadcast; the join is an equi-join on a constant key.
    """
    key = "_one_row_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(one_row.withColumn(key, F.lit(0))), key).drop(key)
