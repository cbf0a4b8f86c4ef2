"""Sales analytics over silver: trends, mixes, rankings and rollups.

Every function takes silver rows and returns a summary DataFrame. They follow
the summary conventions of ``ledgerline.operators.aggregates`` (null keys left
out, orders = non-null ids, revenue = exact decimal sum as double).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_bucket, month_label
from ledgerline.functions.numbers import percent_of
from ledgerline.operators.aggregates import attach_one_row, grouped_totals, orders_count, revenue_sum, \
    share_within, units_sum, with_avg_order_value
from ledgerline.operators.ranking import top_k_per_group


def dated(silver: DataFrame) -> DataFrame:
    """Silver rows with an order date, with their 'yyyy-MM' month."""
    return silver.where(F.col("order_date").isNotNull()).withColumn("month", month_label("order_date"))


def bucketed(silver: DataFrame) -> DataFrame:
    """All silver rows with their month, undated rows under 'NaT'."""
    return silver.withColumn("month", month_bucket("order_date"))


def monthly_revenue_by_company(silver: DataFrame) -> DataFrame:
    t = grouped_totals(dated(silver), ["month", "source_company"], units="total_units_sold")
    return with_avg_order_value(t).select("month", "source_company", "total_orders", "total_units_sold",
                                          "total_revenue_inr", "avg_order_value_inr")


def avg_order_value(silver: DataFrame) -> DataFrame:
    t = grouped_totals(bucketed(silver), ["month", "source_company"])
    return with_avg_order_value(t).select("month", "source_company", "total_orders", "total_revenue_inr",
                                          "avg_order_value_inr")


def region_category_revenue(silver: DataFrame) -> DataFrame:
    return grouped_totals(silver, ["region", "category"]).select("region", "category", "total_orders",
                                                                  "total_revenue_inr")


def category_monthly_revenue(silver: DataFrame) -> DataFrame:
    t = grouped_totals(bucketed(silver), ["month", "category"], units="total_units_sold")
    return t.select("month", "category", "total_orders", "total_units_sold", "total_revenue_inr")


def region_monthly_revenue(silver: DataFrame) -> DataFrame:
    return grouped_totals(bucketed(silver), ["month", "region"]).select("month", "region", "total_orders",
                                                                         "total_revenue_inr")


def daily_revenue(silver: DataFrame) -> DataFrame:
    t = grouped_totals(silver, ["order_date"], units="total_units_sold")
    return t.select("order_date", "total_orders", "total_units_sold", "total_revenue_inr")


def weekday_revenue(silver: DataFrame) -> DataFrame:
    df = silver.where(F.col("order_date").isNotNull()).withColumn(
        "weekday", (F.dayofweek("order_date") + 5) % 7 + 1)
    t = grouped_totals(df, ["weekday"])
    return with_avg_order_value(t).select(F.col("weekday").cast("int"), "total_orders", "total_revenue_inr",
                                          "avg_order_value_inr")


def share_of_total(silver: DataFrame) -> DataFrame:
    t = grouped_totals(silver, ["category"], orders=None)
    return share_within(t, "total_revenue_inr", "pct_of_total").select("category", "total_revenue_inr",
                                                                        "pct_of_total")


def payment_mix_by_region(silver: DataFrame) -> DataFrame:
    t = grouped_totals(silver, ["region", "payment_mode"])
    return share_within(t, "total_revenue_inr", "pct_of_region", ["region"]).select(
        "region", "payment_mode", "total_orders", "total_revenue_inr", "pct_of_region")


def payment_mode_trend(silver: DataFrame) -> DataFrame:
    t = grouped_totals(dated(silver), ["month", "payment_mode"])
    return share_within(t, "total_revenue_inr", "pct_of_month", ["month"]).select(
        "month", "payment_mode", "total_orders", "total_revenue_inr", "pct_of_month")


def company_share_by_month(silver: DataFrame) -> DataFrame:
    d = dated(silver).where(F.col("source_company").isNotNull())
    t = d.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("source_company") == "Company A", F.col("line_total_inr"))), F.lit(0))
        .cast("double").alias("revenue_a"),
        F.coalesce(F.sum(F.when(F.col("source_company") == "Company B", F.col("line_total_inr"))), F.lit(0))
        .cast("double").alias("revenue_b"),
    )
    return t.withColumn("share_a_pct", percent_of("revenue_a", F.col("revenue_a") + F.col("revenue_b")))


def _monthly_series(silver: DataFrame) -> DataFrame:
    """Revenue and orders per dated month, with the month's first day as ``month_start``."""
    t = dated(silver).groupBy("month").agg(
        orders_count().alias("total_orders"), revenue_sum().alias("total_revenue_inr"),
        F.coalesce(F.sum("line_total_inr"), F.lit(0)).alias("revenue_exact"))
    return t.withColumn("month_start", F.to_date(F.concat(F.col("month"), F.lit("-01"))))


def month_over_month_growth(silver: DataFrame) -> DataFrame:
    """Revenue change against the calendar month before (not the previous present month).

    The previous month is found by an equi-join on the shifted month, which
    stays correct when months are missing; the monthly series is small.
    """
    t = _monthly_series(silver)
    prev = t.select(F.add_months("month_start", 1).alias("month_start"),
                    F.col("total_revenue_inr").alias("prev_revenue_inr"))
    j = t.join(prev, "month_start", "left")
    growth = percent_of(F.col("total_revenue_inr") - F.col("prev_revenue_inr"), F.col("prev_revenue_inr"))
    return j.select("month", "total_revenue_inr", "prev_revenue_inr", growth.alias("growth_pct"))


def rolling_three_month_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and orders over each month and the two calendar months before it.

    Each month's totals are fanned out to the three months they count toward
    (itself, +1, +2) and re-aggregated: an equi-grouping that treats missing
    months as zero, with no range join.
    """
    t = _monthly_series(silver)
    fan = t.select(F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("shift"), "month_start",
                   "revenue_exact", "total_orders")
    fan = fan.select(F.add_months("month_start", F.col("shift")).alias("month_start"), "revenue_exact",
                     "total_orders")
    rolled = fan.groupBy("month_start").agg(F.sum("revenue_exact").cast("double").alias("revenue_3m"),
                                            F.sum("total_orders").cast("long").alias("orders_3m"))
    present = t.select("month", "month_start")
    return present.join(rolled, "month_start").select("month", "revenue_3m", "orders_3m")


def top_products_per_category(silver: DataFrame, k: int = 5) -> DataFrame:
    t = grouped_totals(silver, ["category", "product_name", "source_company"], orders=None,
                       units="total_units_sold")
    r = top_k_per_group(t, ["category"], k, "total_revenue_inr", ["product_name", "source_company"])
    return r.select("category", F.col("rank").cast("int"), "product_name", "source_company", "total_units_sold",
                    "total_revenue_inr")


def top_products_by_month(silver: DataFrame, k: int = 5) -> DataFrame:
    d = dated(silver)
    t = grouped_totals(d, ["month", "product_name", "category", "source_company"], orders=None)
    r = top_k_per_group(t, ["month"], k, "total_revenue_inr", ["product_name", "category", "source_company"])
    return r.select("month", F.col("rank").cast("int"), "product_name", "category", "source_company",
                    "total_revenue_inr")


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Company x category totals with company subtotals and a grand total (ROLLUP)."""
    df = silver.where(F.col("category").isNotNull() & F.col("source_company").isNotNull())
    r = df.rollup("source_company", "category").agg(
        orders_count().alias("total_orders"), revenue_sum().alias("total_revenue_inr"),
        F.grouping_id("source_company", "category").alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return r.select(level.alias("level"), "source_company", "category", "total_orders", "total_revenue_inr")


def product_first_seen_month(silver: DataFrame) -> DataFrame:
    d = dated(silver).where(F.col("product_name").isNotNull() & F.col("source_company").isNotNull())
    return d.groupBy("source_company", "product_name").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count_distinct("month").alias("active_months"), orders_count().alias("total_orders"))


def unknown_region_share_by_month(silver: DataFrame) -> DataFrame:
    d = bucketed(silver).where(F.col("source_company").isNotNull())
    t = d.groupBy("month", "source_company").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("region") == "Unknown").alias("unknown_rows"))
    return t.withColumn("unknown_pct", percent_of("unknown_rows", "rows"))


def negative_quantity_lines(silver: DataFrame) -> DataFrame:
    d = bucketed(silver).where((F.col("quantity") <= 0) & F.col("source_company").isNotNull())
    return d.groupBy("month", "source_company").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("quantity") == 0).alias("zero_lines"),
        units_sum().alias("units"), revenue_sum().alias("total_revenue_inr"))


def orders_without_price(silver: DataFrame) -> DataFrame:
    d = bucketed(silver).where(F.col("source_company").isNotNull())
    t = d.groupBy("month", "source_company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("unit_price_inr").isNull()).alias("unpriced_rows"),
        F.coalesce(F.sum(F.when(F.col("unit_price_inr").isNull(), F.col("quantity"))), F.lit(0)).cast("long")
        .alias("unpriced_units"))
    return t.withColumn("unpriced_pct", percent_of("unpriced_rows", "rows"))


def product_price_spread(silver: DataFrame) -> DataFrame:
    d = silver.where(F.col("product_name").isNotNull() & F.col("unit_price_inr").isNotNull()
                     & F.col("source_company").isNotNull())
    t = d.groupBy("source_company", "product_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("unit_price_inr").alias("min_price"),
        F.max("unit_price_inr").alias("max_price"), F.count_distinct("unit_price_inr").alias("distinct_prices"),
        F.avg("unit_price_inr").alias("avg_price"))
    return t.withColumn("spread_ratio", F.when(F.col("min_price") > 0, F.col("max_price") / F.col("min_price")))


def revenue_reconciliation(silver: DataFrame, summaries: dict[str, DataFrame]) -> DataFrame:
    """Per summary table, its order and revenue sums against silver's; ``matches`` when both agree."""
    base = silver.agg(F.count("order_id").alias("silver_orders"),
                      revenue_sum().alias("silver_revenue"))
    parts = []
    for name, df in summaries.items():
        orders = "num_orders" if "num_orders" in df.columns else "total_orders"
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.coalesce(F.sum(orders), F.lit(0)).cast("long").alias("table_orders"),
                            # summed exactly as decimals, like silver's revenue
                            F.coalesce(F.sum(F.col("total_revenue_inr").cast("decimal(28,2)")), F.lit(0))
                            .cast("double").alias("table_revenue")))
    tables = parts[0]
    for p in parts[1:]:
        tables = tables.unionByName(p)
    j = attach_one_row(tables, base)
    return j.select("table_name", "table_orders", "table_revenue", "silver_orders", "silver_revenue",
                    ((F.col("table_orders") == F.col("silver_orders"))
                     & (F.col("table_revenue") == F.col("silver_revenue"))).alias("matches"))

