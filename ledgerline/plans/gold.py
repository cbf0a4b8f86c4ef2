"""Silver to gold: the six summary tables.

Each builder is a pure ``DataFrame -> DataFrame`` over silver rows. For the
summary job, ``summary_sets`` computes all six groupings from a single scan
with GROUPING SETS (one ``Expand``, one partial aggregate, one shuffle); the
six tables are then cut from that small result, which is materialized once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_bucket
from ledgerline.operators.aggregates import grouped_totals, orders_count, revenue_sum, share_within, units_sum, \
    with_avg_order_value
from ledgerline.operators.ranking import sort_summary, top_k

TOP_N = 15

GOLD_TABLES = (
    "monthly_revenue", "category_performance", "region_performance",
    "company_comparison", "payment_mode_summary", "top_products",
)

PRODUCT_KEYS = ("product_name", "category", "source_company")


def with_month(silver: DataFrame) -> DataFrame:
    return silver.withColumn("month", month_bucket("order_date"))


def monthly_from_totals(t: DataFrame) -> DataFrame:
    return with_avg_order_value(t).select("month", "total_orders", "total_revenue_inr", "avg_order_value_inr")


def category_from_totals(t: DataFrame) -> DataFrame:
    t = with_avg_order_value(t, orders="num_orders")
    return t.select("category", "total_units_sold", "total_revenue_inr", "num_orders", "avg_order_value_inr")


def region_from_totals(t: DataFrame) -> DataFrame:
    return t.select("region", "total_orders", "total_revenue_inr")


def company_from_totals(t: DataFrame) -> DataFrame:
    return with_avg_order_value(t).select("source_company", "total_orders", "total_units_sold",
                                          "total_revenue_inr", "avg_order_value_inr")


def payment_from_totals(t: DataFrame) -> DataFrame:
    t = share_within(t, "total_revenue_inr", "pct_of_total_revenue")
    return t.select("payment_mode", "total_orders", "total_revenue_inr", "pct_of_total_revenue")


def top_from_totals(t: DataFrame, top_n: int = TOP_N) -> DataFrame:
    t = t.select(*PRODUCT_KEYS, "total_units_sold", "total_revenue_inr")
    return top_k(t, top_n, "total_revenue_inr", PRODUCT_KEYS)


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per month, undated rows under 'NaT'; month order."""
    t = grouped_totals(with_month(silver), ["month"])
    return monthly_from_totals(t).orderBy("month")


def category_performance(silver: DataFrame) -> DataFrame:
    """Units, revenue, orders and average order value per category; revenue descending."""
    t = grouped_totals(silver, ["category"], orders="num_orders", units="total_units_sold")
    return sort_summary(category_from_totals(t), "total_revenue_inr", ["category"])


def region_performance(silver: DataFrame) -> DataFrame:
    """Orders and revenue per region, 'Unknown' included; revenue descending."""
    t = grouped_totals(silver, ["region"])
    return sort_summary(region_from_totals(t), "total_revenue_inr", ["region"])


def company_comparison(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue and average order value per company; company order."""
    t = grouped_totals(silver, ["source_company"], units="total_units_sold")
    return company_from_totals(t).orderBy("source_company")


def payment_mode_summary(silver: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share per payment mode; revenue descending."""
    t = grouped_totals(silver, ["payment_mode"])
    return sort_summary(payment_from_totals(t), "total_revenue_inr", ["payment_mode"])


def product_totals(silver: DataFrame) -> DataFrame:
    """Orders, units and revenue for every (product, category, company) with no null key."""
    return grouped_totals(silver, PRODUCT_KEYS, units="total_units_sold").select(
        *PRODUCT_KEYS, "total_orders", "total_units_sold", "total_revenue_inr")


def top_products(silver: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` products by revenue; ties by name, category, company; no tie extension."""
    return top_from_totals(product_totals(silver), top_n)


# Grouping sets of the summary job, in the order of GOLD_TABLES (top_products
# is cut from the product grouping).
_SET_KEYS = {
    "monthly_revenue": ("month",),
    "category_performance": ("category",),
    "region_performance": ("region",),
    "company_comparison": ("source_company",),
    "payment_mode_summary": ("payment_mode",),
    "top_products": PRODUCT_KEYS,
}
_ALL_KEYS = ("month", "category", "region", "source_company", "payment_mode", "product_name")


def summary_sets(silver: DataFrame) -> DataFrame:
    """All six groupings in one aggregate, tagged by ``grouping_set`` (a GOLD_TABLES name).

    Output columns: grouping_set, the six key columns (null where not part of
    the set), total_orders, total_units_sold, total_revenue_inr. Rows whose own
    keys contain a null are left out, as in every summary.
    """
    df = with_month(silver).select(*_ALL_KEYS, "order_id", "quantity", "line_total_inr")
    sets = [list(_SET_KEYS[name]) for name in GOLD_TABLES]
    agg = df.groupingSets(sets, *_ALL_KEYS).agg(
        orders_count().alias("total_orders"),
        units_sum().alias("total_units_sold"),
        revenue_sum().alias("total_revenue_inr"),
        F.grouping_id(*_ALL_KEYS).alias("_gid"),
    )
    tag = None
    for name in GOLD_TABLES:
        keys = _SET_KEYS[name]
        gid = sum(1 << (len(_ALL_KEYS) - 1 - i) for i, k in enumerate(_ALL_KEYS) if k not in keys)
        matches = F.col("_gid") == gid
        for k in keys:
            matches = matches & F.col(k).isNotNull()
        tag = F.when(matches, F.lit(name)) if tag is None else tag.when(matches, F.lit(name))
    return agg.withColumn("grouping_set", tag).where(F.col("grouping_set").isNotNull()).drop("_gid")


def gold_from_sets(sets: DataFrame, name: str, top_n: int = TOP_N) -> DataFrame:
    """Cut one summary table out of ``summary_sets`` output."""
    t = sets.where(F.col("grouping_set") == name)
    if name == "monthly_revenue":
        return monthly_from_totals(t).orderBy("month")
    if name == "category_performance":
        return sort_summary(category_from_totals(t.withColumnRenamed("total_orders", "num_orders")),
                            "total_revenue_inr", ["category"])
    if name == "region_performance":
        return sort_summary(region_from_totals(t), "total_revenue_inr", ["region"])
    if name == "company_comparison":
        return company_from_totals(t).orderBy("source_company")
    if name == "payment_mode_summary":
        return sort_summary(payment_from_totals(t), "total_revenue_inr", ["payment_mode"])
    if name == "top_products":
        return top_from_totals(t, top_n)
    raise ValueError(f"unknown summary table {name!r}")


GOLD_BUILDERS = {
    "monthly_revenue": monthly_revenue,
    "category_performance": category_performance,
    "region_performance": region_performance,
    "company_comparison": company_comparison,
    "payment_mode_summary": payment_mode_summary,
    "top_products": top_products,
}
