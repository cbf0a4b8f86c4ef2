"""Reports over the published warehouse, and answering logged report requests.

Single reports read one published table and order it. Requests are answered
in bulk: the request log is a DataFrame, and each parametrized report is an
equi-join of the requests against a published table, so parameters are only
ever data (a category holding quotes is just text) and no SQL is assembled
from user input. ``run_report`` answers a single call with its parameters.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.lookup import bounded_broadcast
from ledgerline.operators.ranking import sort_summary
from ledgerline.plans.gold import PRODUCT_KEYS, TOP_N

log = logging.getLogger(__name__)

Tables = Callable[[str], DataFrame]

DEFAULT_LIMIT = TOP_N
STATIC_REPORTS = {
    "categories": "category_performance",
    "regions": "region_performance",
    "companies": "company_comparison",
    "payment_modes": "payment_mode_summary",
}
KNOWN_REPORTS = ("overview", "monthly", *STATIC_REPORTS, "top_products")


def report_overview(silver: DataFrame) -> DataFrame:
    """Headline figures: all rows, rounded revenue (null when none), date range, companies, categories."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("line_total_inr"), 2).cast("double").alias("total_revenue_inr"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("source_company").alias("num_companies"),
        F.count_distinct("category").alias("num_categories"),
    )


def report_monthly(tables: Tables) -> DataFrame:
    return tables("monthly_revenue").orderBy("month")


def report_categories(tables: Tables) -> DataFrame:
    return sort_summary(tables("category_performance"), "total_revenue_inr", ["category"])


def report_regions(tables: Tables) -> DataFrame:
    return sort_summary(tables("region_performance"), "total_revenue_inr", ["region"])


def report_companies(tables: Tables) -> DataFrame:
    return tables("company_comparison").orderBy("source_company")


def report_payment_modes(tables: Tables) -> DataFrame:
    return sort_summary(tables("payment_mode_summary"), "total_revenue_inr", ["payment_mode"])


def report_valid_categories(tables: Tables) -> DataFrame:
    return tables("top_products").where(F.col("category").isNotNull()).select("category").distinct().orderBy(
        "category")


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def report_one_month(tables: Tables, requests: DataFrame) -> DataFrame:
    """Every 'monthly' request: the requested month's row (exact text), or all months when none is given.

    A request naming a month is an equi-join on month. A request without one
    takes every row of the monthly table; that table has one row per calendar
    month present, a bound checked before it is broadcast.
    """
    monthly = tables("monthly_revenue")
    cols = ["request_id", "month", "total_orders", "total_revenue_inr", "avg_order_value_inr"]
    reqs = requests.where(F.col("report") == "monthly").select("request_id", F.col("month").alias("wanted"))
    one = reqs.where(~_blank("wanted")).join(monthly, F.col("wanted") == F.col("month")).select(*cols)
    every = reqs.where(_blank("wanted")).withColumn("_all", F.lit(0)).join(
        bounded_broadcast(monthly.withColumn("_all", F.lit(0))), "_all").select(*cols)
    return one.unionByName(every)


def _top_list(tables: Tables) -> DataFrame:
    """The stored top list with its 1-based position in list order (at most TOP_N rows)."""
    top = tables("top_products")
    w = Window.orderBy(F.desc("total_revenue_inr"), *[F.asc(k) for k in PRODUCT_KEYS])
    return top.withColumn("list_position", F.row_number().over(w))


def _top_requests(requests: DataFrame, filtered: bool) -> DataFrame:
    reqs = requests.where(F.col("report") == "top_products")
    reqs = reqs.where(~_blank("category") if filtered else _blank("category"))
    n = F.coalesce(F.col("limit_n"), F.lit(DEFAULT_LIMIT))
    return reqs.select("request_id", "category", n.alias("n")).where(F.col("n") > 0)


TOP_COLUMNS = ["request_id", "position", *PRODUCT_KEYS, "total_units_sold", "total_revenue_inr"]


def report_top_products(tables: Tables, requests: DataFrame) -> DataFrame:
    """Unfiltered top-products requests: the first N rows of the stored list (N > 15 gives 15)."""
    reqs = _top_requests(requests, filtered=False)
    top = _top_list(tables)
    wanted = reqs.select("request_id", F.explode(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(TOP_N))))
                         .alias("list_position"))
    j = wanted.join(F.broadcast(top), "list_position")
    return j.select("request_id", F.col("list_position").cast("int").alias("position"), *PRODUCT_KEYS,
                    "total_units_sold", "total_revenue_inr")


def report_top_in_category(tables: Tables, requests: DataFrame) -> DataFrame:
    """Category-filtered requests: stored top list filtered by exact category, then its first N rows."""
    reqs = _top_requests(requests, filtered=True).withColumnRenamed("category", "wanted")
    top = _top_list(tables)
    j = reqs.join(F.broadcast(top), F.col("wanted") == F.col("category"))
    w = Window.partitionBy("request_id").orderBy("list_position")
    j = j.withColumn("position", F.row_number().over(w)).where(F.col("position") <= F.col("n"))
    return j.select("request_id", F.col("position").cast("int"), *PRODUCT_KEYS, "total_units_sold",
                    "total_revenue_inr")


def report_request_dispatch(tables: Tables, requests: DataFrame) -> DataFrame:
    """One outcome row per request: status 'ok', 'empty' or 'error', and the rows its report returns."""
    per_request = (report_one_month(tables, requests).select("request_id")
                   .unionByName(report_top_products(tables, requests).select("request_id"))
                   .unionByName(report_top_in_category(tables, requests).select("request_id"))
                   .groupBy("request_id").agg(F.count(F.lit(1)).alias("_req_rows")))
    sizes = [tables(t).agg(F.lit(r).alias("report"), F.count(F.lit(1)).alias("_static_rows"))
             for r, t in STATIC_REPORTS.items()]
    sizes.append(tables("unified_sales").limit(1).agg(F.lit("overview").alias("report"),
                                                      F.lit(1).cast("long").alias("_static_rows")))
    static = sizes[0]
    for s in sizes[1:]:
        static = static.unionByName(s)
    j = requests.join(F.broadcast(static), "report", "left").join(per_request, "request_id", "left")
    known = F.col("report").isin(*KNOWN_REPORTS)
    bad_limit = (F.col("report") == "top_products") & (F.coalesce(F.col("limit_n"), F.lit(DEFAULT_LIMIT)) <= 0)
    rows = F.coalesce(F.col("_static_rows"), F.col("_req_rows"), F.lit(0)).cast("long")
    error = ~known | bad_limit
    status = F.when(error, "error").when(rows == 0, "empty").otherwise("ok")
    return j.select("request_id", "report", status.alias("status"),
                    F.when(error, F.lit(0).cast("long")).otherwise(rows).alias("row_count"))



def run_report(tables: Tables, report: str, month: str | None = None, category: str | None = None, limit: int | None = None) -> DataFrame:
    """One report by name, with a leading ``position`` from 1 in the report's order.

    ``month`` limits the monthly report; ``category`` and ``limit`` (15 unless given) limit the top products.
    A month or category that matches nothing gives no rows, and for a category the valid ones are logged.
    An unknown report or a limit below 1 is an error.
    """
    if report not in KNOWN_REPORTS:
        raise ValueError(f"unknown report {report!r}; reports are {', '.join(KNOWN_REPORTS)}")
    if limit is not None and limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    if report == "overview":
        return report_overview(tables("unified_sales")).select(F.lit(1).alias("position"), "*")
    if report == "top_products":
        top = _top_list(tables)
        if category:
            top = top.where(F.col("category") == category)
            if top.isEmpty():
                valid = [r.category for r in report_valid_categories(tables).collect()]
                log.warning("no top product is in category %r; valid categories are %s", category, ", ".join(valid))
        order = [F.col("list_position")]
    elif report == "monthly":
        top, order = tables("monthly_revenue"), [F.col("month")]
        if month:
            top = top.where(F.col("month") == month)
    else:
        top = tables(STATIC_REPORTS[report])
        order = [F.col("source_company")] if report == "companies" else [F.desc("total_revenue_inr"), F.asc(top.columns[0])]
    # Summary tables have a row per month, category, region, company or payment mode, or fifteen rows.
    numbered = top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*").drop("list_position")
    return numbered.where(F.col("position") <= (limit or DEFAULT_LIMIT)) if report == "top_products" else numbered
