"""Reports and audits without reference SQL of their own, against plain Python over the collected tables."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from compare import diff_rows, duckdb_rows
from ledgerline import jobs, reference_sql
from ledgerline.functions.text import NA_TOKENS
from ledgerline.sources.feeds import FEEDS

REPORTS = {  # report: (the summary it shows, column it is ordered by, highest first)
    "report_monthly": ("monthly_revenue", "month", False),
    "report_categories": ("category_performance", "total_revenue_inr", True),
    "report_regions": ("region_performance", "total_revenue_inr", True),
    "report_companies": ("company_comparison", "source_company", False),
    "report_payment_modes": ("payment_mode_summary", "total_revenue_inr", True),
}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("report", REPORTS)
def test_report_shows_its_summary_in_order(spark, folder, report):
    summary, by, falling = REPORTS[report]
    df = getattr(jobs, report)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(folder, reference_sql.all_queries()[summary], df.columns)
    assert diff_rows(got, want, {i for i, (_, t) in enumerate(df.dtypes) if t == "double"}) is None
    at = df.columns.index(by)
    assert [r[at] for r in got] == sorted((r[at] for r in got), reverse=falling)


def test_every_request_gets_the_outcome_of_its_report(spark, folder):
    months = [r.month for r in jobs.monthly_revenue(spark, folder).collect()]
    top = [r.category for r in jobs.top_products(spark, folder).collect()]
    whole = {name: getattr(jobs, f"report_{name}")(spark, folder).count()
             for name in ("overview", "categories", "regions", "companies", "payment_modes")}

    def outcome(r):
        if r.report in whole:
            n = whole[r.report]
        elif r.report == "monthly":
            n = sum(m == r.month for m in months) if r.month else len(months)
        elif r.report == "top_products" and (r.limit_n is None or r.limit_n > 0):
            found = sum(c == r.category for c in top) if r.category else len(top)
            n = min(found, 15 if r.limit_n is None else r.limit_n)
        else:
            return "error", 0
        return ("ok" if n else "empty"), n

    requests = spark.read.parquet(f"{folder}/report_requests.parquet").collect()
    got = {r.request_id: (r.status, r.row_count) for r in jobs.report_request_dispatch(spark, folder).collect()}
    assert got == {r.request_id: outcome(r) for r in requests}
    assert {status for status, _ in got.values()} == {"ok", "empty", "error"}


def test_reconciliation_adds_up_rows_with_a_key(spark, folder):
    keys = {"monthly_revenue": None, "category_performance": "category", "region_performance": "region",
            "company_comparison": "source_company", "payment_mode_summary": "payment_mode"}
    silver = jobs.bronze_to_silver(spark, folder).collect()

    def sums(rows):
        return sum(r.order_id is not None for r in rows), round(float(sum(r.line_total_inr or 0 for r in rows)), 2)

    got = {r.table_name: (r.table_orders, round(r.table_revenue, 2), r.silver_orders, round(r.silver_revenue, 2), r.matches)
           for r in jobs.revenue_reconciliation(spark, folder).collect()}
    want = {}
    for table, key in keys.items():
        part = sums([r for r in silver if key is None or r[key] is not None])
        want[table] = (*part, *sums(silver), part == sums(silver))
    assert got == want


def test_missing_profile_follows_each_reader(spark, folder):
    want = defaultdict(tuple)
    for spec in FEEDS:
        feed = pd.read_parquet(f"{folder}/{spec.table}.parquet")
        for column in spec.business_columns:
            null = int(feed[column].isna().sum())
            token = int(feed[column].dropna().isin(["", *NA_TOKENS]).sum())
            want[spec.label, column] = (len(feed), null + (token if spec.tokens_are_missing else 0), token)
    got = {(r["source"], r["column_name"]): (r["rows"], r["missing"], r["empty_or_token"])
           for r in jobs.column_missing_profile(spark, folder).collect()}
    assert got == want
