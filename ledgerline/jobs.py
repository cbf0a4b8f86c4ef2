"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the raw feeds, vocabulary maps and report requests as
Parquet datasets (see ``ledgerline.sources.tables``). Jobs that need silver,
the summaries or the warehouse use the run of this Spark application over the
folder (``ledgerline.plans.runs.sales_run``), so silver is built and stored
once and every later job reads the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import sketches
from ledgerline.operators.classifier import named_categories, suggest_unmapped_categories
from ledgerline.operators.dedupe import ORDER_KEYS, keep_first
from ledgerline.operators.matching import match_products
from ledgerline.operators.trend import category_revenue_trend_fit as fit_category_trends
from ledgerline.plans import analytics, audits, gold, history, merchandising, reports
from ledgerline.plans import silver as silver_plans
from ledgerline.plans.runs import TABLE_ROWS_SCHEMA, sales_run
from ledgerline.sources import exports, warehouse
from ledgerline.sources.feeds import SILVER_SCHEMA
from ledgerline.sources.silver_table import SilverTable
from ledgerline.sources.tables import SourceTables, load_report_requests, load_sources
from ledgerline.sources.workspace import session_workspace


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return sales_run(spark, base).silver()


# -- cleaning steps -----------------------------------------------------------
def clean_feed_a(spark: SparkSession, base: str) -> DataFrame:
    return silver_plans.clean_feed_a(load_sources(spark, base))


def clean_feed_b(spark: SparkSession, base: str) -> DataFrame:
    return silver_plans.clean_feed_b(load_sources(spark, base))


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    return silver_plans.stacked(load_sources(spark, base))


def dedupe_keep_first(spark: SparkSession, base: str) -> DataFrame:
    return sales_run(spark, base).kept()


def parse_order_dates(spark: SparkSession, base: str) -> DataFrame:
    return audits.parse_order_dates(load_sources(spark, base))


def coerce_quantities(spark: SparkSession, base: str) -> DataFrame:
    return audits.coerce_quantities(load_sources(spark, base))


def map_category(spark: SparkSession, base: str) -> DataFrame:
    return audits.map_category(load_sources(spark, base))


def map_region(spark: SparkSession, base: str) -> DataFrame:
    return audits.map_region(load_sources(spark, base))


def trim_product_names(spark: SparkSession, base: str) -> DataFrame:
    return audits.trim_product_names(load_sources(spark, base))


def convert_unit_prices(spark: SparkSession, base: str) -> DataFrame:
    return audits.convert_unit_prices(load_sources(spark, base))


def line_totals(spark: SparkSession, base: str) -> DataFrame:
    kept = sales_run(spark, base).kept()
    return kept.select("order_id", "source_company", "quantity", "unit_price_inr",
                       silver_plans.line_total().alias("line_total_inr"))


# -- bronze to silver and its log ---------------------------------------------
def bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Run the consolidation job (store silver and its quality report); return silver in stored order."""
    stored = sales_run(spark, base).bronze_to_silver()
    return silver_plans.silver_order(stored)


def quality_counts(spark: SparkSession, base: str) -> DataFrame:
    return silver_plans.quality_counts(sales_run(spark, base).feed_counters())


def row_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    return silver_plans.row_reconciliation(run.feed_counters(), run.silver())


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    return silver_plans.duplicate_count(run.feed_counters(), run.silver())


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return sales_run(spark, base).quality_report()


def rejected_rows_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Store the raw lines cleaning drops, with their reason, beside silver; return the stored table."""
    run = sales_run(spark, base)
    run.store("quarantine", audits.rejected_rows(run.sources))
    return run.stored("quarantine")


# -- summaries ----------------------------------------------------------------
def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return gold.monthly_revenue(_silver(spark, base))


def category_performance(spark: SparkSession, base: str) -> DataFrame:
    return gold.category_performance(_silver(spark, base))


def region_performance(spark: SparkSession, base: str) -> DataFrame:
    return gold.region_performance(_silver(spark, base))


def company_comparison(spark: SparkSession, base: str) -> DataFrame:
    return gold.company_comparison(_silver(spark, base))


def payment_mode_summary(spark: SparkSession, base: str) -> DataFrame:
    return gold.payment_mode_summary(_silver(spark, base))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return gold.top_products(_silver(spark, base))


def product_totals(spark: SparkSession, base: str) -> DataFrame:
    return gold.product_totals(_silver(spark, base))


def silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    return sales_run(spark, base).silver_to_gold()


def avg_order_value(spark: SparkSession, base: str) -> DataFrame:
    return analytics.avg_order_value(_silver(spark, base))


def share_of_total(spark: SparkSession, base: str) -> DataFrame:
    return analytics.share_of_total(_silver(spark, base))


# -- analytics ----------------------------------------------------------------
def monthly_revenue_by_company(spark: SparkSession, base: str) -> DataFrame:
    return analytics.monthly_revenue_by_company(_silver(spark, base))


def region_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.region_category_revenue(_silver(spark, base))


def month_over_month_growth(spark: SparkSession, base: str) -> DataFrame:
    return analytics.month_over_month_growth(_silver(spark, base))


def rolling_three_month_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.rolling_three_month_revenue(_silver(spark, base))


def top_products_per_category(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_products_per_category(_silver(spark, base))


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    return analytics.revenue_rollup(_silver(spark, base))


def payment_mix_by_region(spark: SparkSession, base: str) -> DataFrame:
    return analytics.payment_mix_by_region(_silver(spark, base))


def company_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.company_share_by_month(_silver(spark, base))


def product_first_seen_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.product_first_seen_month(_silver(spark, base))


def weekday_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.weekday_revenue(_silver(spark, base))


def category_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.category_monthly_revenue(_silver(spark, base))


def top_products_by_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_products_by_month(_silver(spark, base))


def unknown_region_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.unknown_region_share_by_month(_silver(spark, base))


def payment_mode_trend(spark: SparkSession, base: str) -> DataFrame:
    return analytics.payment_mode_trend(_silver(spark, base))


def region_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.region_monthly_revenue(_silver(spark, base))


def negative_quantity_lines(spark: SparkSession, base: str) -> DataFrame:
    return analytics.negative_quantity_lines(_silver(spark, base))


def orders_without_price(spark: SparkSession, base: str) -> DataFrame:
    return analytics.orders_without_price(_silver(spark, base))


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_revenue(_silver(spark, base))


def product_price_spread(spark: SparkSession, base: str) -> DataFrame:
    return analytics.product_price_spread(_silver(spark, base))


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    names = ("monthly_revenue", "category_performance", "region_performance", "company_comparison",
             "payment_mode_summary")
    return analytics.revenue_reconciliation(run.silver(), {n: run.gold(n) for n in names})


# -- merchandising ------------------------------------------------------------
def company_price_gap(spark: SparkSession, base: str) -> DataFrame:
    return merchandising.company_price_gap(sales_run(spark, base).silver_rows())


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    run, sources = sales_run(spark, base), load_sources(spark, base)
    run.store("order_products", merchandising.order_products(silver_plans.stacked(sources), sources.tasks()))
    return merchandising.products_bought_together(run.stored("order_products"))


def product_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    run.store("monthly_units", merchandising.monthly_units(run.silver()))
    return merchandising.product_demand_forecast(run.stored("monthly_units"))


def revenue_bridge(spark: SparkSession, base: str) -> DataFrame:
    return merchandising.revenue_bridge(_silver(spark, base))


def regional_sales_gaps(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    return merchandising.regional_sales_gaps(run.silver(), run.sources.region_map)


# -- history ------------------------------------------------------------------
def revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    return history.revenue_restatement(load_sources(spark, base))


def order_line_history(spark: SparkSession, base: str) -> DataFrame:
    """Store the versions of every order line; return the stored table."""
    run = sales_run(spark, base)
    run.store("order_line_history", history.order_line_history(run.sources))
    return run.stored("order_line_history")


# -- audits -------------------------------------------------------------------
def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    return audits.late_arrival_profile(load_sources(spark, base))


def exact_replay_count(spark: SparkSession, base: str) -> DataFrame:
    return audits.exact_replay_count(load_sources(spark, base))


def cross_feed_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    return audits.cross_feed_id_collisions(load_sources(spark, base))


def conflicting_resends(spark: SparkSession, base: str) -> DataFrame:
    return audits.conflicting_resends(load_sources(spark, base))


def unmapped_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return audits.unmapped_vocabulary(load_sources(spark, base))


def column_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return audits.column_missing_profile(load_sources(spark, base))


def duplicate_order_audit(spark: SparkSession, base: str) -> DataFrame:
    lines = silver_plans.stacked(load_sources(spark, base))
    return audits.duplicate_order_audit(lines, keep_first(lines.select("order_id", "source_company", *ORDER_KEYS)))


def dedupe_line_loss(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    return audits.dedupe_line_loss(silver_plans.stacked(run.sources), run.kept())


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    sources = load_sources(spark, base)
    return audits.basket_size_distribution(silver_plans.stacked(sources), sources.tasks())


# -- warehouse and reports ----------------------------------------------------
def publish_warehouse(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    run.silver()
    run.gold(gold.GOLD_TABLES[0])
    return run.publish()


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    return sales_run(spark, base).full_refresh()


def scan_published(spark: SparkSession, base: str) -> DataFrame:
    """Read back every published table by name; row counts of what reading returns."""
    run = sales_run(spark, base)
    run.ensure_published()
    rows = [(name, run.published(name).count()) for name in warehouse.PUBLISHED_TABLES]
    return spark.createDataFrame(rows, TABLE_ROWS_SCHEMA)


def _tables(spark: SparkSession, base: str):
    """Table reader over the published warehouse; publishes this run first if it has not been."""
    run = sales_run(spark, base)
    run.ensure_published()
    return run.published


def report_overview(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_overview(_tables(spark, base)(warehouse.SILVER_TABLE))


def report_monthly(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_monthly(_tables(spark, base))


def report_categories(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_categories(_tables(spark, base))


def report_regions(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_regions(_tables(spark, base))


def report_companies(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_companies(_tables(spark, base))


def report_payment_modes(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_payment_modes(_tables(spark, base))


def report_valid_categories(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_valid_categories(_tables(spark, base))


def report_one_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_one_month(_tables(spark, base), load_report_requests(spark, base))


def report_top_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_top_products(_tables(spark, base), load_report_requests(spark, base))


def report_top_in_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_top_in_category(_tables(spark, base), load_report_requests(spark, base))


def report_request_dispatch(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_request_dispatch(_tables(spark, base), load_report_requests(spark, base))


def export_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export silver and the six summaries as headered CSV folders; row counts read back from the files."""
    run = sales_run(spark, base)
    tables = {warehouse.SILVER_TABLE: run.silver()}
    tables.update({name: run.gold(name) for name in gold.GOLD_TABLES})
    return exports.export_tables(spark, tables, f"{run.folder}/exports", run.ws)


def scan_silver(spark: SparkSession, base: str) -> DataFrame:
    """Reload silver from its CSV export with the silver schema."""
    run = sales_run(spark, base)
    path = exports.write_csv(run.ws, run.silver(), f"{run.folder}/silver_csv")
    return exports.read_csv_table(spark, path, SILVER_SCHEMA)


# -- incremental --------------------------------------------------------------
# 2024-01-01 00:00:00 UTC in microseconds since the epoch, so the cutoff does
# not depend on the session time zone.
MERGE_CUTOFF_MICROS = 1_704_067_200_000_000


def silver_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Load silver from rows received before 2024-01-01 UTC, then merge the later rows in (twice: idempotent)."""
    src = load_sources(spark, base)
    arrived = F.unix_micros("received_at")
    table = SilverTable(spark, session_workspace(spark).path("merged", uuid.uuid4().hex))
    table.merge(silver_plans.stacked(load_sources_subset(src, arrived < MERGE_CUTOFF_MICROS)))
    later = silver_plans.stacked(load_sources_subset(src, arrived >= MERGE_CUTOFF_MICROS))
    for _ in range(2):
        table.merge(later)
    return table.silver()


def load_sources_subset(src: SourceTables, cond) -> SourceTables:
    """The same sources with both feeds restricted by ``cond``."""
    from dataclasses import replace

    return replace(src, feed_a=src.feed_a.where(cond), feed_b=src.feed_b.where(cond))


# -- approximate and learned -------------------------------------------------
def approx_distinct_products_by_month(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_products_by_month(sales_run(spark, base).silver_rows())


def approx_line_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_line_total_quantiles(_silver(spark, base))


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return sketches.heavy_hitter_products(_silver(spark, base))


def category_revenue_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    return fit_category_trends(_silver(spark, base))


def unmapped_department_classifier(spark: SparkSession, base: str) -> DataFrame:
    run = sales_run(spark, base)
    if not run.has("named_categories"):
        run.store("named_categories", named_categories(run.silver()))
    return suggest_unmapped_categories(run.stored("named_categories"))


def product_matching_across_feeds(spark: SparkSession, base: str) -> DataFrame:
    return match_products(audits.product_names(load_sources(spark, base)), "rows")
