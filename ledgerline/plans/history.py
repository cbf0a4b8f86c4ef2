"""What was known when: revenue restated month by month, and the versions of every order line.

Both read the cleaned rows of the feeds together with their arrival times. Rows that share
``ingest_seq`` within a feed are copies and change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_bucket, utc_date
from ledgerline.functions.text import is_missing_text
from ledgerline.operators.aggregates import attach_one_row
from ledgerline.operators.cleaning import CLEAN_COLUMNS
from ledgerline.plans.silver import annotated, line_total
from ledgerline.sources.feeds import FEEDS
from ledgerline.sources.tables import SourceTables


def arrivals(sources: SourceTables) -> DataFrame:
    """Both cleaned feeds with ``source_rank`` and ``received_at``."""
    parts = [annotated(sources, spec).where("kept").select(*CLEAN_COLUMNS, "received_at", F.lit(spec.rank).alias("source_rank")) for spec in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _next_month(day: Column) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def revenue_restatement(sources: SourceTables) -> DataFrame:
    """Each month's orders and revenue as known at every month-end, and the change since the month-end before.

    Silver keeps one row per order id, and a row that arrives later may displace it. Instead of building
    silver once per month-end, each id's rows are cut down to the best of each month of arrival; where the
    best so far changes, the old row's figures are taken off its month and the new row's are added.
    """
    best = F.min(F.struct("source_rank", "ingest_seq", month_bucket("order_date").alias("month"),
                          (~is_missing_text("order_id")).cast("long").alias("orders"), F.coalesce(line_total(), F.lit(0)).alias("revenue")))
    monthly = arrivals(sources).groupBy("order_id", _next_month(utc_date("received_at")).alias("as_of")).agg(best.alias("best"))
    by_time = Window.partitionBy("order_id").orderBy("as_of")
    earlier = F.min("best").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    changes = monthly.withColumn("before", earlier).where(F.col("before").isNull() | (F.col("best") < F.col("before")))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("best").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))
    deltas = changes.select("as_of", F.inline(signed)).where("row is not null").groupBy("as_of", "row.month").agg(
        F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.col("row.orders")).alias("orders"), F.sum(F.col("sign") * F.col("row.revenue")).alias("revenue"))

    # From here on there is one row per month and month-end.
    latest = reduce(DataFrame.unionByName, [sources.feed(spec).agg(F.max("received_at").alias("latest")) for spec in FEEDS])
    last = latest.agg(_next_month(utc_date(F.max("latest"))).alias("last"))
    following = F.lead("as_of").over(Window.partitionBy("month").orderBy("as_of"))
    until = F.coalesce(F.add_months(following, -1), F.col("last"))
    so_far = Window.partitionBy("month").orderBy("as_of")
    known = attach_one_row(deltas, last).select("month", "as_of", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("rows", "orders", "revenue")])
    each = known.withColumn("as_of", F.explode(F.sequence("as_of", "until", F.expr("interval 1 month")))).where("rows > 0")
    revenue, previous = F.col("revenue").cast("decimal(28,2)"), F.lag(F.struct("as_of", "revenue")).over(so_far)
    restated = F.when(previous["as_of"] == F.add_months("as_of", -1), revenue - previous["revenue"])
    return each.select("as_of", "month", F.col("orders").alias("total_orders"), revenue.alias("total_revenue_inr"),
                       restated.cast("decimal(28,2)").alias("restated_inr"))


def order_line_history(sources: SourceTables) -> DataFrame:
    """Every version of every order line, numbered, with the time from which and until which it was valid.

    A line is a company's order id and product name; lines missing either are left out. Its rows received at
    one instant form one state, which replaces the state before it; equal successive states are one version.
    """
    line = ["source_company", "order_id", "product_name"]
    named = arrivals(sources).where(~is_missing_text("order_id") & ~is_missing_text("product_name"))
    # Dealt once by order line: copies (which are equal), states and versions all find their rows together.
    named = named.select(*line, "source_rank", "ingest_seq", "received_at", "order_date", "quantity", "unit_price_inr").repartition(*line).distinct()
    states = named.groupBy(*line, "received_at").agg(
        F.min("order_date").alias("order_date"), F.sum("quantity").alias("units"),
        F.coalesce(F.sum(line_total()), F.lit(0)).cast("decimal(28,2)").alias("revenue_inr"))
    by_time, state = Window.partitionBy(*line).orderBy("received_at"), F.struct("order_date", "units", "revenue_inr")
    # A line's first state has no state before it, and differs from that.
    versions = states.withColumn("before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("before")))
    return versions.select(*line, F.row_number().over(by_time).alias("version"), F.col("received_at").alias("valid_from"),
                           F.lead("received_at").over(by_time).alias("valid_to"), "order_date", "units", "revenue_inr")
