"""Daily revenue by order date that closes each day after a lateness allowance.

Cleaned rows of both feeds are stamped with their order date. The watermark
trails the latest one by ``allowance``; once it passes a day's end the day is
written for good, and rows that arrive for it later are dropped. A replayed
row counts once. No line can be sold after it was received, so a row dated
later is stamped with its arrival: one mistyped year then closes no day early,
and the row counts once its own date has closed.

Keep-first is not applied: a closed day cannot be revised. ``SilverStream``
keeps the revisable table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import utc_date
from ledgerline.operators.aggregates import attach_one_row, revenue_sum
from ledgerline.plans.silver import line_total
from ledgerline.sources.silver_table import read_or_empty
from ledgerline.streaming.feeds import annotated_stream, start

DEFAULT_ALLOWANCE = "7 days"

DAILY = T.StructType([
    T.StructField("closed", T.DateType()), T.StructField("order_date", T.DateType()), T.StructField("orders", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("revenue", T.DecimalType(28, 2)),
])


def daily_revenue_closing(rows: DataFrame, allowance: str = DEFAULT_ALLOWANCE) -> DataFrame:
    """Sums per closed day and order date from annotated rows; they differ only for rows dated after their arrival."""
    dated = rows.where("kept and order_date is not null").select(
        "source_rank", "ingest_seq", "order_id", "order_date", "quantity", line_total().alias("line_total_inr"),
        F.least("order_date", utc_date("received_at")).cast("timestamp").alias("event_time"))
    once = dated.withWatermark("event_time", allowance).dropDuplicates(["source_rank", "ingest_seq", "event_time"])
    daily = once.groupBy(F.window("event_time", "1 day"), "order_date").agg(
        F.count("order_id").alias("orders"), F.sum("quantity").alias("units"), F.sum("line_total_inr").alias("revenue"))
    return daily.select(F.to_date("window.start").alias("closed"), "order_date", "orders", "units", "revenue")


class ClosingDailyRevenue:
    def __init__(self, spark: SparkSession, store: str, checkpoint: str, allowance: str = DEFAULT_ALLOWANCE):
        self.spark = spark
        self.store = store.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.allowance = allowance

    def start(self, feed_a: DataFrame, feed_b: DataFrame, department_map: DataFrame, region_map: DataFrame,
              available_now: bool = True) -> StreamingQuery:
        daily = daily_revenue_closing(annotated_stream(feed_a, feed_b, department_map, region_map), self.allowance)
        return start(daily.writeStream.outputMode("append").format("parquet").option("path", f"{self.store}/daily")
                     .option("checkpointLocation", self.checkpoint), available_now)

    def closed_days(self) -> DataFrame:
        """(order_date, total_orders, total_units_sold, total_revenue_inr) of every day that is closed."""
        daily = read_or_empty(self.spark, f"{self.store}/daily", DAILY)
        closed = attach_one_row(daily, daily.agg(F.max("closed").alias("_last"))).where(F.col("order_date") <= F.col("_last"))
        return closed.groupBy("order_date").agg(
            F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units_sold"),
            revenue_sum("revenue").alias("total_revenue_inr"))
