"""Least-squares revenue trend per category, fitted with aggregates.

Points are (t, y): t counts months from January 2023, y is a category's
revenue in that month. The fit is two passes of grouped sums over the small
monthly series (means first, then centered cross products), which is the
numerically stable form of ordinary least squares; nothing leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index


def category_month_points(silver: DataFrame) -> DataFrame:
    d = silver.where(F.col("category").isNotNull() & F.col("order_date").isNotNull())
    return d.groupBy("category", month_index("order_date").alias("t")).agg(
        F.coalesce(F.sum("line_total_inr"), F.lit(0)).cast("double").alias("y"))


def fit_lines(points: DataFrame, group: str = "category") -> DataFrame:
    """Per group: n_months, slope, intercept and forecast_next (null below two points)."""
    means = points.groupBy(group).agg(F.count(F.lit(1)).alias("n_months"), F.avg("t").alias("_tm"),
                                      F.avg("y").alias("_ym"), F.max("t").alias("_tmax"))
    centered = points.join(means, group)
    sums = centered.groupBy(group, "n_months", "_tm", "_ym", "_tmax").agg(
        F.sum((F.col("t") - F.col("_tm")) * (F.col("y") - F.col("_ym"))).alias("_sxy"),
        F.sum((F.col("t") - F.col("_tm")) * (F.col("t") - F.col("_tm"))).alias("_sxx"))
    ok = (F.col("n_months") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", F.when(ok, F.col("_ym") - F.col("slope") * F.col("_tm")))
    return fitted.select(group, "n_months", "slope", "intercept",
                         (F.col("intercept") + F.col("slope") * (F.col("_tmax") + 1)).alias("forecast_next"))


def category_revenue_trend_fit(silver: DataFrame) -> DataFrame:
    return fit_lines(category_month_points(silver))
