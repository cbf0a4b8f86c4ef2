"""Jobs without reference SQL, tested against brute force, exact counts or held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import matching
from ledgerline.plans.runs import sales_run


def test_heavy_hitters_and_distinct_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    silver = sales_run(spark, folder).silver()
    n = silver.count()
    exact = {(r[0], r[1]): r[2] for r in silver.where(F.col("product_name").isNotNull())
             .groupBy("source_company", "product_name").count().collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_products(spark, folder).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got
    distinct = jobs.approx_distinct_products_by_month(spark, folder)
    truth = {r[0]: r[1] for r in silver.withColumn("m", F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("NaT")))
             .groupBy("m").agg(F.count_distinct("product_name")).collect()}
    for r in distinct.collect():
        assert abs(r.approx_distinct_products - truth[r.month]) <= 0.05 * truth[r.month]


def test_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    silver = sales_run(spark, folder).silver()
    values = {}
    for r in silver.where(F.col("category").isNotNull() & F.col("line_total_inr").isNotNull()).select(
            "category", F.col("line_total_inr").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_line_total_quantiles(spark, folder).collect():
        v = sorted(values[r.category])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_trend_fit_equals_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    silver = sales_run(spark, folder).silver()
    pts = silver.where(F.col("category").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "category", ((F.year("order_date") - 2023) * 12 + F.month("order_date") - 1).alias("t")).agg(
        F.sum("line_total_inr").cast("double").alias("y")).collect()
    by = {}
    for r in pts:
        by.setdefault(r.category, []).append((r.t, r.y))
    for r in jobs.category_revenue_trend_fit(spark, folder).collect():
        p = by[r.category]
        if len(p) < 2:
            assert r.slope is None
            continue
        slope, intercept = np.polyfit([t for t, _ in p], [y for _, y in p], 1)
        assert np.isclose(r.slope, slope, rtol=1e-6, atol=1e-6)
        assert np.isclose(r.forecast_next, intercept + slope * (max(t for t, _ in p) + 1), rtol=1e-6, atol=1e-3)


def test_product_matching_equals_brute_force(spark):
    # Made-up catalogue names: brand, item, size, with the usual noise.
    names = [("Company A", "Tarvo Leaf Tea 250g"), ("Company B", "Fennow Leaf Tea 0.25kg"),
             ("Company A", "Pellin – Filter Coffee 1L (x)"), ("Company B", " Yaduri Filter Coffee 1000ml\t"),
             ("Company B", "Yaduri Filter Coffee 500ml"), ("Company A", "NA")]
    df = spark.createDataFrame(names, "source_company string, product_name string")
    keys = {r.product_name: r.product_key for r in matching.match_products(df).collect()}
    assert keys["Tarvo Leaf Tea 250g"] == keys["Fennow Leaf Tea 0.25kg"] is not None
    assert keys["Pellin – Filter Coffee 1L (x)"] == keys[" Yaduri Filter Coffee 1000ml\t"]
    assert keys["Yaduri Filter Coffee 500ml"] != keys[" Yaduri Filter Coffee 1000ml\t"]
    assert keys["NA"] is None
