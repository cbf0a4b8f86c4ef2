"""Hand-built feeds covering the cleaning and keep-first edge cases, with expected silver."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_feed_date
from ledgerline.functions.numbers import parse_number, r1, r2, truncate_to_long
from ledgerline.functions.text import null_if_missing, strip_unicode
from ledgerline.plans import gold
from ledgerline.plans import silver as sp
from ledgerline.sources.feeds import FEED_A, FEED_B
from ledgerline.sources.tables import SourceTables

TS = dt.datetime(2023, 3, 1, 12, 0, 0)

# Invented order lines for the test, with deliberate defects.
A_ROWS = [
    ("A-1", "2023-01-05", " Tea ", "Beverages ", "2", "10.00", "North Zone", "Cash"),
    ("A-2", "2023-01-20", "Rice", "Staples", "3.7", "1.015", "", "Card"),
    ("A-3", "bad", "Rice", "Staples", "", "5.00", "", "Cash"),
    ("A-4", "2023-02-30", "Tea", "Beverages", "1", "20.00", "Central", "UPI"),
    ("A-5", "2023-2-1", "Soap", "NA", "4", "2.50", "South Zone", ""),
    ("A-6", "2023-02-10", "Rice", "Staples", "5", "", "East Zone", "Cash"),
    ("A-1", "2023-03-01", "Tea", "Beverages", "9", "99.00", "West Zone", "Cash"),
]
B_ROWS = [
    ("A-2", "07-01-2023", "Oil", "Cooking Oils", "1", "1.0", "North", "Cash"),
    ("A-3", "08-01-2023", "Oil", "Cooking Oils", "2", "0.5", "West", "UPI"),
    ("B-1", "01-02-2023", "Leash", "Pets", "1", "2.0", "Central", "Card"),
    ("B-2", "02-02-2023", "Oil", "Cooking Oils", None, "1.0", None, "Cash"),
    ("B-3", "03-02-2023", "Oil", "Cooking Oils", "-1", "1.0", None, "Credit"),
]


@pytest.fixture(scope="module")
def sources(spark):
    def feed(rows, spec):
        data = [r + (i, TS) for i, r in enumerate(rows)]
        return spark.createDataFrame(data, spec.text_schema())

    dm = spark.createDataFrame([("Cooking Oils", "Edible Oils"), ("Household", "Home Care"),
                                ("Beverages", "Beverages"), ("Personal Care", "Personal Care"),
                                ("Snacks & Confectionery", "Snacks"), ("Staples & Grains", "Staples")],
                               "department string, category string")
    rm = spark.createDataFrame([("North", "North Zone"), ("South", "South Zone"), ("East", "East Zone"),
                                ("West", "West Zone")], "sales_region string, region string")
    return SourceTables(feed(A_ROWS, FEED_A), feed(B_ROWS, FEED_B), dm, rm, "memory")


def test_silver_rows(sources):
    rows = [tuple(r) for r in sp.silver_order(sp.build_silver(sources)).collect()]
    d = dt.date
    assert rows == [
        ("A-1", d(2023, 1, 5), "Tea", "Beverages", 2, 10.0, "North Zone", "Cash", "Company A", Decimal("20.00")),
        ("A-3", d(2023, 1, 8), "Oil", "Edible Oils", 2, 41.5, "West Zone", "UPI", "Company B", Decimal("83.00")),
        ("A-2", d(2023, 1, 20), "Rice", "Staples", 3, 1.01, "Unknown", "Card", "Company A", Decimal("3.03")),
        ("A-5", d(2023, 2, 1), "Soap", None, 4, 2.5, "South Zone", None, "Company A", Decimal("10.00")),
        ("B-1", d(2023, 2, 1), "Leash", "Unmapped", 1, 166.0, "Unknown", "Card", "Company B", Decimal("166.00")),
        ("B-3", d(2023, 2, 3), "Oil", "Edible Oils", -1, 83.0, "Unknown", "Credit", "Company B", Decimal("-83.00")),
        ("A-6", d(2023, 2, 10), "Rice", "Staples", 5, None, "East Zone", "Cash", "Company A", None),
        ("A-4", None, "Tea", "Beverages", 1, 20.0, "Central", "UPI", "Company A", Decimal("20.00")),
    ]


def test_counters(sources):
    q = {(r.source, r.metric): r.value for r in sp.quality_counts(sp.feed_counters(sources)).collect()}
    assert q == {("Company A", "bad_dates"): 2, ("Company A", "missing_quantity"): 1,
                 ("Company A", "missing_region"): 1, ("Company B", "bad_dates"): 0,
                 ("Company B", "missing_quantity"): 1, ("Company B", "missing_region"): 1,
                 ("Company B", "unmapped_department"): 1}
    silver = sp.build_silver(sources)
    recon = {(r.source, r.metric): r.value for r in sp.row_reconciliation(sp.feed_counters(sources), silver).collect()}
    assert recon[("all", "duplicates_removed")] == 2 and recon[("all", "silver_rows")] == 8


def test_monthly_and_payment(sources):
    silver = sp.build_silver(sources)
    monthly = [tuple(r) for r in gold.monthly_revenue(silver).collect()]
    assert monthly == [("2023-01", 3, 106.03, 35.34), ("2023-02", 4, 93.0, 23.25), ("NaT", 1, 20.0, 20.0)]
    pay = {r.payment_mode: r.pct_of_total_revenue for r in gold.payment_mode_summary(silver).collect()}
    assert pay == {"Card": 80.9, "UPI": 49.3, "Cash": 9.6, "Credit": -39.7}
    region = {r.region: (r.total_orders, r.total_revenue_inr) for r in gold.region_performance(silver).collect()}
    assert region["East Zone"] == (1, 0.0)


def test_summary_sets_equal_builders(spark, sources):
    silver = sp.build_silver(sources)
    sets = gold.summary_sets(silver)
    for name, build in gold.GOLD_BUILDERS.items():
        assert [tuple(r) for r in gold.gold_from_sets(sets, name).collect()] == [tuple(r) for r in build(silver).collect()]


def test_scalar_functions(spark):
    # Made-up values exercising each rule.
    df = spark.createDataFrame([("1.015", " \t x y　", "2023-2-1", "30-02-2024", " 4", "inf")],
                               "p string, s string, a string, b string, q string, bad string")
    r = df.select(r2(F.col("p").cast("double")).alias("p"), strip_unicode("s").alias("s"),
                  parse_feed_date("a", "ymd").alias("a"), parse_feed_date("b", "dmy").alias("b"),
                  truncate_to_long(parse_number("q")).alias("q"), parse_number("bad").alias("bad"),
                  null_if_missing(F.lit("NA")).alias("na"), r1(F.lit(0.25)).alias("half")).first()
    assert (r.p, r.s, r.a, r.b, r.q, r.bad, r.na, r.half) == (1.01, "x y", dt.date(2023, 2, 1), None, 4, None, None, 0.2)
