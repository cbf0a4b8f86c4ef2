"""Conditions on parsed product names are checked once per name, not on every sales row."""

from pyspark.sql import functions as F

from ledgerline.operators.matching import match_products
from ledgerline.plans.merchandising import company_price_gap


def row_filters(df):
    """The filters next to the rows read, as text."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    last = max(k for k, line in enumerate(lines) if "Aggregate" in line)
    return [line for line in lines[last:] if "Filter" in line]


def sales(spark):
    name = F.concat(F.lit("Amber Tea "), (F.col("id") % 3 + 1).cast("string"), F.lit("kg"))
    return spark.range(30).select(F.when(F.col("id") % 2 == 0, "Company A").otherwise("Company B").alias("source_company"),
                                  name.alias("product_name"), F.lit(2.0).alias("unit_price_inr"))


def test_matching_parses_a_name_once(spark):
    found = match_products(sales(spark))
    assert {(r.product_key, r.companies, r.rows) for r in found.collect()} == {(f"tea|{k},000.000|g", 2, 5) for k in (1, 2, 3)}
    assert not [line for line in row_filters(found) if "regexp" in line or "RLIKE" in line]


def test_price_gap_splits_a_name_once(spark):
    found = company_price_gap(sales(spark))
    assert {(r.item, r.gap_pct) for r in found.collect()} == {(f"tea {k}kg", 0.0) for k in (1, 2, 3)}
    assert not [line for line in row_filters(found) if "split" in line]
