"""Answers for pricing, promotions and stock planning: price gaps, products bought together, demand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITESPACE_CHARS, null_if_missing
from ledgerline.operators.aggregates import attach_one_row
from ledgerline.operators.lookup import bounded_broadcast
from ledgerline.sources.feeds import FEED_A, FEED_B

FIRST_MONTH = "2023-01-01"
#: Months of sales that forecasts rest on; the last of them is held out to check the method.
MONTHS = 18
YEAR = 12


def company_price_gap(silver: DataFrame) -> DataFrame:
    """Mean unit prices of both companies for every item and pack size that both sell.

    A name's first word is its brand, the rest the item; case and spacing don't matter. Names and brands are
    aggregated first, so a name is split once and an item's rows never meet in one task.
    """
    words = F.array_remove(F.split(F.lower("product_name"), f"[{WHITESPACE_CHARS}]+"), "")
    names = silver.where("product_name is not null and unit_price_inr is not null").groupBy("source_company", "product_name").agg(
        F.sum("unit_price_inr").alias("prices"), F.count(F.lit(1)).alias("rows"))
    # Tied to the count, the condition is not checked on every row.
    priced = names.withColumn("words", words).where("if(rows > 0, size(words) > 1, false)")
    brands = priced.groupBy(
        F.array_join(F.slice("words", 2, F.size("words") - 1), " ").alias("item"), "source_company", F.get("words", F.lit(0)).alias("brand"),
    ).agg(F.sum("prices").alias("prices"), F.sum("rows").alias("rows"))
    columns = []
    for spec, side in ((FEED_A, "a"), (FEED_B, "b")):
        own = F.col("source_company") == spec.label
        mean = F.sum(F.when(own, F.col("prices"))) / F.sum(F.when(own, F.col("rows")))
        columns += [F.count_if(own).alias(f"brands_{side}"), mean.alias(f"avg_price_{side}")]
    gap = (F.try_divide("avg_price_b", "avg_price_a") - 1) * 100
    both = brands.groupBy("item").agg(*columns).where("brands_a > 0 and brands_b > 0")
    return both.select("item", "brands_a", "brands_b", "avg_price_a", "avg_price_b", gap.alias("gap_pct"))


def order_products(lines: DataFrame, tasks: int) -> DataFrame:
    """(source_company, products): each order's product names, once each and sorted; lines without id or name are left out.

    The lines are dealt by order to ``tasks`` tasks, and no later step shuffles them again.
    """
    named = null_if_missing("order_id").isNotNull() & null_if_missing("product_name").isNotNull()
    dealt = lines.where(named).select("source_company", "order_id", "product_name").repartition(tasks, "source_company", "order_id")
    return dealt.groupBy("source_company", "order_id").agg(F.sort_array(F.collect_set("product_name")).alias("products")).drop("order_id")


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that shares an order of ``order_products``, with its lift; read several times, so store it."""
    sold = baskets.select("source_company", F.explode("products").alias("product")).groupBy("source_company", "product").agg(
        F.count(F.lit(1)).alias("orders"))
    companies = baskets.groupBy("source_company").agg(F.count(F.lit(1)).alias("all_orders"))
    # Names are sorted, so a product's partners are those after it.
    firsts = baskets.where(F.size("products") > 1).select("source_company", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("source_company", "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("source_company", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for name in ("a", "b"):
        counted = counted.join(sold.toDF("source_company", f"product_{name}", f"orders_{name}"), ["source_company", f"product_{name}"])
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.join(companies, "source_company").select(
        "source_company", "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def monthly_units(silver: DataFrame) -> DataFrame:
    """(source_company, product_name, units): units sold in each of the months, as an array; 0 without sales."""
    start = F.lit(FIRST_MONTH).cast("date")
    month = (F.year("order_date") - F.year(start)) * 12 + F.month("order_date") - F.month(start)
    dated = silver.where("product_name is not null").withColumn("at", month).where(F.col("at").between(0, MONTHS - 1))
    units = [F.coalesce(F.sum(F.when(F.col("at") == k, F.col("quantity"))), F.lit(0)).cast("long") for k in range(MONTHS)]
    return dated.groupBy("source_company", "product_name").agg(F.array(*units).alias("units"))


def product_demand_forecast(units: DataFrame) -> DataFrame:
    """Next month's units per product, and the same forecast for the held-out month beside what was sold.

    A forecast lies between the mean of the last twelve months and the last month. How near to the last
    month is fitted over all products and the earlier months: steady demand leans to the mean, moving
    demand to the last month. ``units`` is the result of ``monthly_units``; store it, as it is read twice.
    """
    sold = lambda k: F.get("units", F.lit(k)).cast("double")

    def mean_before(k: int) -> Column:
        months = range(max(0, k - YEAR), k)
        return reduce(Column.__add__, map(sold, months)) / len(months)

    def weight(target: int) -> Column:
        """Least-squares share of the last month, from all months before ``target`` that have half a year before them."""
        known = range(YEAR // 2, target)
        moved = {k: sold(k - 1) - mean_before(k) for k in known}
        fit = F.try_divide(F.sum(reduce(Column.__add__, [moved[k] * (sold(k) - mean_before(k)) for k in known])),
                           F.sum(reduce(Column.__add__, [moved[k] * moved[k] for k in known])))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(fit, F.lit(0.0))))

    weights = units.agg(weight(MONTHS - 1).alias("backtest_weight"), weight(MONTHS).alias("weight"))
    forecast = lambda k, share: mean_before(k) + F.col(share) * (sold(k - 1) - mean_before(k))
    return attach_one_row(units, weights).select(
        "source_company", "product_name", F.get("units", F.lit(MONTHS - 1)).alias("actual_units"),
        F.get("units", F.lit(MONTHS - 2)).alias("previous_units"),
        forecast(MONTHS - 1, "backtest_weight").alias("backtest_units"), forecast(MONTHS, "weight").alias("forecast_units"))


def revenue_bridge(silver: DataFrame) -> DataFrame:
    """How revenue moved from the first half of 2023 to that of 2024, per company and category.

    Six levels of revenue; each less the one before it is the effect of one step: delistings, volume, product
    mix, prices and launches. Products sold in both periods are the kept ones.
    """
    known = silver.where("product_name is not null and category is not null and line_total_inr is not null")
    day = F.col("order_date")
    period = F.when(day.between("2023-01-01", "2023-06-30"), 0).when(day.between("2024-01-01", "2024-06-30"), 1)
    of = lambda column, when: F.coalesce(F.sum(F.when(F.col("period") == when, F.col(column))), F.lit(0))
    products = known.withColumn("period", period).where("period is not null").groupBy("source_company", "category", "product_name").agg(
        of("quantity", 0).alias("q0"), of("quantity", 1).alias("q1"), of("line_total_inr", 0).alias("r0"), of("line_total_inr", 1).alias("r1"))
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    among_kept = lambda value: F.coalesce(F.sum(F.when(kept, value)), F.lit(0)).cast("double")
    at_new_volume = among_kept(F.col("r0")) * among_kept(F.col("q1")) / among_kept(F.col("q0"))
    return products.groupBy("source_company", "category").agg(
        F.sum("r0").cast("double").alias("revenue_before"), among_kept(F.col("r0")).alias("kept_before"),
        F.when(F.count_if(kept) > 0, at_new_volume).otherwise(0.0).alias("at_new_volume"),
        among_kept(F.when(kept, F.col("r0").cast("double") * F.col("q1") / F.col("q0"))).alias("at_new_mix"),
        among_kept(F.col("r1")).alias("kept_after"), F.sum("r1").cast("double").alias("revenue_after"))


def regional_sales_gaps(silver: DataFrame, region_map: DataFrame) -> DataFrame:
    """Per product and region, units sold and units to be expected if the product sold like its category.

    Every region of the map is listed for every product, also where it never sold.
    """
    regions = region_map.where("region is not null").agg(F.sort_array(F.collect_set("region")).alias("regions"))
    placed = attach_one_row(silver.where("product_name is not null and category is not null"), regions).where(F.array_contains("regions", F.col("region")))
    product = ["source_company", "product_name", "category"]
    sold = placed.groupBy(*product, "region").agg(F.sum("quantity").alias("units"))
    # Few regions: a product's units by region fit in one row, and so do a category's.
    by_region = F.map_from_entries(F.collect_list(F.struct("region", "units")))
    in_category = sold.groupBy("category", "region").agg(F.sum("units").alias("units")).groupBy("category").agg(
        by_region.alias("category_units"), F.sum("units").alias("category_total"))
    products = sold.groupBy(*product).agg(by_region.alias("own_units"), F.sum("units").alias("own_total"))
    each = attach_one_row(products.join(bounded_broadcast(in_category), "category"), regions).withColumn("region", F.explode("regions"))
    at = lambda units: F.coalesce(F.try_element_at(units, F.col("region")), F.lit(0))
    expected = F.when(F.col("category_total") != 0, F.col("own_total").cast("double") * at(F.col("category_units")) / F.col("category_total"))
    return each.select(*product, "region", at(F.col("own_units")).alias("units"), expected.alias("expected_units")).withColumn(
        "sales_index", F.when(F.col("expected_units") > 0, 100 * F.col("units") / F.col("expected_units")))
