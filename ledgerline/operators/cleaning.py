"""Conforming a raw feed to the shared sales columns.

One plan serves both feeds; a ``FeedSpec`` supplies what differs. The plan is
a chain of projections, one filter and (for lookup feeds) two broadcast joins
against size-checked vocabulary maps, so it runs without a shuffle and keeps
the scan's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_feed_date
from ledgerline.functions.numbers import parse_number, r2, truncate_to_long
from ledgerline.functions.text import is_missing_text, null_if_missing, strip_unicode
from ledgerline.operators.lookup import map_values
from ledgerline.sources.feeds import SHARED_COLUMNS, FeedSpec

CLEAN_COLUMNS = SHARED_COLUMNS + ("ingest_seq",)


def read_as_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Apply the feed reader's notion of missing: for token feeds, empty and NA text become null."""
    if not spec.tokens_are_missing:
        return raw
    return raw.select(
        *[null_if_missing(c).alias(c) if c in spec.business_columns else F.col(c) for c in raw.columns]
    )


def _missing(c: Column, spec: FeedSpec) -> Column:
    return is_missing_text(c) if spec.tokens_are_missing else c.isNull()


def annotate_feed(
    raw: DataFrame,
    spec: FeedSpec,
    department_map: DataFrame | None = None,
    region_map: DataFrame | None = None,
) -> DataFrame:
    """Every raw row with its cleaned shared columns and the defect flags.

    Flags: ``quantity_number`` (the numeral, else null), ``kept`` (quantity is
    a whole number in range), ``bad_date``, ``region_missing`` and
    ``category_unmapped`` (lookup feeds only, else false). Raw text is kept
    as delivered (before any nulling) under ``raw_*`` names for audits.
    """
    delivered = raw.withColumns({
        "raw_date": F.col(spec.raw("order_date")),
        "raw_quantity": F.col(spec.raw("quantity")),
        "raw_category": F.col(spec.raw("category")),
    })
    src = read_as_feed(delivered, spec)
    rc = {k: F.col(v) for k, v in spec.columns.items()}
    number = parse_number(rc["quantity"])
    quantity = truncate_to_long(number)
    price_number = parse_number(rc["unit_price"])
    price = r2(price_number * F.lit(spec.price_rate)) if spec.price_rate is not None else r2(price_number)
    category = strip_unicode(rc["category"]) if spec.trim_category else rc["category"]
    staged = src.select(
        rc["order_id"].alias("order_id"),
        parse_feed_date(rc["order_date"], spec.date_order).alias("order_date"),
        strip_unicode(rc["product_name"]).alias("product_name"),
        category.alias("category"),
        quantity.alias("quantity"),
        price.alias("unit_price_inr"),
        rc["region"].alias("raw_region"),
        rc["payment_mode"].alias("payment_mode"),
        F.lit(spec.label).alias("source_company"),
        F.col("ingest_seq"),
        F.col("received_at"),
        F.col("raw_date"),
        F.col("raw_quantity"),
        F.col("raw_category"),
        number.alias("quantity_number"),
        quantity.isNotNull().alias("kept"),
        _missing(rc["region"], spec).alias("region_missing"),
    ).withColumn("bad_date", F.col("order_date").isNull())

    if spec.category_lookup:
        if department_map is None:
            raise ValueError(f"{spec.label} needs a department map")
        staged = map_values(staged, "category", department_map, "department", "category",
                            "_mapped_category", spec.category_default, matched_flag="_category_matched")
        staged = (staged.withColumn("category_unmapped", ~F.col("_category_matched"))
                  .withColumn("category", F.col("_mapped_category")).drop("_mapped_category", "_category_matched"))
    else:
        staged = staged.withColumn("category_unmapped", F.lit(False))

    if spec.region_lookup:
        if region_map is None:
            raise ValueError(f"{spec.label} needs a region map")
        staged = map_values(staged, "raw_region", region_map, "sales_region", "region", "region",
                            spec.region_default)
    else:
        staged = staged.withColumn(
            "region", F.when(F.col("region_missing"), F.lit(spec.region_default)).otherwise(F.col("raw_region"))
        )
    return staged


def clean_feed(
    raw: DataFrame,
    spec: FeedSpec,
    department_map: DataFrame | None = None,
    region_map: DataFrame | None = None,
) -> DataFrame:
    """Raw feed to the nine shared columns plus ``ingest_seq``, keeping rows with a usable quantity."""
    staged = annotate_feed(raw, spec, department_map, region_map)
    return staged.where(F.col("kept")).select(*CLEAN_COLUMNS)
