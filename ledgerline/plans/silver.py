"""Bronze to silver: clean both feeds, stack them, keep the first row per order id.

Physical shape: two column-pruned scans with shuffle-free cleaning (the
vocabulary maps are size-checked broadcasts), a union, one shuffle on
``order_id`` for the keep-first aggregate (combined map-side), then a range
shuffle for the stored date order. The quality counters are one aggregate
per feed over the same pruned scans, not a second pass over silver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import r2
from ledgerline.functions.text import null_if_missing
from ledgerline.operators.aggregates import attach_one_row
from ledgerline.operators.cleaning import annotate_feed, clean_feed
from ledgerline.operators.dedupe import keep_first, union_sources
from ledgerline.sources.feeds import FEED_A, FEED_B, FEEDS, SILVER_SCHEMA, SILVER_TEXT_COLUMNS, FeedSpec
from ledgerline.sources.tables import SourceTables

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)


def clean_feed_a(sources: SourceTables) -> DataFrame:
    """Company A's order lines in the shared columns, rows without a usable quantity dropped."""
    return clean_feed(sources.feed_a, FEED_A)


def clean_feed_b(sources: SourceTables) -> DataFrame:
    """Company B's transactions in the shared columns: INR prices, mapped departments and regions."""
    return clean_feed(sources.feed_b, FEED_B, sources.department_map, sources.region_map)


def annotated(sources: SourceTables, spec: FeedSpec) -> DataFrame:
    return annotate_feed(sources.feed(spec), spec, sources.department_map, sources.region_map)


def stacked(sources: SourceTables) -> DataFrame:
    """Both cleaned feeds by column name with ``source_rank`` (1 for A, 2 for B); every row kept."""
    return union_sources([(clean_feed_a(sources), FEED_A.rank), (clean_feed_b(sources), FEED_B.rank)])


def deduplicated(sources: SourceTables) -> DataFrame:
    """One row per order id (null is one id): lowest source_rank, then lowest ingest_seq."""
    return keep_first(stacked(sources))


def line_total(quantity: str = "quantity", price: str = "unit_price_inr"):
    """r2(quantity * unit price) in double precision, as decimal(18,2); null without a price."""
    return r2(F.col(quantity) * F.col(price)).try_cast("decimal(18,2)")


def to_silver(kept: DataFrame, *also: str) -> DataFrame:
    """Kept rows to the silver columns: line totals, and empty or NA-token text nulled; ``also`` names columns to carry along."""
    cols = [F.col(name) for name in also]
    for name in SILVER_COLUMNS:
        if name == "line_total_inr":
            cols.append(line_total().alias(name))
        elif name in SILVER_TEXT_COLUMNS:
            cols.append(null_if_missing(name).alias(name))
        else:
            cols.append(F.col(name))
    return kept.select(*cols)


def silver_order(df: DataFrame) -> DataFrame:
    """The stored silver order: order date ascending with undated rows last, then order id."""
    return df.orderBy(F.asc_nulls_last("order_date"), F.asc("order_id"))


def build_silver(sources: SourceTables) -> DataFrame:
    """The silver rows as a lazy plan (unordered)."""
    return to_silver(deduplicated(sources))


def defect_counts() -> list[Column]:
    """The aggregates of ``feed_counters`` over rows annotated with their defects."""
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("kept")).alias("cleaned_rows"),
        F.count_if(F.col("bad_date")).alias("bad_dates"),
        F.count_if(~F.col("kept")).alias("missing_quantity"),
        F.count_if(F.col("kept") & F.col("region_missing")).alias("missing_region"),
        F.count_if(F.col("kept") & F.col("category_unmapped")).alias("unmapped_department"),
    ]


def feed_counters(sources: SourceTables) -> DataFrame:
    """Per feed, one aggregate over the raw rows: defect counters and row counts.

    Columns: source, raw_rows, cleaned_rows, bad_dates, missing_quantity,
    missing_region, unmapped_department. Counters follow the cleaning log:
    dates and quantities over raw rows; regions and departments over rows the
    quantity filter keeps; all before deduplication.
    """
    parts = []
    for spec in FEEDS:
        a = annotated(sources, spec)
        parts.append(a.agg(F.lit(spec.label).alias("source"), *defect_counts()))
    return reduce(lambda x, y: x.unionByName(y), parts)


def _long_form(df: DataFrame, rows: list[tuple[str, str]]) -> DataFrame:
    """Unpivot the chosen (source, metric) cells of a counters frame into (source, metric, value).

    One ``unpivot`` over the counters frame, so the per-feed aggregate is
    computed once rather than once per metric.
    """
    metrics = sorted({m for _, m in rows})
    wide = df.select("source", *[F.col(m).cast("long").alias(m) for m in metrics])
    long = wide.unpivot(["source"], metrics, "metric", "value")
    wanted = None
    for src, metric in rows:
        c = (F.col("source") == src) & (F.col("metric") == metric)
        wanted = c if wanted is None else wanted | c
    return long.where(wanted)


def quality_counts(counters: DataFrame) -> DataFrame:
    """The seven defect counters as (source, metric, value) rows."""
    rows = []
    for spec in FEEDS:
        rows += [(spec.label, "bad_dates"), (spec.label, "missing_quantity"), (spec.label, "missing_region")]
        if spec.category_lookup:
            rows.append((spec.label, "unmapped_department"))
    return _long_form(counters, rows)


def row_reconciliation(counters: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw and cleaned rows per feed; for 'all', cleaned rows, duplicates removed and silver rows."""
    per_feed = _long_form(counters, [(s.label, m) for s in FEEDS for m in ("raw_rows", "cleaned_rows")])
    cleaned = counters.agg(F.sum("cleaned_rows").alias("cleaned"))
    kept = silver.agg(F.count(F.lit(1)).alias("kept"))
    both = attach_one_row(cleaned, kept)
    total = both.select(
        F.lit("all").alias("source"),
        F.inline(F.array(
            F.struct(F.lit("cleaned_rows").alias("metric"), F.col("cleaned").cast("long").alias("value")),
            F.struct(F.lit("duplicates_removed").alias("metric"), (F.col("cleaned") - F.col("kept")).cast("long").alias("value")),
            F.struct(F.lit("silver_rows").alias("metric"), F.col("kept").cast("long").alias("value")),
        )),
    )
    return per_feed.unionByName(total)


def duplicate_count(counters: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows that lose to an earlier row with the same order id, in total and by their own source.

    Silver has exactly one row per kept row, so per source the removed rows
    are the cleaned rows minus the silver rows of that source.
    """
    kept = silver.groupBy(F.col("source_company").alias("source")).agg(F.count(F.lit(1)).alias("kept"))
    per = counters.select("source", "cleaned_rows").join(kept, "source", "left").select(
        "source", (F.col("cleaned_rows") - F.coalesce(F.col("kept"), F.lit(0))).alias("removed"))
    return per.agg(
        F.sum("removed").cast("long").alias("duplicates_removed"),
        F.coalesce(F.sum(F.when(F.col("source") == FEED_A.label, F.col("removed"))), F.lit(0)).cast("long").alias("removed_from_a"),
        F.coalesce(F.sum(F.when(F.col("source") == FEED_B.label, F.col("removed"))), F.lit(0)).cast("long").alias("removed_from_b"),
    )


def quality_report(counters: DataFrame, silver: DataFrame) -> DataFrame:
    """The cleaning log as one table: quality counters followed by the row reconciliation."""
    return quality_counts(counters).unionByName(row_reconciliation(counters, silver))
