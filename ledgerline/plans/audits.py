"""Data-quality audits over the raw feeds and the cleaning steps.

These explain what cleaning and keep-first did to the data: which values were
unusable, which ids collide, which rows were replayed or re-sent, and which
order lines deduplication discarded. They read the raw tables (or the stacked
cleaned rows) directly and are plain aggregates and equi-joins.

Rows that share ``ingest_seq`` within a feed are copies of one delivered row,
so "distinct lines" are the distinct rows of the columns that an audit needs:
any copy is the same row. Spark hashes such rows and combines them map-side,
where picking one row per ``ingest_seq`` would sort the whole feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label, parse_feed_date, utc_date
from ledgerline.functions.numbers import parse_number, r2, truncate_to_long
from ledgerline.functions.text import is_missing_token, is_missing_text, strip_unicode
from ledgerline.operators.lookup import bounded_broadcast, map_values
from ledgerline.sources.feeds import FEED_A, FEED_B, FEEDS, FeedSpec
from ledgerline.sources.tables import SourceTables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def distinct_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """``ingest_seq`` and the named columns, one row per delivered line (copies sharing ``ingest_seq`` collapse to one)."""
    return raw.select(*dict.fromkeys(["ingest_seq", *columns])).distinct()


def _delivered_missing(c, spec: FeedSpec):
    """Missing as the feed's reader sees it: tokens too for CSV-style feeds, only null for JSON."""
    return is_missing_text(c) if spec.tokens_are_missing else c.isNull()


def _order_dates(sources: SourceTables, *also: str) -> DataFrame:
    """Every delivered line's date as written and as parsed; ``also`` names columns to carry along."""
    parts = []
    for spec in FEEDS:
        raw = F.col(spec.raw("order_date"))
        parsed = parse_feed_date(F.when(~_delivered_missing(raw, spec), raw), spec.date_order)
        parts.append(distinct_lines(sources.feed(spec), spec.raw("order_date"), *also).select(
            F.lit(spec.label).alias("source"), "ingest_seq", raw.alias("raw_date"), parsed.alias("order_date"), *also))
    return _union(parts)


def parse_order_dates(sources: SourceTables) -> DataFrame:
    return _order_dates(sources).withColumn("is_bad", F.col("order_date").isNull())


def coerce_quantities(sources: SourceTables) -> DataFrame:
    parts = []
    for spec in FEEDS:
        raw = F.col(spec.raw("quantity"))
        parts.append(distinct_lines(sources.feed(spec), spec.raw("quantity")).select(
            F.lit(spec.label).alias("source"), "ingest_seq", raw.alias("raw_quantity"),
            parse_number(raw).alias("number")))
    q = _union(parts).withColumn("quantity", truncate_to_long("number"))
    return q.withColumn("kept", F.col("quantity").isNotNull())


def map_region(sources: SourceTables) -> DataFrame:
    a_raw = F.col(FEED_A.raw("region"))
    a = sources.feed_a.groupBy(a_raw.alias("raw_region")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(FEED_A.label).alias("source"), "raw_region",
        F.when(is_missing_text("raw_region"), F.lit(FEED_A.region_default)).otherwise(F.col("raw_region"))
        .alias("region"), "rows")
    b_counts = sources.feed_b.groupBy(F.col(FEED_B.raw("region")).alias("raw_region")).agg(
        F.count(F.lit(1)).alias("rows"))
    b = map_values(b_counts, "raw_region", sources.region_map, "sales_region", "region", "region",
                   FEED_B.region_default).select(F.lit(FEED_B.label).alias("source"), "raw_region", "region", "rows")
    return a.unionByName(b)


def map_category(sources: SourceTables) -> DataFrame:
    counts = sources.feed_b.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    return map_values(counts, "department", sources.department_map, "department", "category", "category",
                      FEED_B.category_default).select("department", "category", "rows")


def trim_product_names(sources: SourceTables) -> DataFrame:
    parts = []
    for spec in FEEDS:
        raw = F.col(spec.raw("product_name"))
        parts.append(sources.feed(spec).where(raw.isNotNull()).groupBy(raw.alias("raw_name"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(spec.label).alias("source"), "raw_name",
                             strip_unicode("raw_name").alias("name"), "rows"))
    return _union(parts)


def product_names(sources: SourceTables) -> DataFrame:
    """(source_company, product_name, rows): names on lines with a usable quantity, trimmed once per distinct name."""
    parts = []
    for spec in FEEDS:
        name, quantity = (F.col(spec.raw(c)) for c in ("product_name", "quantity"))
        used = sources.feed(spec).where(~_delivered_missing(name, spec) & truncate_to_long(parse_number(quantity)).isNotNull())
        parts.append(used.groupBy(name.alias("raw_name"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(spec.label).alias("source_company"), strip_unicode("raw_name").alias("product_name"), "rows"))
    # Tied to the count, the condition is checked once per name and not on every row.
    return _union(parts).where("if(rows > 0, product_name <> '', false)")


def convert_unit_prices(sources: SourceTables) -> DataFrame:
    parts = []
    for spec in FEEDS:
        raw = F.col(spec.raw("unit_price"))
        distinct = sources.feed(spec).select(raw.alias("raw_price")).distinct()
        number = parse_number("raw_price")
        price = r2(number * F.lit(spec.price_rate)) if spec.price_rate is not None else r2(number)
        parts.append(distinct.select(F.lit(spec.label).alias("source"), "raw_price", price.alias("unit_price_inr")))
    return _union(parts)


def late_arrival_profile(sources: SourceTables) -> DataFrame:
    dated = _order_dates(sources, "received_at").where(F.col("order_date").isNotNull())
    dated = dated.withColumn("delay_days", F.datediff(utc_date("received_at"), F.col("order_date")))
    return dated.groupBy("source", month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay_days") > 7).alias("rows_late"),
        F.count_if(F.col("delay_days") > 30).alias("rows_very_late"),
        F.max("delay_days").cast("int").alias("max_delay_days"))


def exact_replay_count(sources: SourceTables) -> DataFrame:
    parts = [sources.feed(s).agg(F.lit(s.label).alias("source"), F.count(F.lit(1)).alias("raw_rows"),
                                 F.count_distinct("ingest_seq").alias("distinct_rows")) for s in FEEDS]
    return _union(parts).withColumn("replayed_rows", F.col("raw_rows") - F.col("distinct_rows"))


def cross_feed_id_collisions(sources: SourceTables) -> DataFrame:
    def ids(spec: FeedSpec, name: str) -> DataFrame:
        c = F.col(spec.raw("order_id"))
        return (sources.feed(spec).where(c.isNotNull() & (c != "")).groupBy(c.alias("order_id"))
                .agg(F.count(F.lit(1)).alias(name)))
    return ids(FEED_A, "rows_a").join(ids(FEED_B, "rows_b"), "order_id")


def conflicting_resends(sources: SourceTables) -> DataFrame:
    parts = []
    for spec in FEEDS:
        columns = [spec.raw(k) for k in ("order_id", "product_name", "quantity")]
        oid, name, qty = map(F.col, columns)
        # Dealt once by order line, all that follows finds its rows together.
        lines = distinct_lines(sources.feed(spec).repartition(*columns[:2]), *columns, "received_at").where(
            ~_delivered_missing(oid, spec) & ~_delivered_missing(name, spec)).select(
            oid.alias("order_id"), name.alias("product_name"), qty.alias("quantity"), "ingest_seq", "received_at")
        g = lines.groupBy("order_id", "product_name").agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.coalesce(F.col("quantity"), F.lit("\u0000null"))).alias("_quantities"),
            F.min_by(F.struct("quantity", "received_at"), "ingest_seq").alias("_first"),
            F.max_by(F.struct("quantity", "received_at"), "ingest_seq").alias("_last"))
        parts.append(g.where(F.col("_quantities") >= 2).select(
            F.lit(spec.label).alias("source"), "order_id", "product_name", "versions",
            F.col("_first.quantity").alias("first_quantity"), F.col("_last.quantity").alias("last_quantity"),
            F.col("_first.received_at").alias("first_received_at"),
            F.col("_last.received_at").alias("last_received_at")))
    return _union(parts)


def unmapped_vocabulary(sources: SourceTables) -> DataFrame:
    b = sources.feed_b

    def unmapped(col: str, mapping: DataFrame, key: str, field: str) -> DataFrame:
        counts = b.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"))
        keys = bounded_broadcast(mapping.select(F.col(key).alias("value")).where(F.col("value").isNotNull()))
        return counts.join(keys, "value", "left_anti").select(F.lit(field).alias("field"), "value", "rows")

    return unmapped("department", sources.department_map, "department", "department").unionByName(
        unmapped("salesRegion", sources.region_map, "sales_region", "salesRegion"))


def column_missing_profile(sources: SourceTables) -> DataFrame:
    parts = []
    for spec in FEEDS:
        df = sources.feed(spec)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in spec.business_columns:
            aggs.append(F.count_if(_delivered_missing(F.col(c), spec)).alias(f"missing__{c}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & is_missing_token(F.col(c))).alias(f"token__{c}"))
        wide = df.agg(*aggs)
        stack = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"missing__{c}").alias("missing"),
                     F.col(f"token__{c}").alias("empty_or_token"))
            for c in spec.business_columns]))
        parts.append(wide.select(F.lit(spec.label).alias("source"), "rows", stack).select(
            "source", "column_name", "rows", "missing", "empty_or_token"))
    return _union(parts)


def rejected_rows(sources: SourceTables) -> DataFrame:
    """Raw lines the quantity filter drops, one per delivered line, with the reason."""
    parts = []
    for spec in FEEDS:
        raw = F.col(spec.raw("quantity"))
        lines = distinct_lines(sources.feed(spec), spec.raw("order_id"), spec.raw("quantity"), "received_at")
        rejected = lines.where(truncate_to_long(parse_number(raw)).isNull())
        reason = F.when(_delivered_missing(raw, spec), F.lit("missing_quantity")).otherwise(F.lit("invalid_quantity"))
        parts.append(rejected.select(F.lit(spec.label).alias("source"), "ingest_seq",
                                     F.col(spec.raw("order_id")).alias("order_id"), raw.alias("raw_quantity"),
                                     reason.alias("reason"), "received_at"))
    return _union(parts)


def duplicate_order_audit(stacked: DataFrame, kept: DataFrame) -> DataFrame:
    """Order ids on two or more stacked rows, their per-feed counts and the row keep-first chose."""
    s = stacked.where(F.col("order_id").isNotNull())
    g = s.groupBy("order_id").agg(
        F.count_if(F.col("source_rank") == FEED_A.rank).alias("rows_a"),
        F.count_if(F.col("source_rank") == FEED_B.rank).alias("rows_b"),
        F.count_distinct("source_rank", "ingest_seq").alias("distinct_lines"))
    g = g.where(F.col("rows_a") + F.col("rows_b") >= 2)
    k = kept.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("source_company").alias("kept_source"), F.col("ingest_seq").alias("kept_ingest_seq"))
    return g.join(k, "order_id").select("order_id", "rows_a", "rows_b", "distinct_lines", "kept_source",
                                        "kept_ingest_seq")


def dedupe_line_loss(stacked: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows keep-first dropped, per company: how many, how many were other products, their revenue."""
    total = F.coalesce(r2(F.col("quantity") * F.col("unit_price_inr")).cast("decimal(18,2)"), F.lit(0))
    # Added up by product first, so an id on very many rows (the missing one, say) joins as a few sums.
    # Dealt by product, copies and sums need no further shuffle, and a frequent id is spread.
    once = distinct_lines(stacked.repartition("order_id", "source_company", "product_name"), "source_rank", "order_id", "source_company", "product_name", "quantity", "unit_price_inr")
    lines = once.groupBy("order_id", "source_company", "product_name").agg(F.count(F.lit(1)).alias("rows"), F.sum(total).alias("revenue"))
    k = kept.select("order_id", "source_company", "product_name", total.alias("revenue")).alias("k")
    joined = lines.alias("l").join(k, F.col("l.order_id").eqNullSafe(F.col("k.order_id")))
    same_product = F.col("l.product_name").eqNullSafe(F.col("k.product_name"))
    holds_kept = same_product & (F.col("l.source_company") == F.col("k.source_company"))
    lost = joined.select(
        "l.source_company", (F.col("rows") - holds_kept.cast("long")).alias("rows"),
        F.when(same_product, 0).otherwise(F.col("rows")).alias("other"),
        (F.col("l.revenue") - F.when(holds_kept, F.col("k.revenue")).otherwise(0)).alias("revenue"))
    return lost.where("rows > 0").groupBy("source_company").agg(
        F.sum("rows").alias("dropped_rows"), F.sum("other").alias("dropped_other_product"),
        F.sum("revenue").cast("double").alias("dropped_revenue_inr"))


def basket_size_distribution(stacked: DataFrame, tasks: int) -> DataFrame:
    """Orders by their number of lines, per company; the rows are dealt to ``tasks`` tasks once."""
    # Empty text and NA tokens may stand on very many rows: these are dealt by line, and added up at the end.
    missing = is_missing_text("order_id")
    named = stacked.where(F.col("order_id").isNotNull()).select(
        "source_company", "order_id", "ingest_seq", F.when(missing, F.col("ingest_seq")).alias("spread"))
    counted = named.repartition(tasks, "order_id", "spread").distinct().groupBy("source_company", "order_id", "spread").agg(
        F.count(F.lit(1)).alias("lines"))
    once = F.col("spread").isNull()
    sizes = counted.groupBy("source_company", F.when(~once, F.col("order_id")).alias("missing_id"), F.when(once, F.col("lines")).alias("lines")).agg(
        F.count(F.lit(1)).alias("rows"))
    # Each row of a missing id is one line of a single order.
    size = F.coalesce("lines", "rows").cast("int").alias("lines")
    return sizes.groupBy("source_company", size).agg(F.sum(F.when(F.col("missing_id").isNull(), F.col("rows")).otherwise(1)).alias("orders"))
