"""Shared product identities across the two companies' catalogues.

Both companies sell the same kinds of goods under their own brands, written
as "Brand [-] Item words Size[unit][, extras][ (note)]". Two names denote the
same product when the item words and the pack size agree after the brand is
removed and the size is brought to a base unit (kg to g, L to ml). The
identity key is derived per name with column expressions, then names are
grouped by key: one aggregate, no pairwise comparison of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_unicode

# Brand, optional dash, item words, size and unit on the first line of a name.
NAME_PATTERN = r"(?i)^(\S+)\s+(?:[-–—]\s+)?(.+?)\s+(\d+(?:\.\d+)?)\s*(kg|g|ml|l)\b"


def _first_line(name: Column) -> Column:
    return strip_unicode(F.split(strip_unicode(name), r"[\r\n]")[0])


def identity_parts(name: Column) -> dict[str, Column]:
    """Brand, normalized item words, and pack size in base units for one product name."""
    line = _first_line(name)
    unit = F.lower(F.regexp_extract(line, NAME_PATTERN, 4))
    amount = F.regexp_extract(line, NAME_PATTERN, 3).try_cast("double")
    base_unit = F.when(unit.isin("kg", "g"), F.lit("g")).when(unit.isin("l", "ml"), F.lit("ml"))
    factor = F.when(unit.isin("kg", "l"), F.lit(1000.0)).when(unit.isin("g", "ml"), F.lit(1.0))
    item = F.trim(F.regexp_replace(F.lower(F.regexp_extract(line, NAME_PATTERN, 2)), r"[^\p{L}\p{N}]+", " "))
    size = amount * factor
    matched = line.rlike(NAME_PATTERN)
    return {
        "brand": F.when(matched, F.regexp_extract(line, NAME_PATTERN, 1)),
        "item": F.when(matched, item),
        "pack_size": F.when(matched, size),
        "pack_unit": F.when(matched, base_unit),
    }


def match_products(names: DataFrame, rows: str = "1") -> DataFrame:
    """Group (source_company, product_name) rows into shared identities; ``rows`` is an expression for how many sales rows each stands for.

    Returns one row per distinct (source_company, product_name): its rows,
    brand, item, pack size and unit, ``product_key`` (null when the name does
    not parse), ``companies`` selling that key and ``names_in_key``.
    """
    per_name = names.groupBy("source_company", "product_name").agg(F.sum(F.expr(rows)).alias("rows"))
    parts = identity_parts(F.col("product_name"))
    keyed = per_name.select("*", *[c.alias(k) for k, c in parts.items()])
    # Tied to the sum, the key is made once per name; else Spark would also make it on every row, to leave out nulls early.
    key = F.when(F.col("rows").isNotNull() & F.col("item").isNotNull() & (F.col("item") != ""),
                 F.concat_ws("|", "item", F.format_number("pack_size", 3), "pack_unit"))
    keyed = keyed.withColumn("product_key", key)
    groups = keyed.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count_distinct("source_company").alias("companies"), F.count(F.lit(1)).alias("names_in_key"))
    return keyed.join(groups, "product_key", "left").select(
        "product_key", "source_company", "product_name", "rows", "brand", "item", "pack_size", "pack_unit",
        "companies", "names_in_key")
