"""Union of the cleaned feeds and deterministic keep-first deduplication.

Keep-first is "the first row per order id, company A before company B, then
feed order" — it depends on an explicit ordering, so ``dropDuplicates`` (which
keeps an arbitrary row) is never used. Instead each group takes the minimum of
a struct whose leading fields are the ordering keys.

Such a minimum over text is found by sorting. Nearly every row has an id of its
own, so sorting before the shuffle saves nothing: rows are dealt by id first and
sorted once. Only rows without an id can be a large share of all; they are
reduced before they are dealt, so they never meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_missing_text
from ledgerline.operators.cleaning import CLEAN_COLUMNS

ORDER_KEYS = ("source_rank", "ingest_seq")


def union_sources(cleaned: list[tuple[DataFrame, int]]) -> DataFrame:
    """Bag union by column name, tagging each input with its ``source_rank``."""
    tagged = [df.select(*CLEAN_COLUMNS).withColumn("source_rank", F.lit(rank).cast("int")) for df, rank in cleaned]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def first_rows(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """One row per distinct ``keys`` (null is a value): the row smallest in ``order``. Rows dealt by some of the keys are not shuffled again.

    Rows tied on every ``order`` column must be identical for the result to be
    fixed; for the sales feeds that holds, since rows equal in ``ingest_seq``
    within a feed are copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def reduce_missing(df: DataFrame, key: str = "order_id", order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """All rows that have a ``key``; of those with null, empty text or an NA token, the first row of each such value."""
    missing = is_missing_text(key)
    return df.where(~missing).unionByName(first_rows(df.where(missing), (key,), order))


def keep_first(df: DataFrame, key: str = "order_id", order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """One row per distinct ``key`` (null is one group): the row smallest in ``order``."""
    return first_rows(reduce_missing(df, key, order).repartition(key), (key,), order)
