"""Both feeds as one stream of rows, cleaned by the batch plan and marked with their defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerline.operators.cleaning import CLEAN_COLUMNS, annotate_feed
from ledgerline.sources.feeds import FEED_A, FEED_B

FLAGS = ("kept", "bad_date", "region_missing", "category_unmapped")


def annotated_stream(feed_a: DataFrame, feed_b: DataFrame, department_map: DataFrame, region_map: DataFrame) -> DataFrame:
    """Every delivered row: the cleaned columns, ``source_rank``, ``received_at`` and the defect flags."""
    a, b = (annotate_feed(raw, spec, department_map, region_map).select(
        *CLEAN_COLUMNS, F.lit(spec.rank).alias("source_rank"), "received_at", *FLAGS)
        for raw, spec in ((feed_a, FEED_A), (feed_b, FEED_B)))
    return a.unionByName(b)


def start(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Run until all that has arrived is processed, or look for new rows every half minute."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()
