"""Silver, its monthly revenue and its quality counters, kept current from streaming feeds.

Each micro-batch is merged into a ``SilverTable``. Merging is idempotent, so a
batch that Spark repeats after a stop changes nothing, and neither do replayed
rows. What is known about an order id lies in that table alone: the stream has
no state of its own to grow, only the checkpointed offsets of both feeds.

The defect counts of a batch are stored under the batch's number. A repeated
batch holds the same rows, hence stores an equal line, which counts once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.silver import defect_counts, quality_report
from ledgerline.sources.silver_table import SilverTable, read_or_empty
from ledgerline.streaming.feeds import annotated_stream, start

COUNTS = ("raw_rows", "cleaned_rows", "bad_dates", "missing_quantity", "missing_region", "unmapped_department")
COUNTERS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("source", T.StringType())]
                        + [T.StructField(name, T.LongType()) for name in COUNTS])


class SilverStream:
    """A silver table under ``store``, fed by a stream with its checkpoint under ``checkpoint``."""

    def __init__(self, spark: SparkSession, store: str, checkpoint: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.table = SilverTable(spark, f"{self.store}/silver")

    def start(self, feed_a: DataFrame, feed_b: DataFrame, department_map: DataFrame, region_map: DataFrame,
              available_now: bool = True) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint; with ``available_now`` it stops when caught up."""
        rows = annotated_stream(feed_a, feed_b, department_map, region_map)
        return start(rows.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.add_batch), available_now)

    def add_batch(self, batch: DataFrame, number: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        counts = batch.groupBy(F.col("source_company").alias("source")).agg(*defect_counts())
        counts.withColumn("batch", F.lit(number).cast("long")).coalesce(1).write.mode("append").parquet(f"{self.store}/counters")
        self.table.merge(batch.where("kept"))
        batch.unpersist()

    def silver(self) -> DataFrame:
        """The silver table as of the last completed batch, in its stored order."""
        return self.table.silver()

    def monthly_revenue(self) -> DataFrame:
        """The monthly revenue table as of the last completed batch."""
        return self.table.monthly_revenue()

    def quality_report(self) -> DataFrame:
        """The cleaning log over all rows streamed so far: (source, metric, value)."""
        counted = read_or_empty(self.spark, f"{self.store}/counters", COUNTERS).distinct()
        return quality_report(counted.groupBy("source").agg(*[F.sum(name).alias(name) for name in COUNTS]), self.table.rows())
