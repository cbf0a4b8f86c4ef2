"""Running data-quality counters per feed and arrival day.

Two streams share the work. One counts delivered rows and their defects and
keeps no state. The other counts lines on their first delivery; it remembers
the lines of the last days only, because a copy carries the arrival time of
its original: a row that arrives later than ``allowance`` after the latest
one is a copy of something seen before. Replays are the difference of both.

A micro-batch stores a few sums per arrival day under its number, so a batch
repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import utc_date
from ledgerline.sources.silver_table import read_or_empty
from ledgerline.streaming.feeds import annotated_stream, start

DEFAULT_ALLOWANCE = "7 days"

DAY = (T.StructField("batch", T.LongType()), T.StructField("source", T.StringType()), T.StructField("arrival_date", T.DateType()))
DELIVERED = T.StructType([*DAY, *(T.StructField(n, T.LongType()) for n in ("raw_rows", "missing_quantity", "bad_dates"))])
FIRST = T.StructType([*DAY, T.StructField("lines", T.LongType())])


class QualityStream:
    def __init__(self, spark: SparkSession, store: str, checkpoint: str, allowance: str = DEFAULT_ALLOWANCE):
        self.spark = spark
        self.store = store.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.allowance = allowance

    def start(self, feed_a: DataFrame, feed_b: DataFrame, department_map: DataFrame, region_map: DataFrame,
              available_now: bool = True) -> list[StreamingQuery]:
        """Start both streams, or resume them from their checkpoints."""
        rows = annotated_stream(feed_a, feed_b, department_map, region_map).withColumnRenamed("source_company", "source")
        first = rows.select("source", "ingest_seq", "received_at").withWatermark("received_at", self.allowance).dropDuplicates()
        counts = {
            "delivered": (rows, [F.count(F.lit(1)).alias("raw_rows"), F.count_if(~F.col("kept")).alias("missing_quantity"),
                                 F.count_if(F.col("bad_date")).alias("bad_dates")]),
            "first": (first, [F.count(F.lit(1)).alias("lines")]),
        }
        return [start(stream.writeStream.option("checkpointLocation", f"{self.checkpoint}/{name}")
                      .foreachBatch(self._count_into(name, sums)), available_now) for name, (stream, sums) in counts.items()]

    def _count_into(self, name: str, sums: list):
        def count(batch: DataFrame, number: int) -> None:
            days = batch.groupBy("source", utc_date("received_at").alias("arrival_date")).agg(*sums)
            # Repartitioned, the few sums go to one file; coalesced, one task would also add them up.
            days.withColumn("batch", F.lit(number).cast("long")).repartition(1).write.mode("append").parquet(f"{self.store}/{name}")
        return count

    def counters(self) -> DataFrame:
        """(source, arrival_date, raw_rows, missing_quantity, bad_dates, replayed_rows) over the stream so far."""
        delivered = read_or_empty(self.spark, f"{self.store}/delivered", DELIVERED).distinct()
        first = read_or_empty(self.spark, f"{self.store}/first", FIRST).distinct()
        both = delivered.unionByName(first, allowMissingColumns=True).groupBy("source", "arrival_date").agg(
            *[F.sum(name).alias(name) for name in ("raw_rows", "missing_quantity", "bad_dates", "lines")])
        return both.select("source", "arrival_date", "raw_rows", "missing_quantity", "bad_dates",
                           (F.col("raw_rows") - F.coalesce("lines", F.lit(0))).alias("replayed_rows"))
