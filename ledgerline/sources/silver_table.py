"""A lasting silver table that new feed rows are merged into.

Keep-first is a minimum over an ordering, so it folds: the winners among the
stored winners and the new rows are the winners of all rows ever seen, and
merging the same rows again changes nothing.

Rows lie in buckets by a hash of their order id. A merge reads and writes only
the buckets that its rows fall in, each as a new version, and then appends the
new versions to ``current`` in a single small file. Readers take the latest
version of every bucket there, so a merge shows as a whole or not at all, and
one that was cut off can simply be run again. Each version also holds its
revenue by month, which makes the monthly table a sum over a few small rows.

Nothing is ever deleted: ``replaced`` lists the folders that no reader opens
any more. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import month_bucket
from ledgerline.operators.aggregates import orders_count, revenue_sum
from ledgerline.operators.dedupe import first_rows, reduce_missing
from ledgerline.plans.gold import monthly_from_totals
from ledgerline.plans.silver import silver_order, to_silver
from ledgerline.sources.feeds import SHARED_COLUMNS, SILVER_SCHEMA

#: Choose it so that a bucket holds about a gigabyte; a table keeps the number it began with.
DEFAULT_BUCKETS = 32
#: So many rows are sorted in memory.
ROWS_PER_TASK = 1_000_000

ROWS = T.StructType([SILVER_SCHEMA[name] for name in SHARED_COLUMNS]
                    + [T.StructField("ingest_seq", T.LongType()), T.StructField("source_rank", T.IntegerType())])
CURRENT = T.StructType([T.StructField("merge", T.LongType()), T.StructField("buckets", T.IntegerType()),
                        T.StructField("bucket", T.IntegerType()), T.StructField("version", T.StringType())])
MONTHS = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("month", T.StringType()),
                       T.StructField("orders", T.LongType()), T.StructField("revenue", T.DecimalType(28, 2)),
                       T.StructField("version", T.StringType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet folder ``path``; no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class SilverTable:
    def __init__(self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/current", CURRENT)

    def _latest(self) -> DataFrame:
        """(bucket, merge, buckets, version) of every bucket as it is now."""
        newest = F.max(F.struct("merge", "buckets", "version")).alias("newest")
        return self._log().groupBy("bucket").agg(newest).select("bucket", "newest.*")

    def _rows(self, versions: list) -> DataFrame:
        """The stored rows of some buckets, given as rows of ``_latest``."""
        schema = T.StructType([*ROWS.fields, T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.folder}/rows/version={v.version}/bucket={v.bucket}" for v in versions]
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/rows").parquet(*paths)

    def merge(self, cleaned: DataFrame) -> int:
        """Merge cleaned rows (with ``source_rank``) in; returns how many buckets were written."""
        stored = self._latest().collect()  # one line per bucket
        buckets = stored[0].buckets if stored else self.buckets
        number = F.xxhash64("order_id")
        bucket = F.pmod(number, F.lit(buckets)).cast("int")
        arrived = {r.bucket: r["count"] for r in cleaned.groupBy(bucket.alias("bucket")).count().collect()}
        if arrived:
            before = self._rows([v for v in stored if v.bucket in arrived]).drop("version")
            # A large bucket is dealt to several tasks, each with all rows of its ids.
            shares = 1 + (max(arrived.values()) + before.count() // len(arrived)) // ROWS_PER_TASK
            incoming = reduce_missing(cleaned.select(*ROWS.fieldNames())).withColumn("bucket", bucket)
            both = before.unionByName(incoming).withColumn("share", F.pmod(number, F.lit(buckets * shares)))
            rows = first_rows(both.repartition("share"), ("bucket", "share", "order_id")).drop("share")
            self._add_version(rows, max((v.merge for v in stored), default=0) + 1, buckets)
        return len(arrived)

    def _add_version(self, rows: DataFrame, merge: int, buckets: int) -> None:
        version = f"v{uuid.uuid4().hex}"
        path = f"{self.folder}/rows/version={version}"
        rows.write.partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(T.StructType([*ROWS.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
        lines = to_silver(written, "bucket").withColumn("month", month_bucket("order_date"))
        months = lines.groupBy("bucket", "month").agg(
            orders_count().alias("orders"), F.sum("line_total_inr").alias("revenue"))
        months.write.parquet(f"{self.folder}/months/version={version}")
        new = written.select(F.lit(merge).cast("long").alias("merge"), F.lit(buckets).alias("buckets"), "bucket",
                             F.lit(version).alias("version")).distinct()
        new.coalesce(1).write.mode("append").parquet(f"{self.folder}/current")

    def rows(self) -> DataFrame:
        """The kept row of every order id, with ``source_rank`` and ``ingest_seq``."""
        return self._rows(self._latest().collect()).select(*ROWS.fieldNames())

    def silver(self) -> DataFrame:
        """The silver table, in its stored order."""
        return silver_order(to_silver(self.rows()))

    def monthly_revenue(self) -> DataFrame:
        """Orders, revenue and average order value per month, from the sums beside the rows."""
        months = read_or_empty(self.spark, f"{self.folder}/months", MONTHS)
        now = months.join(self._latest().select("bucket", "version"), ["bucket", "version"])
        totals = now.groupBy("month").agg(F.sum("orders").alias("total_orders"), revenue_sum("revenue").alias("total_revenue_inr"))
        return monthly_from_totals(totals).orderBy("month")

    def replaced(self) -> DataFrame:
        """(path): folders of rows that later merges have replaced, free to be deleted once no earlier reader is at work."""
        old = self._log().join(self._latest(), ["bucket", "version"], "left_anti")
        return old.select(F.concat(F.lit(f"{self.folder}/rows/version="), "version", F.lit("/bucket="), F.col("bucket").cast("string")).alias("path"))
