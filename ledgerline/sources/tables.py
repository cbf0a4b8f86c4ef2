"""Access to the stored input tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the two raw feeds, the two vocabulary maps and the report request log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEPARTMENT_MAP = "department_map"
REGION_MAP = "region_map"
REPORT_REQUESTS = "report_requests"
#: What a consolidation run reads.
INPUT_TABLES = ("feed_a_orders", "feed_b_transactions", DEPARTMENT_MAP, REGION_MAP)
#: So many feed rows are aggregated in memory by one task. Order lines compress so well that Spark would give it many more.
ROWS_PER_TASK = 500_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


@dataclass(frozen=True)
class SourceTables:
    """The raw inputs of one consolidation run, as lazy DataFrames."""

    feed_a: DataFrame
    feed_b: DataFrame
    department_map: DataFrame
    region_map: DataFrame
    base: str

    def feed(self, spec) -> DataFrame:
        return self.feed_a if spec.rank == 1 else self.feed_b

    def tasks(self) -> int:
        """How many tasks to deal the rows of both feeds to, so that what one task holds doesn't grow with them."""
        rows = self.feed_a.count() + self.feed_b.count()
        return max(self.feed_a.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def fingerprint(spark: SparkSession, paths: list[str]) -> tuple[int, int | None]:
    """Changes whenever a file under ``paths`` comes, goes or is replaced: from path, size and change time, by file listing only."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.select(F.xxhash64("path", "length", F.unix_micros("modificationTime")).alias("file")).agg(
        F.count(F.lit(1)), F.bit_xor("file")).first()
    return row[0], row[1]


def load_sources(spark: SparkSession, base: str) -> SourceTables:
    from ledgerline.sources.feeds import FEED_A, FEED_B

    return SourceTables(
        feed_a=read_table(spark, base, FEED_A.table),
        feed_b=read_table(spark, base, FEED_B.table),
        department_map=read_table(spark, base, DEPARTMENT_MAP),
        region_map=read_table(spark, base, REGION_MAP),
        base=base,
    )


def load_report_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, REPORT_REQUESTS)
