"""A consolidation run over one data folder: stored silver, summaries and warehouse.

``SalesRun`` chains the batch jobs the way a scheduler would, each stage
reading the previous stage's stored output rather than re-deriving it:

    bronze_to_silver  ->  silver/vN + quality_report/vN
    silver_to_gold    ->  gold/<table>/vN  (one scan of silver, GROUPING SETS)
    publish           ->  external catalog tables over those versions

Every write goes to a new version folder inside the run folder, so replacing
a table never rewrites files that a published table or a running reader
still points at. Stored tables rest on the input as it was: once a file is
added, removed or replaced, they are built anew when next asked for. Runs are
memoized per Spark application and data folder;
``sales_run`` returns the same run for repeated calls.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import gold as gold_plans
from ledgerline.plans import silver as silver_plans
from ledgerline.sources import feed_files, warehouse
from ledgerline.sources.feeds import FEED_A, FEED_B, SILVER_SCHEMA
from ledgerline.sources.tables import (
    DEPARTMENT_MAP, INPUT_TABLES, REGION_MAP, SourceTables, fingerprint, load_sources, read_table, table_path,
)
from ledgerline.sources.workspace import Workspace, session_workspace

TABLE_ROWS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

_RUNS: dict[tuple[str, str], "SalesRun"] = {}


class SalesRun:
    """A run over the stored feed tables of a data folder; the feeds are first read when something is built."""

    def __init__(self, spark: SparkSession, base: str, workspace: Workspace):
        self.spark = spark
        self.base = base
        self.ws = workspace
        key = hashlib.sha1(base.encode()).hexdigest()
        self.folder = workspace.path("runs", key[:12])
        self.database = f"{warehouse.DEFAULT_DATABASE}_{key[:8]}"
        self._versions: dict[str, int] = {}
        self._sources: SourceTables | None = None
        self._seen: tuple | None = None
        self.current: dict[str, str] = {}

    def input_paths(self) -> list[str]:
        return [table_path(self.base, name) for name in INPUT_TABLES]

    def load(self) -> SourceTables:
        return load_sources(self.spark, self.base)

    def renew(self) -> None:
        """Forget all that rests on earlier input once a file was added, removed or replaced."""
        seen = fingerprint(self.spark, self.input_paths())
        if seen != self._seen:
            self._seen, self._sources = seen, None
            self.current.clear()

    @property
    def sources(self) -> SourceTables:
        """The input as it is now."""
        self.renew()
        if self._sources is None:
            self._sources = self.load()
        return self._sources

    def has(self, name: str) -> bool:
        """Whether ``name`` is stored and rests on the input that is there now."""
        self.renew()
        return name in self.current

    def _new_path(self, name: str) -> str:
        v = self._versions.get(name, 0) + 1
        self._versions[name] = v
        return f"{self.folder}/{name}/v{v}"

    def store(self, name: str, df: DataFrame, **options) -> str:
        """Write ``df`` as the new current version of ``name``."""
        path = self.ws.write(df, self._new_path(name), **options)
        self.current[name] = path
        return path

    def stored(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current[name])

    # -- bronze to silver -------------------------------------------------
    def bronze_to_silver(self) -> DataFrame:
        """Build and store silver (in its stored order) and the quality report beside it.

        The keep-first rows are stored first (with ``source_rank`` and
        ``ingest_seq``, before text nulling) because the dedupe audits need
        them; silver is a projection of that stored table, so the feeds are
        scanned and deduplicated once. Summaries of an earlier silver are dropped
        from the run, so they are built again when asked for.
        """
        self._sources = None
        self.current.clear()
        self.build_kept()
        sources = self.sources
        silver = silver_plans.to_silver(self.stored("kept"))
        self.store("silver", silver_plans.silver_order(silver))
        stored = self.stored("silver", SILVER_SCHEMA)
        counters = silver_plans.feed_counters(sources)
        self.store("feed_counters", counters)
        self.store("quality_report", silver_plans.quality_report(self.stored("feed_counters"), stored))
        return stored

    def build_kept(self) -> None:
        self.store("kept", silver_plans.deduplicated(self.sources))

    def silver(self) -> DataFrame:
        """The stored silver table, built on first use."""
        if not self.has("silver"):
            self.bronze_to_silver()
        return self.stored("silver", SILVER_SCHEMA)

    def kept(self) -> DataFrame:
        """Stored keep-first rows: one per order id, with ``source_rank`` and ``ingest_seq``; silver is not built for them."""
        if not self.has("kept"):
            self.build_kept()
        return self.stored("kept")

    def silver_rows(self) -> DataFrame:
        """The rows of silver in any order; where silver is not stored yet, they come from the kept rows and it is not built for them."""
        return self.silver() if self.has("silver") else silver_plans.to_silver(self.kept())

    def feed_counters(self) -> DataFrame:
        if not self.has("feed_counters"):
            self.bronze_to_silver()
        return self.stored("feed_counters")

    def quality_report(self) -> DataFrame:
        if not self.has("quality_report"):
            self.bronze_to_silver()
        return self.stored("quality_report")

    # -- silver to gold ---------------------------------------------------
    def silver_to_gold(self) -> DataFrame:
        """Build the six summaries from one read of stored silver; returns (table_name, row_count)."""
        sets_path = self.store("summary_sets", gold_plans.summary_sets(self.silver()))
        sets = self.spark.read.parquet(sets_path)
        rows = []
        for name in gold_plans.GOLD_TABLES:
            self.store(f"gold_{name}", gold_plans.gold_from_sets(sets, name))
            rows.append((name, self.stored(f"gold_{name}").count()))
        return self.spark.createDataFrame(rows, TABLE_ROWS_SCHEMA)

    def gold(self, name: str) -> DataFrame:
        if not self.has(f"gold_{name}"):
            self.silver_to_gold()
        return self.stored(f"gold_{name}")

    # -- warehouse --------------------------------------------------------
    def publish(self) -> DataFrame:
        """Publish the current silver and summaries as the seven warehouse tables."""
        stored = {warehouse.SILVER_TABLE: self.current.get("silver")}
        for name in gold_plans.GOLD_TABLES:
            stored[name] = self.current.get(f"gold_{name}")
        result = warehouse.publish(self.spark, stored, self.database, self.ws.path("catalog", self.database))
        self.current["published"] = self.database
        return result

    def full_refresh(self) -> DataFrame:
        self.bronze_to_silver()
        self.silver_to_gold()
        return self.publish()

    def ensure_published(self) -> None:
        """Publish unless this run's tables are current, or an earlier session has published them."""
        if self.has("published"):
            return
        if not self.current and warehouse.is_published(self.spark, self.database) and not self._versions:
            return
        if not self.has(f"gold_{gold_plans.GOLD_TABLES[0]}"):
            self.silver_to_gold()
        self.publish()

    def published(self, name: str) -> DataFrame:
        """A published table, whoever published it; nothing is built, and a missing one raises."""
        return warehouse.scan_published(self.spark, name, self.database)


class DeliveredRun(SalesRun):
    """A run over files as delivered: CSV from company A, JSON from company B, and a folder with the stored vocabulary maps.

    The files are stored as tables first, so they are parsed once. ``in_file_order`` is for files without
    ``ingest_seq``: keep-first then follows file name and position. JSON that can't be read is stored as
    ``malformed`` (file, text) and costs no other record.
    """

    def __init__(self, spark: SparkSession, feed_a: str, feed_b: str, maps: str, in_file_order: bool = True):
        super().__init__(spark, "\n".join([feed_a, feed_b, maps]), session_workspace(spark))
        self.feed_a, self.feed_b, self.maps, self.in_file_order = feed_a, feed_b, maps, in_file_order

    def input_paths(self) -> list[str]:
        return [self.feed_a, self.feed_b, *(table_path(self.maps, name) for name in (DEPARTMENT_MAP, REGION_MAP))]

    def load(self) -> SourceTables:
        self.store("feed_a", feed_files.read_csv_feed(self.spark, self.feed_a, FEED_A, self.in_file_order))
        self.store("feed_b_records", feed_files.json_records(self.spark, self.feed_b, FEED_B))
        records = self.stored("feed_b_records")
        self.store("malformed", feed_files.malformed(records))
        return SourceTables(
            self.stored("feed_a"), feed_files.whole_records(records, FEED_B, self.in_file_order),
            read_table(self.spark, self.maps, DEPARTMENT_MAP), read_table(self.spark, self.maps, REGION_MAP), self.base)

    def malformed(self) -> DataFrame:
        """What the JSON files hold besides whole records: (file, text)."""
        if not self.has("malformed"):
            self.bronze_to_silver()
        return self.stored("malformed")

    def damaged_files(self) -> DataFrame:
        """(file, pieces): the JSON files with anything that is no whole record, and how many such pieces."""
        return self.malformed().groupBy("file").agg(F.count(F.lit(1)).alias("pieces"))


def sales_run(spark: SparkSession, base: str) -> SalesRun:
    """The run of this Spark application over the data folder ``base``."""
    key = (spark.sparkContext.applicationId, base)
    run = _RUNS.get(key)
    if run is None:
        run = SalesRun(spark, base, session_workspace(spark))
        _RUNS[key] = run
    return run
