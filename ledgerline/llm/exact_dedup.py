"""Exact deduplication with lasting keyed state.

Arriving documents are logged as digest, stable identifier and content locator. A streaming
aggregation over that log keeps one entry per digest, without expiry, in a disk-backed state store
whose checkpoints lie in the shared folder. The state is the index of distinct contents: for every
digest the row that stays and the number of rows. Rows whose digest was hit again are then compared
with the row that stays byte by byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm.rows import LOCATOR, located, store
from ledgerline.sources.workspace import session_workspace

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    # Many stores are small; disk space reserved ahead would be far more than their contents.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def index_arrivals(spark: SparkSession, log: str, checkpoint: str) -> DataFrame:
    """Take the log's new files into the digest state; the state as (digest, keeper, group_size).

    Calling it again with the same ``checkpoint`` after more files have come to ``log`` continues
    from the stored state: a digest once seen is never forgotten, and no file counts twice.
    """
    schema = spark.read.parquet(log).schema
    keeper = F.max(F.struct("doc_id", *LOCATOR))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        arrivals = spark.readStream.schema(schema).parquet(log)
        query = (
            arrivals.groupBy("digest").agg(keeper.alias("keeper"), F.count(F.lit(1)).alias("group_size"))
            .writeStream.outputMode("update").format("noop")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.max").alias("keeper"), F.col("value.count").alias("group_size"))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: at_file, at_row, doc_id, digest, keep_id, group_size, kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty.
    Texts are equal when their bytes are. Of equal texts the row with the largest doc_id stays (a
    null id loses to any other; of rows equal in id the one that lies last). An empty table gives an
    empty result. If different texts share a digest, they form groups of their own.
    """
    spark = docs.sparkSession
    whole = located(docs, ["doc_id", "text"]).withColumn("text", F.coalesce("text", F.lit("")))
    whole = whole.withColumn("digest", digest(F.col("text")))
    workspace = session_workspace(spark)
    run = workspace.path("llm", f"dedup-{uuid.uuid4().hex[:12]}")
    log = workspace.write(whole.select("digest", "doc_id", *LOCATOR), f"{run}/log")
    index = store(index_arrivals(spark, log, f"{run}/state"), "digests")

    marked = spark.read.parquet(log).join(index, "digest")
    stays = (F.col("at_file") == F.col("keeper.at_file")) & (F.col("at_row") == F.col("keeper.at_row"))
    marked = marked.select("digest", "doc_id", *LOCATOR, F.col("keeper.doc_id").alias("keep_id"), "group_size",
                           stays.alias("kept"))
    differing = store(unequal_hits(whole, index), "collisions")
    if differing.isEmpty():
        return marked
    return marked.join(differing.select("digest").distinct(), "digest", "left_anti").unionByName(
        regrouped(whole.join(differing.select("digest").distinct(), "digest", "left_semi"))
    )


def unequal_hits(whole: DataFrame, index: DataFrame) -> DataFrame:
    """Rows whose digest equals that of the row that stays, but whose bytes differ."""
    repeated = index.where("group_size > 1").select("digest", "keeper")
    hits = whole.join(repeated, "digest")
    at_keeper = (F.col("at_file") == F.col("keeper.at_file")) & (F.col("at_row") == F.col("keeper.at_row"))
    kept = hits.where(at_keeper).select("digest", F.col("text").alias("kept_text"))
    return hits.where(~at_keeper).join(kept, "digest").where("text <> kept_text").select("digest", *LOCATOR)


def regrouped(whole: DataFrame) -> DataFrame:
    """Groups by the text itself, for the few digests that different texts share."""
    groups = whole.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", *LOCATOR)).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    stays = (F.col("at_file") == F.col("keeper.at_file")) & (F.col("at_row") == F.col("keeper.at_row"))
    return whole.join(groups, ["digest", "text"]).select(
        "digest", "doc_id", *LOCATOR, F.col("keeper.doc_id").alias("keep_id"), "group_size", stays.alias("kept"))
