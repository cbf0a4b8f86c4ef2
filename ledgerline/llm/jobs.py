"""Corpus jobs: each takes (spark, data folder), reads its tables whole and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    exact_dedup, licenses, mixing, packing, quality, ranked_search, secret_scan, sharding, simhash, toxicity, whitening,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 uniformly shuffled shards, with size and checksum of the text that was moved."""
    moved = sharding.shuffle_into_shards(read(spark, folder, "documents").select("doc_id", "text"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return moved.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    groups = exact_dedup.deduplicate(read(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    plan = mixing.schedule(read(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "finish")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def toxicity_model(spark: SparkSession, folder: str) -> tuple:
    """The toxicity classifier, learnt from the labelled documents whose id is not held out."""
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    few = F.broadcast(toxicity.bounded_sample(labels, "doc_id"))
    return toxicity.train(read(spark, folder, "documents").select("doc_id", "text").join(few, "doc_id").select("text", "label"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels only measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction for every document."""
    scored = toxicity.score(read(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality.judge(read(spark, folder, "documents").drop("n_chars"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(read(spark, folder, "documents"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, to find test questions that the corpus holds."""
    found = ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), best=10)
    return found.select("item_id", "rank", "doc_id", "score")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place on the eight strongest principal components, in standard deviations."""
    found = whitening.whiten(read(spark, folder, "embeddings"), components=8)
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def list_secrets(docs: DataFrame, network: secret_scan.Network) -> DataFrame:
    """Per document, how many credentials of each fixed kind it holds, a digest of where, and the list of all found."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNT)
    return secret_scan.scan(docs, network).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
