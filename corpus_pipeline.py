"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame; ``run`` stores what a stage
returns and hands it to the next one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from ledgerline.llm.rows import LOCATOR, free_name, lasting, located, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    score = free_name(docs.columns, "score")
    return toxicity.score(docs, jobs.toxicity_model(spark, sf_dir), score).where(F.col(score) < 0.5).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    docs = lasting(docs)
    return without(docs, exact_dedup.deduplicate(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that SimHash fingerprints link."""
    docs = lasting(docs)
    return without(docs, simhash.near_duplicates(docs, shingle_words=3, radius=2).where(~F.col("kept")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return located(docs).join(dropped.select(*LOCATOR), LOCATOR, "left_anti").drop(*LOCATOR)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixing order, left out or repeated as their sources' targets ask."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
