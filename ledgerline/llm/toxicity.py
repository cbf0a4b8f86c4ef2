"""Toxicity scores by a linear classifier on character n-grams.

Each feature is one hashed n-gram of the lower-cased text, present or not, scaled by its naive Bayes
log-count ratio: how much more often toxic than clean examples hold it. A logistic regression on the
scaled features gives the score. Counting and scoring run where the texts lie; only the few features
that tell the classes apart, and which example holds which of them, come to the driver, for the fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.rows import store

GRAM_SIZES = (4, 5, 6, 7, 8)
#: Before its whole hash is sought among the features, an n-gram must pass a table of these leading bits.
TABLE_BITS = 22
#: N-grams of so many places in texts are counted together in memory.
MOST_HELD = 4_000_000
#: Examples that the classifier is fitted on at most, on average; of more, a random part is taken.
MOST_EXAMPLES = 20_000
#: A feature must occur in so many toxic examples, and have a log-count ratio of so much either way.
LEAST_EXAMPLES = 3
LEAST_RATIO = 1.0
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """For each gram size, the 64-bit hash of the n-gram at each place; other than letters and digits is a gap."""
    cleaned = "".join(c if c.isalnum() else " " for c in text.lower()) if text and not text.isascii() else (text or "").lower()
    codes = np.frombuffer(f" {cleaned} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if not text or text.isascii():
        letter = (codes - np.uint64(97) < 26) | (codes - np.uint64(48) < 10)
        codes = np.where(letter, codes, np.uint64(32))
    rolled = codes.copy()
    for size in range(2, GRAM_SIZES[-1] + 1):
        if len(codes) < size:
            return
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        if size in GRAM_SIZES:
            yield (rolled ^ (rolled >> np.uint64(29))) * FACTOR + np.uint64(size)


def count_features(examples: DataFrame, least: float, wanted: np.ndarray | None = None) -> pd.Series:
    """In how many examples each n-gram occurs, by hash, for those that occur in ``least`` at least; of ``wanted`` ones only, if given."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, held, size = None if wanted is None else leading_bits(wanted), [], 0
        for text in (text for batch in batches for text in batch["text"]):
            if wanted is None:
                grams = list(gram_hashes(text))
                held.append(np.unique(np.concatenate(grams)) if grams else np.empty(0, np.uint64))
            else:
                held.append(wanted[present(text, wanted, table)])
            size += len(held[-1])
            if size > MOST_HELD:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"feature": found.view(np.int64), "examples": times})

    partial = examples.select("text").mapInPandas(counts, "feature long, examples long")
    total = partial.groupBy("feature").agg(F.sum("examples").alias("examples")).where(F.col("examples") >= least).toArrow()
    return pd.Series(total["examples"].to_numpy(), index=total["feature"].to_numpy().view(np.uint64)).sort_index()


def held_features(examples: DataFrame, features: np.ndarray) -> pd.DataFrame:
    """(label, features) of all examples; features are places in the sorted hashes ``features``."""

    @F.pandas_udf("binary")
    def chosen(texts: pd.Series) -> pd.Series:
        table = leading_bits(features)
        return texts.map(lambda text: present(text, features, table).tobytes())

    held = examples.select("label", chosen("text").alias("features")).toArrow().to_pandas()
    return held.assign(features=held["features"].map(lambda content: np.frombuffer(content, np.int32)))


def leading_bits(features: np.ndarray) -> np.ndarray:
    """For all values of a hash's leading bits, whether a feature has them."""
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[(features >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    return table


def present(text: str | None, features: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The features that a text holds, each once, as places in the sorted hashes ``features``; ``table`` has their leading bits."""
    likely = [grams[table[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]] for grams in gram_hashes(text)]
    if not likely or not len(features):
        return np.empty(0, np.int32)
    found = np.unique(np.concatenate(likely))
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    return at[features[at] == found].astype(np.int32)


def fit_logistic(features: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights per feature, its ratio included, and the bias: logistic regression by gradient steps with momentum."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate(features).astype(np.int64) if len(features) else np.empty(0, np.int64)
    value = ratio[column]
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    weight, bias = np.zeros(len(ratio)), float(np.log(share / (1 - share)))
    if 0 < labels.sum() < len(labels):
        # Step sizes by the feature's weight in the data, so that rare and frequent ones learn alike.
        rate = 1 / np.sqrt(1 + np.bincount(column, value**2, len(ratio)))
        first, second = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
        for step in range(1, steps + 1):
            score = bias + np.bincount(row, value * weight[column], len(labels))
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
            slope = np.append(np.bincount(column, value * error[row], len(ratio)) / len(labels) + penalty * weight * rate, error.mean())
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            weight, bias = weight - move[:-1], bias - float(move[-1])
    return weight * ratio, bias


def bounded_sample(labels: DataFrame, key: str, most: int = MOST_EXAMPLES) -> DataFrame:
    """A random part of ``labels`` of about ``most`` rows, the same on every run; all rows if there are fewer."""
    share = int(min(1, most / max(1, labels.count())) * 1_000_000)
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share)


def train(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from ``examples`` (text, label 0 or 1): the sorted hashes of its features, their weights, the bias.

    ``examples`` has a bounded number of rows, see ``bounded_sample``. Equal texts count once, as toxic if
    any of them is; rows without a label don't count. Without examples of both classes every text gets
    the same score.
    """
    labelled = examples.where("label in (0, 1)").groupBy("text").agg(F.max("label").cast("int").alias("label"))
    sample = store(labelled, "examples")
    classes = dict(sample.groupBy("label").count().collect())
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    by_class = [count_features(sample.where("label = 1"), LEAST_EXAMPLES)]
    wanted = by_class[0].index.to_numpy(np.uint64)
    by_class.append(count_features(sample.where("label = 0"), 1, wanted).reindex(by_class[0].index, fill_value=0))
    often, seldom = (by_class[0] + 0.5) / (toxic + 1), (by_class[1] + 0.5) / (clean + 1)
    ratio = np.log(often / seldom)
    ratio = ratio[ratio.abs() >= LEAST_RATIO].sort_index()
    features = ratio.index.to_numpy(np.uint64)
    held = held_features(sample, features)
    weight, bias = fit_logistic(held["features"].tolist(), held["label"].to_numpy(float), ratio.to_numpy(float))
    return features, weight, bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], name: str = "score") -> DataFrame:
    """``docs`` with its texts' scores, from 0 to 1; 0.5 or more means toxic. A null text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        features, weight, bias = sent.value
        table = leading_bits(features)
        raw = np.array([bias + weight[present(text, features, table)].sum() for text in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))), dtype=float)

    return docs.withColumn(name, scores("text"))
