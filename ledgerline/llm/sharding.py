"""Uniform shuffle of documents into shards of exact size.

The table is cut into partitions of known size. A communication matrix says how many rows each
partition sends to each shard; it is drawn from the multivariate hypergeometric distribution, which
is what a uniform shuffle of all rows would give. Every partition permutes its positions and deals
them out by its row of the matrix; the exchange brings each shard together; each shard permutes its
positions once more. Both permutations are keyed formulas on positions, so no task ever holds a
partition or a shard, and a repeated task gives the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.rows import LOCATOR, free_name, located, store

PARTITIONS = 1024
ROWS_PER_FILE = 2000
PERMUTATION_ROUNDS = 64


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from good + bad rows are good; for populations of any size."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    share = good / (good + bad)
    mean, spread = draws * share, (draws * share * (1 - share)) ** 0.5
    reach = 12 * spread + 12  # beyond that, the probability is below what a double can add
    first, last = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(first, last, dtype=np.float64)
    ratio = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    log_weight = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    total = np.cumsum(np.exp(log_weight - log_weight.max()))
    return first + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def communication_matrix(partition_sizes: list[int], shard_sizes: list[int], seed: int) -> np.ndarray:
    """Rows sent from each partition to each shard; its row and column sums are the given sizes."""
    rng = np.random.default_rng(seed)
    free = [int(x) for x in shard_sizes]
    matrix = np.zeros((len(partition_sizes), len(free)), dtype=np.int64)
    for i, rows in enumerate(partition_sizes):
        rest = sum(free)
        for j, room in enumerate(free):
            rest -= room
            matrix[i, j] = hypergeometric(rng, room, rest, int(rows))
            rows -= matrix[i, j]
            free[j] -= int(matrix[i, j])
    return matrix


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(position: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each position's place in a pseudo-random permutation of range(size) that ``key`` selects.

    Every round pairs the positions up and swaps a random half of the pairs.
    """
    x, size, key = (a.astype(np.uint64) for a in (position, size, key))
    for turn in range(PERMUTATION_ROUNDS):
        own = mixed(key + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        partner = (own % size + size - x) % size
        swap = mixed(own ^ np.maximum(x, partner)) >> np.uint64(63)
        x = np.where(swap == 1, partner, x)
    return x.astype(np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 7, partitions: int = PARTITIONS) -> DataFrame:
    """All columns of ``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Any assignment of rows to slots is equally likely; shard sizes differ by one row at most. Values
    play no part, so nulls, equal rows and long texts are shuffled like any other; own columns named
    shard or slot are replaced. An empty table gives an empty result. The same stored table and seed
    give the same shuffle.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot", *LOCATOR)]
    rows = located(docs, names)
    files = _files(rows)
    if (files["rows"] != files["last"] + 1).any():  # filtered rows leave gaps: number what is left
        rows = located(store(docs.select(*[docs[f"`{c}`"] for c in names]), "rows"), names)
        files = _files(rows)
    ids = files["at_file"].to_numpy(np.int64)
    start = np.concatenate([[0], np.cumsum(files["rows"].to_numpy(np.int64))])
    total = int(start[-1])
    parts = max(1, min(partitions, total))
    bounds = np.array([total * i // parts for i in range(parts + 1)], dtype=np.int64)
    sizes = np.array([total // shards + (j < total % shards) for j in range(shards)], dtype=np.int64)
    matrix = communication_matrix(np.diff(bounds).tolist(), sizes.tolist(), seed)
    dealt = np.cumsum(matrix, axis=1)
    base = np.cumsum(matrix, axis=0) - matrix

    @F.pandas_udf("shard int, slot long")
    def place(at_file: pd.Series, at_row: pd.Series) -> pd.DataFrame:
        row = start[np.searchsorted(ids, at_file.to_numpy(np.int64))] + at_row.to_numpy(np.int64)
        part = np.searchsorted(bounds, row, side="right") - 1
        local = permuted(row - bounds[part], np.diff(bounds)[part], part + (seed << 20))
        shard = (dealt[part] <= local[:, None]).sum(axis=1)
        arrived = base[part, shard] + local - (dealt - matrix)[part, shard]
        return pd.DataFrame({"shard": shard.astype(np.int32),
                             "slot": permuted(arrived, sizes[shard], shard + (seed << 20) + (1 << 50))})

    own = free_name(names, "placed")
    placed = rows.withColumn(own, place(*LOCATOR)).select(*[F.col(f"`{c}`") for c in names], f"{own}.shard", f"{own}.slot")
    return placed.repartition("shard", F.floor(F.col("slot") / ROWS_PER_FILE)).sortWithinPartitions("shard", "slot")


def _files(rows: DataFrame) -> pd.DataFrame:
    """Row counts by file, in order of the file's hash: one line per file, as in Spark's own file listing."""
    counts = rows.groupBy("at_file").agg(F.count(F.lit(1)).alias("rows"), F.max("at_row").alias("last"))
    return counts.toPandas().sort_values("at_file")
