"""Packing tokenized documents into training sequences, with as few sequences as possible.

Documents longer than a sequence are cut; all other pieces stay whole. Which pieces share a sequence
is found by a grouping genetic algorithm. Pieces are dealt at random into regions of bounded size;
islands, each with its own population of packings, work on every region. A crossover puts whole
well-filled sequences of one packing into another, removes the sequences that hold the same
pieces, and places the displaced pieces where they fit best. Between epochs, each island's best
packing migrates to its neighbour. Sequences that end up well filled are final; the pieces of all
others are dealt into regions anew and packed again, for as long as that saves a sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.rows import store
from ledgerline.llm.tokens import token_bytes

REGION_PIECES = 2_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 10
WELL_FILLED = 0.99

Packing = list[list[int]]
PIECE = "doc_id {key}, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces of all documents: doc_id, piece (from 0), start, length, ids_crc32; every document has one at least."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], token_bytes(batch["text"], tokenizer, end_id)):
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInPandas(pieces, PIECE.format(key=chosen.schema["doc_id"].dataType.simpleString()))


def fit_best(packing: Packing, loose: list[int], length: list[int], capacity: int) -> Packing:
    """``packing`` with each loose piece, in the given order, in the sequence that it fills up most."""
    room = sorted((capacity - sum(length[i] for i in group), k) for k, group in enumerate(packing))
    for i in loose:
        at = bisect_left(room, (length[i], -1))
        free, k = room.pop(at) if at < len(room) else (capacity, len(packing))
        if k == len(packing):
            packing.append([])
        packing[k].append(i)
        insort(room, (free - length[i], k))
    return packing


def quality(packing: Packing, length: list[int]) -> tuple[int, int]:
    """Higher is better: fewer sequences, then more unequal filling, which leaves larger gaps to use."""
    return -len(packing), sum(sum(length[i] for i in group) ** 2 for group in packing)


def crossed(mother: Packing, father: Packing, length: list[int], capacity: int, rng: np.random.Generator) -> Packing:
    """A packing with some of the father's best-filled sequences and what fits of the mother's."""
    ranked = sorted(father, key=lambda group: -sum(length[i] for i in group))
    best = ranked[: max(1, len(ranked) // 2)]
    injected = [best[k] for k in rng.permutation(len(best))[: max(1, len(best) // 2)]]
    given = {i for group in injected for i in group}
    child, displaced = [list(group) for group in injected], []
    for group in mother:
        if given.isdisjoint(group):
            child.append(list(group))
        else:
            displaced.extend(i for i in group if i not in given)
    return fit_best(child, sorted(displaced, key=lambda i: -length[i]), length, capacity)


def evolved(length: list[int], capacity: int, elites: list[Packing], rng: np.random.Generator) -> Packing:
    """The best packing after some generations, starting from the elites and new random packings."""
    population = [*elites]
    while len(population) < max(POPULATION, len(elites) + 1):
        spread = 0.3 * len(population)
        order = np.argsort(-np.array(length) * (1 + spread * rng.random(len(length))), kind="stable")
        population.append(fit_best([], order.tolist(), length, capacity))
    population.sort(key=lambda p: quality(p, length))
    for _ in range(GENERATIONS):
        if -quality(population[-1], length)[0] <= ceil(sum(length) / capacity):
            break  # no packing has fewer sequences
        one, other = rng.choice(len(population), 2, replace=False)
        population[0] = crossed(population[one], population[other], length, capacity, rng)
        population.sort(key=lambda p: quality(p, length))
    return population[-1]


def packings(pieces: pd.DataFrame) -> list[Packing]:
    """The packings that a region's rows hold, one for each island that made one; pieces are numbered by id."""
    return [
        [members.tolist() for members in made.groupby("sequence")["number"].apply(np.array)]
        for _, made in pieces.groupby("maker") if made["sequence"].iloc[0] >= 0
    ]


def pack_regions(waiting: DataFrame, regions: int, capacity: int, seed: int) -> DataFrame:
    """(id, length, region, sequence, offset, filled) of the best packing of every region."""
    state = "id long, length long, region int, maker int, sequence int"

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        region, island = map(int, key)
        rows["number"] = rows["id"].rank(method="dense").astype(int) - 1
        single = rows.drop_duplicates("number").sort_values("number")
        rng = np.random.default_rng([seed, region, island, len(rows)])
        best = evolved(single["length"].tolist(), capacity, packings(rows), rng)
        sequence = np.empty(len(single), dtype=np.int32)
        for k, group in enumerate(best):
            sequence[group] = k
        return pd.DataFrame({"id": single["id"], "length": single["length"], "region": region, "maker": island, "sequence": sequence})

    def best_of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fill = rows.groupby(["maker", "sequence"])["length"].sum()
        score = pd.DataFrame({"count": fill.groupby("maker").size(), "squares": -(fill.astype(float) ** 2).groupby("maker").sum()})
        chosen = rows[rows["maker"] == score.sort_values(["count", "squares"]).index[0]].sort_values(["sequence", "id"])
        by_sequence = chosen.groupby("sequence")["length"]
        chosen["offset"] = by_sequence.cumsum() - chosen["length"]
        chosen["filled"] = by_sequence.transform("sum")
        return chosen[["id", "length", "region", "sequence", "offset", "filled"]]

    region = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(regions)).cast("int").alias("region")
    rows = waiting.select("id", "length", region, F.lit(0).alias("maker"), F.lit(-1).alias("sequence"))
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    for _ in range(EPOCHS):  # an island sees its own best packing and its neighbour's
        near = F.pmod(F.col("island") - F.col("maker"), F.lit(ISLANDS)) <= 1
        sent = rows.withColumn("island", islands).where(near | (F.col("sequence") < 0))
        rows = sent.groupBy("region", "island").applyInPandas(epoch, state)
    return rows.groupBy("region").applyInPandas(best_of, "id long, length long, region int, sequence int, offset long, filled long")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with length from 1 to ``capacity``) with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Every row is packed once: rows with null or repeated keys are separate pieces. An empty table gives
    an empty result; own columns named sequence_id or offset are replaced.
    """
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "id")]
    pieces = store(pieces.select(*names, F.monotonically_increasing_id().alias("id")), "pieces")
    waiting, level = pieces.where(F.col("length") < capacity).select("id", "length"), 0
    count, used = waiting.count(), float("inf")
    finished, open_before = [], None
    first, final = F.col("offset") == 0, F.col("filled") >= WELL_FILLED * capacity
    while count:
        regions = ceil(count / REGION_PIECES)
        packed = store(pack_regions(waiting, regions, capacity, seed=level), "packed").withColumn("level", F.lit(level))
        sequences, still_open, left = packed.agg(F.count_if(first), F.count_if(first & ~final), F.count_if(~final)).first()
        if sequences >= used:  # dealing these pieces anew has saved nothing
            break
        finished.append(packed.where(final))
        open_before, used = packed.where(~final), still_open
        if regions == 1:
            break
        waiting, count, level = open_before.select("id", "length"), left, level + 1
    placed = reduce(DataFrame.unionByName, [*finished, open_before]) if finished else None
    whole = pieces.where(F.col("length") >= capacity).select("id", (-F.col("id") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if placed is not None:
        number = (F.col("level").cast("long") * 2**31 + F.col("region")) * 2**24 + F.col("sequence")
        whole = whole.unionByName(placed.select("id", number.alias("sequence_id"), "offset"))
    return pieces.join(whole, "id").drop("id")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's ids are those of its
    whole text and ``end_id``; a null or empty text has ``end_id`` alone. Only documents of more than
    ``capacity`` ids are cut.
    """
    return pack(cut(docs, tokenizer, capacity, end_id), capacity)
