"""Ranked lexical search: the best documents for each query, by term weights and text length.

Texts are read once and leave a small table: which of the queries' terms each document holds, and how
often. Every task searches its part of that table in segments. In a segment each term's posting list is
cut into blocks of similar documents, and a block keeps the largest gain that each term has in any of
its documents. These summaries bound what a block's documents can score for a query, so a block is
left out only when none of them can be among the best; results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.rows import LOCATOR, located, store

#: Letters, digits and all that is not ASCII make up terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Documents in a block, on average.
BLOCK = 32
#: Documents in a segment at most; a segment's summaries lie in memory.
SEGMENT = 5_000
#: Similarity is taken between projections of the documents' gains to so many dimensions.
DIMENSIONS = 16
#: Queries with about so many terms in all are answered together; of more, each part reads the texts again.
TERMS_AT_ONCE = 200_000

RESULT = "item_file long, item_row long, score long, no_id boolean, doc_id long, at_file long, at_row long"


def terms(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split() if text else []


class Segment:
    """Posting lists over some documents, each in blocks of similar documents with a summary."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        self.docs, self.made, self.scored = docs, {}, 0
        held = docs["terms"].map(len).to_numpy()
        self.first = np.append(0, np.cumsum(held))
        self.term = np.concatenate(docs["terms"].tolist()).astype(np.int64)
        times = np.concatenate(docs["times"].tolist()).astype(np.int64)
        of = np.repeat(np.arange(len(docs)), held)
        longer = 25 + 75 * docs["n"].to_numpy(np.int64) * n_docs // n_terms
        self.gain = weights[self.term] * (1_000_000_000 * times // (1000 * times + 8 * longer[of]))
        order = np.argsort(self.term, kind="stable")
        self.posted = of[order]
        self.lists = np.searchsorted(self.term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.term, self.gain)
        directions = np.random.default_rng(0).standard_normal((len(weights), DIMENSIONS), dtype=np.float32)
        place = np.add.reduceat(directions[self.term] * self.gain[:, None].astype(np.float32), self.first[:-1])
        self.place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of ``docs`` lie, one document after the other, and where each document's begin."""
        held = self.first[docs + 1] - self.first[docs]
        begins = np.append(0, np.cumsum(held))
        return np.arange(begins[-1]) + np.repeat(self.first[docs] - begins[:-1], held), begins[:-1]

    def blocks(self, term: int) -> tuple[np.ndarray, ...]:
        """The term's documents by block, where blocks begin, and the summaries: terms, largest gains, where blocks begin."""
        if term not in self.made:
            docs = self.posted[self.lists[term] : self.lists[term + 1]]
            nearest = np.argmax(self.place[docs] @ self.place[docs[::BLOCK]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, (_, begins) = docs[order], np.unique(nearest[order], return_index=True)
            block = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(docs))))
            at, _ = self.entries(docs)
            table = np.zeros(len(begins) * len(self.most), np.int64)
            np.maximum.at(table, np.repeat(block, self.first[docs + 1] - self.first[docs]) * len(self.most) + self.term[at], self.gain[at])
            held = np.flatnonzero(table)
            starts = np.searchsorted(held, np.arange(len(begins) + 1) * len(self.most))
            self.made[term] = docs, np.append(begins, len(docs)), (held % len(self.most)).astype(np.int32), table[held], starts
        return self.made[term]

    def search(self, asked: np.ndarray, repeats: np.ndarray, best: Best) -> None:
        """Offer to ``best`` every document that may belong there; ``asked``: the query's terms, ``repeats``: how often it has them."""
        reach = self.most[asked] * repeats
        order = np.argsort(-reach, kind="stable")
        left = np.cumsum(reach[order][::-1])[::-1]
        times, seen = np.zeros(len(self.most), np.int64), np.zeros(len(self.docs), bool)
        times[asked] = repeats
        for term, most in zip(asked[order], left):
            # A document that no earlier list holds scores at most what this term and the later ones can give.
            if most < best.least:
                return
            docs, begins, summary, largest, starts = self.blocks(term)
            bound = np.diff(np.append(0, np.cumsum(times[summary] * largest))[starts])
            queue, take = np.argsort(-bound, kind="stable"), 1
            while len(queue) and bound[queue[0]] >= best.least:
                now, queue, take = queue[:take], queue[take:], 2 * take
                found = np.concatenate([docs[begins[b] : begins[b + 1]] for b in now if bound[b] >= best.least])
                found = found[~seen[found]]
                if len(found):
                    seen[found] = True
                    self.scored += len(found)
                    at, first = self.entries(found)
                    best.offer(self.docs, found, np.add.reduceat(times[self.term[at]] * self.gain[at], first))


class Best:
    """The best documents so far for one query: highest score, then smallest id; a null id comes last, then the place decides."""

    KEYS = ["no_id", "doc_id", *LOCATOR]

    def __init__(self, most: int):
        self.most, self.least, self.rows = most, 1, None

    def offer(self, docs: pd.DataFrame, at: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            new = [scores[good], *(docs[k].to_numpy()[at[good]] for k in self.KEYS)]
            rows = new if self.rows is None else [np.concatenate(pair) for pair in zip(self.rows, new)]
            order = np.lexsort([*rows[:0:-1], -rows[0]])[: self.most]
            self.rows = [column[order] for column in rows]
            if len(order) == self.most:
                self.least = max(1, int(self.rows[0][-1]))


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_file, item_row, terms, times) of each query that has a term."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [Counter(terms(text)) for text in batch["text"]]
            yield pd.DataFrame({"item_file": batch["at_file"], "item_row": batch["at_row"],
                                "terms": [list(c) for c in held], "times": [list(c.values()) for c in held]})

    schema = "item_file long, item_row long, terms array<binary>, times array<int>"
    return queries.select("text", *LOCATOR).mapInPandas(counted, schema).where(F.size("terms") > 0)


def held_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: its number of terms, and which of the ``vocabulary`` it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = sent.value.get
        for batch in batches:
            lengths, held = [], []
            for text in batch.pop("text"):
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                lengths.append(len(words))
                held.append(counts)
            yield batch.assign(n=lengths, terms=[list(c) for c in held], times=[list(c.values()) for c in held])

    rows = docs.select(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), *LOCATOR, "text")
    schema = "no_id boolean, doc_id long, at_file long, at_row long, n long, terms array<int>, times array<int>"
    return rows.mapInPandas(counted, schema).where("n > 0")


def search_part(docs: DataFrame, asked: pd.DataFrame, best: int) -> DataFrame:
    """Each task's best documents for the queries in ``asked``."""
    spark = docs.sparkSession
    vocabulary = {term: k for k, term in enumerate(dict.fromkeys(bytes(t) for held in asked["terms"] for t in held))}
    index = store(held_terms(docs, vocabulary), "held-terms")
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    queries = [(row.item_file, row.item_row, np.array([vocabulary[bytes(t)] for t in row.terms]), np.array(row.times, np.int64))
               for row in asked.itertuples()]
    sent = spark.sparkContext.broadcast((weights, queries))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, queries = sent.value
        found = [Best(best) for _ in queries]
        for docs in (batch[k : k + SEGMENT] for batch in batches for k in range(0, len(batch), SEGMENT)):
            segment = Segment(docs, weights, n_docs, n_terms)
            for (_, _, asked, repeats), so_far in zip(queries, found):
                segment.search(asked, repeats, so_far)
        for (file, row, _, _), most in zip(queries, found):
            if most.rows is not None:
                yield pd.DataFrame(dict(zip(["score", *Best.KEYS], most.rows))).assign(item_file=file, item_row=row)[
                    ["item_file", "item_row", "score", *Best.KEYS]]

    return index.where(F.size("terms") > 0).mapInPandas(searched, RESULT)


def search(docs: DataFrame, queries: DataFrame, best: int = 10, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``best`` highest-scoring documents of each query: item_id, rank, doc_id, score, at_file, at_row.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored.
    Every row of ``queries`` is a query of its own, also where ids or texts repeat. Documents that share
    no term with a query aren't listed; null and empty texts have no terms. Equal scores go by ascending
    doc_id, a null id last, equal ids by where the rows lie. Without documents or queries the result is empty.
    """
    docs, queries = located(docs, ["doc_id", "text"]), located(queries, ["item_id", "text"])
    asked = store(query_terms(queries), "query-terms")
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(total / terms_at_once))
    part = F.pmod(F.xxhash64("item_file", "item_row"), F.lit(parts))
    found = reduce(DataFrame.unionByName, [search_part(docs, asked.where(part == k).toPandas(), best) for k in range(parts)])
    order = Window.partitionBy("item_file", "item_row").orderBy(F.desc("score"), "no_id", "doc_id", *LOCATOR)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    items = queries.select("item_id", F.col("at_file").alias("item_file"), F.col("at_row").alias("item_row"))
    return ranked.join(items, ["item_file", "item_row"]).select(
        "item_id", "rank", F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "score", *LOCATOR)
