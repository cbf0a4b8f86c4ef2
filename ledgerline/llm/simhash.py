"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint holds, for each bit, what most of its word shingles' hashes have
there. Documents whose fingerprints differ in few bits are linked, and links are followed to groups.

Distinct fingerprints that could be that close are brought together by equal bits: cut into three
parts, two fingerprints that differ in two bits agree in one part at least. Doing so three times
over leaves groups that agree in 46 of 64 bits, so that no group can exceed 2**18 fingerprints
however many documents are alike. Inside a group, fingerprints are compared bit-sliced: one plane per
bit position holds that bit of all of them, and carry-save counters add up the differing planes for
all fingerprints at once.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.llm.rows import LOCATOR, located, store

BITS = 64
GROUPING_LEVELS = 3
HASH_SEED = 42
#: The eight bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased, repeats counted; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    majority = np.packbits(2 * counts.ravel() > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def agreement_masks(radius: int, levels: int = GROUPING_LEVELS) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` bits agree under one of them at least."""
    masks = [(0, list(range(BITS)))]
    for _ in range(levels):
        masks = [
            (fixed | sum(1 << b for b in free[part :: radius + 1]), [b for i, b in enumerate(free) if i % (radius + 1) != part])
            for fixed, free in masks
            for part in range(radius + 1)
        ]
    return [fixed for fixed, _ in masks]


def bit_planes(fingerprints: np.ndarray) -> list[tuple[int, int]]:
    """(bit position, plane) where fingerprints differ; bit i of a plane belongs to fingerprint i."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    varying = np.flatnonzero(bits.min(axis=0) != bits.max(axis=0))
    packed = np.packbits(bits[:, varying], axis=0, bitorder="little").T
    return [(int(b), int.from_bytes(plane.tobytes(), "little")) for b, plane in zip(varying, packed)]


def within_radius(query: int, planes: list[tuple[int, int]], everyone: int, radius: int) -> int:
    """Bit i is set if fingerprint i differs from ``query`` in at most ``radius`` bits.

    The counters start so high that they overflow at radius + 1 differences; once a fingerprint's
    counter has done so it is out, and the block is abandoned when only the query itself is left.
    """
    digits = (radius + 1).bit_length()
    start = (1 << digits) - radius - 1
    counter = [everyone if start >> d & 1 else 0 for d in range(digits)]
    out = 0
    for k in range(0, len(planes), 2):
        first, second = (plane ^ everyone if query >> b & 1 else plane for b, plane in (planes[k : k + 2] + [(BITS, 0)])[:2])
        either = first ^ second
        carry = first & second | either & counter[0]
        counter[0] ^= either
        for d in range(1, digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        out |= carry
        left = everyone & ~out
        if not left & (left - 1):
            break
    return everyone & ~out


def chained(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a group, the first one of the group it is linked to over any number of links."""
    planes, everyone = bit_planes(fingerprints), (1 << len(fingerprints)) - 1
    values, root, unseen = fingerprints.tolist(), np.arange(len(fingerprints)), everyone
    while unseen:
        first = (unseen & -unseen).bit_length() - 1
        unseen &= unseen - 1
        reached = [first]
        while reached:
            near = within_radius(values[reached.pop()], planes, everyone, radius) & unseen
            unseen ^= near
            members = np.flatnonzero(np.unpackbits(np.frombuffer(near.to_bytes(len(values) // 8 + 1, "little"), np.uint8), bitorder="little")) if near else []
            root[members] = first
            reached.extend(map(int, members))
    return fingerprints[root]


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) over which all fingerprints (column ``fingerprint``) within ``radius`` bits are connected."""

    @F.pandas_udf("array<long>")
    def roots(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: chained(np.asarray(g, dtype=np.int64).view(np.uint64), radius).view(np.int64))

    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in agreement_masks(radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)])
    groups = (
        distinct.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    )
    pairs = F.explode(F.arrays_zip("members", roots("members").alias("roots")))
    return groups.select(pairs.alias("pair")).select(F.col("pair.members").alias("a"), F.col("pair.roots").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: at_file, at_row, doc_id, fingerprint (as long), component_id, kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. component_id is the smallest
    doc_id of all documents that can be reached over links, the document itself included (null ids
    are passed over; null if there is no other). ``kept`` marks one row of each group, the first with
    that doc_id. Null, empty and blank texts have fingerprint zero
    and are linked like any other. An empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def signed_fingerprint(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    prints = store(
        located(docs, ["doc_id", "text"]).select("doc_id", *LOCATOR, signed_fingerprint("text").alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *LOCATOR)).alias("first")
    distinct = store(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, radius))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    kept = (F.col("at_file") == F.col("first.at_file")) & (F.col("at_row") == F.col("first.at_row"))
    return prints.join(rooted.drop("first").join(firsts, "root").drop("root"), "fingerprint").select(
        *LOCATOR, "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), kept.alias("kept"))
