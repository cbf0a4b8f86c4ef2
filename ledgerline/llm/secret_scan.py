"""Credentials in texts: fixed patterns, and a small character network for what they don't cover.

Every candidate, a run of characters that credentials are made of, is read together with the text around
it. The network slides short filters over the characters and pools what they find before, inside and after
the candidate, so candidates may have any length. It is trained on labelled findings; part of them is
set aside to turn its outputs into probabilities and to choose, for each form of credential, the most
precise threshold that still finds nearly all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.rows import LOCATOR, located

#: The fixed patterns by kind, with the least length of a match or of the value in it.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNT = "likely"
KINDS = [*PATTERNS, LEARNT]

#: Whole runs of 8 characters or more that hold a digit or are 20 characters long, and aren't part of a word in other letters.
CANDIDATE = re.compile(r"(?<![\w+/.-])(?=[A-Za-z+/_.-]*[0-9]|[A-Za-z+/_.-]{20})[A-Za-z0-9+/_.-]{8,}+={0,2}(?!\w)")
BEFORE, AFTER = 24, 8
WIDTH, FILTERS = 5, 24
PAD, OTHER = 0, 1
CLASSES = 97
#: Findings that the network is trained on at most, on average; of more, a random part is taken.
MOST_FINDINGS = 8_000
LEAST_RECALL = 0.97
CHARACTERS_AT_ONCE = 500_000


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, CLASSES, FILTERS)
    bias: np.ndarray
    output: np.ndarray  # for the pooled values, and a constant
    slope: float = 1.0
    shift: float = 0.0
    thresholds: tuple[float, ...] = (0.5, 0.5, 0.5)


def form(candidate: str) -> int:
    """0: hexadecimal, 1: letters of both cases, 2: any other."""
    if not candidate.strip("0123456789abcdefABCDEF"):
        return 0
    return 1 if candidate != candidate.lower() and candidate != candidate.upper() else 2


def encoded(windows: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """The character classes of (before, candidate, after) windows in one array, and where their four parts begin.

    The fourth part is a gap that keeps filters from reaching into the next window.
    """
    gap = "\0" * (WIDTH - 1)
    text = "".join(f"{b.rjust(BEFORE, chr(0))}{c}{a.ljust(AFTER, chr(0))}{gap}" for b, c, a in windows)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    classes = np.where(codes == 0, PAD, np.where((codes >= 32) & (codes < 127), codes - 30, np.where(codes < 32, 2, OTHER))).astype(np.int64)
    lengths = np.array([[BEFORE, len(c), AFTER, WIDTH - 1] for _, c, _ in windows]).ravel()
    return classes, np.append(0, np.cumsum(lengths))[:-1]


def pooled(network: Network, classes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the filters find at each place; its maximum in each part; the mean in the candidate."""
    reach = np.concatenate([np.zeros(WIDTH // 2, np.int64), classes, np.zeros(WIDTH // 2, np.int64)])
    found = network.bias + sum(network.filters[k][reach[k : k + len(classes)]] for k in range(WIDTH))
    np.maximum(found, 0, out=found)
    largest = np.maximum.reduceat(found, begins).reshape(-1, 4, FILTERS)
    lengths = np.diff(np.append(begins, len(classes))).reshape(-1, 4)
    mean = np.add.reduceat(found, begins).reshape(-1, 4, FILTERS)[:, 1] / lengths[:, 1:2]
    return found, largest, mean


def raw_scores(network: Network, windows: list[tuple[str, str, str]]) -> np.ndarray:
    out, size, now = [], 0, []
    for k, window in enumerate(windows):
        now.append(window)
        size += len(window[1]) + BEFORE + AFTER
        if size > CHARACTERS_AT_ONCE or k == len(windows) - 1:
            _, largest, mean = pooled(network, *encoded(now))
            out.append(np.hstack([largest[:, :3].reshape(len(now), -1), mean, np.ones((len(now), 1))]) @ network.output)
            size, now = 0, []
    return np.concatenate(out) if out else np.empty(0)


def fit(windows: list[tuple[str, str, str]], labels: np.ndarray, epochs: int = 8, batch: int = 64) -> Network:
    """A network fitted by gradient steps with momentum on the log loss."""
    random = np.random.default_rng(0)
    weights = [random.normal(0, 0.15, (WIDTH, CLASSES, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, 4 * FILTERS + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            network, step = Network(*weights), step + 1
            classes, begins = encoded([windows[i] for i in chosen])
            found, largest, mean = pooled(network, classes, begins)
            features = np.hstack([largest[:, :3].reshape(len(chosen), -1), mean, np.ones((len(chosen), 1))])
            error = (1 / (1 + np.exp(-np.clip(features @ weights[2], -30, 30))) - labels[chosen]) / len(chosen)
            back = error[:, None] * weights[2][:-1]
            lengths = np.diff(np.append(begins, len(classes)))
            part = np.repeat(np.arange(len(begins)), lengths)
            to_largest = np.concatenate([back[:, : 3 * FILTERS].reshape(-1, 3, FILTERS), np.zeros((len(chosen), 1, FILTERS))], axis=1).reshape(-1, FILTERS)
            to_mean = np.zeros((len(chosen), 4, FILTERS))
            to_mean[:, 1] = back[:, 3 * FILTERS :] / lengths.reshape(-1, 4)[:, 1:2]
            at_largest = found == largest.reshape(-1, FILTERS)[part]
            slope = (to_largest[part] * at_largest + to_mean.reshape(-1, FILTERS)[part]) * (found > 0)
            shown = np.eye(CLASSES)[np.concatenate([np.zeros(WIDTH // 2, np.int64), classes, np.zeros(WIDTH // 2, np.int64)])]
            slopes = [np.stack([shown[k : k + len(classes)].T @ slope for k in range(WIDTH)]), slope.sum(axis=0), features.T @ error + 1e-4 * weights[2]]
            for weight, change, (mean_of, square_of) in zip(weights, slopes, moments):
                mean_of += 0.1 * (change - mean_of)
                square_of += 0.001 * (change**2 - square_of)
                weight -= 0.01 * (mean_of / (1 - 0.9**step)) / (np.sqrt(square_of / (1 - 0.999**step)) + 1e-8)
    return Network(*weights)


def calibrate(raw: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities: a logistic fit by Newton's method.

    Labels are drawn a little towards the middle, so that separable scores have a finite best slope.
    """
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    inputs, at = np.column_stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, inputs.T @ (p - target))
        at = at - np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def threshold(scores: np.ndarray, labels: np.ndarray, recall: float = LEAST_RECALL) -> float:
    """The most precise threshold that finds at least the share ``recall`` of the positives; of equally precise ones the lowest."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(labels[order] == 1)
    last = np.append(scores[1:] < scores[:-1], True)
    enough = last & (hits >= recall * hits[-1])
    precision = np.where(enough, hits / np.arange(1, len(scores) + 1), -1)
    at = len(scores) - 1 - int(np.argmax(precision[::-1]))
    return float((scores[at] + (scores[at + 1] if at + 1 < len(scores) else 0)) / 2)


def train(findings: DataFrame, most: int = MOST_FINDINGS) -> Network:
    """A network from ``findings`` (text, start, end, label): 1 where the characters from start to end are a credential, 0 where not.

    Of more than ``most`` findings a random part is used, the same on every run. Rows with a null are left
    out. Without findings of both labels nothing will be found.
    """
    inside = findings.where("label in (0, 1) and start >= 0 and end > start and text is not null")
    share = int(min(1, most / max(1, inside.count())) * 1_000_000)
    piece = lambda start, end: F.substr("text", start + 1, F.greatest(end - start, F.lit(0)))
    begin, end = F.col("start").cast("int"), F.col("end").cast("int")
    rows = inside.where(F.pmod(F.xxhash64("text", "start"), F.lit(1_000_000)) < share).select(
        piece(F.greatest(begin - BEFORE, F.lit(0)), begin).alias("before"), piece(begin, end).alias("inside"),
        piece(end, end + AFTER).alias("after"), F.col("label").cast("int").alias("label"), F.xxhash64("text", "start", "end").alias("place"),
    ).where("inside <> ''").toPandas().sort_values(["place", "inside", "before"], kind="stable")
    windows, labels = list(zip(rows["before"], rows["inside"], rows["after"])), rows["label"].to_numpy()
    kept = np.arange(len(labels)) % 4 == 0
    if min(labels[kept].sum(), (1 - labels[kept]).sum(), labels[~kept].sum(), (1 - labels[~kept]).sum()) < 1:
        return Network(np.zeros((WIDTH, CLASSES, FILTERS)), np.zeros(FILTERS), np.zeros(4 * FILTERS + 1), thresholds=(2.0, 2.0, 2.0))
    network = fit([w for w, k in zip(windows, kept) if not k], labels[~kept])
    aside = [w for w, k in zip(windows, kept) if k]
    network.slope, network.shift = calibrate(raw_scores(network, aside), labels[kept])
    scores, forms = probabilities(network, aside), np.array([form(c) for _, c, _ in aside])
    # A form without a credential among the findings set aside goes by the threshold of all.
    chosen = [forms == f if labels[kept][forms == f].any() else forms >= 0 for f in range(3)]
    network.thresholds = tuple(threshold(scores[c], labels[kept][c]) for c in chosen)
    return network


def probabilities(network: Network, windows: list[tuple[str, str, str]]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(network.slope * raw_scores(network, windows) + network.shift, -30, 30)))


def fixed_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of what the fixed patterns find; of each kind's matches, in order and not overlapping, the long enough ones."""
    return [(m.start(), kind, m.end()) for kind, (pattern, value, least) in PATTERNS.items()
            for m in pattern.finditer(text) if len(m[value]) >= least]


def candidates(text: str, taken: list[tuple[int, str, int]]) -> list[tuple[int, int]]:
    """Candidates that no fixed pattern has touched."""
    found = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in found if not any(start < b and a < end for start, _, end in taken)] if taken else found


def scan(docs: DataFrame, network: Network) -> DataFrame:
    """One row per document: doc_id, spans, at_file, at_row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``spans`` lists kind, start, end (in code
    points, end exclusive) and score by start, then kind; spans of fixed patterns have score 1, and those that
    the network adds are of kind "likely". A null text has no spans; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("kinds array<string>, starts array<int>, ends array<int>, scores array<double>")
    def found(texts: pd.Series) -> pd.DataFrame:
        network, texts = sent.value, [text or "" for text in texts]
        spans = [fixed_spans(text) for text in texts]
        places = [(k, a, b) for k, text in enumerate(texts) for a, b in candidates(text, spans[k])]
        windows = [(texts[k][max(0, a - BEFORE) : a], texts[k][a:b], texts[k][b : b + AFTER]) for k, a, b in places]
        listed = [[(start, KINDS.index(kind), end, 1.0) for start, kind, end in own] for own in spans]
        for (k, a, b), window, score in zip(places, windows, probabilities(network, windows)):
            if score >= network.thresholds[form(window[1])]:
                listed[k].append((a, KINDS.index(LEARNT), b, float(score)))
        columns = [list(zip(*sorted(own))) or [(), (), (), ()] for own in listed]
        return pd.DataFrame({"kinds": [[KINDS[k] for k in c[1]] for c in columns], "starts": [list(c[0]) for c in columns],
                             "ends": [list(c[2]) for c in columns], "scores": [list(c[3]) for c in columns]})

    spans = F.arrays_zip("found.kinds", "found.starts", "found.ends", "found.scores")
    return located(docs, ["doc_id", "text"]).withColumn("found", found("text")).select(
        "doc_id", spans.cast("array<struct<kind: string, start: int, end: int, score: double>>").alias("spans"), *LOCATOR)
