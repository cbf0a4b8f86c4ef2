"""Ranked search, whitening and the secret scan, against brute force and held-out findings."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerline.llm import jobs, ranked_search, secret_scan, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_search(docs, queries, best):
    split = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(words), len(words)) for i, words in ((i, split(t)) for i, t in docs) if words]
    total = sum(n for *_, n in held)
    having = Counter(term for _, counts, _ in held for term in counts)
    for item, text in queries:
        scores = []
        for doc_id, counts, n in held:
            m = 25 + 75 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in split(text) if t in counts)
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score else []
        yield from ((item, k + 1, doc_id, -score) for k, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:best]))


def test_search_equals_scoring_every_document(spark, odd, none):
    draw = random.Random(3)
    common, rare = [f"w{k}" for k in range(12)], [f"Été{k}" for k in range(400)]
    docs = [(k, " ".join(draw.choices(common, k=draw.randint(0, 30)) + draw.choices(rare, k=draw.randint(0, 9)))) for k in range(900)]
    docs += [(900 + k, docs[5][1]) for k in range(60)]  # many copies of one text
    queries = [(k, " ".join(draw.choices(common, k=5) + draw.choices(rare, k=4))) for k in range(12)] + [(3, docs[5][1]), (None, "w1 w1"), (50, None), (51, "?!")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    result = lambda found: Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect())
    assert result(ranked_search.search(table, asked)) == Counter(slow_search(docs, queries, 10))
    assert result(ranked_search.search(table, asked, best=3, terms_at_once=40)) == Counter(slow_search(docs, queries, 3))
    few = [(r.doc_id, r.text) for r in odd.collect()]
    assert result(ranked_search.search(odd, asked.where("item_id is null").unionByName(odd.selectExpr("doc_id as item_id", "text")))) == Counter(
        slow_search(few, [(None, "w1 w1"), *few], 10))
    assert ranked_search.search(none, asked).count() == 0 and ranked_search.search(table, asked.limit(0)).count() == 0


def test_blocks_are_skipped_only_by_their_bounds():
    """Documents on twenty subjects share one heavy term: in its list, blocks on other subjects are left out, and the best are still found."""
    draw = np.random.default_rng(1)
    held = [[0, *(1 + 10 * (k % 20) + draw.choice(10, 8, replace=False)).tolist()] for k in range(2000)]
    docs = pd.DataFrame({"no_id": False, "doc_id": range(2000), "at_file": 0, "at_row": range(2000), "n": 9, "terms": held, "times": [[1] * 9] * 2000})
    segment, best = ranked_search.Segment(docs, np.array([9000] + [1000] * 200), 2000, 18_000), ranked_search.Best(10)
    asked = np.arange(9)
    segment.search(asked, np.ones(9, np.int64), best)
    score = np.array([len({*h} & {*asked.tolist()}) for h in held])
    assert best.rows[2].tolist() == sorted(range(2000), key=lambda k: (-score[k], k))[:10]
    assert 10 <= segment.scored < 600


@pytest.mark.parametrize("kind", ["plain", "equal spreads", "few rows", "one direction"])
def test_whitening_equals_the_eigenvectors(spark, kind):
    random = np.random.default_rng(2)
    data = random.normal(size=(300, 12)) * np.arange(1, 13)
    if kind == "equal spreads":  # every direction of the first six is as strong as the others
        data = np.vstack([s * np.eye(12)[k] * (3 if k < 6 else 1) for k in range(12) for s in (-1, 1)])
    data = data[:5] if kind == "few rows" else np.outer(np.arange(40), np.ones(12)) if kind == "one direction" else data
    rows = [(k, v.tolist(), "own") for k, v in enumerate(data)]
    odd = [(1000, None, "x"), (1001, [], "x"), (1002, [float("nan")] * 12, "x"), (1003, [None] * 12, "x"), (1004, [1.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string")
    found = whitening.whiten(frame, components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * data.astype(np.float32).astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1][:4]
    values = values[values > 1e-9 * values[0]]
    assert len(found) == len(data) * len(values) and found["identity_error"].max() < 1e-9
    w = found["whitened"].to_numpy().reshape(len(data), -1)
    # Undone, the whitened rows give back each component: a unit vector that the covariance only stretches.
    directions = centred.T @ w / len(x) / np.sqrt(values)
    assert np.allclose(np.linalg.norm(directions, axis=0), 1) and np.allclose(centred.T @ (centred @ directions) / len(x), directions * values)
    assert np.allclose(found["explained"].to_numpy()[: len(values)], values / centred.var(axis=0).sum())
    assert found["deviation"].tolist() == np.repeat(((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1), len(values)).tolist()


def test_nothing_to_whiten(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, None)], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).count() == 0 and whitening.whiten(frame.limit(0)).count() == 0


def findings(seed, rows):
    """Made-up text with made-up credentials (label 1) and harmless numbers and names (label 0)."""
    draw = random.Random(seed)
    of = lambda letters, n: "".join(draw.choices(letters, k=n))
    for _ in range(rows):
        secret = of("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", draw.randint(16, 30))
        for label, before, value in [(1, draw.choice(["pwd = ", "login with ", "bearer "]), secret), (0, draw.choice(["page ", "call ", "file "]), of("0123456789", 12))]:
            text = f"{of('abcde ', 20)} {before}"
            yield f"{text}{value} {of('abcde ', 20)}", len(text), len(text) + len(value), label


def test_secrets_are_found_on_held_out_findings(spark, odd, none):
    columns = "text string, start int, end int, label int"
    network = secret_scan.train(spark.createDataFrame([*findings(1, 400), (None, 1, 2, 1), ("short", 3, None, 0)], columns))
    held_out = list(findings(2, 200))
    rows = secret_scan.scan(spark.createDataFrame([(k, f[0]) for k, f in enumerate(held_out)], "doc_id long, text string"), network).collect()
    hits = {r.doc_id for r in rows if any((s.start, s.end) == held_out[r.doc_id][1:3] for s in r.spans)}
    assert sum(held_out[k][3] for k in hits) >= 190 and sum(1 - held_out[k][3] for k in hits) <= 4
    assert secret_scan.scan(odd, network).count() == 10 and secret_scan.scan(none, network).count() == 0
    untrained = secret_scan.train(spark.createDataFrame([], columns))
    assert secret_scan.probabilities(untrained, [("", "abcdefgh1", "")])[0] < min(untrained.thresholds)


def test_fixed_patterns(spark):
    """Made-up credentials, among them matches that are too short and letters that only look like the patterns'."""
    text = 'é PassWord = "abc123" token:ab secret=api_key:xyz987 to\u212aen=zzzzzz AKIA' + "Z9" * 8 + " AKIAZ " + "0a" * 12 + " deadbeef"
    network = secret_scan.train(spark.createDataFrame([], "text string, start int, end int, label int"))
    row = jobs.list_secrets(spark.createDataFrame([(7, text), (None, None)], "doc_id long, text string"), network).where("doc_id = 7").first()
    spans = [s.split(":") for s in row.spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("assign", 'PassWord = "abc123'), ("assign", "secret=api_key"), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)]
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)


def test_thresholds_keep_recall():
    scores, labels = np.array([0.9, 0.8, 0.7, 0.6, 0.2, 0.1]), np.array([1, 1, 0, 1, 0, 0])
    assert 0.2 < secret_scan.threshold(scores, labels, recall=1.0) < 0.6
    assert 0.7 < secret_scan.threshold(scores, labels, recall=0.6) < 0.8
