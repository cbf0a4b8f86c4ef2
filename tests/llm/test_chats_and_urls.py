"""Transcript parsing against exhaustive decoding, URL lists by date, and the pipeline on odd rows."""

import itertools
from datetime import datetime

import numpy as np

import corpus_pipeline
from ledgerline.llm import transcripts, url_lists


def test_parts_decode_like_the_whole():
    rng = np.random.default_rng(3)
    model = (np.log(rng.random((7, 6))), np.log(rng.random((6, transcripts.LOOKS))))
    looks = rng.integers(0, transcripts.LOOKS, 5)
    best = max(itertools.product(range(6), repeat=5), key=lambda way: sum(
        model[0][a, b] + model[1][b, at] for a, b, at in zip((6, *way), way, looks)))
    parts = [looks[:2], looks[2:3], looks[3:]]
    end = transcripts.ends([transcripts.transfer(p, model) for p in parts], 6)
    found = np.concatenate([transcripts.decode(p, a, b, model) for p, a, b in zip(parts, [6, *end], end)])
    assert tuple(found) == best


def test_transcript_turns(spark):
    # Made-up chat turns; the second conversation lacks a marker and a text.
    known = [(c, t, r, s) for c in range(30) for t, r, s in [(0, "user", "User: what is it?"), (1, "assistant", "AI: a thing.\nmore of it")]]
    model = transcripts.learn(spark.createDataFrame(known, "conversation long, turn long, role string, text string"))
    raw = [(1, 0, "User: how?\n", "x"), (1, 1, "AI: so.\nand so", "x"), (1, 1001, "Human: thanks?", "x"), (None, None, None, "x")]
    parts = spark.createDataFrame(raw, "conversation long, part long, text string, role string")
    rows = sorted((r for r in transcripts.turns(parts, model).collect() if r.conversation), key=lambda r: r.turn)
    assert [r.role for r in rows] == ["user", "assistant", "user"]
    assert [r.text.strip() for r in rows] == ["how?", "so.\nand so", "thanks?"]
    assert transcripts.turns(parts.limit(0), model).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("spam", "bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("ads", "Sub.bad.example", True, day(8)), (None, None, None, None)]
    lists = spark.createDataFrame(changes, "list string, entry string, listed boolean, changed_at timestamp")
    captures = [("http://sub.bad.example/x", day(n)) for n in (4, 5, 8, 10)] + [("http://notbad.example/", day(6)), (None, day(6)), ("x", None)]
    frame = spark.createDataFrame([(*c, "own") for c in captures], "url string, fetched_at timestamp, blocked string")
    found = {(r.url, r.fetched_at): r.lists for r in url_lists.filter_captures(frame, lists).collect()}
    assert [found[c] for c in captures] == [[], ["spam"], ["ads", "spam"], ["ads"], [], [], []]
    assert url_lists.filter_captures(frame, lists.limit(0)).where("blocked").count() == 0


def test_pipeline_keeps_columns_and_handles_odd_rows(spark, odd, none, data_root):
    for docs in (odd, none):
        for name, stage in corpus_pipeline.STAGES:
            result = corpus_pipeline.store(stage(spark, docs, f"{data_root}/sf0.001"), "test")
            assert result.columns == docs.columns or name == "packing"
            docs = result


def test_a_final_dot_changes_no_host(spark):
    at = datetime(2024, 1, 2)
    changes = spark.createDataFrame([("ads", "bad.example", True, datetime(2024, 1, 1)), ("spam", "Worse.example.", True, datetime(2024, 1, 1))],
                                    "list string, entry string, listed boolean, changed_at timestamp")
    urls = ["http://bad.example./", "http://www.bad.example.:80/a", "http://worse.example/", "http://good.example./", "http://./"]
    captures = spark.createDataFrame([(u, at) for u in urls], "url string, fetched_at timestamp")
    assert {r.url: r.lists for r in url_lists.filter_captures(captures, changes).collect()} == {
        urls[0]: ["ads"], urls[1]: ["ads"], urls[2]: ["spam"], urls[3]: [], urls[4]: []}
