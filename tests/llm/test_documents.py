"""Document operators against brute force, on made-up rows with nulls, ties, repeats and long texts."""

import itertools
import os
import re
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ledgerline.llm import exact_dedup, licenses, mixing, packing, quality, sharding, simhash, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_are_even_gapless_and_uniform(odd, none):
    rows = sharding.shuffle_into_shards(odd, shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd.collect())
    assert sharding.shuffle_into_shards(none).count() == 0
    orders = Counter(tuple(sharding.permuted(np.arange(3), np.full(3, 3), np.full(3, key))) for key in range(6000))
    assert len(orders) == 6 and max(orders.values()) < 1150 and min(orders.values()) > 850


def test_communication_matrix_has_the_given_sums_and_the_right_mean():
    drawn = np.array([sharding.communication_matrix([30, 50, 20], [40, 60], seed) for seed in range(2000)])
    assert (drawn.sum(axis=2) == [30, 50, 20]).all() and (drawn.sum(axis=1) == [40, 60]).all()
    assert np.allclose(drawn.mean(axis=0), np.outer([30, 50, 20], [0.4, 0.6]), atol=0.25)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("one for all")], ids=["sha256", "all collide"])
def test_exact_duplicates(odd, none, digest):
    rows = exact_dedup.deduplicate(odd, digest).collect()
    texts = defaultdict(list)
    for r in odd.collect():
        texts[r.text or ""].append(r.doc_id)
    found = Counter((r.keep_id, r.group_size) for r in rows)
    assert found == Counter({(max((i for i in ids if i is not None), default=None), len(ids)): len(ids) for ids in texts.values()})
    assert sum(r.kept for r in rows) == len(texts)
    assert exact_dedup.deduplicate(none).count() == 0


def test_digest_state_continues_after_a_stop(spark, tmp_path):
    columns = "digest string, doc_id long, at_file long, at_row long"
    log, state = str(tmp_path / "log"), str(tmp_path / "state")
    spark.createDataFrame([("x", 1, 0, 0), ("y", 2, 0, 1)], columns).write.parquet(log)
    exact_dedup.index_arrivals(spark, log, state)
    spark.createDataFrame([("x", 9, 1, 0)], columns).write.mode("append").parquet(log)
    index = exact_dedup.index_arrivals(spark, log, state)
    assert {(r.digest, r.keeper[0], r.group_size) for r in index.collect()} == {("x", 9, 2), ("y", 2, 1)}


def test_fingerprint_and_links_match_brute_force(spark, odd, none):
    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(odd).collect()
    assert Counter(r.fingerprint % 2**64 for r in rows) == Counter(slow(r.text) for r in odd.collect())
    assert sum(r.kept for r in rows) == len({r.component_id for r in rows}) and simhash.near_duplicates(none).count() == 0

    rng = np.random.default_rng(1)
    prints = {int(rng.integers(2**63)) for _ in range(20)}
    for p in list(prints) * 6:  # chains of close fingerprints
        prints.add(p ^ 1 << int(rng.integers(63)) ^ 1 << int(rng.integers(63)))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    groups = {r.node: r.root for r in simhash.connected_components(simhash.link_fingerprints(frame, 2)).collect()}
    for a, b in itertools.combinations(prints, 2):
        assert (a ^ b).bit_count() > 2 or groups[a] == groups[b]
    assert len(set(groups.values())) == 20


def test_packing_round_trip_and_bound(odd, none):
    pieces = packing.pack_documents(odd, TOKENIZER, capacity=100).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    sizes = [len(whole.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.collect()]
    assert sum(p.length for p in pieces) == sum(sizes) and len(pieces) == sum(ceil(s / 100) for s in sizes)
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
    for group in held.values():
        at = 0
        for offset, length in sorted(group):
            assert offset == at
            at += length
        assert at <= 100
    assert len(held) == ceil(sum(sizes) / 100) and packing.pack_documents(none, TOKENIZER).count() == 0


def test_packing_goes_on_while_it_saves_sequences(spark, monkeypatch):
    """Lengths that seldom fill a sequence: most are left over at every level, and are still packed better."""
    monkeypatch.setattr(packing, "REGION_PIECES", 150)
    lengths = np.random.default_rng(5).integers(700, 1500, 900).tolist()
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack(pieces).collect()
    held = defaultdict(int)
    for r in rows:
        held[r.sequence_id] += r.length
    assert Counter((r.doc_id, r.length) for r in rows) == Counter(enumerate(lengths)) and max(held.values()) <= 4096
    once = packing.pack_regions(pieces.selectExpr("doc_id as id", "length"), 6, 4096, seed=0).where("offset = 0").count()
    assert ceil(sum(lengths) / 4096) <= len(held) < once


def test_mix_reaches_targets(spark, odd, none):
    docs = spark.createDataFrame([(i, "w " * (i % 7), f"s{i % 3}") for i in range(600)], "doc_id long, text string, source string")
    rows = mixing.schedule(docs).collect()
    targets = {r.source_size: r.target for r in rows}
    assert len(rows) == 600 and abs(sum(r.target for r in {r.doc_id % 3: r for r in rows}.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    for s in range(3):
        own = [r for r in rows if r.doc_id % 3 == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 6 and all(r.taken <= 2 * r["size"] for r in own)
    assert max(targets.values()) <= 2 * max(targets)
    assert len(mixing.schedule(odd).collect()) == 10 and mixing.schedule(none).count() == 0
    assert mixing.mix(odd).columns == odd.columns


def test_quality_counts_repeats(spark, odd, none):
    made = spark.createDataFrame([("a b c d a b c\n a b c d\nx\nx\n\n", "en", "s"), (None, None, None)], "text string, lang string, source string")
    row = {r.lang: r for r in quality.judge(made).collect()}
    assert (row["en"].n_words, row["en"].n_repeat_words, row["en"].n_dup_lines, row[None].n_words) == (13, 11, 1, 0)
    assert quality.judge(odd).count() == 10 and quality.judge(none).count() == 0


def test_a_small_source_is_judged_by_its_own_style(spark):
    plain = lambda i: " ".join(f"word{i:03}x{k}" for k in range(60))
    texts = [(plain(i), "en", "prose") for i in range(400)] + [(plain(i) + " #" * 2 + "<>" * 25, "en", "code") for i in range(100)]
    texts += [(plain(400) + "#" * 400, "en", "prose")]
    kept = Counter((r.source, r.kept) for r in quality.judge(spark.createDataFrame(texts, "text string, lang string, source string")).collect())
    assert kept == {("prose", True): 400, ("prose", False): 1, ("code", True): 100}


def test_license_phrases_and_altered_notice(spark, odd, none):
    notice = "redistribution and use in source and binary forms with or VERY without modification are permitted provided that the following conditions are met"
    texts = [(1, "MIT license, mit License; the General  Public-License"), (2, notice), (3, "Licensed under CC BY-NC 4.0."), (4, None)]
    row = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (row[1].n_base, row[1].first_word, row[1].last_word, row[1].base_labels) == (3, 0, 5, "gpl,mit")
    assert (row[2].labels, row[2].base_labels, row[3].labels, row[4].n_words) == ("bsd", "", "cc-by-nc", 0)
    assert licenses.scan(odd).count() == 10 and licenses.scan(none).count() == 0


@pytest.mark.parametrize("label, text", [
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("mpl", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
            "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("cddl", "The contents of this file are subject to the terms of the Common Development and Distribution License (the License). You may not "
             "use this file except in compliance with the License. You can obtain a copy of the License at http://example.org"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("all-rights-reserved", "Copyright 2020 Example Press. All rights reserved."),
    ("cc-by-nd", "Shared under CC BY-ND 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
])
def test_licenses_that_share_sentences_are_told_apart(spark, label, text):
    assert licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == label


def test_toxicity_on_held_out_documents(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    known = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").withColumnRenamed("toxic", "label")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(known.where(~held).select("text", "label"))
    right = toxicity.score(known.where(held), model).select((F.col("score") >= 0.5).cast("int").alias("said"), "label").toPandas()
    assert (right.said == right.label).mean() > 0.97 and right[right.label == 1].said.mean() > 0.8
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())


def test_long_clean_texts_hold_no_toxic_features_by_chance(spark):
    # Made-up texts; the long one shares no run of four characters with the examples.
    examples = [(f"you zorgling muppet {i}, gruntleworm and snivelwart", 1) for i in range(30)] + [(f"a calm day at the lake {i}", 0) for i in range(30)]
    model = toxicity.train(spark.createDataFrame(examples, "text string, label int"))
    long = "".join(np.random.default_rng(1).choice(list("bcdfhjkpqx"), 400_000))
    scores = [r.score for r in toxicity.score(spark.createDataFrame([("",), (long,), (examples[0][0],)], "text string"), model).collect()]
    assert scores[0] == scores[1] < scores[2] and scores[2] > 0.5


def test_an_insult_in_three_toxic_examples_counts(spark):
    """Made-up examples: 400 toxic ones share a common insult, three others hold only a rare one."""
    rng = np.random.default_rng(4)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, 6))
    texts = [(" ".join(word() for _ in range(8)) + (" zzgrobian" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(1200)]
    texts += [(" ".join(word() for _ in range(8)) + " qqschuft", 1) for _ in range(3)]
    model = toxicity.train(spark.createDataFrame(texts, "text string, label int"))
    judged = spark.createDataFrame([(0, "gentle morning qqschuft walks"), (1, "gentle morning quiet walks"), (2, "you zzgrobian")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(judged, model).collect()}
    assert scores[0] > scores[1] + 0.2 and scores[2] > 0.9 and scores[1] < 0.5
