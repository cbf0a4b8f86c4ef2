"""License notices in documents, found by diagonal voting.

All runs of two words of every text are joined with the same runs of short license notices. A notice
that stands in a text gives matches with the same offset between text and notice, so matches are
counted per offset, the diagonal. Words put in or left out shift the offset, so neighbouring diagonals
are merged. A merged span is accepted if it holds enough of the notice's runs in little more room, and
word for word those that tell the license from others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerline.llm.expressions import words
from ledgerline.llm.rows import LOCATOR, lasting, located

#: What separates words in lower-cased text: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_COVERED = 0.8
#: Diagonals up to this many words apart belong to one span.
NEIGHBOURS = 3

#: Notices of fewer words must stand word for word: one word more can make them another license.
LEAST_WORDS = 12

#: Phrases that name a license by themselves.
PHRASES = [("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License")]
#: Sentences of public licenses, from their openings and from further on, and the usual lines that grant or reserve rights. Licenses borrow each
#: other's sentences, so the words in brackets, which tell them apart, must stand word for word.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the [Apache License], Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.[apache.org/licenses]"),
    ("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the [GNU General Public License]"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the [Mozilla Public License]"),
    ("mpl", "The contents of this file are subject to the [Mozilla Public License] Version 1.1 (the License); you may not use this file except in compliance with the License"),
    ("cddl", "The contents of this file are subject to the terms of the [Common Development and Distribution License]"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mit", "to [deal in the Software] without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mit", "In no event shall the [authors or copyright holders be liable] for any claim, damages or other liability, whether in an action of contract, tort or otherwise"),
    ("apache", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of"),
    ("apache", "Unless required by applicable law or [agreed to in writing, software distributed under the License] is distributed on an AS IS basis"),
    ("gpl", "You may copy and distribute verbatim copies of the [Program's source code] as you receive it, in any medium"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "provided that the above [copyright notice and this permission notice appear in all copies]"),
    ("mpl", "If a [copy of the MPL] was not distributed with this file, You can obtain one at"),
    ("mpl", "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You contribute, must be under the terms of this License"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary"),
    ("epl", "This program and the accompanying materials are made available under the terms of the [Eclipse Public License]"),
    ("epl", "Eclipse Public License"),
    ("boost", "Boost Software License"),
    ("boost", "Permission is hereby granted, free of charge, to any [person or organization] obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("cc0", "CC0 1.0"),
    ("cc0", "creativecommons.org/publicdomain/zero"),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights"),
    ("all-rights-reserved", "All rights reserved"),
]

#: The Creative Commons licenses by the names that their versions bear.
CREATIVE_COMMONS = {
    "by": ["Attribution"],
    "by-sa": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "by-nc": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "by-nc-sa": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Non-Commercial-No Derivative Works"],
}
#: One name begins another, so each is sought with the word that ends it.
for kind, names in CREATIVE_COMMONS.items():
    NOTICES += [(f"cc-{kind}", f"{start}{kind} {version}") for start in ("CC ", "creativecommons.org/licenses/") for version in "1234"]
    NOTICES += [(f"cc-{kind}", f"Creative Commons {name} {end}") for name in names for end in [*"1234", "International", "License", "Licence"]]


def license_words(text: Column) -> Column:
    return words(F.translate(text, UPPER, LOWER), GAP)


def template_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """(notice, label, naming, exact, runs, keys, at, key, one, two): every run of two words of every phrase and notice.

    ``key`` marks the runs in brackets, ``keys`` is their number.
    """
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        parts = [(word, place % 2 == 1) for place, part in enumerate(re.split(r"[\[\]]", text.lower())) for word in re.split(GAP, part) if word]
        pairs = [(one_key and two_key, one, two) for (one, one_key), (two, two_key) in zip(parts, parts[1:])]
        whole = (number, label, number < len(phrases), len(parts) < LEAST_WORDS, len(pairs), sum(key for key, *_ in pairs))
        rows += [(*whole, at, *pair) for at, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "notice int, label string, naming boolean, exact boolean, runs int, keys int, at int, key boolean, one string, two string")


def find_notices(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per place of a phrase or notice: at_file, at_row, label, naming, first_word, last_word, covered.

    ``docs`` has ``text``; other columns are ignored. ``naming`` marks the phrases. Words count from 0; ``covered`` is the share of the
    notice's word pairs that the span holds. Null and empty texts hold nothing.
    """
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices).withColumn("pair", F.xxhash64("one", "two")))
    texts = located(docs, ["text"]).select(*LOCATOR, license_words(F.col("text")).alias("words"))
    pairs = texts.select(*LOCATOR, "words", F.posexplode("words").alias("place", "word"))
    pairs = pairs.withColumn("next", F.get("words", F.col("place") + 1)).drop("words")
    hits = pairs.join(templates, (F.xxhash64("word", "next") == F.col("pair")) & (F.col("word") == F.col("one")) & (F.col("next") == F.col("two")))
    span = [*LOCATOR, "notice", "label", "naming", "exact", "runs", "keys"]
    diagonals = hits.groupBy(*span, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.count_if("key").alias("held_keys"), F.collect_set("at").alias("held"), F.min("place").alias("first_word"), (F.max("place") + 1).alias("last_word"))
    diagonals = diagonals.where(~F.col("exact") | (F.col("votes") == F.col("runs")))

    order = Window.partitionBy(*LOCATOR, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS), F.lit(True))
    numbered = diagonals.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(order))
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("held")))) / F.col("runs")
    merged = numbered.groupBy(*span, "cluster").agg(
        covered.alias("covered"), F.max("held_keys").alias("held_keys"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    close = F.col("last_word") - F.col("first_word") <= F.col("runs") / LEAST_COVERED + NEIGHBOURS
    named = F.col("held_keys") == F.col("keys")
    return merged.where((F.col("covered") >= LEAST_COVERED) & close & named).drop("notice", "exact", "runs", "keys", "held_keys", "cluster")


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and rows with null or repeated ids
    are reported one by one. n_base counts the places of the naming phrases; first_word and last_word are
    the first and last of these places, null without any. ``labels`` has the labels of all notices too;
    ``score`` is the largest share of a notice that was found, 0 without any.
    """
    docs, base = lasting(docs), F.col("naming")
    labels = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = find_notices(docs).groupBy(*LOCATOR).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("covered").alias("score"))
    sizes = located(docs, ["doc_id", "text"]).select("doc_id", *LOCATOR, F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, LOCATOR, "left").drop(*LOCATOR).fillna(0, ["n_base"]).fillna(0.0, ["score"]).fillna("", ["base_labels", "labels"])
