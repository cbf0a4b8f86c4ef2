"""Quality rules with thresholds that follow the corpus.

Every document is measured; for each language and source, mergeable quantile sketches of the
measures say what is usual there. A document far outside of what is usual for its group is rejected.
What is usual in the whole language, and in the whole corpus, counts too, the less the more documents
a group has; a new batch's sketches can be merged with stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.expressions import bind, words
from ledgerline.llm.rows import store

WINDOW = 3
SYMBOLS = r"[#*$%&|<>]"
GROUP = ["lang", "source"]
#: A group of so many documents counts as much as the wider group around it. Its weight falls with the square of
#: its size, as the quartiles of a few documents may all come from faulty ones.
EVEN_DOCUMENTS = 50
#: How many times the usual spread a measure may lie outside the middle half of its group.
REACH = 3.0
#: Measures that are judged, with the least spread assumed: where documents hardly differ, small deviations are no fault.
MEASURES = {"word_length": 0.5, "symbol_share": 0.02, "repeated_lines": 0.15, "repeated_words": 0.1}


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found twice or more in the text."""

    def covered(runs: Column) -> Column:
        numbered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        starts = bind(numbered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.get(s, i - 1)["run"].eqNullSafe(x["run"]) | F.get(s, i + 1)["run"].eqNullSafe(x["run"])), lambda x: x["at"])))
        steps = bind(starts, lambda at: F.transform(
            at, lambda here, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - here, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(all_words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(all_words) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(WINDOW)]))
        repeats = bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
        return F.when(F.size(all_words) > WINDOW, repeats).otherwise(0)

    return bind(tokens, count)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "measured": bind(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "lines": bind(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
    }).select("*", "measured.*", "lines.*").drop("measured", "lines", "text")
    short_or_repeating = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", short_or_repeating)


def measures() -> dict[str, Column]:
    """The judged measures, of measured documents; null where there is nothing to measure."""
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return {
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
    }


def sketches(measured: DataFrame) -> DataFrame:
    """Per language and source: how many documents pass the fixed rules, and a quantile sketch of each of their measures."""
    values = measured.where(~F.col("base_failed")).select(*GROUP, *[value.alias(name) for name, value in measures().items()])
    return values.na.fill(0.0, list(MEASURES)).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("documents"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES])


def thresholds(sketched: DataFrame) -> DataFrame:
    """Per language and source, the highest and lowest usual value of each measure."""
    merged = lambda by: sketched.groupBy(*by).agg(
        F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES])
    level = lambda frame, name: frame.select(*[c for c in GROUP if c in frame.columns], F.struct("documents", *MEASURES).alias(name))
    own, language, corpus = level(sketched, "own"), level(merged(["lang"]), "language"), level(merged([]), "corpus")
    both = own.join(language.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).drop("of").join(F.broadcast(corpus))

    def usual(name: str, quantile: float) -> Column:
        at = lambda group: F.kll_sketch_get_quantile_double(f"{group}.{name}", F.lit(quantile))
        value = at("corpus")
        for group in ("language", "own"):
            squared = F.col(f"{group}.documents").cast("double") ** 2
            weight = squared / (squared + EVEN_DOCUMENTS**2)
            value = weight * at(group) + (1 - weight) * value
        return value

    quartiles = both.select(*GROUP, *[usual(name, q).alias(f"{end}_{name}") for name in MEASURES for end, q in (("low", 0.25), ("high", 0.75))])

    def limits(name: str, least: float) -> list[Column]:
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        reach = REACH * F.greatest(high - low, F.lit(least))
        return [(low - reach).alias(f"least_{name}"), (high + reach).alias(f"most_{name}")]

    return quartiles.select(*GROUP, *[limit for name, least in MEASURES.items() for limit in limits(name, least)])


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its other columns, its measures, base_failed and kept.

    ``docs`` has ``text``, ``lang`` and ``source``; null languages and sources are groups of their own. A
    null text is an empty one. Documents that fail the fixed rules are rejected, and so is every
    document with a measure outside its group's thresholds. Own columns named like a result are replaced.
    """
    results = {"measured", "lines", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept"}
    measured = store(measure(docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in results])), "measures")
    limits = store(thresholds(store(sketches(measured), "sketches")), "thresholds").withColumnsRenamed({c: f"group_{c}" for c in GROUP})
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    usual = F.lit(True)
    for name, value in measures().items():
        usual &= F.coalesce(value.between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(True))
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & usual).drop(*limits.columns)
