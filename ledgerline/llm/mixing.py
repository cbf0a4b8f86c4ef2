"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as often as repeats are allowed. A document's
virtual finish time is the number of words its source has queued up to it, divided by the source's
target. Served in order of finish time, all sources approach their targets at the same pace; the order
is cut off where the total budget is used up. Documents are taken whole, so a document counts as
finished at its middle word: the cut then rounds to the nearer side instead of leaving every source
short, by up to its longest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.rows import LOCATOR, free_name, lasting, located, store

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 2_000


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``running``: the sum of ``value`` over the group's rows up to and including each one.

    Rows are in order of ``bucket``, then ``order``. Only bucket sums are added up over a whole group;
    rows are sorted bucket by bucket, so a group of any size is spread over many tasks.
    """
    rows = rows.withColumn("bucket", bucket)
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "bucket").agg(F.sum(value).alias("in_bucket"))
    sums = sums.select(group, "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("before") + F.sum(value).over(within)
    return rows.join(sums, [group, "bucket"]).withColumn("running", running).drop("bucket", "before")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, place, target, budget) from (source, source_size).

    Sources in order of name, null last, take ``weights`` in turn and share ``share`` times all words by
    weight. No target exceeds ``most`` times its source's size; what is over goes to the others by
    weight. So a target is the smaller of that limit and weight times a common level. With the first
    k sources, in order of limit by weight, at their limits, the others would share the rest at some
    level; any wrong k makes that level too low, so the common level is the highest of these.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    limits = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full = F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything)
    levels = limits.withColumn("level", (words * share - F.coalesce(full, F.lit(0))) / open_weight)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "place", target.alias("target"), (words * share).alias("budget"))


def schedule(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 11) -> DataFrame:
    """One row per document: at_file, at_row, doc_id, size, source_size, target, copies, taken, finish.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Size is the number of
    words; a null, empty or blank text has none. Rows without a source form a source of their own. A
    document is taken whole, ``copies`` times (0 to ``most``), in all ``taken`` words; ``finish`` is its
    first virtual finish time. Sources without words have target 0 and nothing taken. An empty table
    gives an empty result. Equal rows are told apart by where they lie; reruns agree.
    """
    queue = store(
        located(docs, ["doc_id", "text", "source"]).select(
            "doc_id", *LOCATOR, F.col("source").alias("queue"),
            F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ), "queue")
    buckets = max(1, queue.count() // ROWS_PER_BUCKET)
    sizes = queue.groupBy(F.col("queue").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, weights, share, most), "targets")
    placed = queue.join(targets, F.col("queue").eqNullSafe(F.col("source"))).drop("queue", "source")

    queued = running_total(placed.where("target > 0"), "place", F.pmod("draw", F.lit(buckets)), ["draw", *LOCATOR], "size")
    turns = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    finish = (F.col("turn") * F.col("source_size") + F.col("running") - F.col("size") / 2) / F.col("target")
    served = store(turns.withColumn("finish", finish).withColumn("server", F.lit(1)).drop("running"), "finish-times")
    # Buckets of even width up to time 1, where the budget is nearly used up, and ever wider ones after it.
    time = F.when(F.col("finish") > 1, F.log2("finish")).otherwise(F.col("finish") - 1)
    order = ["finish", "place", "draw", *LOCATOR, "turn"]
    taken = running_total(served, "server", F.floor(time * 10 * buckets), order, "size").where("running <= budget")
    counts = taken.groupBy(*LOCATOR).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("size").alias("taken"), F.min("finish").alias("finish"))
    return placed.drop("place", "draw", "budget").join(counts, LOCATOR, "left").fillna(0, ["copies", "taken"])


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: all columns of ``docs``, each document as often as it is taken, in order of finish time."""
    docs = lasting(docs)
    rows = located(docs)
    names = [c for c in rows.columns if c not in LOCATOR]
    copies, finish = free_name(names, "copies"), free_name(names, "finish")
    plan = schedule(docs, **options).where("copies > 0").select(
        *LOCATOR, F.col("copies").alias(copies), F.col("finish").alias(finish))
    repeated = rows.join(plan, LOCATOR).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.repartitionByRange(finish).sortWithinPartitions(finish).select(*[F.col(f"`{c}`") for c in names])
