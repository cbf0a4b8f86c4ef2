"""URL filters that judge every capture by the lists of its own time.

Block lists change. Their dated changes become validity intervals, and a capture is matched with the
entries that were active when it was fetched. Entries name hosts and cover everything below them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.rows import LOCATOR, located

HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"

#: Parts that the captures of one host are dealt to.
SHARES = 32


def host_name(name: Column | str) -> Column:
    """Lower case, without white space around it or the dot that may end a full host name."""
    return F.regexp_replace(F.lower(F.trim(name)), r"\.+$", "")


def validity(changes: DataFrame) -> DataFrame:
    """(entry, timeline) from dated changes (list, entry, listed, changed_at).

    A timeline is an array of (list, since, until) intervals, open at their end; until is null while an
    entry stands. Of changes to one entry at the same moment, removal counts. Rows that lack a value are
    ignored, repeated ones have no effect.
    """
    history = Window.partitionBy("list", "entry").orderBy("changed_at", F.col("listed").desc())
    dated = changes.select("list", host_name("entry").alias("entry"), "listed", "changed_at").dropna().distinct()
    spans = dated.withColumn("until", F.lead("changed_at").over(history)).where("listed and (until is null or until > changed_at)")
    return spans.groupBy("entry").agg(F.collect_list(F.struct("list", F.col("changed_at").alias("since"), "until")).alias("timeline"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per capture: its other columns, ``lists`` (sorted names of the lists that had it) and ``blocked``.

    ``captures`` has ``url`` and ``fetched_at``. A capture without a host or a fetch time matches nothing.
    Hosts are compared in lower case and without a final dot. Lists are looked up once for every distinct
    host, so a host with a large part of all captures costs one look-up; own columns named like a result
    are replaced.
    """
    rows = located(captures, [c for c in captures.columns if c.lower() not in ("lists", "blocked", "host", "spans")])
    rows = rows.withColumn("host", host_name(F.regexp_extract("url", HOST, 1)))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.select("host").where("host <> ''").distinct().withColumn("entry", F.explode(above))
    spans = hosts.join(validity(changes), "entry").groupBy("host").agg(F.flatten(F.collect_list("timeline")).alias("spans"))
    at = F.col("fetched_at")
    active = F.filter("spans", lambda s: (s["since"] <= at) & (s["until"].isNull() | (at < s["until"])))
    lists = F.array_sort(F.array_distinct(F.transform(F.coalesce(active, F.array()), lambda s: s["list"])))
    # Every listed host goes to each share of its captures, so that one host's captures never meet in one task.
    spans = spans.withColumn("at_row", F.explode(F.expr(f"sequence(0L, {SHARES - 1}L)")))
    dealt = rows.withColumn("at_row", F.pmod("at_row", F.lit(SHARES)))
    matched = dealt.join(spans, ["host", "at_row"], "left").withColumn("lists", lists)
    return matched.withColumn("blocked", F.size("lists") > 0).drop("host", "spans", *LOCATOR)
