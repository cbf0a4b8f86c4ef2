"""Chat transcripts to canonical turns, by a hidden Markov model.

Raw transcripts mark speakers in many ways, and not everywhere. Each line shows a speaker marker or
none, a length and whether it asks; who speaks, and whether a turn begins, is hidden. The model counts
how often roles follow each other and how their lines look in transcripts with known roles; Viterbi
decoding finds the most likely roles of all lines of a conversation together.

A conversation may be of any length. Each of its parts is reduced to a matrix with the best score from
any state before it to any state after it; these matrices fix the states between the parts, and then
every part is decoded by itself. The result is that of decoding the whole conversation at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.mixing import running_total
from ledgerline.llm.rows import LOCATOR, located, store

ROLES = ["system", "user", "assistant"]
#: Words that name a speaker before a colon, by role.
SPEAKERS = {"system": "system|instructions?|context", "user": "user|human|customer|question|q", "assistant": "assistant|ai|bot|agent|answer|a"}
MARKER = r"(?i)^[\s#*>\[(]*(?:{})[\s*\])]*:[\s*]*"
#: State 2r is the first line of a turn of role r, 2r + 1 a later line; the last state stands before a conversation.
BEFORE = 2 * len(ROLES)
LOOKS = 4 * 4 * 2
PARTS_PER_BLOCK = 100

Model = tuple[np.ndarray, np.ndarray]


def look(line: Column) -> Column:
    """What a line shows, as a number below ``LOOKS``: speaker marker, length class, question mark at its end."""
    marker = F.lit(0)
    for number, names in enumerate(SPEAKERS.values(), 1):
        marker = F.when(line.rlike(MARKER.format(names)), number).otherwise(marker)
    size = F.char_length(line)
    length = F.when(size == 0, 0).when(size <= 60, 1).when(size <= 300, 2).otherwise(3)
    return (marker * 8 + length * 2 + line.rlike(r"\?\s*$").cast("int")).cast("int")


def learn(known: DataFrame) -> Model:
    """Log scores of moves between states and of looks by state, from turns (conversation, turn, role, text) with known roles."""
    turns = known.where(F.col("role").isin(ROLES)).select(
        "conversation", "turn", (F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1).cast("int").alias("role"),
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), look).alias("looks"))
    lines = turns.select("role", F.posexplode("looks").alias("line", "look")).groupBy(
        (2 * F.col("role") + (F.col("line") > 0).cast("int")).alias("state"), "look").count().toPandas()
    after = turns.select("conversation", (F.col("turn") + 1).alias("turn"), F.col("role").alias("last"))
    follows = turns.join(after, ["conversation", "turn"], "left").groupBy("last", "role").count().toPandas()
    looks, moves = np.full((BEFORE, LOOKS), 0.5), np.full((BEFORE + 1, BEFORE), 1e-6)
    np.add.at(looks, (lines["state"].to_numpy(int), lines["look"].to_numpy(int)), lines["count"].to_numpy(float))
    for role in range(len(ROLES)):
        first, later = looks[2 * role].sum(), looks[2 * role + 1].sum()
        stay = later / (first + later)
        moves[2 * role : 2 * role + 2, 2 * role + 1] = stay
        own = follows[follows["last"] == role].groupby("role")["count"].sum().reindex(range(len(ROLES)), fill_value=0) + 0.1
        moves[2 * role : 2 * role + 2, 0:BEFORE:2] = (1 - stay) * (own / own.sum()).to_numpy()
    start = follows[follows["last"].isna()].groupby("role")["count"].sum().reindex(range(len(ROLES)), fill_value=0) + 0.1
    moves[BEFORE, 0:BEFORE:2] = (start / start.sum()).to_numpy()
    return np.log(moves), np.log(looks / looks.sum(axis=1, keepdims=True))


def transfer(looks: np.ndarray, model: Model) -> np.ndarray:
    """Best score from each state before these lines to each state at their end."""
    moves, seen = model
    best = moves + seen[:, looks[0]]
    for at in looks[1:]:
        best = (best[:, :, None] + moves[None, :BEFORE]).max(axis=1) + seen[:, at]
    return best


def decode(looks: np.ndarray, entry: int, end: int, model: Model) -> np.ndarray:
    """The best states of these lines between the state before them and the given last one."""
    moves, seen = model
    score, back = moves[entry] + seen[:, looks[0]], []
    for at in looks[1:]:
        options = score[:, None] + moves[:BEFORE]
        back.append(options.argmax(axis=0))
        score = options.max(axis=0) + seen[:, at]
    states = [end]
    for pointer in reversed(back):
        states.append(int(pointer[states[-1]]))
    return np.array(states[::-1], dtype=np.int32)


def ends(matrices: list[np.ndarray], entry: int, end: int | None = None) -> list[int]:
    """The state at the end of each part on the best way from ``entry`` to ``end`` (default: to any state)."""
    score, back = matrices[0][entry], []
    for matrix in matrices[1:]:
        options = score[:, None] + matrix[:BEFORE]
        back.append(options.argmax(axis=0))
        score = options.max(axis=0)
    states = [int(score.argmax()) if end is None else end]
    for pointer in reversed(back):
        states.append(int(pointer[states[-1]]))
    return states[::-1]


def as_matrix(flat: list[float]) -> np.ndarray:
    return np.asarray(flat, dtype=float).reshape(BEFORE + 1, BEFORE)


def joined_up(matrices: list[np.ndarray]) -> np.ndarray:
    """The matrix of all parts together."""
    total, *others = matrices
    for matrix in others:
        total = (total[:, :, None] + matrix[None, :BEFORE]).max(axis=1)
    return total


def each_way(chains: DataFrame, entry: Column, own: list[str], names: list[str]) -> DataFrame:
    """A row for each of a chain's members: the chain's ``own`` columns, the member's ``names``, and its entry and end state."""
    listed = chains.select(*own, "members", "ends", entry.alias("first"), F.posexplode("ends").alias("at", "end"))
    member = F.get("members", F.col("at"))
    before = F.coalesce(F.get("ends", F.col("at") - 1), F.col("first"))
    return listed.select(*own, *[member[name].alias(name) for name in names], before.alias("entry"), "end")


def turns(parts: DataFrame, model: Model) -> DataFrame:
    """(conversation, turn, role, text, rendered): the canonical turns of raw transcripts.

    ``parts`` has ``conversation``, ``part`` (a number that orders a conversation's pieces; equal ones
    follow each other as they lie) and ``text``; other columns are ignored. A null text is one empty
    line. Parts with a null conversation form one conversation; a null part number comes first. Speaker
    markers are removed from a turn's first line, and lines keep their order.
    """

    @F.pandas_udf("array<double>")
    def reduced(looks: pd.Series) -> pd.Series:
        return looks.map(lambda x: transfer(x, model).ravel())

    @F.pandas_udf("array<int>")
    def states(looks: pd.Series, entry: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([decode(*each, model) for each in zip(looks, entry, end)])

    @F.pandas_udf("array<double>")
    def combined(matrices: pd.Series) -> pd.Series:
        return matrices.map(lambda parts: joined_up([*map(as_matrix, parts)]).ravel())

    @F.pandas_udf("array<int>")
    def part_ends(matrices: pd.Series, entry: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([ends([*map(as_matrix, each)], *way) for each, *way in zip(matrices, entry, end)])

    @F.pandas_udf("array<int>")
    def block_ends(matrices: pd.Series) -> pd.Series:
        return matrices.map(lambda blocks: ends([*map(as_matrix, blocks)], BEFORE))

    rows = located(parts, ["conversation", "part", "text"]).withColumns({
        "key": F.to_json(F.struct("conversation")), "part": F.coalesce(F.col("part").cast("long"), F.lit(-(2**62))),
        "lines": F.split(F.coalesce("text", F.lit("")), "\n")}).drop("text")
    rows = rows.withColumns({"block": F.floor(F.col("part") / PARTS_PER_BLOCK), "looks": F.transform("lines", look)})
    scored = store(rows.select("key", "block", "part", *LOCATOR, reduced("looks").alias("matrix")), "transcript-scores")
    in_order = lambda *names: F.array_sort(F.collect_list(F.struct(*names))).alias("members")
    blocks = scored.groupBy("key", "block").agg(in_order("part", *LOCATOR, "matrix"))
    chains = blocks.select("key", "block", combined("members.matrix").alias("matrix")).groupBy("key").agg(in_order("block", "matrix"))
    borders = each_way(chains.withColumn("ends", block_ends("members.matrix")), F.lit(BEFORE), ["key"], ["block"])
    ways = blocks.join(borders, ["key", "block"]).withColumn("ends", part_ends("members.matrix", "entry", "end"))
    inner = each_way(ways, F.col("entry"), [], LOCATOR)
    decoded = store(rows.join(inner, LOCATOR).withColumn("states", states("looks", "entry", "end")).drop("looks", "entry", "end"), "transcript-states")

    begins = F.size(F.filter("states", lambda s: s % 2 == 0))
    counted = running_total(decoded.withColumn("begins", begins), "key", F.col("block"), ["part", *LOCATOR], "begins")
    lines = counted.select("key", "conversation", "part", *LOCATOR, (F.col("running") - F.col("begins")).alias("before"), "states",
                           F.posexplode("lines").alias("line", "text"))
    own = F.get("states", F.col("line"))
    turn = F.col("before") + F.size(F.filter(F.slice("states", 1, F.col("line") + 1), lambda s: s % 2 == 0)) - 1
    names = "|".join(SPEAKERS.values())
    text = F.when(own % 2 == 0, F.regexp_replace("text", MARKER.format(names), "")).otherwise(F.col("text"))
    role = F.get(F.array(*map(F.lit, ROLES)), F.floor(own / 2).cast("int"))
    said = lines.select("key", "conversation", turn.alias("turn"), role.alias("role"), F.struct("part", *LOCATOR, "line", text.alias("text")).alias("said"))
    whole = said.groupBy("key", "turn").agg(F.first("conversation").alias("conversation"), F.first("role").alias("role"), F.collect_list("said").alias("said"))
    joined = F.array_join(F.transform(F.array_sort("said"), lambda x: x["text"]), "\n")
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return whole.select("conversation", "turn", "role", joined.alias("text")).withColumn("rendered", rendered)
