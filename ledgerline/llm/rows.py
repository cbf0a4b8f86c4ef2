"""Stored intermediate tables, and a lasting identity for every row of a table.

Document keys may be null or repeated, so operators that compute something per row and bring it
back later identify a row by where it lies: its file (as a hash) and its position in that file.
Both are the same on every read, also when a lost executor's work is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from ledgerline.sources.workspace import session_workspace

LOCATOR = ["at_file", "at_row"]


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the run's shared folder and read back: later steps don't repeat its work."""
    workspace = session_workspace(df.sparkSession)
    return df.sparkSession.read.parquet(workspace.write(df, workspace.path("llm", f"{name}-{uuid.uuid4().hex[:12]}")))


def lasting(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it reads a stored table, of which rows may have been filtered and columns chosen; else a stored copy.

    Call it before locating the rows of one frame more than once.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return store(docs, "rows")


def located(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The named columns (default: all) with the row's locator: ``at_file``, ``at_row``.

    Own columns of the locator's names are replaced.
    """
    docs = lasting(docs)
    place = docs.metadataColumn("_metadata")
    names = [c for c in columns or docs.columns if c.lower() not in LOCATOR]
    return docs.select(
        *[docs[f"`{c}`"] for c in names], F.xxhash64(place["file_path"]).alias("at_file"), place["row_index"].alias("at_row"))


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no taken column has it."""
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name
