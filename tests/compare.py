"""Helpers for comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("feed_a_orders", "feed_b_transactions", "department_map", "region_map", "report_requests")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    got = [tuple(r) for r in rel.fetchall()]
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in got]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], float_cols: set[int]) -> str | None:
    """None when both lists hold the same rows (order ignored, floats within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _key(
        [None if i in float_cols else v for i, v in enumerate(r)]))
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=lambda r: _key(
        [None if i in float_cols else v for i, v in enumerate(r)]))
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs reference {bad[0][1]}"
    return None
