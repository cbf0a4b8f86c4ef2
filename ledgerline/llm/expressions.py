"""Column expressions on texts that the built-in functions have no name for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column, gap: str = r"[\x20\x09-\x0D]+") -> Column:
    """What lies between gaps; a null text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")
