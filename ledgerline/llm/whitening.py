"""Whitened embeddings: the strongest principal components, each scaled to unit variance.

The components are the leading right singular vectors of the centred rows X, found by Golub-Kahan-Lanczos
bidiagonalisation: products with X and its transpose alternate, and every new direction is made orthogonal
to all earlier ones on both sides. A left vector is as long as the table, so it is never stored: it equals
X times a short vector, and one pass over the rows gives both products of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.rows import LOCATOR, located, store

#: Entries are taken as whole multiples of 1/1024, moved up by a constant that centring removes again.
SCALE, SHIFT = 1024, 100_000
#: A singular value counts as found when its remaining error is below this share of the largest one.
PRECISION = 1e-15
#: Standard deviations below this share of the largest are rounding errors: lengths come from sums of squares, with half the digits.
LEAST_DEVIATION = 1e-6


class CentredRows:
    """The stored rows of whole numbers ``x``, and sums over all of them of products with the centred rows."""

    def __init__(self, rows: DataFrame, width: int):
        self.rows, self.width = rows, width
        self.count = rows.count()
        self.sums = np.zeros(width, np.int64)
        self.sums = self.total(lambda x: x.sum(axis=0), np.int64)

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64, raw: bool = True) -> np.ndarray:
        """The sum of ``part`` over all batches of rows; of whole numbers if ``raw``, else of centred rows."""
        width, centre = self.width, self.centre()

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whole = 0
            for batch in batches:
                x = matrix(batch, width)
                whole = whole + part(x if raw else centre(x))
            if not isinstance(whole, int):
                yield pa.RecordBatch.from_pydict({"at": np.arange(whole.size), "value": whole.ravel().astype(kind)})

        name = "long" if kind is np.int64 else "double"
        # Every task sends one row per entry, and Spark adds them up, so the driver gets as many however many tasks there are.
        sums = self.rows.select("x").mapInArrow(summed, f"at long, value {name}").groupBy("at").agg(F.sum("value")).toPandas()
        out = np.zeros(len(sums), kind)
        out[sums.iloc[:, 0].to_numpy()] = sums.iloc[:, 1].to_numpy()
        return out

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """Rows less their mean; exact in whole numbers before the one division."""
        count, sums = self.count, self.sums
        return lambda x: (x * count - sums) / count

    def both_products(self, direction: np.ndarray) -> tuple[float, np.ndarray]:
        """For the left vector p = X d: its squared length, and Xᵀ p."""

        def part(x: np.ndarray) -> np.ndarray:
            p = x @ direction
            return np.append(p @ x, p @ p)

        out = self.total(part, raw=False)
        return float(out[-1]), out[:-1]


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def away_from(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its share in the orthogonal unit vectors ``others``; twice, as the first time leaves rounding errors."""
    if others:
        known = np.array(others)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
    return vector


def bidiagonalise(rows: CentredRows, wanted: int, known: list[np.ndarray], largest: float, seed: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """The ``wanted`` largest singular values of X, their right vectors, and whether nothing can have been missed.

    Only directions orthogonal to ``known``, the largest of which has the singular value ``largest``, are searched.
    """
    room = rows.width - len(known)
    start = away_from(np.random.default_rng(seed).standard_normal(rows.width), known)
    right, upper = [start / np.linalg.norm(start)], np.zeros((room, room))
    # For each left vector u: the short c with u = X c, and Xᵀ u.
    short: list[np.ndarray] = []
    turned: list[np.ndarray] = []
    for k in range(room):
        c = right[k] - (upper[k - 1, k] * short[k - 1] if k else 0)
        length, back = rows.both_products(c)
        if k:
            for _ in range(2):  # orthogonal to all earlier left vectors: u·p = c_u · Xᵀp
                share = np.array(short) @ back
                if np.abs(share).max() <= 1e-16 * max(largest, 1e-300) ** 2:
                    break
                c, back = c - share @ np.array(short), back - share @ np.array(turned)
            length = float(c @ back)
        size = np.sqrt(max(length, 0.0))
        largest = max(largest, size)
        if size <= 0.1 * LEAST_DEVIATION * largest:
            upper = upper[:k, : k + 1]
            break
        short.append(c / size)
        turned.append(back / size)
        upper[k, k] = size
        rest = away_from(turned[k] - size * right[k], [*known, *right])
        beta = float(np.linalg.norm(rest))
        left, values, _ = np.linalg.svd(upper[: k + 1, : k + 1])
        errors = beta * np.abs(left[k, :wanted])
        # To stop early costs another search for what was missed, which pays in the first half only.
        found = wanted <= k + 1 <= room // 2 and errors.max() <= PRECISION * values[0]
        if k + 1 == room or beta <= 1e-13 * largest or found:
            upper = upper[: k + 1, : k + 1]
            break
        upper[k, k + 1] = beta
        right.append(rest / beta)
    if not upper.size:
        return np.zeros(0), np.zeros((0, rows.width)), len(right) == room
    _, values, across = np.linalg.svd(upper)
    return values[:wanted], across[: min(wanted, len(values))] @ np.array(right[: upper.shape[1]]), len(right) == room


def principal_components(rows: CentredRows, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest standard deviations and their unit directions, strongest first.

    One start vector finds each singular value once. So unless it has reached all directions, what is found is
    set aside and the search starts anew beside it, until nothing larger than the last wanted value is left.
    """
    values, vectors, seed, done = np.zeros(0), np.zeros((0, rows.width)), 0, False
    while not done and len(vectors) < rows.width:
        more, directions, complete = bidiagonalise(rows, 1 if len(values) >= wanted else wanted, list(vectors), max(values, default=0.0), seed)
        smaller = len(values) >= wanted and len(more) > 0 and more[0] <= values[wanted - 1]
        done = complete and not seed or not len(more) or smaller
        order = np.argsort(-np.append(values, more), kind="stable")
        values, vectors, seed = np.append(values, more)[order], np.vstack([vectors, directions])[order], seed + 1
    deviations = values[:wanted] / np.sqrt(max(rows.count, 1))
    strong = deviations > LEAST_DEVIATION * max(deviations, default=0)
    return deviations[strong], vectors[: len(deviations)][strong]


def whole_numbers(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The usable rows as whole numbers ``x``, stored, and their common length."""
    usable = F.col(column).isNotNull() & ~F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    scaled = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = store(vectors.where(usable & (F.size(column) > 0)).select("vec_id", *LOCATOR, scaled.alias("x")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    return rows.where(F.size("x") == width), width


def squared_distances(x: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Per row the sum of (count * x - sums)², exact; none where it exceeds a long."""
    apart = x * count - sums
    if not len(x) or float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62:
        return (apart * apart).sum(axis=1).tolist()
    exact = [sum(int(a) ** 2 for a in row) for row in apart]
    return [total if total < 2**63 else None for total in exact]


def whiten(vectors: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """Per row and component: vec_id, component, n, deviation, whitened, explained, identity_error, at_file, at_row.

    ``vectors`` has ``vec_id`` and the arrays in ``column``; other columns are ignored. Rows whose vector is
    null, empty, or holds null or non-finite entries are left out, and so are vectors of another length than
    most have. Components without any spread, as in a table of equal rows, are left out too; an empty table
    gives an empty result. ``deviation`` is null where it exceeds a long.
    """
    rows, width = whole_numbers(located(vectors, ["vec_id", column]), column)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double, at_file long, at_row long"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    centred = CentredRows(rows, width)
    deviations, directions = principal_components(centred, components)
    found, count, sums, centre = len(deviations), centred.count, centred.sums, centred.centre()
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions.T / deviations
    variance = centred.total(lambda x: np.array([(x * x).sum()]), raw=False)[0] / count
    moments = centred.total(lambda x: np.append((w := x @ scaled).T @ w, w.sum(axis=0)), raw=False) / count
    means = moments[found * found :]
    error = float(np.abs(moments[: found * found].reshape(found, found) - np.outer(means, means) - np.eye(found)).max())
    explained = deviations**2 / variance

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, width)
            distances = squared_distances(x, count, sums)
            repeat = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(repeat)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(repeat), count)), pa.array(distances, pa.int64()).take(pa.array(repeat)),
                pa.array((centre(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(repeat), error)),
                *(batch.column(c).take(pa.array(repeat)) for c in LOCATOR),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error", *LOCATOR])

    return rows.select("vec_id", "x", *LOCATOR).mapInArrow(projected, schema)
