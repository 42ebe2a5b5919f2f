"""Whiten vectors with a shifted Cholesky QR factorisation.

The centred vectors are the rows of a tall matrix Y. A pass over them adds up their Gram
matrix, which is as small as a vector is long. Its Cholesky factor R makes the rows
nearly orthonormal by a triangular solve, Q = Y / R. Squaring loses half the digits, so
the first factor is taken of a slightly shifted matrix, and further passes over Q repair
what is left, each multiplying its own factor onto R. In the end Y = Q R holds to double
precision, and the singular values and right vectors of the small R are those of Y: the
principal components, without the loss of digits of an eigenvalue problem of Y'Y.

Vectors hold whole numbers, such as quantised embeddings. Sums over them are exact, so
a large common offset costs no digits: rows are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.staging import staged

COMPONENTS = 32
_ROWS_AT_ONCE = 1024
_MOST_PASSES = 10
_PRECISION = 1e-12
_RANK_LIMIT = 1e-9  # smaller singular values, as a share of the largest, are rounding
_OUTPUT = (
    "vec_id long, component int, n long, deviation long,"
    " whitened double, explained double, identity_error double"
)


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with a vector of whole numbers of the most common length (the longer of two)."""
    rows = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    rows = staged(rows.where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (most["length"] if most else 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            ids, vectors = batch.slice(at, _ROWS_AT_ONCE).columns
            yield ids, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sums(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all vectors of what `terms` makes of a block of them, cell by cell.
    Every task sends one partial sum per cell."""

    def add_up(batches):
        total = None
        for _, block in _matrices(batches):
            part = terms(block).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "part"])

    parts = rows.mapInArrow(add_up, f"cell long, part {'double' if kind == 'double' else 'long'}")
    cells = parts.groupBy("cell").agg(F.sum(F.col("part").cast(kind)).alias("total"))
    return [row["total"] for row in sorted(cells.collect())]  # as many rows as a small matrix has cells


class _Centring:
    """Exact distances from the mean: n times a vector minus the sum of all."""

    def __init__(self, rows: DataFrame):
        self.n = rows.count()
        self.sums = [int(s) for s in _sums(rows, lambda block: block.sum(axis=0), "decimal(38,0)")]

    def scaled(self, block: np.ndarray) -> np.ndarray:
        largest = max(abs(int(block.max())), abs(int(block.min())), 1)
        whole = np.int64 if largest * self.n < 1 << 61 else object
        return block.astype(whole) * self.n - np.array(self.sums, whole)

    def centred(self, block: np.ndarray) -> np.ndarray:
        return self.scaled(block).astype(np.float64) / self.n

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """Sums of squares of the scaled distances; None beyond 64 bits."""
        scaled = self.scaled(block)
        largest = max(abs(int(scaled.max())), abs(int(scaled.min())))
        if largest**2 * scaled.shape[1] < 1 << 63:
            return (scaled.astype(np.int64) ** 2).sum(axis=1).tolist()
        squares = (scaled.astype(object) ** 2).sum(axis=1)
        return [int(s) if s < 1 << 63 else None for s in squares]


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """`rows` divided by an upper triangular `factor` from the right."""
    found = np.empty_like(rows)
    for k in range(len(factor)):
        found[:, k] = (rows[:, k] - found[:, :k] @ factor[:k, k]) / factor[k, k]
    return found


def _cholesky(gram: np.ndarray, first: bool) -> np.ndarray:
    """An upper factor of `gram`, shifted where it has to be."""
    unit = 11 * len(gram) * (len(gram) + 1) * np.finfo(np.float64).eps * np.trace(gram)
    shift = unit if first else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, unit)


def _principal_axes(rows: DataFrame, centring: _Centring) -> tuple[np.ndarray, np.ndarray, float]:
    """Principal axes as columns, the singular value of each, and the sum of all squares."""
    size = len(centring.sums)

    def gram(factors):
        def terms(block):
            rows = centring.centred(block)
            for factor in factors:
                rows = _solve(rows, factor)
            return rows.T @ rows

        return np.array(_sums(rows, terms, "double")).reshape(size, size)

    found = gram([])
    if not np.trace(found) > 0:
        return np.zeros((size, 0)), np.zeros(0), 0.0
    factors: list[np.ndarray] = []
    composed = np.eye(size)
    for _ in range(_MOST_PASSES):
        factors.append(_cholesky(found, first=not factors))
        composed = factors[-1] @ composed
        found = gram(factors)
        left, values, axes = np.linalg.svd(composed)
        real = values > _RANK_LIMIT * values[0]
        error = np.abs(left[:, real].T @ found @ left[:, real] - np.eye(real.sum())).max()
        if error < _PRECISION:
            break
    axes = axes[real].T
    largest = np.abs(axes).argmax(axis=0)
    return axes * np.sign(axes[largest, np.arange(axes.shape[1])]), values[real], float(values @ values)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first `components` whitened coordinates of every vector, one row for each.

    `rows` has `vec_id` and `vector`, an array of whole numbers. Vectors that are NULL,
    empty, hold a NULL or have another length than most are left out. Repeated rows all
    count and all appear, with whatever `vec_id` they have. Directions in which the
    vectors do not vary are no components, so fewer may be returned, and none for equal
    vectors. Further columns are ignored.

    Columns: `n` (vectors), `deviation` (the exact sum of squares of n times the vector
    minus the sum of all; NULL beyond 64 bits), `whitened` (the coordinate, with mean 0
    and variance 1 over all vectors), `explained` (the component's share of the variance)
    and `identity_error` (how far the covariance of all `whitened` is from the identity
    at most). Only matrices as large as a vector is long reach the driver.
    """
    rows = _usable(rows)
    centring = _Centring(rows)
    if not centring.n:
        return rows.sparkSession.createDataFrame([], _OUTPUT)
    axes, values, total = _principal_axes(rows, centring)
    axes, values = axes[:, :components], values[:components]
    count = len(values)
    if not count:
        return rows.sparkSession.createDataFrame([], _OUTPUT)
    scale = np.sqrt(centring.n) / values

    def terms(block):
        whitened = centring.centred(block) @ axes * scale
        return whitened.T @ whitened

    covariance = np.array(_sums(rows, terms, "double")).reshape(count, count) / centring.n
    error = float(np.abs(covariance - np.eye(count)).max())
    names = [column.split()[0] for column in _OUTPUT.split(",")]

    def project(batches):
        for ids, block in _matrices(batches):
            many = len(block)
            columns = [
                ids.take(pa.array(np.repeat(np.arange(many), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), many)),
                pa.array(np.full(many * count, centring.n)),
                pa.array(centring.deviations(block), pa.int64()).take(pa.array(np.repeat(np.arange(many), count))),
                pa.array((centring.centred(block) @ axes * scale).ravel()),
                pa.array(np.tile(values**2 / total, many)),
                pa.array(np.full(many * count, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(project, _OUTPUT)
