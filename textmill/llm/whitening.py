"""Whiten embeddings: project them on their main components, each scaled to variance one.

Vectors are first put on a grid of whole numbers, so that sums are exact and
equal vectors can be counted once.  Spark adds up the covariance.  Its
components come from spectral divide and conquer: the polar factor of the
covariance less a shift tells the directions above the shift from those below,
which gives two smaller problems, until single components are left.  The factor
comes from dynamically weighted Halley iterations with QR decompositions (QDWH).
Every task then gets the small matrix that whitens a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import materialize

_EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors, with eigenvalues 1 and -1 by sign."""
    x = a / np.linalg.norm(a)
    size, low = len(a), _EPS / 4
    while 1 - low > 4 * _EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a_weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b_weight = (a_weight - 1) ** 2 / 4
        c_weight = a_weight + b_weight - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c_weight) * x, np.eye(size)]))
        ratio = b_weight / c_weight
        x = ratio * x + (a_weight - ratio) / np.sqrt(c_weight) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a_weight + b_weight * square) / (1 + c_weight * square))
    return x


def _halves(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions with large and with small eigenvalues; None if all are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * _EPS * scale:
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    best, least = None, np.inf
    # An eigenvalue on the shift itself belongs to neither side, so then the shift moves a little.
    for step in (0, 0.07, -0.07, 0.19, -0.19, 0.31, -0.31):
        above = (polar_factor(a - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(above)))
        if not 0 < rank < size:
            continue
        basis, _ = np.linalg.qr(above @ start[:, :rank])
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        left_over = np.linalg.norm(lower.T @ a @ upper)
        if left_over < least:
            best, least = (upper, lower), left_over
        if least <= 8 * size * _EPS * scale:
            break
    return best


def main_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = float(np.linalg.norm(covariance))

    def split(a: np.ndarray, wanted: int) -> np.ndarray:
        halves = _halves(a, scale) if len(a) > 1 else None
        if halves is None:
            return np.eye(len(a))[:, :wanted]
        upper, lower = halves
        found = upper @ split(upper.T @ a @ upper, min(wanted, upper.shape[1]))
        if wanted > upper.shape[1]:
            found = np.hstack([found, lower @ split(lower.T @ a @ lower, wanted - upper.shape[1])])
        return found

    vectors = split(covariance, min(count, len(covariance)))
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """How to whiten grid points: ``(point - sums / rows) @ matrix``."""

    rows: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_points(vectors: DataFrame, vector_col: str, point_col: str = "point", steps: int = 256) -> DataFrame:
    """Replace ``vector_col`` by ``point_col``: each entry times ``steps``, rounded down to a whole number.

    Rows whose vector is null or empty, or holds a null or non-finite entry,
    are left out.  So are vectors of another length than the most common one
    (of two, the longer), as no covariance could take them.
    """
    broken = F.exists(vector_col, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    whole = vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~broken)
    lengths = whole.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.filter(F.size(vector_col) == (lengths.length if lengths else 0))
    point = F.transform(vector_col, lambda e: F.floor(e.cast("double") * steps).cast("bigint"))
    return whole.select(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_col], point.alias(point_col))


def _added_up(points: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray | None:
    """The sum of ``of_block`` over all blocks of points, a matrix; None without points."""

    def block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = of_block(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
                total = own if total is None else total + own
        if total is not None:
            lines = [pa.array(range(len(total)), pa.int32()), pa.array([line.tobytes() for line in total], pa.binary())]
            yield pa.RecordBatch.from_arrays(lines, ["line", "entries"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(entries.as_py(), kind) for entries in table["entries"])
        return pa.table({"line": table["line"][:1], "entries": pa.array([total.tobytes()], pa.binary())})

    schema = "line int, entries binary"
    lines = points.mapInArrow(block_sums, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(r.entries, kind) for r in sorted(lines, key=lambda r: r.line)]) if lines else None


def _sums(block: np.ndarray) -> np.ndarray:
    """The number of points and their sum, as one line of whole numbers."""
    return np.append(len(block), block.sum(axis=0))[None, :]


def fit(points: DataFrame, point_col: str = "point", components: int = 4) -> Whitening | None:
    """Learn the whitening from all distinct points; None if there are none.

    Components without variance can't be scaled to variance one and are left
    out, so there may be fewer than ``components``.
    """
    distinct = materialize(points.select(F.col(point_col).alias("point")).distinct(), "distinct-points")
    totals = _added_up(distinct, _sums, np.int64)
    if totals is None:
        return None
    rows, sums = int(totals[0, 0]), totals[0, 1:]
    mean = sums / rows

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    covariance = _added_up(distinct, products) / rows
    values, vectors = main_components(covariance, components)
    usable = values > len(covariance) * _EPS * np.trace(covariance)
    values, vectors = values[usable], vectors[:, usable]
    matrix = vectors / np.sqrt(values)

    def whitened_products(block: np.ndarray) -> np.ndarray:
        whitened = (block - mean) @ matrix
        return whitened.T @ whitened

    error = np.abs(_added_up(distinct, whitened_products) / rows - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(rows, sums, matrix, values / np.trace(covariance), float(error))


def whiten(model: Whitening, point: Column) -> Column:
    """``whitened``, one number for each component, and ``deviation`` of a grid point.

    ``deviation`` is the exact sum of ``(rows * entry - sum)^2``, a whole
    number; it is null where it passes 64 bits.
    """
    limit = (1 << 63) - 1

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def place(found: pd.Series) -> pd.DataFrame:
        block = np.stack(found.to_numpy()) if len(found) else np.empty((0, len(model.sums)), np.int64)
        largest = max(abs(int(block.max(initial=0))), abs(int(block.min(initial=0)))) * model.rows + int(np.abs(model.sums).max())
        exact = block if largest**2 * block.shape[1] <= limit else block.astype(object)
        squares = ((exact * model.rows - model.sums.astype(exact.dtype)) ** 2).sum(axis=1)
        deviation = pd.array([int(s) if s <= limit else None for s in squares], dtype="Int64")
        whitened = (block - model.sums / model.rows) @ model.matrix
        return pd.DataFrame({"deviation": deviation, "whitened": list(whitened)})

    return place(point)
