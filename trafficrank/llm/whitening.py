"""Whitening of embeddings by eigenvectors that are refined beyond single precision.

Vectors hold whole numbers (``whole_vectors`` makes them), so their sums and products are exact and
don't depend on how the rows are dealt out. Spark adds up the sums, then the products of the centred
vectors. The eigenvectors of the covariance are found in single precision and corrected by the
matrix-multiplication steps of Ogita and Aishima in extended precision. Where eigenvalues lie too
close for a step to tell their vectors apart, the covariance within their subspace, less its mean
eigenvalue, is solved on its own. Only matrices of the vectors' width reach the driver.

Vectors that are null, empty or hold a null take no part, nor do those of another length than the most
frequent one (the greater of two that tie). Repeated rows count each time, null ids are kept, and other
columns pass through. Directions without variance can't be whitened: their value is null. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most correction steps; each about doubles the number of right digits.
STEPS = 12
#: Largest entry that takes part, so that sums of products fit into 38 digits.
LARGEST = 1 << 50

WHOLE = pa.decimal128(38, 0)


def whole_vectors(table: DataFrame, column: str, steps: int) -> DataFrame:
    """``table`` with ``vector``, the whole number of 1/``steps`` below each entry of ``column``.

    Rows with a null, infinite or undefined entry, or one beyond ``LARGEST``, are left out.
    """
    entries = F.col(column).cast("array<double>")
    fine = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / steps))
    return table.where(fine).withColumn("vector", F.transform(entries, lambda x: F.floor(x * steps).cast("long")))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``centre`` + ``rest`` / ``n`` is the mean, ``axes`` has a column for each component."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float


def _matrix(part: pa.RecordBatch, centre: np.ndarray) -> np.ndarray:
    flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, len(centre)) - centre


def _exactly(left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """The matrix product of whole numbers; ``limit`` bounds the size of any sum in it."""
    if limit < 1 << 53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left.astype(object) @ right.astype(object)


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors of the most frequent length, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for part in batches:
            column = part.column("vector")
            widths = column.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                own = column.filter(pa.array(widths == width)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                # Sums of entries below 2**50 fit for 8192 rows.
                whole = sum((own[i : i + 8192].sum(axis=0).astype(object) for i in range(0, len(own), 8192)), np.zeros(width, object))
                n, total = sums.get(width, (0, 0))
                sums[width] = [n + len(own), total + whole]
        for width, (n, total) in sums.items():
            columns = [pa.array([width] * width, pa.int32()), pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()), pa.array(total.tolist(), WHOLE)]
            yield pa.RecordBatch.from_arrays(columns, names=["width", "place", "n", "total"])

    parts = vectors.select("vector").mapInArrow(add, "width int, place int, n long, total decimal(38,0)")
    places = parts.groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    widths = places.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
    best = widths.orderBy(F.desc("n"), F.desc("width")).limit(1).collect()
    return (best[0].n, [int(s.total) for s in best[0].sums]) if best else (0, [])


def _products(vectors: DataFrame, centre: np.ndarray) -> list[list[int]]:
    """The sum of the products of every two entries of the centred vectors."""
    d = len(centre)
    rows, columns = np.triu_indices(d)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d), object)
        for part in batches:
            x = _matrix(part, centre)
            total = total + _exactly(x.T, x, len(x) * _largest(x) ** 2).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(total[rows, columns].tolist(), WHOLE)], names=["i", "j", "product"]
        )

    parts = vectors.where(F.size("vector") == d).select("vector").mapInArrow(multiply, "i int, j int, product decimal(38,0)")
    out = [[0] * d for _ in range(d)]
    for r in parts.groupBy("i", "j").agg(F.sum("product").alias("product")).collect():
        out[r.i][r.j] = out[r.j][r.i] = int(r.product)
    return out


def _extended(value: Fraction) -> np.longdouble:
    """A fraction in extended precision, as the sum of two doubles."""
    high = float(value)
    return np.longdouble(high) + np.longdouble(float(value - Fraction(high)))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, greatest first, and unit eigenvectors of a symmetric matrix in extended precision."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix), np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    a, one = matrix / scale, np.eye(len(matrix), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    tiny = len(a) * np.finfo(np.longdouble).eps
    for _ in range(STEPS):
        skew, inner = one - x.T @ x, x.T @ a @ x
        values = np.diag(inner) / (1 - np.diag(skew))
        off = inner - np.diag(values)
        error = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float)))
        # A gap must be well above the error, or the correction would be as large as the vectors.
        least = 100 * (error + tiny)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > least
        x = x + x @ np.where(apart, (inner + skew * values[None, :]) / np.where(apart, gap, 1), skew / 2)
        if error < tiny:
            break
        # Vectors whose eigenvalues are too close share a subspace, which is solved on its own.
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for group in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > least) + 1):
            if len(group) > 1:
                part = x[:, group]
                small = part.T @ a @ part
                small = small - np.eye(len(group), dtype=np.longdouble) * np.trace(small) / len(group)
                size = np.abs(small).max()
                if size > tiny:
                    turn = np.linalg.eigh(((small + small.T) / (2 * size)).astype(float))[1][:, ::-1]
                    x[:, group] = part @ turn.astype(np.longdouble)
    # The last correction may leave an error of 1e-8 squared, so once is not enough.
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    return values[order] * scale, x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` principal axes of ``vectors``; none if there is no vector."""
    usable = _usable(vectors)
    n, sums = _sums(usable)
    if not n:
        return None
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    products = _products(usable, centre)
    covariance = np.array([[_extended(Fraction(n * p - a * b, n * n)) for p, b in zip(row, rest, strict=True)] for row, a in zip(products, rest, strict=True)])
    values, axes = eigenvectors(covariance)
    # What rounding leaves of a direction without variance doesn't count as variance.
    values = np.where(values > values[0] * 1e-15, values, 0)[:components].astype(float)
    return Whitening(n, centre, np.array(rest, np.int64), axes[:, :components].astype(float), values, float(np.trace(covariance)))


def whitened_vectors(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """The rows of ``vectors`` that take part, with ``deviation`` and ``whitened`` in place of ``vector``.

    ``deviation`` is the exact squared distance from the mean times the squared number of rows.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = fit.values > 0
        axes = fit.axes / np.sqrt(np.where(spread, fit.values, 1))
        for part in batches:
            x = _matrix(part, fit.centre)
            white = (x - fit.rest / fit.n) @ axes
            limit = (fit.n * _largest(x) + _largest(fit.rest)) ** 2 * x.shape[1]
            far = (x if limit < 1 << 63 else x.astype(object)) * fit.n - fit.rest
            squares = pa.array((far * far).sum(axis=1).tolist(), WHOLE)
            flat = pa.array(white.ravel(), mask=np.tile(~spread, len(x)))
            ends = pa.array(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([part.column("row"), squares, pa.ListArray.from_arrays(ends, flat)], names=["row", "deviation", "whitened"])

    others = [c for c in vectors.columns if c != "vector"]
    rows = _usable(vectors).where(F.size("vector") == len(fit.centre)).select("vector", F.struct(*others).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(project, f"row {kind}, deviation decimal(38,0), whitened array<double>").select("row.*", "deviation", "whitened")


def identity_error(whitened: DataFrame, fit: Whitening) -> float | None:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    spread = np.flatnonzero(fit.values > 0).tolist()
    pairs = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in combinations_with_replacement(spread, 2)
    ]
    return max(whitened.agg(*pairs).collect()[0]) if pairs else None
