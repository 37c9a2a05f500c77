"""Whitening of vectors: turned onto the principal axes of their covariance and scaled to variance one.

The covariance is added up by all tasks. Its axes are found by spectral divide and conquer: the
polar decomposition of the covariance less a shift is a matrix with the same axes whose
eigenvalues are 1 above the shift and -1 below it. That gives the projector onto each of the two
invariant subspaces, in which the covariance is split again until single axes remain. The polar
factor comes from the dynamically weighted Halley iteration, by QR and Cholesky steps (Nakatsukasa
and Higham, 2013). The axes are then broadcast, and each vector is whitened where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from kyujin.llm.partials import SCHEMA, add_up, batch_of

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same axes, each eigenvalue replaced by its sign."""
    size = np.linalg.norm(a)
    x, low, unit = a / size, _EPS / 10, np.eye(len(a))
    while abs(1 - low) > 10 * _EPS:
        low2 = low * low
        d = np.cbrt(4 * (1 - low2) / low2**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low2) / (low2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:  # far from orthogonal: only QR is stable
            q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, unit]))
            step = q[: len(a)] @ q[len(a):].T / np.sqrt(wc)
        else:
            low_half = np.linalg.cholesky(unit + wc * x.T @ x)
            step = np.linalg.solve(low_half.T, np.linalg.solve(low_half, x.T)).T
        x = wb / wc * x + (wa - wb / wc) * step
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * low2) / (1 + wc * low2))
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if all eigenvalues are the same."""
    diagonal, unit = np.diag(a), np.eye(len(a))
    spread = max(np.linalg.norm(a - diagonal.mean() * unit), _EPS * np.linalg.norm(a))
    # The median splits evenly; the others help where it meets an eigenvalue.
    for shift in (np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread * k / 37 / len(a) for k in (1, -1, 2, -2, 5, -5))):
        if np.linalg.norm(a - shift * unit) <= len(a) * _EPS * np.linalg.norm(a):
            return None
        above = (polar_factor(a - shift * unit) + unit) / 2
        rank = round(np.trace(above))
        if 0 < rank < len(a) and np.linalg.norm(above @ above - above) < 1e-8:
            draw = np.random.default_rng(len(a)).normal(size=a.shape)
            for _ in range(2):
                draw, _ = np.linalg.qr(np.hstack([above @ draw[:, :rank], draw[:, rank:] - above @ draw[:, rank:]]))
            return draw[:, :rank], draw[:, rank:]
    return None


def principal_axes(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and the unit eigenvectors as columns."""
    found, todo, least = [], [np.eye(len(a))], len(a) * _EPS * np.linalg.norm(a)
    while todo:
        basis = todo.pop()
        part = basis.T @ a @ basis
        if basis.shape[1] > 1 and np.abs(part - np.diag(np.diag(part))).max() > least:
            halves = _halves((part + part.T) / 2)
            if halves:
                todo += [basis @ half for half in halves]
                continue
        found.append(basis)
    axes, _ = np.linalg.qr(np.hstack(found)) if found else (a, None)
    values = np.einsum("dk,dk->k", axes, a @ axes)
    order = np.argsort(-values, kind="stable")
    return values[order], axes[:, order]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def complete(vector: Column) -> Column:
    """Not null or empty, and all entries finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))), F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """What was learned of ``n`` vectors: the sums of their entries, the axes as columns, the variance on each, and in all."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def fits(self, vector: Column) -> Column:
        return complete(vector) & (F.size(vector) == len(self.sums))

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums) @ (self.axes / np.sqrt(self.variances))

    def apply(self, vector: Column, spark) -> Column:
        """The whitened vector, most telling axis first; null for one that is incomplete or of another length."""
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("array<double>")
        def whiten(column: pa.Array) -> pa.Array:
            known, axes = column.drop_null(), model.value.axes.shape[1]
            made = model.value.whiten(_rows(known)) if len(known) else np.zeros((0, axes))
            ends = np.concatenate([[0], np.cumsum(~np.asarray(column.is_null()))]) * axes
            mask = pa.array(np.append(np.asarray(column.is_null()), False))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.asarray(mask)), pa.array(made.ravel()))

        # It is pure; but else the optimizer would also run it in filters that it derives from what is made of its result.
        return whiten.asNondeterministic()(F.when(self.fits(vector), vector))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean. The mean's whole part goes first, so that large entries lose no digits."""
    whole = np.rint(sums / n).astype(x.dtype)
    return (x - whole) - (sums - n * whole) / n


def covariance(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Covariance, with divisor n, of ``of(rows)`` over a one-column table of complete vectors; what it makes has mean zero."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                made = of(_rows(batch.column(0)))
                total += made.T @ made
        yield batch_of(list(range(size)), list(total))

    sums = add_up(vectors.mapInArrow(multiply, SCHEMA), np.float64)
    return np.array([sums[k] for k in range(size)]) / n


def fit_whitening(vectors: DataFrame, vector_col: str, most: int | None = None) -> tuple[Whitening, float] | None:
    """Learn from all complete vectors of the commonest length; None if there are none.

    Also returns how far the whitened vectors' covariance is from the identity: the largest
    difference of an entry. At most ``most`` axes are kept. Axes without variance are left out,
    as nothing can be scaled to one there; if all vectors are equal, none is left.
    """
    whole = isinstance(vectors.schema[vector_col].dataType.elementType, T.IntegralType)
    dtype = np.int64 if whole else np.float64
    known = vectors.select(F.col(vector_col).cast("array<bigint>" if whole else "array<double>").alias("x")).filter(complete(F.col("x")))
    common = known.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if common is None:
        return None
    size, n = common["size"], common["count"]
    known = known.filter(F.size("x") == size)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield batch_of([0], [sum((_rows(b.column(0)).sum(0) for b in batches if len(b)), np.zeros(size, dtype))])

    sums = add_up(known.mapInArrow(sum_up, SCHEMA), dtype)[0]
    spread = covariance(known, size, lambda x: centred(x, n, sums), n)
    variances, axes = principal_axes(spread)
    kept = np.flatnonzero(variances > size * _EPS * max(variances[0], 0))[:most]
    model = Whitening(n, sums, axes[:, kept], variances[kept], float(np.trace(spread)))
    off = covariance(known, len(kept), model.whiten, n) - np.eye(len(kept)) if len(kept) else np.zeros(1)
    return model, float(np.abs(off).max())
