"""Whitening of vectors by the leading principal components of a corpus.

The components come from Chebyshev-filtered subspace iteration (Zhou, Saad,
Tiago and Chelikowsky, 2006).  A block of directions is multiplied with the
covariance again and again, combined so that a Chebyshev polynomial damps the
unwanted end of the spectrum; the block is then made orthonormal and turned into
the best components within it, until their residuals are at rounding level.

A product with the covariance is one pass over the vectors: each task adds up
its share of X'XQ from centred vectors, and only these small tables are shuffled.
The covariance itself is never built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize

Product = Callable[[np.ndarray], np.ndarray]

#: Largest residual of a component, relative to the largest eigenvalue.
TOLERANCE = 1e-13
#: Products with the covariance before giving up.
_MOST_PRODUCTS = 2000


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """One vector a line; short ones are filled up with zeros."""
    flat, lengths = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    if (lengths == size).all():
        return flat.reshape(-1, size)
    lines = np.zeros((len(vectors), size), dtype=flat.dtype)
    lines[np.arange(size) < lengths[:, None]] = flat
    return lines


def spectrum_floor(product: Product, size: int, steps: int = 8) -> float:
    """A number just below the smallest eigenvalue, from a few Lanczos steps."""
    before, now = np.zeros(size), np.random.default_rng(1).standard_normal(size)
    now /= np.linalg.norm(now)
    diagonal, beside = [], [0.0]
    for _ in range(min(steps, size)):
        rest = product(now[:, None])[:, 0] - beside[-1] * before
        diagonal.append(rest @ now)
        rest -= diagonal[-1] * now
        beside.append(np.linalg.norm(rest))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        before, now = now, rest / beside[-1]
    inner = np.diag(diagonal) + np.diag(beside[1:-1], 1) + np.diag(beside[1:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0] - beside[-1]))


def leading_components(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a block of columns with a covariance of ``size`` lines.
    Directions without variance are left out.
    """
    width = min(size, 2 * wanted)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    low, used = None, 0
    while used < _MOST_PRODUCTS:
        # the best components within the block (Rayleigh-Ritz)
        image = product(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        found = min(wanted, int((values > 1e-9 * values[0]).sum()))
        error = np.linalg.norm(image - basis * values, axis=0)[:found]
        if not found or error.max() <= TOLERANCE * values[0]:
            return values[:found], basis[:, :found]
        low = spectrum_floor(product, size) if low is None else min(low, values[-1])
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
        # A high degree would drown the smaller components in the rounding errors of the largest.
        growth = np.arccosh(np.maximum((values[[0, found - 1]] - middle) / half, 1))
        degree = int(np.clip(18 / max(growth[0] - growth[1], 1e-3), 1, 12))
        before, basis = basis, (image - middle * basis) / half
        for _ in range(degree - 1):
            before, basis = basis, 2 / half * (product(basis) - middle * basis) - before
        basis = np.linalg.qr(basis / np.linalg.norm(basis, axis=0))[0]
        used += degree
    raise RuntimeError(f"components not certified after {used} products; largest residual {error.max():.3g}")


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` vectors with these ``sums`` per dimension.

    ``axes`` has a unit component in each column, ``variances`` their eigenvalues;
    ``total`` is the variance of all dimensions together.  ``identity_error`` is the
    largest difference between the covariance of the whitened vectors and the identity.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def whiten(self, vector: Column) -> Column:
        """An ``array<double>``: the centred vector along each component, over its standard deviation."""
        count, sums, scaled = self.count, self.sums, self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            lines = _centred(_matrix(vectors, len(sums)), count, sums) @ scaled
            ends = np.arange(len(lines) + 1, dtype=np.int32) * scaled.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(lines.ravel()))
        return project(vector)

    def deviation(self, vector: Column) -> Column:
        """The squared distance from the mean, times the square of ``count``: an exact decimal."""
        apart = F.zip_with(vector, F.lit(self.sums.tolist()).cast("array<bigint>"),
                           lambda x, total: (self.count * F.coalesce(x, F.lit(0)) - total).cast("decimal(19,0)"))
        return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                           lambda done, d: (done + d * d).cast("decimal(38,0)"))


def _centred(lines: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean; integers are subtracted before anything is rounded."""
    return (count * lines - sums) / count


def _add_up(vectors: DataFrame, size: int, width: int, kind: str,
            share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``share`` (a table of numbers) over blocks of vectors, added up by Spark."""
    names = [f"c{k}" for k in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sum(share(_matrix(batch.column(0), size)) for batch in batches)
        if np.ndim(table):
            yield pa.record_batch([pa.array(np.arange(len(table))), *map(pa.array, table.T)],
                                  names=["line", *names])

    lines = (vectors.mapInArrow(partial, ", ".join(["line bigint", *[f"{n} {kind}" for n in names]]))
             .groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).collect())
    return np.array([row[1:] for row in sorted(lines)])


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learns from one column ``array<bigint>``; each distinct vector counts once.

    Takes whole numbers, so that sums are exact: scale and round other vectors
    first.  They must not be null nor hold nulls; shorter ones count as if zeros
    followed.  Finds fewer than ``components`` where there is no more variance.
    Without vectors there is nothing to learn, and the result is ``None``.
    """
    column = vectors.columns[0]
    distinct = materialize(vectors.distinct(), "whitening")
    count, size = distinct.agg(F.count("*"), F.max(F.size(column))).first()
    if not count:
        return None
    if not size:
        return Whitening(count, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    sums = _add_up(distinct, size, 1, "bigint", lambda x: x.sum(axis=0)[:, None])[:, 0]

    def covariance(left: np.ndarray | None, right: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            x = _centred(x, count, sums)
            return (x if left is None else x @ left).T @ (x @ right)
        return _add_up(distinct, size, right.shape[1], "double", share) / count

    total = _add_up(distinct, size, 1, "double",
                    lambda x: (_centred(x, count, sums) ** 2).sum(axis=0)[:, None]).sum() / count
    if not total:
        return Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    variances, axes = leading_components(lambda block: covariance(None, block), size, components)
    scaled = axes / np.sqrt(variances)
    error = np.abs(covariance(scaled, scaled) - np.eye(len(variances))).max()
    return Whitening(count, sums, axes, variances, float(total), float(error))
