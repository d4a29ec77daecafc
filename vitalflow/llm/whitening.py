"""Whitening of embeddings by an incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of the scatter of its
vectors around their mean.  A new vector is a centred rank-one update: the new
eigenvalues are the roots of a secular equation, and what the vector does not
touch, or what has equal eigenvalues, is deflated first.  Spectra of partitions
are combined by as many rank-one updates as they have eigenvalues, a few spectra
per task.  A last distributed Rayleigh-Ritz step projects all vectors on the
basis found, so rounding of the many updates does not reach the result.

The model is fitted on every vector given.  Vectors must have one length; others
than the most common length, and those that are null or hold null or non-finite
components, are left out.  Components without variance have missing whitened
values, so few or equal vectors are no error, and no vectors give an empty model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.tables import stored

#: Components kept, and partial results that one task combines.
COMPONENTS = 16
FAN = 32
EPS = np.finfo(float).eps


def _roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z zᵀ`` for rising ``d``, and the distances of every ``d`` (rows) from each (columns).

    Each eigenvalue lies between two poles of the secular equation and is kept as
    its distance from the nearer one.  The steps interpolate the sums over the
    poles on either side, and fall back to halving the interval.
    """
    w, n = z * z, len(d)
    ends = np.append(d[1:], d[-1] + w.sum())
    half = (ends - d) / 2
    below = np.tri(n, dtype=bool).T  # poles up to the root's own
    middle = 1 + (w[:, None] / (d[:, None] - (d + half))).sum(axis=0)
    upper = (middle < 0) & (np.arange(n) < n - 1)
    origin = np.where(upper, ends, d)
    poles = d[:, None] - origin
    low, high = np.where(middle < 0, half, 0.0), np.where(middle < 0, 2 * half, half)
    low, high = low - 2 * half * upper, high - 2 * half * upper
    at, k = (low + high) / 2, np.arange(n)
    after = np.minimum(k + 1, n - 1)
    with np.errstate(all="ignore"):
        for _ in range(60):
            gaps = poles - at
            terms = w[:, None] / gaps
            value = 1 + terms.sum(axis=0)
            slopes = terms / gaps
            steep = slopes.sum(axis=0)
            left = (slopes * below).sum(axis=0)
            right = steep - left
            done = np.abs(value) <= EPS * (8 + 8 * np.abs(terms).sum(axis=0) + 2 * np.abs(at) * steep)
            if done.all():
                break
            low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
            a, b = gaps[k, k], gaps[after, k]
            c = value - a * left - b * right
            p, q = (a + b) * value - a * b * steep, a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            step[-1] = a[-1] * value[-1] / (value[-1] - a[-1] * left[-1])
            new = at + step
            at = np.where(done, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin + at, poles - at


class Spectrum:
    """Number, sum and mean of vectors, and the eigenvalues (rising) and eigenvectors of their scatter."""

    def __init__(self, dims: int) -> None:
        self.n, self.total, self.mean = 0, np.zeros(dims), np.zeros(dims)
        self.values, self.vectors = np.zeros(dims), np.eye(dims)

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        gap = x - self.mean
        self.n += 1
        self.total += x
        self.mean += gap / self.n
        self.update(gap * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(vector * np.sqrt(value))
        n = self.n + other.n
        gap = other.mean - self.mean
        self.update(gap * np.sqrt(self.n * other.n / n))
        self.mean += gap * other.n / n
        self.n, self.total = n, self.total + other.total

    def update(self, v: np.ndarray) -> None:
        """Add ``v vᵀ`` to the scatter."""
        z = v @ self.vectors
        size = z @ z
        tolerance = 8 * EPS * max(self.values[-1], size)
        if size <= tolerance * EPS:
            return
        # equal eigenvalues: turn their vectors so that only the last one meets the update
        starts = np.flatnonzero(np.append(True, np.diff(self.values) > tolerance))
        for a, b in zip(starts, np.append(starts[1:], len(z))):
            if b - a > 1 and (length := np.linalg.norm(z[a:b])) > 0:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                part = self.vectors[:, a:b]
                self.vectors[:, a:b] = part - 2 * np.outer(part @ mirror, mirror)
                z[a:b - 1], z[b - 1] = 0, -np.copysign(length, z[b - 1])
        live = np.flatnonzero(np.abs(z) * np.sqrt(size) > tolerance)
        if not len(live):
            return
        d, z = self.values[live], z[live]
        values, gaps = _roots(d, z)
        # weights for which the roots are exact keep the vectors orthogonal
        apart = d - d[:, None]
        np.fill_diagonal(apart, 1)
        weights = np.copysign(np.sqrt(np.abs(np.prod(-gaps / apart, axis=1))), z)
        turned = weights[:, None] / gaps
        self.vectors[:, live] = self.vectors[:, live] @ (turned / np.linalg.norm(turned, axis=0))
        self.values[live] = values
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]


@dataclass
class Model:
    """How to whiten: ``(x - shift - rest) @ axes / sqrt(variances)``.

    ``total`` holds the sums of the ``n`` fitted vectors, ``explained`` the share
    of each component in the whole variance, and ``error`` the largest difference
    between the covariance of the whitened vectors and the identity.
    """

    n: int
    total: np.ndarray
    shift: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``."""
        with np.errstate(all="ignore"):
            return (x - self.shift - self.rest) @ self.axes / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def usable(vector: Column) -> Column:
    """Whether ``vector`` is there and holds finite numbers only."""
    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _combined(parts: DataFrame, merge: Callable) -> np.ndarray | None:
    """What ``merge`` makes of all binary ``part`` rows, ``FAN`` or so in a task."""
    parts = stored(parts, "whitening_parts")
    left = parts.count()
    while left > 1:
        left = -(-left // FAN)
        parts = stored(parts.repartition(left).mapInArrow(merge, "part binary"), "whitening_parts")
        left = left if left == 1 else parts.count()
    row = parts.first()
    return np.frombuffer(row.part) if row else None


def _part(*arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": [np.concatenate([np.ravel(a) for a in arrays]).astype(float).tobytes()]})


def _spectrum(part: np.ndarray, dims: int) -> Spectrum:
    found = Spectrum(dims)
    found.n = int(part[0])
    found.total, found.mean, found.values, vectors = np.split(part[1:].copy(), [dims, 2 * dims, 3 * dims])
    found.vectors = vectors.reshape(dims, dims)
    return found


def _spectra(dims: int) -> tuple[Callable, Callable]:
    """Functions that make the spectrum of a partition, and one spectrum of several."""

    def written(s: Spectrum) -> pa.RecordBatch:
        return _part(np.array([s.n]), s.total, s.mean, s.values, s.vectors)

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(dims)
        for batch in batches:
            for x in _matrix(batch):
                found.add(x)
        if found.n:
            yield written(found)

    def of_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for part in batch["part"].to_pylist():
                one = _spectrum(np.frombuffer(part), dims)
                if found:
                    found.merge(one)
                else:
                    found = one
        if found:
            yield written(found)

    return of_vectors, of_spectra


def _products(project: Callable) -> Callable:
    """A function that sums the products of all pairs of projected components over a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                y = project(_matrix(batch))
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            yield _part(total)

    return run


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [np.frombuffer(part) for batch in batches for part in batch["part"].to_pylist()]
    if parts:
        yield _part(np.sum(parts, axis=0))


def fit(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Model | None:
    """The whitening model of all usable vectors of ``df``, repeated ones included; None without any."""
    vectors = df.where(usable(F.col(vector_col)) & (F.size(vector_col) > 0)).select(
        F.col(vector_col).cast("array<double>").alias("vector"))
    vectors = stored(vectors, "whitening_vectors")
    sizes = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if not sizes:
        return None
    dims = sizes.dims
    vectors = vectors.where(F.size("vector") == dims)
    of_vectors, of_spectra = _spectra(dims)
    found = _spectrum(_combined(vectors.mapInArrow(of_vectors, "part binary"), of_spectra), dims)

    n, shift = found.n, np.rint(found.mean)
    rest = np.array([float((Fraction(t) - n * Fraction(s)) / n) for t, s in zip(found.total.tolist(), shift.tolist())])
    basis = np.linalg.qr(found.vectors)[0]
    covariance = _combined(vectors.mapInArrow(_products(lambda x: (x - shift - rest) @ basis), "part binary"), _sum) / n
    values, turn = np.linalg.eigh(covariance.reshape(dims, dims))
    values, axes = values[::-1], (basis @ turn)[:, ::-1]
    values = np.where(values > dims * EPS * max(values[0], 0), values, 0)
    whole = values.sum()
    k = min(components, dims)
    model = Model(n, found.total, shift, rest, axes[:, :k], values[:k], values[:k] / whole if whole else np.full(k, np.nan))
    same = _combined(vectors.mapInArrow(_products(model.whiten), "part binary"), _sum).reshape(k, k) / n
    model.error = float(np.nanmax(np.abs(same - np.eye(k)), initial=0.0))
    return model


def whiten(df: DataFrame, model: Model | None, vector_col: str = "embedding", out: str = "whitened") -> DataFrame:
    """``df`` with the array ``out`` of whitened components; null for vectors that the model does not fit."""
    if model is None:
        return df.withColumn(out, F.lit(None).cast("array<double>"))
    shared = df.sparkSession.sparkContext.broadcast(model)
    dims = len(model.total)

    @F.arrow_udf("array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        fits = vectors.is_valid().to_numpy(zero_copy_only=False)
        found = shared.value.whiten(vectors.flatten().to_numpy(zero_copy_only=False).reshape(fits.sum(), dims))
        ends = np.append(0, np.cumsum(fits * found.shape[1]))
        offsets = pa.array(ends, pa.int32(), mask=np.append(~fits, False))
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel(), from_pandas=True))

    fitting = usable(F.col(vector_col)) & (F.size(vector_col) == dims)
    return df.withColumn(out, run(F.when(fitting, F.col(vector_col).cast("array<double>"))))
