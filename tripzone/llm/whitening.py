"""Whitening: vectors turned and scaled so that their components are uncorrelated and of variance one.

Rows are reduced to one small triangle by QR factors of blocks, then of the
blocks' triangles; a lost block is simply factored again.  The triangle R has the
covariance of all rows.  It is brought to two diagonals by reflections, whose
singular values come from differential quotient-difference steps, and whose
vectors come from factors that are twisted where the residual is least.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tripzone.llm.common import stored

EPS = np.finfo(float).eps
MERGERS = 64        # tasks that merge the triangles of all partitions


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v x) has zeros after its first entry; zero if it has them already."""
    v = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of r = U B V' for a square r."""
    b, size = r.copy(), len(r)
    right = np.eye(size)
    for i in range(size):
        v = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(v, v @ b[i:, i:])
        if i + 2 < size:
            v = reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, by shifted differential quotient-difference steps."""
    found = []
    parts = [(diagonal ** 2, upper ** 2, 0.0)]
    while parts:
        q, e, shift = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= (EPS / 4) ** 2 * (shift + q[:-1] + q[1:]))
            if len(small):
                cut = int(small[-1]) + 1
                parts.append((q[:cut], e[:cut - 1], shift))
                q, e = q[cut:], e[cut:]
                continue
            # The least root of the last two rows lies near the least of all; a shift beyond that one makes a negative pivot.
            mean, product = (q[-2] + q[-1] + e[-1]) / 2, q[-2] * q[-1]
            guess = product / (mean + np.sqrt(max(mean * mean - product, 0.0))) if mean else 0.0
            for by in (guess, guess * 0.99, guess * 0.75, guess * 0.25, 0.0):
                if (step := _quotient_difference(q, e, by)) is not None:
                    q, e = step
                    shift += by
                    break
        found += [shift + x for x in q]
    return np.sort(np.array(found))[::-1]


def _quotient_difference(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One step, or None if the shift exceeds the least value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, for some of the squared singular values, largest first.

    Vectors of close values are made orthogonal to each other and refined.
    """
    if not len(values):
        return np.zeros((len(diagonal), 0))
    size, top = len(diagonal), np.abs(diagonal).max() + np.abs(upper).max(initial=0)
    a = np.where(np.abs(diagonal) > EPS * top, diagonal, EPS * top)
    pivot, ratio = a ** 2, upper / a[:-1]        # B'B = L D L'
    vectors = np.zeros((size, len(values)))
    for k, value in enumerate(values):
        close = [j for j in range(k) if values[j] - value < 1e-3 * values[j]]
        down, up, gamma = _twisted(pivot, ratio, value, EPS * top * top)
        for twist in np.argsort(np.abs(gamma), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            rest = z - vectors[:, close] @ (vectors[:, close].T @ z)
            if np.linalg.norm(rest) > 0.1 or not close:
                break
        for _ in range(2):
            rest -= vectors[:, close] @ (vectors[:, close].T @ rest)
            rest /= np.linalg.norm(rest)
        vectors[:, k] = rest
    return vectors


def _twisted(pivot: np.ndarray, ratio: np.ndarray, value: float, tiny: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of L D L' - value from the top and from the bottom, and the pivot left where they would meet."""
    size = len(pivot)
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.zeros(size), np.zeros(size)
    s[0], p[-1] = -value, pivot[-1] - value
    for i in range(size - 1):
        down[i] = ratio[i] * pivot[i] / ((s[i] + pivot[i]) or tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        share = pivot[i] / ((pivot[i] * ratio[i] ** 2 + p[i + 1]) or tiny)
        up[i] = ratio[i] * share
        p[i] = p[i + 1] * share - value
    return down, up, s + p + value


@dataclass
class Whitening:
    """What was learned from ``n`` different vectors with the exact sums ``total`` per dimension."""

    n: int
    total: np.ndarray
    directions: np.ndarray      # one column per component: unit length
    variances: np.ndarray       # along each direction, falling
    explained: np.ndarray       # each one's share of the whole variance

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, in whole numbers."""
        return self.n * x - self.total

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangles(rows: DataFrame, centre: Whitening | None = None) -> DataFrame:
    """Each partition's rows reduced to the rows of a triangle with the same products of columns."""

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                x = centre.centred(x) / centre.n if centre else x
                r = np.linalg.qr(x if r is None else np.concatenate([r, x]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["x"])

    return rows.select("x").mapInArrow(factor, "x array<double>")


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, float]:
    """The whitening of the different ``x`` (whole numbers, one length), and its largest error.

    The error is measured over the same vectors: the largest entry by which the
    covariance of what they are turned into differs from the identity.
    Directions without variance are left out, so there may be fewer components.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _matrix(batch.column(0)).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums),
                                                  pa.array(np.full(len(sums), batch.num_rows))], ["dimension", "total", "n"])

    sums = (distinct.mapInArrow(add, "dimension long, total long, n long").groupBy("dimension")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas().sort_values("dimension"))
    if sums.empty:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0)), 0.0
    n, size = int(sums["n"].iloc[0]), len(sums)
    centre = Whitening(n, sums["total"].to_numpy(), np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    merged = _triangles(_triangles(distinct, centre).repartition(MERGERS)).toPandas()["x"]
    r = np.linalg.qr(np.concatenate([np.stack(merged), np.zeros((size, size))]), mode="r")
    diagonal, upper, right = bidiagonalize(r)
    values = squared_singular_values(diagonal, upper)
    kept = values[:components]
    kept = kept[kept > values[0] * (size * EPS) ** 2]
    found = Whitening(n, centre.total, right @ right_vectors(diagonal, upper, kept), kept / n, kept / np.sum(r * r))
    return found, _identity_error(distinct, found)


def _identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    size = len(whitening.variances)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                z = whitening.apply(_matrix(batch.column(0)))
                total += z.T @ z
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "product"])

    found = distinct.mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    off = F.abs(F.col("product") / whitening.n - (F.col("i") == F.col("j")).cast("double"))
    return found.agg(F.max(off)).first()[0] or 0.0


def whiten(vectors: DataFrame, whitening: Whitening, keys: list[str]) -> DataFrame:
    """``keys`` of every row with ``whitened``, one number per component.

    ``deviation`` is the square of ``n`` times the vector's distance from the
    mean, exact.  ``x`` must not be null; rows keep their repeats.
    """
    schema = vectors.select(*keys).schema.add("deviation", "decimal(38,0)").add("whitened", ArrayType(DoubleType()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                far = whitening.centred(x)
                if np.square(far.astype(float)).sum(axis=1).max() > 2.0 ** 62:
                    far = far.astype(object)    # whole numbers of any size
                squares = pa.array((far * far).sum(axis=1).tolist(), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], squares, pa.array(list(whitening.apply(x)), pa.list_(pa.float64()))],
                                                 schema.names)

    return vectors.select("x", *keys).mapInArrow(apply, schema)
