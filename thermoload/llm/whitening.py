"""Whitening of embeddings: uncorrelated directions of unit variance, most varied first.

The covariance matrix is never formed, since squaring loses half of the digits.  Instead:

1. One pass adds up the vectors, for their exact number and mean.
2. A second pass reduces the centred rows block by block to one small triangular matrix R
   (QR of each block stacked on the R before it).  The R of all tasks are merged in two steps.
3. R is brought to bidiagonal form by Householder reflections.  Its singular values come from the
   differential qd algorithm with shifts, which keeps high relative accuracy, and each direction
   from a twisted factorisation at its singular value.

Only step 3 runs on the driver.  Its input has as many rows and columns as a vector has entries,
whatever the number of vectors.

Defined results: a vector that is null, or holds null or non-finite entries, is left out.  So are
vectors of another length than the most frequent one (ties: the longest).  Directions without variance are
not returned, so equal vectors, or a single one, have none.  Repeated rows each count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.session import saved

#: Rows that one QR step takes, on top of the triangle so far.
BLOCK = 4096

_EPS = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` vectors with per-dimension ``sums``; one direction a column, and its variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


# -- singular values and directions of a small triangle ---------------------

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper off-diagonal and right factor P of a square matrix: r = Q B P^T."""
    b, d = r.astype(float).copy(), len(r)
    right = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(float(np.linalg.norm(x)), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(d):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < d:
            v = reflector(b[k, k + 1 :])
            b[:, k + 1 :] -= 2 * np.outer(b[:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform with a shift; None if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        top = d + off
        ratio = q[i + 1] / top if top else 1.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Singular values, largest first, of the bidiagonal matrix with diagonal ``a`` and off-diagonal ``b``."""
    scale = max(float(np.abs(a).max(initial=0)), float(np.abs(b).max(initial=0)))
    if not scale:
        return np.zeros(len(a))
    parts = [((np.square(a / scale)).tolist(), (np.square(b / scale)).tolist(), 0.0)]
    found = []
    while parts:
        q, e, moved = parts.pop()
        while q:
            if len(q) == 1:
                found.append(q.pop() + moved)
                break
            gap = next((i for i in reversed(range(len(e))) if e[i] <= _EPS**2 * (q[i] + q[i + 1] + moved)), None)
            if gap is not None:  # two independent parts
                parts.append((q[: gap + 1], e[:gap], moved))
                q, e = q[gap + 1 :], e[gap + 1 :]
                continue
            # the smaller value of the last two rows is a good guess; it must not exceed the smallest value of all
            x, y, z = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], math.sqrt(q[-2] * e[-1])
            shift = max(0.0, (x + y) / 2 - math.hypot((x - y) / 2, z))
            step = None
            for _ in range(6):
                step = _qd_step(q, e, shift)
                if step:
                    break
                shift *= 0.5
            if not step:
                shift, step = 0.0, _qd_step(q, e, 0.0)
            q, e = step
            moved += shift
    return scale * np.sqrt(np.sort(np.maximum(found, 0))[::-1])


def _twisted(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of the bidiagonal matrix for ``value``, orthogonal to ``others`` of (nearly) the same value."""
    n, shift = len(a), value**2
    d, low = np.square(a), b / a[:-1]
    down, up = np.empty(n - 1), np.empty(n - 1)  # multipliers of the factorisations from the top and from the bottom
    s, p = np.empty(n), np.empty(n)
    tiny = _EPS**2 * shift or 1e-300
    s[0] = -shift
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - shift
    p[-1] = d[-1] - shift
    for i in reversed(range(n - 1)):
        p[i + 1] = p[i + 1] or tiny
        pivot = d[i] * low[i] ** 2 + p[i + 1] or tiny
        up[i] = low[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - shift
    best, most = np.zeros(n), 0.0
    for twist in np.argsort(np.abs(s + p + shift))[: len(others) + 1]:
        z = np.zeros(n)
        z[twist] = 1.0
        for i in reversed(range(twist)):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        rest = z
        for _ in range(2):
            for other in others:
                rest = rest - (other @ rest) * other
        left = float(np.linalg.norm(rest))
        if left > most:
            best, most = rest / left, left
    return best


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of ``r``, at most ``count`` and none that is zero, and their right vectors as columns."""
    a, b, right = bidiagonal(r)
    values = singular_values(a, b)
    values = values[values > len(r) * _EPS * values.max(initial=0)][:count]
    if not len(values):
        return values, np.zeros((len(r), 0))
    a = np.where(np.abs(a) < 1e-30 * values[0], 1e-30 * values[0], a)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        close = [vectors[j] for j in range(i) if values[j] - value <= 1e-4 * value]
        vectors.append(_twisted(a, b, float(value), close))
    return values, right @ np.column_stack(vectors)


# -- Spark jobs -------------------------------------------------------------

def _usable(vector: Column) -> Column:
    # a finite number minus itself is 0; infinities and NaN give NaN
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(c - c == 0, F.lit(False))), F.lit(False)) & (F.size(vector) > 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number and per-dimension sums of the vectors of the most frequent length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part = _matrix(batch.column("vector").filter(pa.array(sizes == size)))
                n, total = found.get(size, (0, np.zeros(size)))
                found[size] = (n + len(part), total + part.sum(axis=0))
        for size, (n, total) in found.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "at": range(size), "n": [n] * size, "total": total})

    parts = rows.mapInArrow(run, "size long, at long, n long, total double").groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    most = parts.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "total"))).alias("totals"))
    top = most.orderBy(F.desc("n"), F.desc("size")).first()
    return (top["n"], np.array([t["total"] for t in top["totals"]])) if top else (0, np.zeros(0))


def _triangle(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""
    size = len(mean)

    def packed(r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                r = np.linalg.qr(np.vstack([r, _matrix(batch.column("vector").slice(at, BLOCK)) - mean]), mode="r")
        if len(r):
            yield packed(r)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            for other in batch.column("r"):
                r = np.linalg.qr(np.vstack([r, np.frombuffer(other.as_buffer()).reshape(-1, size)]), mode="r")
        yield packed(r)

    parts = rows.mapInArrow(reduce_rows, "r binary").repartition("r").mapInArrow(merge, "r binary")
    whole = parts.repartition(1).mapInArrow(merge, "r binary").first()
    r = np.frombuffer(whole["r"]).reshape(-1, size)
    return np.vstack([r, np.zeros((max(0, size - len(r)), size))])


def fit_whitening(vectors: DataFrame, vector: str = "vector", count: int | None = None) -> Whitening:
    """The ``count`` most varied directions (by default all) of the vectors in an array column."""
    rows = vectors.select(F.col(vector).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    n, sums = _sums(rows)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    r = _triangle(rows.where(F.size("vector") == len(sums)), sums / n)
    values, directions = principal_directions(r, len(sums) if count is None else count)
    return Whitening(n, sums, directions, values**2 / n, float(np.square(r).sum()) / n)


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "vector", whitened: str = "whitened") -> DataFrame:
    """The usable rows of ``vectors`` with one more column (replacing one of that name): the vector in whitened directions."""
    size, mean = len(fitted.sums), fitted.sums / max(fitted.n, 1)
    scaled = fitted.directions / np.sqrt(fitted.variances)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list((np.vstack(column.to_numpy()) - mean) @ scaled) if len(column) else [], dtype=object)

    entries = F.col(vector).cast("array<double>")
    rows = vectors.where(_usable(entries) & (F.size(vector) == size))
    return rows.withColumn(whitened, project(entries))


def identity_error(rows: DataFrame, size: int, whitened: str = "whitened") -> float:
    """The largest absolute entry of the whitened rows' covariance minus the identity; 0 without directions or rows."""
    entry = [F.col(whitened)[i] for i in range(size)]
    errors = [F.abs(F.covar_pop(entry[i], entry[j]) - int(i == j)) for i in range(size) for j in range(i + 1)]
    if not errors:
        return 0.0
    return rows.agg(F.array_max(F.array(*errors)).alias("most")).first()["most"] or 0.0


def whiten_with_report(vectors: DataFrame, vector: str = "vector", count: int = 8) -> tuple[DataFrame, Whitening, float]:
    """Fit, transform and check: the saved whitened rows, the fitted transform, and the identity error measured on the rows."""
    fitted = fit_whitening(vectors, vector, count)
    rows = saved(whiten(vectors, fitted, vector), "whitened")
    return rows, fitted, identity_error(rows, len(fitted.variances))
