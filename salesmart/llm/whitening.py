"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors become whole numbers, so sums over any number of tasks are exact.  Two passes over
the distinct vectors give their mean and centred covariance.  That matrix is as wide as a
vector, however many there are; the driver turns it to tridiagonal form with Householder
reflections, finds its leading eigenvalues by bisection on Sturm counts, and their vectors
by inverse iteration, made orthogonal again within clusters of close eigenvalues.  The
components then go to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import stored

OFFSET = 1_000_000
"""Added to all entries, so that they are positive."""
ROWS = 4096
FLAT = 1e-12
"""Directions with a smaller share of the variance are rounding errors and make no component."""
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros before the offset."""
    sizes = pc.list_value_length(column).to_numpy()
    out = np.full((len(column), width), OFFSET, np.int64)
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield matrix(batch.column("x").slice(first, ROWS), width)


def _sums(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum((x.sum(0) for x in _parts(batches, width)), np.zeros(width, np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "total"])


def _products(width: int, n: int, sums: np.ndarray, project: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the projected, centred entries, a row for each projected dimension."""
    total = np.zeros((project.shape[1],) * 2)
    for x in _parts(batches, width):
        centred = (n * x - sums) / n @ project
        total += centred.T @ centred
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([*total], pa.list_(pa.float64()))], ["i", "total"])


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, row in zip(batch.column("i").to_pylist(), batch.column("total"), strict=True):
            totals[i] = totals.get(i, 0) + row.values.to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int64()), pa.array([*totals.values()], pa.list_(pa.float64()))], ["i", "total"])


def covariance(fit: DataFrame, width: int, n: int, sums: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Covariance, with divisor n, of the centred vectors times ``project``."""
    schema = "i long, total array<double>"
    found = fit.mapInArrow(partial(_products, width, n, sums, project), schema).repartition("i").mapInArrow(_add_rows, schema)
    return np.array([row.total for row in found.orderBy("i").collect()]) / n  # as many rows as project has columns


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and next diagonal of a tridiagonal T, and Q, so that the symmetric matrix is Q T Q'."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        head = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= head
        length = np.linalg.norm(v)
        if not length:
            continue
        v /= length
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = a[k, k + 1] = head
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, in falling order.

    The number of negative pivots of T - x is the number of eigenvalues under x.
    """
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = (np.full(count, x) for x in ((diagonal - around).min(), (diagonal + around).max()))
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * max(abs(low[0]), abs(high[0]))
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under, pivot = np.zeros(count, int), np.ones(count)
        for i, value in enumerate(diagonal):
            pivot = value - middle - (beside[i - 1] ** 2 / pivot if i else 0)
            pivot[np.abs(pivot) < tiny] = -tiny
            under += pivot < 0
        low, high = np.where(under > wanted, low, middle), np.where(under > wanted, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """The solution of a tridiagonal system, by elimination with row exchanges."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # the pivot and the two entries after it
    rows[:, 0], rows[: n - 1, 1] = diagonal, beside
    right = right.copy()
    for i in range(n - 1):
        below = np.array([beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < n else 0])
        below[1] = rows[i + 1, 0]
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            right[i], right[i + 1] = right[i + 1], right[i]
        factor = below[0] / (rows[i, 0] or tiny)
        rows[i + 1] = below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0
        right[i + 1] -= factor * right[i]
    out = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        out[i] = (right[i] - rows[i, 1] * out[i + 1] - rows[i, 2] * out[i + 2]) / (rows[i, 0] if abs(rows[i, 0]) > tiny else tiny)
    return out[:n]


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, as columns, for falling eigenvalues."""
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) or 1.0
    eps, draw = np.finfo(float).eps * size, np.random.default_rng(1)
    out = np.zeros((len(diagonal), len(values)))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            first = i  # a new cluster
        vector = draw.standard_normal(len(diagonal))
        for _ in range(5):
            vector = _solve(diagonal - value + (i - first) * eps, beside, vector / np.linalg.norm(vector), eps)
            for _ in range(2):
                vector -= out[:, first:i] @ (out[:, first:i].T @ vector)
        out[:, i] = vector / np.linalg.norm(vector)
    return out


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and their unit vectors, as columns."""
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    values = values[values > FLAT * np.trace(matrix)]
    return values, q @ eigenvectors(diagonal, beside, values)


def _project(width: int, n: int, sums: np.ndarray, project: np.ndarray, shares: np.ndarray, error: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = len(shares)
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            away = n * matrix(part.column("x"), width) - sums
            columns = [
                part.column("vec_id").take(pa.array(np.repeat(np.arange(len(away)), count))),
                *map(pa.array, (np.tile(np.arange(1, count + 1, dtype=np.int32), len(away)), np.full(count * len(away), n))),
                *map(pa.array, (np.repeat((away * away).sum(1), count), (away / n @ project).ravel(), np.tile(shares, len(away)), np.full(count * len(away), error))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in RESULT.split(", ")])


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """A row for each vector and component: the vector's whitened coordinate, and how the component was fitted.

    ``vectors`` has vec_id and embedding; entries count as floor(scale * x).  Vectors that
    are null or hold null or non-finite entries are left out.  The fit takes each distinct
    vector once (``n`` of them), so copies don't pull it.  ``deviation`` is n * n times the
    squared distance from the mean; ``explained`` the component's share of all variance;
    ``identity_error`` how far the whitened vectors' covariance is from the identity.
    Directions without variance make no component: equal vectors alone give no rows.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: (F.floor(x.cast("double") * scale) + OFFSET).cast("int"))
    vectors = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    fit = stored(vectors.select("x").distinct())
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if width:
        totals = fit.mapInArrow(partial(_sums, width), "i long, total long").groupBy("i").agg(F.sum("total").alias("total"))
        sums = np.array([x.total for x in totals.orderBy("i").collect()])  # a number for each dimension
        matrix = covariance(fit, width, n, sums, np.eye(width))
        values, axes = leading_components(matrix, components)
    if not width or not len(values):
        return vectors.sparkSession.createDataFrame([], RESULT)
    project = axes / np.sqrt(values)
    error = float(np.abs(covariance(fit, width, n, sums, project) - np.eye(len(values))).max())
    return vectors.mapInArrow(partial(_project, width, n, sums, project, values / np.trace(matrix), error), RESULT)
