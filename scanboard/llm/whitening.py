"""Whitening of embeddings: principal directions scaled to unit variance.

The covariance matrix is never formed, which would square the error.  Each
block of centred rows is reduced to a triangle by a QR factorisation, and
triangles are combined until one is left.  Householder reflections turn it
into a bidiagonal matrix; the differential quotient-difference algorithm
(dqds) finds its singular values to high relative accuracy, and a twisted
factorisation gives the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare, stored

COMPONENTS = 32
BLOCK_ROWS = 4096
FAN_IN = 16  # triangles combined in one task
SMALLEST = 1e-10  # singular values below this share of the largest count as zero
EPS = np.finfo(float).eps


def bidiagonal(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right reflections ``P`` of a square matrix:
    ``Q' A P`` is upper bidiagonal for some orthogonal ``Q``."""
    a = triangle.astype(float).copy()
    n = len(a)
    right = np.eye(n)

    def reflect(x):
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = v @ v
        return v, (2 / size if size > 0 else 0.0)

    for k in range(n):
        v, scale = reflect(a[k:, k])
        a[k:, k:] -= scale * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v, scale = reflect(a[k, k + 1:])
            a[k:, k + 1:] -= scale * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= scale * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix with nonzero diagonal, falling."""
    found = []
    parts = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while q:
            n = len(q)
            cut = next((k for k in range(n - 2, -1, -1) if e[k] <= EPS * EPS * (shifted + min(q[k], q[k + 1]))), None)
            if n == 1 or cut == n - 2:
                found.append(shifted + q.pop())
                e = e[:-1]
                continue
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller eigenvalue of the last two rows is no less than the smallest of all; a shift beyond that fails.
            total, product = q[-2] + q[-1] + e[-1], q[-2] * q[-1]
            shift = 2 * product / (total + max(total * total - 4 * product, 0.0) ** 0.5)
            for factor in (1 - 1e-8, 0.75, 0.25, 0.0):
                step = _dqds(q, e, factor * shift)
                if step:
                    q, e = step
                    shifted += factor * shift
                    break
    return np.sort(np.array(found))[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform with a shift; None if the shift exceeds the smallest eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] > 0 else 1.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for a squared singular value.

    The shifted matrix is factorised from both ends; where the two meet with
    the smallest pivot, the vector is read off by multiplications only.
    Columns of ``others`` belong to nearly equal values: the vector is made
    orthogonal to them, from another meeting point if need be.
    """
    n = len(diagonal)
    q, low = diagonal ** 2, above / diagonal[:-1]
    tiny = EPS * EPS * max(value, q.max())
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, q[-1] - value
    for k in range(n - 1):
        pivot = s[k] + q[k]
        down[k] = q[k] * low[k] / (pivot if abs(pivot) > tiny else tiny)
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        pivot = q[k] * low[k] ** 2 + p[k + 1]
        ratio = q[k] / (pivot if abs(pivot) > tiny else tiny)
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    best = np.zeros(n)
    for meet in np.argsort(np.abs(s + p + value)).tolist():
        z = np.zeros(n)
        z[meet] = 1
        for k in range(meet - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(meet, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        if others.shape[1] == 0:
            return z
        for _ in range(2):
            z -= others @ (others.T @ z)
        if np.linalg.norm(z) > np.linalg.norm(best):
            best = z
        if np.linalg.norm(best) > 0.01:
            break
    return best / np.linalg.norm(best)


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a triangle, falling, and their right singular vectors as columns.

    Values that are zero beside the largest are left out.
    """
    size = np.linalg.norm(triangle)
    if size == 0:
        return np.empty(0), np.empty((len(triangle), 0))
    diagonal, above, right = bidiagonal(triangle / size)
    diagonal = np.where(np.abs(diagonal) < EPS / 16, EPS / 16, diagonal)
    ends = [0, *(np.flatnonzero(np.abs(above) <= EPS / 4) + 1).tolist(), len(diagonal)]
    values = [(value, a, b) for a, b in zip(ends, ends[1:]) for value in squared_singular_values(diagonal[a:b], above[a:b - 1])]
    values = sorted(values, reverse=True)[:count]
    values = [v for v in values if v[0] > SMALLEST ** 2 * values[0][0]]
    vectors = np.zeros((len(diagonal), len(values)))
    for k, (value, a, b) in enumerate(values):
        near = [j for j in range(k) if values[j][1] == a and values[j][0] - value <= 1e-3 * value]
        vectors[a:b, k] = twisted_vector(diagonal[a:b], above[a:b - 1], value, vectors[a:b, near])
    return np.array([v[0] for v in values]) * size ** 2, right @ vectors


@dataclass
class Whitening:
    """Count and sums of the fitted vectors, directions (columns), and each direction's variance and share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exactly."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(k, BLOCK_ROWS)
            yield part.column(0), _matrix(part.column(1))


def _add(total: DataFrame) -> np.ndarray:
    """Sums of equally long lists, one per task, place by place."""
    rows = (total.select(F.posexplode("values").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
            .toArrow().sort_by("at"))
    return rows["value"].to_numpy()


def _triangle(rows: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.concatenate(rows), mode="r")


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to the whole-number vectors ``(vec_id, vector)``, all of one length; None without rows."""
    spark = vectors.sparkSession
    prepare(spark)

    def sums(batches):
        total = None
        for _, x in _blocks(batches):
            own = np.append(x.sum(axis=0), len(x))
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["values"])

    total = _add(vectors.mapInArrow(sums, "values array<bigint>"))
    if len(total) == 0:
        return None
    n, total = int(total[-1]), total[:-1]
    centre = spark.sparkContext.broadcast((n, total))

    def triangles(batches):
        n, total = centre.value
        r = np.empty((0, len(total)))
        for _, x in _blocks(batches):
            r = _triangle([r, (n * x - total) / n])
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def combine(group: pa.Table) -> pa.Table:
        r = np.empty((0, len(total)))
        for part in group["r"]:
            r = _triangle([r, np.frombuffer(part.as_py()).reshape(-1, len(total))])
        return pa.table({"r": pa.array([r.tobytes()], pa.binary())})

    factors = stored(vectors.mapInArrow(triangles, "r binary"), "triangles")
    left = factors.count()
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        slot = F.pmod(F.xxhash64("r"), F.lit(left)).alias("slot")
        factors = stored(factors.groupBy(slot).applyInArrow(combine, "r binary"), "triangles")
    r = _triangle([np.frombuffer(row.r).reshape(-1, len(total)) for row in factors.collect()])
    r = np.concatenate([r, np.zeros((len(total) - len(r), len(total)))])
    values, directions = principal_directions(r, count)
    return Whitening(n, total, directions, values / n, values / max(np.sum(r * r), np.finfo(float).tiny))


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """The coordinates of each vector in up to ``count`` whitened directions.

    Reads ``vec_id`` and ``vector``, an array of whole numbers.  Returns a
    row per vector and component (from 1, by falling variance): ``vec_id``,
    ``component``, ``n`` (vectors fitted), ``deviation`` (sum over the
    dimensions of ``(n * x - sum)`` squared, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest distance of the covariance of ``whitened``
    from the identity matrix).

    Null vectors and those not of the most common length (ties: the
    longest) take no part.  Repeated rows count as often as they stand.
    Directions without variance are left out, so equal vectors, a single
    vector and an empty table give no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.where("vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    length = given.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = given.where(F.size("vector") == F.lit(length["length"] if length else 0))
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    model = fit(rows, count) if length and length["length"] else None
    if model is None or len(model.variances) == 0:
        return spark.createDataFrame([], schema)
    held, k = spark.sparkContext.broadcast(model), len(model.variances)

    def products(batches):
        total = np.zeros((k + 1, k))
        for _, x in _blocks(batches):
            w = held.value.whiten(x)
            total += np.concatenate([w.T @ w, w.sum(axis=0, keepdims=True)])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["values"])

    total = _add(rows.mapInArrow(products, "values array<double>")).reshape(k + 1, k) / model.n
    error = float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())

    def coordinates(batches):
        fitted = held.value
        for ids, x in _blocks(batches):
            away = fitted.centred(x)
            wide = (away.astype(float) ** 2).sum(axis=1) > 2.0 ** 62
            deviation = [sum(v * v for v in row) for row in away[wide].tolist()]
            exact = (away * away).sum(axis=1).astype(object)
            exact[wide] = [d if d < 1 << 63 else None for d in deviation]
            each = np.repeat(np.arange(len(x)), k)
            columns = [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                       pa.array(np.full(len(each), fitted.n)), pa.array(exact.tolist(), pa.int64()).take(pa.array(each)),
                       pa.array(fitted.whiten(x).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                       pa.array(np.full(len(each), error))]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(coordinates, schema)


def quantised(vector: Column, scale: int = 64, base: int = 1_000_000) -> Column:
    """``floor(scale * x) + base`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + base))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whitened coordinates of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return whiten(vectors.select("vec_id", quantised(F.col("embedding")).alias("vector")))
