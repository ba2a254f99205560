"""Whitening embeddings through their singular values.

The covariance is never formed, because squaring would lose the small directions.
Tasks reduce their centred vectors to triangular factors by blockwise QR, and pairs
of factors are reduced again until one is left.  Householder reflections turn it
into a bidiagonal matrix, whose singular values come from the shifted
quotient-difference algorithm (dqds), each with a small relative error.  Twisted
factorisations then give their directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import free_name, read_table, staged

#: Triangular factors that one task, and at last the driver, reduces together.
_FACTORS = 64
_EPS = float(np.finfo(np.float64).eps)


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose Householder reflection turns ``x`` into a multiple of the first axis; zero for a zero ``x``."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of a square matrix: matrix = U B V'."""
    b, n = matrix.astype(np.float64).copy(), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < n - 2:
            v = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> list[float]:
    """Squares of the singular values of a bidiagonal matrix without a zero on its diagonal, by dqds."""
    q, e = list(diagonal**2), list(upper**2)
    if q[0] < q[-1]:  # the small values leave at the end
        q, e = q[::-1], e[::-1]
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (moved + q[-1]):
            found.append(moved + q.pop())
            e = e[: max(0, len(q) - 1)]
            continue
        # the smaller eigenvalue of the last two rows is a good shift; one too large makes a value negative
        above = e[-2] if len(e) > 1 else 0.0
        a, b, c = q[-2] + above, q[-1] + e[-1], q[-2] * e[-1]
        shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c)))
        while True:
            new_q, new_e, d = [], [], q[0] - shift
            for i, off in enumerate(e):
                new_q.append(d + off)
                ratio = q[i + 1] / new_q[-1] if new_q[-1] > 0 else -1.0
                if d < 0 or ratio < 0:
                    d = -1.0
                    break
                new_e.append(off * ratio)
                d = d * ratio - shift
            if d >= 0:
                break
            shift = shift / 2 if shift > _EPS * q[-1] else 0.0
        q, e, moved = [*new_q, d], new_e, moved + shift
    return sorted(found, reverse=True)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit directions for an eigenvalue of B'B, from its twisted factorisations, the best first."""
    n, d = len(diagonal), diagonal**2
    low = upper / diagonal[:-1]
    tiny = _EPS**2 * max(value, d.max())
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):  # from the top: B'B - value = L D L'
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):  # from the bottom: U D U'
        pivot = d[i] * low[i] ** 2 + p[i + 1] or tiny
        up[i] = d[i] * low[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        size = np.linalg.norm(z)
        if np.isfinite(size):
            yield z / size


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and, as columns, their right directions.

    Values that are zero but for rounding are left out.  Each direction's largest entry is positive.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    a, b, right = bidiagonal(matrix / scale)
    norm = max(np.abs(a).max(), np.abs(b).max(initial=0.0))
    a = np.where(np.abs(a) < 1e-30 * norm, 1e-30 * norm, a)
    cuts = np.flatnonzero(np.abs(b) <= _EPS * norm) + 1
    found: list[tuple[float, np.ndarray]] = []
    for at, end in zip([0, *cuts], [*cuts, len(a)]):  # blocks without a link have directions of their own
        block: list[tuple[float, np.ndarray]] = []
        for value in squared_singular_values(a[at:end], b[at : end - 1]):
            if value <= (len(a) * _EPS * norm) ** 2:
                break
            near = [z for other, z in block if other - value < 1e-3 * other]
            best, size = None, 0.0
            for z in _twisted(a[at:end], b[at : end - 1], value):
                for _ in range(2):  # close values share directions, so those are made orthogonal
                    for other in near:
                        z = z - (z @ other) * other
                if np.linalg.norm(z) > size:
                    best, size = z, np.linalg.norm(z)
                if size > 0.1 or not near:
                    break
            block.append((value, best / size))
        for value, z in block:
            whole = np.zeros(len(a))
            whole[at:end] = z
            found.append((value * scale**2, whole))
    found.sort(key=lambda x: -x[0])
    vectors = right @ np.stack([z for _, z in found[:count]], axis=1)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
    return np.array([v for v, _ in found[:count]]), vectors


@dataclass
class Whitening:
    """What ``fit`` found: number and sums of the vectors, and the directions with their variances."""

    count: int
    sums: list
    variances: np.ndarray  # of each component, the largest first
    directions: np.ndarray  # one column for each component
    total: float  # variance over all dimensions

    def column(self, vector: Column | str) -> Column:
        """The vector centred, turned to the components and scaled to variance 1 in each."""
        mean, turn = np.array(self.sums, np.float64) / self.count, self.directions / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            return pd.Series(list((np.stack(vectors) - mean) @ turn)) if len(vectors) else pd.Series([], dtype=object)

        return whitened(vector)


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Find the ``components`` directions of largest variance among all vectors of ``column``.

    All vectors must be usable and of one length.  Sums of whole numbers are exact.
    Returns None for an empty table; there are fewer components if the vectors vary in
    fewer directions.  Tasks hold one batch of vectors and one square factor each.
    """
    rows = vectors.select(F.col(column).alias("v"))
    kind = "long" if "int" in rows.schema["v"].dataType.simpleString() else "double"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"n": [len(batch)], "sums": [np.stack(batch["v"]).sum(0)]})

    parts = rows.mapInPandas(add, f"n long, sums array<{kind}>").select("n", F.posexplode("sums"))
    sums = parts.groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect()  # a row for each dimension
    if not sums:
        return None
    count, sums = sums[0][1], [r[2] for r in sums]
    mean = np.array(sums, np.float64) / count

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, len(mean)))
        for batch in batches:
            if "v" in batch:
                blocks = [np.stack(batch["v"]) - mean] if len(batch) else []
            else:
                blocks = [np.frombuffer(f).reshape(-1, len(mean)) for f in batch["factor"]]
            factor = np.linalg.qr(np.concatenate([factor, *blocks]), mode="r")
        if len(factor):
            yield pd.DataFrame({"factor": [factor.tobytes()]})

    factors = staged(rows.mapInPandas(reduce, "factor binary"), "factors")
    while (left := factors.count()) > _FACTORS:
        dealt = factors.repartition(-(-left // _FACTORS))
        factors = staged(dealt.mapInPandas(reduce, "factor binary"), "factors")
    square = np.zeros((len(mean), len(mean)))
    last = np.linalg.qr(np.concatenate([square, *[np.frombuffer(r[0]).reshape(-1, len(mean)) for r in factors.collect()]]), mode="r")
    squares, directions = principal_directions(last, components)
    return Whitening(count, sums, squares / count, directions, float((last**2).sum() / count))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened``, one number for each component, to the rows with a usable vector; also returns the fit.

    Other rows are left out: a null vector, an empty one, one with a null or non-finite
    entry, and one of another length than most.  Repeated rows count repeatedly.
    """
    rows = vectors.where(usable(column))
    length = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").head()
    rows = rows.where(F.size(column) == (length["n"] if length else 0))
    fitted, name = fit(rows, column, components), free_name("whitened", vectors)
    return rows.withColumn(name, fitted.column(column) if fitted else F.lit(None).cast("array<double>")), fitted


def identity_error(rows: DataFrame, column: str, components: int) -> float:
    """The largest difference of the covariance of ``column`` from the identity, measured over all rows."""
    of = lambda i: F.get(column, F.lit(i))
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = rows.agg(*[F.covar_pop(of(i), of(j)) for i, j in pairs]).head() if pairs else []
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, found)), default=0.0)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings whitened to 8 components, a row for each component, with checks of the fit.

    Embeddings are fitted as whole numbers, 1024 to the unit; entries beyond 2 ** 40
    units are held there.  ``deviation`` is the exact squared distance from the mean, times
    the square of the number of vectors; null where it doesn't fit a long.
    """
    table = read_table(spark, tables_dir, "embeddings").where(usable("embedding"))
    far = float(1 << 50)
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * 1024, F.lit(far)), F.lit(-far))) + 100_000)
    rows, fitted = whiten(table.select("vec_id", whole.alias("steps")), "steps", 8)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], shape)
    count, sums = fitted.count, fitted.sums

    @F.pandas_udf("long")
    def deviation(vectors: pd.Series) -> pd.Series:
        return pd.Series([_exact_deviation(v, count, sums) for v in vectors], dtype="Int64")

    rows = staged(rows.select("vec_id", "whitened", deviation("steps").alias("deviation")), "whitened")
    error = identity_error(rows, "whitened", len(fitted.variances))
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("vec_id").cast("long"),
        (F.col("at") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _exact_deviation(vector: np.ndarray, count: int, sums: list[int]) -> int | None:
    total = sum((count * x - s) ** 2 for x, s in zip(vector.tolist(), sums))
    return total if total < 1 << 63 else None
