"""Whitens embeddings on their principal components, found by spectral divide and conquer.

The covariance of the distinct vectors is summed up in Spark; what reaches the
driver has one entry for each pair of dimensions. There, the polar factor of the
shifted covariance (dynamically weighted Halley steps with QR) tells the
eigenvalues above the shift from those below, and its projectors split the space
in two. Parts are split again until they are single components, which are
broadcast to whiten every vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.llm.common import read_table, stored

COMPONENTS = 16
#: Entries are fitted as whole numbers: steps of 1/64, shifted above zero.
STEPS, SHIFT = 64, 1_000_000
EPS = np.finfo(float).eps
#: Components with a smaller share of the variance are rounding noise and left out.
LEAST_SHARE = 1e-12
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        low, moved, x = min(1.0, low * (a + b * square) / (1 + c * square)), np.linalg.norm(after - x), after
        if low > 1 - 10 * EPS and moved < np.cbrt(EPS):
            return x
    return x


def split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the spaces of larger and of smaller eigenvalues; None if all are equal.

    The mean eigenvalue always lies between some of them. Where one lies right at
    it, the polar factor has no sign for it, so the shift moves a little.
    """
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 4 * EPS * size * scale:
        return None
    probe = np.random.default_rng(size).standard_normal((size, size))
    best = None
    for move in (0, 0.03, -0.03, 0.07, -0.07, 0.15, -0.15):
        upper = (polar_factor(matrix - (mean + move * spread / np.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if not 0 < rank < size:
            continue
        q, _ = np.linalg.qr(upper @ probe[:, :rank])
        q, _ = np.linalg.qr(np.hstack([upper @ q, probe[:, rank:]]))
        error = np.linalg.norm(q[:, rank:].T @ matrix @ q[:, :rank])
        if best is None or error < best[0]:
            best = error, q[:, :rank], q[:, rank:]
        if error <= 10 * EPS * size * scale:
            break
    return best and best[1:]


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the ``most`` largest eigenvalues, falling."""
    scale = np.linalg.norm(covariance)

    def parts(basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Components within an invariant space, at least ``wanted`` of them if it has as many."""
        if wanted <= 0:
            return []
        halves = split(basis.T @ covariance @ basis, scale) if basis.shape[1] > 1 else None
        if halves is None:
            return list(basis.T)
        found = parts(basis @ halves[0], wanted)
        return found + parts(basis @ halves[1], wanted - len(found))

    found = parts(np.eye(len(covariance)), min(most, len(covariance))) if scale else []
    vectors = np.array(found).reshape(-1, len(covariance)).T
    vectors, _ = np.linalg.qr(vectors)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitens vectors of one length: size and sums of the fit list, scaled components and their figures."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_steps(vector: Column) -> Column:
    """Entries as whole numbers of steps; null for vectors that are null, empty or hold null or non-finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("long") + SHIFT)
    return F.when(finite & (F.size(vector) > 0), steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors in the column ``x`` and their exact sums by dimension."""
    rows = (
        vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("sum")).collect()
    )
    rows.sort(key=lambda r: r.at)
    return (rows[0].n if rows else 0), np.array([r["sum"] for r in rows], np.int64)


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance, with divisor ``n``, of the column ``x`` or of its projections on ``directions``.

    Tasks centre their vectors and multiply them; only the products are shuffled and added up.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = (n * _matrix(batch.column(0)) - sums) / n
            centred = centred if directions is None else centred @ directions
            total = total + centred.T @ centred
        if np.ndim(total):
            size = len(total)
            places = np.arange(size * size)
            columns = [pa.array(places // size), pa.array(places % size), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "v"])

    size = len(sums) if directions is None else directions.shape[1]
    result = np.zeros((size, size))
    products = vectors.select("x").mapInArrow(multiply, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    for row in products.collect():
        result[row.i, row.j] = row.v / n
    return result


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct vectors in the column ``x``, all of one length."""
    n, sums = summed(vectors)
    spread = covariance(vectors, n, sums)
    values, found = leading_components(spread, most)
    kept = values > LEAST_SHARE * np.trace(spread)
    values, directions = values[kept], found[:, kept] / np.sqrt(values[kept])
    off = covariance(vectors, n, sums, directions) - np.eye(len(values)) if len(values) else np.zeros(1)
    return Whitening(n, sums, directions, values / np.trace(spread), float(np.abs(off).max()))


def squared_deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """Exact sums over dimensions of (n*x - sums) squared; None where they exceed a long."""
    off = fit.n * x - fit.sums
    rough = (off.astype(float) ** 2).sum(axis=1)
    return [int(v) if r < 2.0**62 else _wide(o) for v, r, o in zip((off * off).sum(axis=1), rough, off, strict=True)]


def _wide(row: np.ndarray) -> int | None:
    total = sum(int(v) ** 2 for v in row)
    return total if total < 2**63 else None


def whiten(
    embeddings: DataFrame, keep: Sequence[str] = ("vec_id",), vector: str = "embedding", most: int = COMPONENTS
) -> DataFrame:
    """The columns ``keep`` of each vector with one row for each of its ``most`` leading components.

    Columns: component (from 1, falling variance), n (distinct vectors fitted),
    deviation (sum over dimensions of (n*x - sum) squared, null beyond a long),
    whitened, explained (share of the variance) and identity_error (largest
    departure of the whitened covariance from the identity). Vectors that are
    null, empty or hold null or non-finite entries are dropped. Repeated vectors
    are fitted once and returned row by row. Vectors of different lengths are
    whitened apart. Components without variance are left out, so equal vectors
    alone, or an empty table, give no rows.
    """
    known = embeddings.select(F.struct(*keep).alias("doc"), whole_steps(F.col(vector)).alias("x")).where("x is not null")
    distinct = stored(known.select("x").distinct(), "distinct-vectors")
    sizes = [r.size for r in distinct.select(F.size("x").alias("size")).distinct().collect()]
    fits = {size: fit_whitening(distinct.where(F.size("x") == size), most) for size in sizes}
    kept = T.StructType([f for f in known.schema["doc"].dataType.fields])
    schema = T.StructType([T.StructField("doc", kept), *T.StructType.fromDDL(RESULT).fields])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for size in np.unique(lengths):
                fit = fits[int(size)]
                rows = batch.take(pa.array(np.flatnonzero(lengths == size)))
                x, count = _matrix(rows.column("x")), fit.directions.shape[1]
                each = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc").take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                        pa.array(np.full(len(each), fit.n), pa.int64()),
                        pa.array(squared_deviations(x, fit), pa.int64()).take(pa.array(each)),
                        pa.array((((fit.n * x - fit.sums) / fit.n) @ fit.directions).ravel(), pa.float64()),
                        pa.array(np.tile(fit.explained, len(x)), pa.float64()),
                        pa.array(np.full(len(each), fit.identity_error), pa.float64()),
                    ],
                    names=schema.names,
                )

    return known.mapInArrow(project, schema).select("doc.*", *schema.names[1:])


def vector_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its sixteen leading components, whitened."""
    return whiten(read_table(spark, folder, "embeddings"))
