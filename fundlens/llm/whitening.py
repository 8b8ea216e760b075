"""Whitening of embedding vectors.

The covariance of the distinct vectors is summed up from centred vectors on the
executors; it has one row and column per dimension, whatever the number of
vectors. Its pivoted Cholesky factor is then turned by one-sided Jacobi
rotations until its columns are orthogonal: their squared norms are the
eigenvalues, and the columns divided by their norms are the components.

Entries are used as whole numbers, ``floor(256 * entry)``, so that counts and
sums are exact. Entries beyond ``LARGEST`` in size count as ``LARGEST``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import stored

SCALE = 256
LARGEST = 1 << 40


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a symmetric positive semidefinite matrix, one column per rank.

    The largest remaining diagonal entry is eliminated first; the factor ends
    where only rounding errors are left.
    """
    rest = np.array(matrix, float)
    smallest = len(rest) * np.finfo(float).eps * max(rest.diagonal().max(initial=0.0), 0.0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= smallest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.array(columns).T.reshape(len(rest), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal (one-sided Jacobi)."""
    rows = np.array(factor.T)
    for _ in range(sweeps):
        turned = False
        for i in range(len(rows) - 1):
            for j in range(i + 1, len(rows)):
                a, b = rows[i], rows[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                turned = True
                half = (bb - aa) / (2 * ab)
                tan = (1.0 if half >= 0 else -1.0) / (abs(half) + np.hypot(1.0, half))
                cos = 1 / np.hypot(1.0, tan)
                rows[i], rows[j] = cos * (a - tan * b), cos * (b + tan * a)
        if not turned:
            break
    return rows.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and the unit eigenvectors as columns.

    The entry of a vector that is largest in size is positive.
    """
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = (turned ** 2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = turned[:, order] / np.sqrt(values[order])
    largest = np.abs(vectors).argmax(axis=0) if vectors.size else np.zeros(0, int)
    return values[order], vectors * np.sign(vectors[largest, np.arange(vectors.shape[1])])


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length: counts and sums of the distinct vectors, components and their weights."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.vectors / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sum) ** 2`` over the dimensions, exactly; None where it needs more than 64 bits."""
        top = self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if top < 1 << 63 else object
        far = vectors.astype(kind) * self.n - np.array(self.sums, kind)
        if len(self.sums) * int(np.abs(far).max(initial=0)) ** 2 >= 1 << 63:
            far = far.astype(object)
        return [int(d) if d < 1 << 63 else None for d in (far * far).sum(axis=1)]


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector as whole numbers ``x``, without rows whose vector is null, empty or not finite."""
    entry = F.col(vector_col).cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    limit = F.lit(float(LARGEST))
    return embeddings.where(finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(entry, lambda c: F.floor(
            F.greatest(F.least(c * SCALE, limit), -limit)).cast("long")).alias("x"))


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, moments: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a matrix made from each batch of them; tasks send one matrix each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = moments(as_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(range(len(total)), pa.int32()), "part": pa.array(total.tolist(), pa.list_(pa.float64()))})

    parts = vectors.select("x").mapInArrow(run, "row int, part array<double>")
    entries = parts.select("row", F.posexplode("part").alias("col", "value")).groupBy("row", "col").agg(
        F.sum("value").alias("value")).collect()
    found = np.zeros((1 + max(e.row for e in entries), 1 + max(e.col for e in entries)))
    for e in entries:
        found[e.row, e.col] = e.value
    return found


def fit_whitening(vectors: DataFrame, components: int = 4) -> tuple[Whitening, float] | None:
    """Learn from the distinct vectors ``x``: the whitening, and how far the covariance of the whitened
    distinct vectors is from the identity. None for an empty table.

    Only vectors of the most frequent length count (of the shortest among equals).
    """
    distinct = stored(vectors.groupBy("x").agg(F.lit(1).alias("one")).select("x"), "distinct-vectors")
    by_place = distinct.select(F.size("x").alias("length"), F.posexplode("x").alias("place", "value")).groupBy(
        "length", "place").agg(F.count("value").alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("total"))
    sums: dict[int, dict[int, int]] = {}
    counts: dict[int, int] = {}
    for r in by_place.collect():
        sums.setdefault(r.length, {})[r.place] = int(r.total)
        counts[r.length] = r.n
    if not counts:
        return None
    length = min(counts, key=lambda k: (-counts[k], k))
    n, total = counts[length], tuple(sums[length][i] for i in range(length))
    mean = np.array([s / n for s in total])
    alike = distinct.where(F.size("x") == length)
    covariance = summed(alike, lambda x: (x - mean).T @ (x - mean)) / n
    values, parts = principal_components(covariance)
    found = Whitening(n, total, values[:components], parts[:, :components], float(np.trace(covariance)))
    if not len(found.values):
        return found, 0.0
    left = summed(alike, lambda x: found.whiten(x).T @ found.whiten(x)) / n - np.eye(len(found.values))
    return found, float(np.abs(left).max())


def whitened_vectors(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component (numbered from 1 by falling variance).

    ``whitened`` is the vector on the component, with variance 1; ``explained``
    the component's share of the variance; ``n`` the number of distinct vectors;
    ``deviation`` how far the vector is from their mean (``n * x - sum``, squared
    and summed; null beyond 64 bits); ``identity_error`` how far the whitened
    covariance is from the identity. Vectors that are null, empty, not finite or
    of an unusual length are left out. Repeated rows each get their rows. There
    are fewer components where the vectors vary in fewer directions, and none
    for an empty table or equal vectors.
    """
    vectors = whole_vectors(embeddings)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fitted = fit_whitening(vectors, components)
    if fitted is None or not len(fitted[0].values):
        return embeddings.sparkSession.createDataFrame([], schema)
    found, error = fitted
    width = len(found.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch)
                rows = batch.num_rows
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), width))),
                    "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * width, found.n)),
                    "deviation": pa.array([d for d in found.deviations(x) for _ in range(width)], pa.int64()),
                    "whitened": pa.array(found.whiten(x).ravel()),
                    "explained": pa.array(np.tile(found.values / found.variance, rows)),
                    "identity_error": pa.array(np.full(rows * width, error))})

    return vectors.where(F.size("x") == len(found.sums)).mapInArrow(run, schema)
