"""Whitening of embeddings: principal components with unit variance.

The covariance is summed over all vectors in Spark. Its eigenvectors come from
spectral divide and conquer: the polar factor of the shifted matrix, found by
dynamically weighted Halley steps on QR factors (QDWH), is the matrix's sign,
which gives the projector on the eigenvalues above the shift. That splits the
space in two, and each half is split again until single components are left.
Only this matrix, whose size is the square of the dimension, is held by the
driver; the components are broadcast to whiten every vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Where to cut a spectrum, in standard deviations of its eigenvalues from their mean.
_CUTS = (0.0, 0.13, -0.13, 0.37, -0.37, 0.71, -0.71, 1.1, -1.1)
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Moments:
    """Number, sums and covariance (divisor ``n``) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """``components[:, k]`` is the unit eigenvector with the (k+1)-th largest ``variances[k]``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with a row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(rows: DataFrame, summed, kind: str) -> dict[int, float]:
    """Sums over all tasks of the vector that ``summed`` makes of a matrix of rows, by position."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (summed(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        total = next(parts, None)
        if total is not None:
            for part in parts:
                total += part
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return {row["at"]: row["value"] for row in sums.collect()}  # as many rows as the matrix has entries


def moments(vectors: DataFrame, column: str) -> Moments:
    """Moments of all vectors of ``column``, which must be equally long and without NULLs.

    Integer vectors are summed exactly. Vectors are centred before they are multiplied.
    """
    rows = vectors.select(column)
    whole = isinstance(rows.schema[0].dataType.elementType, T.IntegralType)
    first = _totals(rows, lambda m: np.append(m.sum(axis=0), len(m)), "long" if whole else "double")
    if not first:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    size = len(first) - 1
    n, sums = int(first[size]), np.array([first[i] for i in range(size)])
    mean = sums / n

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return (centred.T @ centred).ravel()

    second = _totals(rows, products, "double")
    covariance = np.array([second[i] for i in range(size * size)]).reshape(size, size) / n
    return Moments(n, sums, (covariance + covariance.T) / 2)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a``'s polar decomposition, for a symmetric ``a`` its matrix sign."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = _EPS  # a lower bound of x's singular values
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        step = b / c * x + (weight - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        change, x = np.linalg.norm(step - x), step
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
        if change < 1e-12 and 1 - least < 1e-12:
            break
    return x


def _split(a: np.ndarray, tolerance: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the upper eigenvalues, and their number; None if all are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= tolerance:
        return None
    best = None
    for cut in _CUTS:
        projector = (polar_factor(a - (mean + cut * spread) * np.eye(size)) + np.eye(size)) / 2
        upper = round(np.trace(projector))
        if not 0 < upper < size:
            continue
        # The projector's range, from as many random directions; a second pass removes what rounding left.
        span = np.random.default_rng(upper).standard_normal((size, upper))
        for _ in range(2):
            span = np.linalg.qr(projector @ span)[0]
        basis, _ = np.linalg.qr(span, mode="complete")
        coupling = np.linalg.norm(basis[:, :upper].T @ a @ basis[:, upper:])
        if best is None or coupling < best[0]:
            best = coupling, basis, upper
        if coupling <= tolerance:
            break
    return best and best[1:]


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and their unit eigenvectors as columns."""
    size = len(a)
    vectors, blocks, done = np.eye(size), [(0, size)], []
    tolerance = 16 * _EPS * size * max(np.linalg.norm(a), np.finfo(float).tiny)
    while blocks:
        start, end = blocks.pop()
        part = vectors[:, start:end]
        block = part.T @ a @ part
        found = _split((block + block.T) / 2, tolerance) if end - start > 1 else None
        if found is None:
            done.append((start, end))
            continue
        basis, upper = found
        vectors[:, start:end] = part @ basis
        blocks += [(start, start + upper), (start + upper, end)]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fit(vectors: DataFrame, column: str, components: int | None = None) -> Whitening:
    """The whitening of all vectors of ``column`` (equally long, no NULLs).

    Keeps the first ``components`` (all by default). Directions without
    variance can't be scaled to one and are left out, so equal vectors have no components.
    """
    found = moments(vectors, column)
    values, axes = eigen(found.covariance)
    total = float(np.trace(found.covariance))
    usable = values > 1e-12 * total
    values, axes = values[usable][:components], axes[:, usable][:, :components]
    return Whitening(found.n, found.sums, axes, values, values / total if total else values)


def with_whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: every vector of ``column`` along the model's components, each with unit variance."""
    kept = [c for c in vectors.columns if c != "whitened"]
    source = vectors.select(*kept, F.col(column).alias("__vector"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    shared = vectors.sparkSession.sparkContext.broadcast(
        (model.sums / max(model.n, 1), model.components / np.sqrt(model.variances))
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = shared.value
        for batch in batches:
            if batch.num_rows:
                values = (_matrix(batch.column(len(kept))) - mean) @ axes
                ends = np.arange(len(values) + 1, dtype=np.int32) * axes.shape[1]
                whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened], [*kept, "whitened"])

    return source.mapInArrow(project, schema)


def usable_vectors(df: DataFrame, column: str, largest: float = sys.float_info.max) -> DataFrame:
    """Rows whose vector is neither NULL nor empty, holds only numbers of at most ``largest``, and has the usual length.

    The usual length is the most frequent one, of several the greatest.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= largest))
    rows = df.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    usual = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(column) == (usual["size"] if usual else 0))
