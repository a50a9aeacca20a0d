"""Whitening of embeddings: leading principal components by a block Jacobi-Davidson method.

The covariance matrix is never built. All that is asked of the data are its products
with a few vectors at a time: every task multiplies its centred rows, and the partial
products are added up by a grouped sum. Around these products runs the search for
eigenvectors: Rayleigh-Ritz in a small subspace, corrections from projected equations
that a few MINRES steps solve roughly, all unfinished components at once, and a restart
from the best vectors when the subspace is full. Components whose residual has reached
double precision are locked: they get no further corrections.

Vectors are made whole numbers first (``floor(1024 c) + 100000``), so that counts, sums
and deviations from the mean are exact, however the rows are spread.

Defined results: rows whose vector is null or holds a null or non-finite entry are left
out; repeated rows count and are returned each time; vectors of different lengths are an
error; components without variance aren't returned, so that equal rows, a single row and
an empty table give an empty result; a deviation beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import stored

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
PRECISION = 2.0**-44  # residual, relative to the largest eigenvalue
INNER_STEPS = 8  # MINRES steps for a correction at most
ENTRIES = 1 << 20  # vector entries multiplied at a time


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of ``block`` that ``basis`` doesn't span, as orthonormal columns."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        norms = np.linalg.norm(block, axis=0)
        block = block[:, norms > 0] / norms[norms > 0]
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10]
    return block


def _corrections(multiply: Callable, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Rough solutions t of (I - QQ')(A - value I)(I - QQ') t = -residual for each column, by MINRES in step."""
    project = lambda x: x - ritz @ (ritz.T @ x)
    start = np.linalg.norm(residuals, axis=0)
    new, old = -residuals / start, np.zeros_like(residuals)
    size, left = np.zeros(len(start)), start.copy()
    cos, cos_old, sin, sin_old = np.ones(len(start)), np.ones(len(start)), np.zeros(len(start)), np.zeros(len(start))
    way, way_old, found = np.zeros_like(new), np.zeros_like(new), np.zeros_like(new)
    for _ in range(INNER_STEPS):
        image = project(multiply(new) - new * values)
        along = np.sum(new * image, axis=0)
        image -= along * new + size * old
        following = np.linalg.norm(image, axis=0)
        delta = cos * along - cos_old * sin * size
        length = np.maximum(np.hypot(delta, following), np.finfo(float).tiny)
        way, way_old = (new - sin_old * size * way_old - (sin * along + cos_old * cos * size) * way) / length, way
        cos_old, sin_old, cos, sin = cos, sin, delta / length, following / length
        found += cos * left * way
        left = -sin * left
        if np.all(np.abs(left) < 0.1 * start) or np.any(following <= 1e-12 * np.abs(values).max()):
            break
        old, new, size = new, image / following, following
    return project(found)


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and unit eigenvectors of a symmetric positive matrix known by its products alone."""
    count = min(count, size)
    room = min(size, 8 * count)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 2 * count))))[0]
    images = multiply(basis)
    for _ in range(1000):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_images = basis @ turn[:, :count], images @ turn[:, :count]
        residuals = ritz_images - ritz * values[:count]
        locked = np.linalg.norm(residuals, axis=0) <= PRECISION * max(values[0], np.finfo(float).tiny)
        if locked.all() or basis.shape[1] == size:
            return values[:count], ritz
        if basis.shape[1] + count > room and room < size:
            basis, images = basis @ turn[:, : 2 * count], images @ turn[:, : 2 * count]
        steps = _corrections(multiply, ritz, values[:count][~locked], residuals[:, ~locked])
        fresh = _orthonormal(steps, basis)[:, : size - basis.shape[1]]
        if not fresh.shape[1]:
            fresh = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), basis)
        basis, images = np.hstack([basis, fresh]), np.hstack([images, multiply(fresh)])
    raise ArithmeticError("the leading components did not settle")


def whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as rows of whole numbers."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            width = max(1, len(batch.column("vector")[start]))
            part = batch.slice(start, max(1, ENTRIES // width))
            entries = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part, np.floor(SCALE * entries).astype(np.int64).reshape(part.num_rows, -1) + SHIFT
            start += part.num_rows


@dataclass(frozen=True)
class FitList:
    """The stored vectors with their exact count and sums for each dimension."""

    rows: DataFrame
    n: int
    sums: np.ndarray

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return (self.n * whole - self.sums) / self.n

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times the columns of ``block``, from one pass over the rows."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for _, whole in whole_vectors(batches):
                rows = self.centred(whole)
                total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

        return _summed(self.rows, partial, "double", block.size).reshape(block.shape) / self.n

    def __getstate__(self) -> dict:
        return {"rows": None, "n": self.n, "sums": self.sums}


def _summed(rows: DataFrame, partial: Callable, kind: str, size: int) -> np.ndarray:
    """What the tasks computed, added up by place: as many numbers as one task returns."""
    parts = rows.select("vector").mapInArrow(partial, f"place int, value {kind}")
    out = np.zeros(size, dtype=np.int64 if kind == "bigint" else np.float64)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out


def fit_list(df: DataFrame, column: str) -> FitList | None:
    """All rows of ``df`` whose vector is whole, stored, with ``vector`` as DOUBLE; None if there are none."""
    vector = F.col(column).cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = stored(df.select(*[c for c in df.columns if c.lower() != "vector"], vector.alias("vector")).where(vector.isNotNull() & sound), "vectors")
    n, least, most = kept.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most:
        raise ValueError(f"vectors of {least} to {most} dimensions")
    if not n or not least:
        return None

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(least, dtype=np.int64)
        for _, whole in whole_vectors(batches):
            total += whole.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(least, dtype=np.int32)), pa.array(total)], ["place", "value"])

    return FitList(kept, n, _summed(kept, partial, "bigint", least))


def total_variance(fit: FitList) -> float:
    """The trace of the covariance matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((float(np.square(fit.centred(whole)).sum()) for _, whole in whole_vectors(batches)), 0.0)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total])], ["place", "value"])

    return float(_summed(fit.rows, partial, "double", 1)[0]) / fit.n


def whiten(df: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """A row for each sound vector and component, numbered from 1 by falling variance.

    ``whitened`` is the projection of the centred vector on the component over its
    standard deviation, ``explained`` the component's share of all variance,
    ``deviation`` the vector's exact squared distance from the mean, times n squared, and
    ``identity_error`` how far the covariance of ``whitened`` is from the identity at most.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fit = fit_list(df.select(key, column), column)
    trace = total_variance(fit) if fit else 0.0
    if not trace:
        return df.sparkSession.createDataFrame([], schema)
    values, vectors = leading_eigenpairs(fit.covariance_times, len(fit.sums), components)
    solid = values > 1e-12 * values[0]
    values, vectors = values[solid], vectors[:, solid]
    axes = vectors / np.sqrt(values)
    error = float(np.abs(axes.T @ fit.covariance_times(axes) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, whole in whole_vectors(batches):
            away = fit.n * whole - fit.sums
            deviation = np.square(away).sum(axis=1)
            large = np.square(away.astype(float)).sum(axis=1) >= 2.0**63
            rows = np.repeat(np.arange(len(away)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(key).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(away))),
                    pa.array(np.full(len(rows), fit.n)),
                    pa.array(deviation[rows], mask=large[rows]),
                    pa.array((fit.centred(whole) @ axes).ravel()),
                    pa.array(np.tile(values / trace, len(away))),
                    pa.array(np.full(len(rows), error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return fit.rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All stored embeddings, whitened along their eight leading components."""
    return whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), "vec_id", "embedding")
