"""Whitens embeddings: centred, turned to their main directions and scaled to equal variance.

The directions are the leading eigenvectors of the vectors' covariance, found by the Jacobi-Davidson
method.  The covariance matrix itself is never built: each step reads the vectors once and multiplies
their covariance with a few directions at a time, as sums over tasks.  Small matrices of one row
per dimension are all that reaches the driver.

Each round takes the best directions of a small search space (Rayleigh-Ritz) and solves a correction
equation for each of them, outside the directions found so far, with a few steps of MINRES; the
corrections widen the search space.  Directions whose residual is down to double precision are locked.

Defined results: rows whose vector is null, empty, or holds null or non-finite entries are left out.
So are vectors of another length than most have (of equally frequent lengths the longest counts).
Directions without variance cannot be scaled and are left out.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged

#: Directions corrected side by side, directions searched at once, and MINRES steps for each correction.
BLOCK, SEARCHED, INNER_STEPS = 16, 40, 8
#: A residual counts as zero below this share of the largest eigenvalue.
PRECISION = 100 * np.finfo(float).eps
MAX_ROUNDS = 500


@dataclass(frozen=True)
class Whitening:
    """Centre, unit directions (one per column) with their variances in falling order, the total
    variance, and how far the whitened vectors' covariance is from the identity."""

    centre: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows with a vector of finite numbers and the usual length."""
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above all numbers
    whole = vectors.where((F.size(vector) > 0) & F.forall(F.col(vector).cast("array<double>"), number))
    usual = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (usual.length if usual else 0))


def _rows(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """The vectors of a batch as a matrix."""
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


class Covariance:
    """The covariance of a table of vectors, known only by its products with directions."""

    def __init__(self, vectors: DataFrame, vector: str):
        self.vectors = vectors.select(F.col(vector).alias("vector"))
        places = sorted(self.vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col"), F.count("*")).collect())
        self.centre = np.array([p[1] for p in places], float)
        self.count = places[0][2] if places else 0

    def _summed(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all tasks of ``part``, a flat array, of the centred vectors of each batch."""
        centre = self.centre

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [part(_rows(b, 0) - centre) for b in batches if b.num_rows]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], names=["part"])

        cells = self.vectors.mapInArrow(run, "part array<double>").select(F.posexplode("part"))
        return np.array([r[1] for r in sorted(cells.groupBy("pos").agg(F.sum("col")).collect())]) / self.count

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times each column, centring the vectors before they are multiplied."""
        return self._summed(lambda x: (x.T @ (x @ directions)).ravel()).reshape(directions.shape)

    def total(self) -> float:
        """The sum of all variances."""
        return float(self._summed(lambda x: np.array([np.vdot(x, x)]))[0])


def _without(found: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """What is left of the columns outside the orthonormal columns ``found``; twice, against rounding."""
    for _ in range(2):
        vectors = vectors - found @ (found.T @ vectors)
    return vectors


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Minimal-residual solutions of ``times(x) = right`` for all columns side by side."""
    ones = lambda x: np.where(x > 0, x, 1)
    size = np.linalg.norm(right, axis=0)
    solution, left_over = np.zeros_like(right), size
    basis, last_basis = right / ones(size), np.zeros_like(right)
    step, last_step = np.zeros_like(right), np.zeros_like(right)
    below = np.zeros_like(size)
    cos, last_cos, sin, last_sin = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        product = times(basis)
        along = np.sum(basis * product, axis=0)
        product = product - along * basis - below * last_basis
        beyond = np.linalg.norm(product, axis=0)
        # The new column of the tridiagonal system, turned by the last two rotations and a new one.
        corner = cos * along - last_cos * sin * below
        second, third, first = sin * along + last_cos * cos * below, last_sin * below, ones(np.hypot(corner, beyond))
        step, last_step = (basis - second * step - third * last_step) / first, step
        last_cos, last_sin, cos, sin = cos, sin, corner / first, beyond / first
        solution, left_over = solution + cos * left_over * step, -sin * left_over
        basis, last_basis, below = product / ones(beyond), basis, beyond
    return solution


def leading_directions(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, known by its products, and their unit vectors."""
    found, values = np.zeros((dims, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, min(SEARCHED, dims))))[0]
    image = times(space)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, space, image = ritz[::-1], space @ turn[:, ::-1], image @ turn[:, ::-1]
        block = min(BLOCK, wanted - len(values), len(ritz))
        residual = _without(found, image[:, :block] - space[:, :block] * ritz[:block])
        exact = np.linalg.norm(residual, axis=0) <= PRECISION * max(ritz[0], *values[:1], 0)
        done = block if exact.all() else int(np.argmin(exact))
        if done:
            found, values = np.hstack([found, space[:, :done]]), np.append(values, ritz[:done])
            if len(values) == wanted:
                order = np.argsort(-values, kind="stable")
                return values[order], found[:, order]
            space, image = space[:, done:], image[:, done:]
            continue
        near = np.hstack([found, space[:, :block]])
        outside = lambda t, near=near, shift=ritz[:block]: _without(near, times(t) - t * shift)
        correction = minres(outside, -_without(near, residual), INNER_STEPS)
        space, image = space[:, :SEARCHED - block], image[:, :SEARCHED - block]
        known = np.hstack([found, space])
        more = np.linalg.qr(_without(known, correction / np.maximum(np.linalg.norm(correction, axis=0), np.finfo(float).tiny)))[0]
        more = np.linalg.qr(_without(known, more[:, :dims - known.shape[1]]))[0]
        space, image = np.hstack([space, more]), np.hstack([image, times(more)])
    raise ArithmeticError(f"{len(values)} of {wanted} directions reached double precision in {MAX_ROUNDS} rounds")


def fit(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening:
    """Learn a whitening from all rows of ``vectors``, which must be :func:`usable`."""
    covariance = Covariance(vectors, vector)
    dims = len(covariance.centre)
    if not dims:
        return Whitening(covariance.centre, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    total = covariance.total()
    values, directions = leading_directions(covariance.times, dims, min(components, dims))
    varied = values > PRECISION * dims * total
    values, directions = values[varied], directions[:, varied]
    # The whitened vectors' covariance, from a product of its own.
    check = directions.T @ covariance.times(directions) / np.sqrt(np.outer(values, values)) if len(values) else np.zeros((0, 0))
    return Whitening(covariance.centre, directions, values, total, float(np.abs(check - np.eye(len(values))).max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, one number per direction, in place of the vector."""
    scaled = model.directions / np.sqrt(model.variances)
    centre, others = model.centre, [c for c in vectors.columns if c != vector]
    rows = vectors.select(*others, F.col(vector).alias("whitened"))
    schema = rows.withColumn("whitened", F.array(F.lit(0.0))).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = pa.array(list((_rows(batch, -1) - centre) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], turned], names=batch.schema.names)

    return rows.mapInArrow(run, schema)
