"""Vectors whitened along their main directions, which are found without forming the covariance.

The eigenvectors with the largest eigenvalues come from subspace iteration: a block of
directions is multiplied by a Chebyshev polynomial of the covariance, which is small on the
unwanted part of the spectrum and grows fast above it. Every step of the
polynomial's recurrence is one pass over the vectors: tasks centre their rows and return
X'(XQ), which is summed by Spark. After each filter the block is made orthonormal
(QR) and rotated to the best eigenvectors it holds (Rayleigh-Ritz), until their residuals
prove them right.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.workspace import Workspace

SLICE = 1024
ROUNDING = np.finfo(float).eps


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work(rows)`` over all rows of a table's one vector column, in slices.

    Each task adds up its own slices, and Spark adds up the tasks by cell. Only the cells,
    whose number does not depend on the rows, reach the driver. There must be rows."""
    shape_of = work(np.zeros((1, len(vectors.first()[0])), dtype=np.int64))
    kind = "long" if shape_of.dtype.kind == "i" else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _matrix(batch.column(0))
            for start in range(0, len(rows), SLICE):
                part = work(rows[start:start + SLICE])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                             ["cell", "value"])

    cells = vectors.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.empty(shape_of.size, dtype=shape_of.dtype)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(shape_of.shape)


def least_eigenvalue(apply: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> float:
    """A lower bound of a symmetric operator's spectrum, from a few Lanczos steps."""
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(size, 1)))[0]
    small = np.zeros((0, 0))
    for _ in range(min(steps, size)):
        image = apply(basis[:, -1:])
        small = np.pad(small, ((0, 1), (0, 1)))
        small[:, -1] = small[-1, :] = (basis.T @ image).ravel()
        left = image - basis @ (basis.T @ image)
        left -= basis @ (basis.T @ left)
        rest = np.linalg.norm(left)
        if rest <= size * ROUNDING * max(abs(small[0, 0]), np.linalg.norm(image)):
            rest = 0.0
            break
        basis = np.column_stack([basis, left / rest])
    return float(np.linalg.eigvalsh(small)[0] - rest)


def _filtered(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float,
              top: float, degree: int) -> np.ndarray:
    """``block`` times the Chebyshev polynomial that is at most 1 on [low, high], scaled to about 1 at ``top``."""
    middle, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (top - middle)
    before, now = block, (apply(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (apply(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def main_directions(apply: Callable[[np.ndarray], np.ndarray], size: int, k: int, width: int = 32, degree: int = 10,
                    bound_steps: int = 10, max_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive symmetric operator, falling, and unit eigenvectors in columns.

    ``apply`` multiplies a block by the operator. The iteration ends when each residual is below 1e-10 of the
    gap to the next eigenvalue, or at the limit of rounding. It raises if ``max_rounds`` filters do not get there.
    """
    width = min(size, max(width, 2 * k))
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, width)))[0]
    low = None
    for _ in range(max_rounds):
        image = apply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:k]
        gaps = np.abs(np.diff(values[:k + 1], append=[] if width > k else [-np.inf]))
        nearest = np.minimum(gaps, np.concatenate(([np.inf], gaps[:-1])))
        if np.all(residuals <= np.maximum(1e-10 * nearest, 8 * math.sqrt(size) * ROUNDING * values[0])):
            return np.maximum(values[:k], 0), block[:, :k]
        if low is None:
            low = max(0.0, least_eigenvalue(apply, size, bound_steps))
        high = values[-1]
        if high - low <= 1e-6 * values[0]:
            low = 0.0
        growth = math.acosh(max(1.0 + 1e-9, (2 * values[0] - high - low) / max(high - low, 1e-300)))
        steps = max(2, min(degree, int(23 / growth)))  # e^23: beyond it the first direction drowns the others
        block = np.linalg.qr(_filtered(apply, block, low, max(high, 1e-12 * values[0]), values[0], steps))[0]
    raise RuntimeError(f"{k} main directions not certain after {max_rounds} filters")


@dataclass
class Whitening:
    """What was fitted on ``count`` distinct vectors: exact ``sums``, and ``directions`` in columns with their variances.

    ``explained`` are shares of the total variance. ``error`` is the largest difference between the
    covariance of the whitened vectors and the identity. ``count`` is 0 if there was nothing to fit.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float

    @classmethod
    def fit(cls, vectors: DataFrame, k: int) -> Whitening:
        """``vectors`` has one column of whole-number vectors of one length, and is read many times."""
        count = vectors.count()
        if not count:
            return cls(0, *(np.zeros((0, 0)),) * 4, 0.0)
        sums = summed(vectors, lambda x: x.sum(0))
        mean = sums / count

        def apply(block: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ block)

            return summed(vectors, part) / count

        total = float(summed(vectors, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / count
        k = min(k, len(sums))
        if not total:
            return cls(count, sums, np.eye(len(sums), k), np.zeros(k), np.zeros(k), 0.0)
        values, directions = main_directions(apply, len(sums), k)
        values = np.where(values > len(sums) * ROUNDING * total, values, 0)
        scaled = directions[:, values > 0] / np.sqrt(values[values > 0])
        error = np.abs(scaled.T @ apply(scaled) - np.eye(scaled.shape[1])).max()
        return cls(count, sums, directions, values, values / total, float(error))


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 4,
                   scale: int = 256) -> DataFrame:
    """For each vector and each of the ``k`` main directions: ``component`` (from 1), ``whitened`` and the fit's figures.

    Entries are taken as whole numbers of 1/``scale``, which makes sums exact. The directions are fitted on every
    distinct vector once; ``n`` is their number. ``whitened`` is the centred vector along the direction, over its
    standard deviation, and null where there is no variance. ``deviation`` is the exact squared
    distance of n times the vector from the vectors' sum, null beyond 38 digits. ``explained`` is the direction's share
    of all variance, and ``identity_error`` how far the whitened vectors' covariance is from the identity.
    Vectors that are null, empty, hold null or non-finite entries or have not the most common length take no part;
    repeated rows each have their own result.
    """
    spark = vectors.sparkSession
    entries = F.col("vector")
    sound = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(
        (F.size("vector") > 0) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    length = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = sound.where(F.size("vector") == (length["length"] if length else 0)).select(
        "id", whole_numbers("vector", scale).alias("x"))
    fit = Whitening.fit(Workspace(spark).stage(rows.select("x").distinct(), "distinct-vectors"), k)
    sums, directions = fit.sums, fit.directions
    mean = sums / max(fit.count, 1)
    by = np.where(fit.variances > 0, 1 / np.sqrt(np.where(fit.variances > 0, fit.variances, 1)), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                x = _matrix(part.column(1))
                along = ((x - mean) @ directions) * by
                count, held = along.shape
                again = pa.array(np.repeat(np.arange(count), held))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(again), pa.array(np.tile(np.arange(held, dtype=np.int32) + 1, count)),
                    pa.array(along.ravel(), from_pandas=True), pa.array((x * x).sum(1)).take(again),
                    pa.array(x @ sums).take(again)], ["id", "component", "whitened", "squares", "products"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(project, f"id {id_type}, component int, whitened double, squares long, products long")

    def exact(value: int | Column) -> Column:
        return (value if isinstance(value, Column) else F.lit(Decimal(value))).cast("decimal(38,0)")

    n = fit.count
    deviation = F.try_add(F.try_subtract(F.try_multiply(exact(n * n), F.col("squares")).try_cast("decimal(38,0)"),
                          F.try_multiply(exact(2 * n), F.col("products")).try_cast("decimal(38,0)")),
                          exact(sum(int(s) ** 2 for s in sums.ravel())))
    explained = F.get(F.array(*(F.lit(float(v)) for v in fit.explained.ravel())), F.col("component") - 1)
    return found.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"),
                        deviation.alias("deviation"), "whitened", explained.cast("double").alias("explained"),
                        F.lit(fit.error).alias("identity_error"))
