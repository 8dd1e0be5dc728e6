"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The covariance comes from one distributed pass over the centred vectors; it is as wide as
the vectors, whatever their number.  Its leading eigenvalues are found by spectrum slicing:

1. By Sylvester's law of inertia, the negative pivots of an LDLᵀ factorisation of
   ``covariance - shift * identity`` count the eigenvalues below the shift.  Bisection with
   such counts gives an interval that holds the eigenvalue of a wanted number alone.
2. Rayleigh quotient iteration starts inside the interval and converges cubically.
3. Its result counts only if it lies in that interval, so the counts certify its number;
   otherwise the interval is halved again.

Vectors are whole numbers, so sums and deviations are exact.  Rows whose vector is null,
empty or holds a null or non-finite entry, and vectors of an unusual length, are left out
(see ``vectors.usable``).  Rows that repeat count each.  Without any variance there is no
component, and so no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreglint.llm import vectors

#: A single pivot is used down to this share of the largest entry beside the diagonal (Bunch and Parlett).
PIVOT = (1 + 17 ** 0.5) / 8

_COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        diagonal = np.diagonal(rest)
        aside = np.abs(rest - np.diag(diagonal))
        most = int(np.abs(diagonal).argmax())
        i, j = divmod(int(aside.argmax()), len(rest))
        if abs(diagonal[most]) >= PIVOT * aside[i, j]:
            if not diagonal[most]:
                break  # nothing but zeros is left: eigenvalues equal to the shift
            pivot = [most]
            count += int(diagonal[most] < 0)
        else:
            pivot = [i, j]  # its determinant is negative: one eigenvalue on either side
            count += 1
        left = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return count


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, at right angles to those ``found``."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value = shift
    for step in range(40):
        # The first two steps keep the shift, which turns the vector towards the nearest eigenvalue.
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + tolerance) * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= tolerance:
            break
        value = quotient if step else shift
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    There are fewer if the others are zero to double precision.  Equal eigenvalues get
    some orthonormal basis of their common space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    tolerance = 4 * size * np.finfo(float).eps * bound
    values, found = np.zeros(0), np.zeros((0, size))
    counted = {2 * bound: 0, tolerance: size - eigenvalues_below(matrix, tolerance) if bound else 0}

    def at_least(shift: float) -> int:
        if shift not in counted:
            counted[shift] = size - eigenvalues_below(matrix, shift)
        return counted[shift]

    for number in range(1, min(k, counted[tolerance]) + 1):
        low = max(s for s, n in counted.items() if n >= number)
        high = min(s for s, n in counted.items() if n < number)
        while True:
            middle = (low + high) / 2
            close = high - low <= tolerance
            if close or counted[low] - counted[high] == 1:
                value, vector = _refined(matrix, middle, found, tolerance)
                if close or low <= value <= high:
                    break
            low, high = (middle, high) if at_least(middle) >= number else (low, middle)
        values, found = np.append(values, value), np.vstack([found, vector])
    return values, found


class Fit(NamedTuple):
    """What whitening needs of the vectors that it was fitted on."""

    n: int
    #: Sum of the vectors.
    sums: np.ndarray
    variances: np.ndarray
    #: Unit eigenvectors as rows.
    components: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each vector from the mean, by dimension: whole numbers."""
        return x.astype(np.int64) * self.n - self.sums.astype(np.int64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.components.T / np.sqrt(self.variances)


def covariance(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sum and covariance of the vectors, which are centred before they are multiplied."""
    sums = vectors.added(rows, lambda x: np.append(x.sum(axis=0), len(x))[None])
    if not sums.size:
        return 0, np.zeros(0), np.zeros((0, 0))
    n, sums = int(sums[0, -1]), sums[0, :-1]
    # Centring on whole numbers keeps the products exact; what is left of the mean is under a half.
    centre = np.round(sums / n)
    rest = sums / n - centre
    return n, sums, vectors.added(rows, lambda x: (x - centre).T @ (x - centre)) / n - np.outer(rest, rest)


def fit(rows: DataFrame, k: int) -> Fit:
    """Fit at most ``k`` components on all rows of (vec_id, vector)."""
    n, sums, spread = covariance(rows)
    return Fit(n, sums, *leading_eigenpairs(spread, k), float(np.trace(spread)))


def whiten(rows: DataFrame, k: int) -> DataFrame:
    """Each row of (vec_id, vector of whole numbers) on each of at most ``k`` components.

    Columns: vec_id; component, from 1 by falling variance; n, the number of vectors;
    deviation, the exact sum over dimensions of (n * x - sum)**2, or null where a long can't
    hold it; whitened, the centred vector on the component over its standard deviation;
    explained, the component's share of the total variance; identity_error, the
    largest difference between the covariance of all whitened rows and the identity.
    """
    found = fit(rows, k)
    width = len(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors.rows_of(batch)
            if not len(x) or not width:
                continue
            away = found.deviations(x)
            # Sums of squares wrap around beyond a long; the sum of doubles shows where.
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            each = len(x) * width
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("vec_id").to_numpy(), width)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(each, found.n)), pa.array(np.repeat((away * away).sum(axis=1), width), mask=np.repeat(~fits, width)),
                pa.array(found.whiten(x).ravel()), pa.array(np.tile(found.variances / found.total_variance, len(x))),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    error = 0.0
    if width:
        # Whitened vectors are centred already; their sums only take out what rounding has left.
        moments = vectors.added(rows, lambda x: np.vstack([(y := found.whiten(x)).sum(axis=0), y.T @ y])) / found.n
        error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(width)).max())
    return rows.select("vec_id", "vector").mapInArrow(project, _COLUMNS).withColumn("identity_error", F.lit(error))
