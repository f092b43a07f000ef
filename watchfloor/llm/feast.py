"""FEAST contour-integration solver for the leading eigenpairs of a covariance matrix (Polizzi, "Density-matrix-based
algorithm for solving eigenvalue problems", 2009).

Integrating the resolvent around a circle projects onto the eigenvectors whose eigenvalues lie inside it. Quadrature
reduces the integral to a few complex shifted solves, and a Rayleigh-Ritz step extracts the eigenpairs from the
projected subspace. Inertia counts are used to slice the spectrum into intervals, size each subspace, and verify that
all eigenvalues in an interval were found. The intervals are independent, so each runs as one Spark task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from watchfloor.llm.arrays import Ragged
from watchfloor.llm.batches import broadcast

EPSILON = np.finfo(np.float64).eps

# Quadrature nodes on the upper half of a circle. Those on the lower half are their conjugates and need no solves.
QUADRATURE_NODES = 16

# Subspaces are sized for all eigenvalues within this many radii. Each iteration damps the rest at least 200,000-fold.
_REACH = 1.5
_MAX_ITERATIONS = 12

# Minimum spectral gap at an interval boundary, relative to the matrix norm. Keeps vectors orthogonal across intervals.
_MIN_GAP = 1e-7


class MissingEigenvaluesError(ArithmeticError):
    """Raised when an interval yields fewer eigenpairs than its inertia count."""


@dataclass(frozen=True)
class SpectralInterval:
    """An interval containing ``count`` eigenvalues. ``subspace`` is the dimension of its search subspace."""

    low: float
    high: float
    count: int
    subspace: int


class InertiaCounter:
    """Counts a symmetric matrix's eigenvalues below a shift by counting negative pivots (Sylvester's law of inertia).

    The matrix is first tridiagonalized with Householder reflections, so each count takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        self._diagonal = []
        self._couplings = [0.0]
        submatrix = matrix.copy()
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(np.linalg.norm(reflector))
            if self._couplings[-1] > EPSILON**2:
                reflector[0] += np.copysign(self._couplings[-1], reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = 2 * (submatrix @ reflector)
                update_vectors = np.stack(
                    [reflector, product - (reflector @ product) * reflector]
                )
                submatrix -= update_vectors.T @ update_vectors[::-1].copy()

    def below(self, shifts: np.ndarray) -> np.ndarray:
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diagonal, off_diagonal in zip(self._diagonal, self._couplings):
            pivots = diagonal - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < EPSILON**2] = EPSILON**2
            counts += pivots < 0
        return counts

    def between(self, low: float, high: float) -> int:
        return int(np.diff(self.below(np.array([low, high])))[0])


def compute_leading_eigenpairs(
    spark: SparkSession,
    covariance: np.ndarray,
    n_eigenpairs: int,
    noise_floor: float = 0.0,
    per_interval: int = 8,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_eigenpairs`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Eigenvalues that are at most ``noise_floor`` or numerically
    zero are omitted.
    """
    size = len(covariance)
    scale = np.linalg.norm(covariance)
    if scale <= noise_floor:
        return np.empty(0), np.empty((0, size))
    matrix = covariance / scale
    intervals = slice_spectrum(
        InertiaCounter(matrix),
        max(noise_floor / scale, 16 * _residual_tolerance(size)),
        n_eigenpairs,
        per_interval,
    )
    broadcast_matrix = broadcast(spark, matrix)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = find_eigenpairs_in_interval(
                broadcast_matrix.value, intervals[interval_id]
            )
            yield pa.record_batch(
                {"value": values, "vector": Ragged.from_rows(vectors).to_binary()}
            )

    tasks = spark.range(0, len(intervals), 1, max(len(intervals), 1))
    pairs = (
        tasks.mapInArrow(solve_intervals, "value double, vector binary")
        .toArrow()
        .sort_by([("value", "descending")])[:n_eigenpairs]
    )
    broadcast_matrix.destroy()
    return scale * pairs["value"].to_numpy(), Ragged.from_binary(
        pairs["vector"], "f8"
    ).values.reshape(len(pairs), size)


def slice_spectrum(
    inertia: InertiaCounter, lower_bound: float, n_eigenvalues: int, per_interval: int
) -> list[SpectralInterval]:
    """Return intervals covering the ``n_eigenvalues`` largest eigenvalues above ``lower_bound``.

    The matrix norm must be at most one. An interval is split while it contains more than ``per_interval`` eigenvalues
    or spans more than a factor of two. A cluster without a wide enough gap is not split.
    """
    intervals, pending = [], [(lower_bound, 2.0)]
    while pending and n_eigenvalues > 0:
        low, high = pending.pop()
        count = inertia.between(low, high)
        if count == 0:
            continue
        split_point = (
            _find_split_point(inertia, low, high, count)
            if count > per_interval or high > 2 * low
            else None
        )
        if split_point is None:
            margin = (_REACH - 1) * (high - low) / 2
            intervals.append(
                SpectralInterval(
                    low, high, count, inertia.between(low - margin, high + margin)
                )
            )
            n_eigenvalues -= count
        else:
            pending += [(low, split_point), (split_point, high)]
    return intervals


def apply_spectral_projector(
    matrix: np.ndarray, low: float, high: float, block: np.ndarray
) -> np.ndarray:
    """Project the columns of ``block`` onto the eigenspace for ``[low, high]``, using the trapezoid rule."""
    node_offsets = (
        (high - low)
        / 2
        * np.exp(1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES)
    )
    center = (low + high) / 2
    identity = np.eye(len(matrix))
    return (
        sum(
            (
                offset * np.linalg.solve((center + offset) * identity - matrix, block)
            ).real
            for offset in node_offsets
        )
        / QUADRATURE_NODES
    )


def find_eigenpairs_in_interval(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenvalues in ascending order, and their eigenvectors as rows.

    Stops once all of them have converged in two consecutive iterations.
    """
    tolerance = _residual_tolerance(len(matrix))
    was_complete = False
    basis = np.random.default_rng(0).normal(size=(len(matrix), interval.subspace))
    for _ in range(_MAX_ITERATIONS):
        subspace, _ = np.linalg.qr(
            apply_spectral_projector(matrix, interval.low, interval.high, basis)
        )
        values, rotation = np.linalg.eigh(subspace.T @ matrix @ subspace)
        basis = subspace @ rotation
        # Eigenvectors from both sides of the interval can mix into a spurious Ritz value; the residual rejects it.
        converged = np.linalg.norm(matrix @ basis - basis * values, axis=0) <= tolerance
        found = np.flatnonzero(
            converged & (values >= interval.low - tolerance) & (values <= interval.high)
        )
        if was_complete and len(found) >= interval.count:
            selected = found[-interval.count :]
            vectors = basis[:, selected].T
            largest = np.take_along_axis(
                vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
            )
            return values[selected], vectors * np.sign(largest)
        was_complete = len(found) >= interval.count
    raise MissingEigenvaluesError(
        f"only {len(found)} eigenvalues converged in {interval}"
    )


def _find_split_point(
    inertia: InertiaCounter, low: float, high: float, count: int
) -> float | None:
    """Return a point in a spectral gap near the interval's geometric midpoint, or None if no gap is wide enough."""
    grid = np.geomspace(low, high, 2 * count + 4)
    empty_cells = np.flatnonzero(
        (np.diff(inertia.below(grid)) == 0) & (np.diff(grid) >= _MIN_GAP)
    )
    if not len(empty_cells):
        return None
    cell = empty_cells[np.argmin(np.abs(empty_cells - count - 1))]
    return float(grid[cell] + grid[cell + 1]) / 2


def _residual_tolerance(size: int) -> float:
    """Return the largest residual attributable to rounding error."""
    return (size + 32) * EPSILON
