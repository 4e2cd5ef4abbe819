"""Leading eigenpairs of a covariance matrix via contour integration (FEAST; Polizzi, 2009).

Integrating the resolvent around an interval gives the projector onto that interval's eigenvectors.
Quadrature reduces the integral to a few complex shifted solves, and a Rayleigh-Ritz step extracts
the eigenpairs from the projected subspace. Sylvester's law of inertia counts the eigenvalues in an
interval without computing eigenvectors. The counts are used to choose the search intervals and to
verify that no eigenvalue was missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from addrforge.errors import VerificationError

QUADRATURE_NODES = 8
EIGENVALUES_PER_INTERVAL = 16

_EPSILON = np.finfo(np.float64).eps
# Start a new interval when eigenvalues drop by this factor, so that small ones stay accurate.
_INTERVAL_SPAN = 8
# Eigenvalues within this relative tolerance are never split across intervals.
_CLUSTER_TOLERANCE = 1e-6
# The subspace is sized to cover all eigenvalues within this many radii of the interval's centre.
_REACH = 2
_MAX_SWEEPS = 20


class Inertia:
    """Counts eigenvalues from the pivot signs in LDL' factorisations of the shifted matrix.

    Householder reflections first reduce the matrix to tridiagonal form, so no pivoting is needed.
    """

    def __init__(self, matrix: np.ndarray):
        order = np.argsort(-np.diag(matrix), kind="stable")
        work = matrix[np.ix_(order, order)].astype(np.float64)
        self._couplings = np.zeros(len(work))
        for row in range(1, len(work)):
            reflector = work[row:, row - 1].copy()
            self._couplings[row] = reflector @ reflector
            if self._couplings[row]:
                reflector[0] += math.copysign(
                    math.sqrt(self._couplings[row]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                product = work[row:, row:] @ reflector
                update = np.outer(
                    2 * reflector, product - (reflector @ product) * reflector
                )
                work[row:, row:] -= update + update.T
        self._diagonal = np.diag(work).copy()

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        shifts = np.asarray(shifts, np.float64)
        min_pivot = np.finfo(np.float64).tiny * max(1.0, self._couplings.max(initial=0))
        pivots = np.ones(len(shifts))
        count = np.zeros(len(shifts), np.int64)
        for entry, coupling in zip(self._diagonal, self._couplings, strict=True):
            pivots = entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            count += pivots > 0
        return count

    def between(self, low: float, high: float) -> int:
        """Count the eigenvalues in the interval (``low``, ``high``]."""
        return int(np.subtract(*self.above([low, high])))

    def locate(self, count: int, low: float, high: float) -> np.ndarray:
        """Estimate the ``count`` largest eigenvalues by bisection between two positive bounds."""
        lows = np.full(count, low)
        highs = np.full(count, high)
        ranks = np.arange(count)
        while np.any(highs > lows * (1 + _CLUSTER_TOLERANCE / 8)):
            mids = np.sqrt(lows * highs)
            is_higher = self.above(mids) > ranks
            lows = np.where(is_higher, mids, lows)
            highs = np.where(is_higher, highs, mids)
        return highs


def _search_intervals(
    estimates: np.ndarray, count: int, cutoff: float
) -> Iterator[tuple[float, float]]:
    """Yield descending intervals covering the top ``count`` estimates, ending in spectral gaps."""
    start = 0
    while start < min(count, len(estimates)):
        stop = start + 1
        while stop < len(estimates):
            has_capacity = stop < min(count, start + EIGENVALUES_PER_INTERVAL)
            is_tied = estimates[stop] * (1 + _CLUSTER_TOLERANCE) > estimates[stop - 1]
            if not (
                is_tied
                or has_capacity
                and estimates[stop] * _INTERVAL_SPAN > estimates[start]
            ):
                break
            stop += 1
        previous = estimates[start - 1] if start else math.inf
        min_low = (
            (estimates[stop - 1] + estimates[stop]) / 2
            if stop < len(estimates)
            else cutoff
        )
        margin = (
            max(estimates[start] - estimates[stop - 1], estimates[stop - 1] / 16) / 16
        )
        high = min(estimates[start] + margin, (estimates[start] + previous) / 2)
        yield max(estimates[stop - 1] - margin, min_low), high
        start = stop


def project(
    matrix: np.ndarray, basis: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Project each column of ``basis`` onto the interval's eigenvectors using Gauss quadrature.

    Only the upper half of the circular contour is evaluated, as the lower half is its conjugate.
    """
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    offsets = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + nodes))
    shifted = (high + low) / 2 * np.eye(len(matrix)) - matrix
    solutions = (
        np.linalg.solve(shifted + z * np.eye(len(matrix)), basis) * z for z in offsets
    )
    return sum(
        weight / 2 * x.real for weight, x in zip(weights, solutions, strict=True)
    )


def eigenpairs_between(
    matrix: np.ndarray, inertia: Inertia, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenvalues (descending) and their unit eigenvectors as columns."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    expected = inertia.between(low, high)
    subspace_dim = inertia.between(centre - _REACH * radius, centre + _REACH * radius)
    basis = np.random.default_rng(0).standard_normal((len(matrix), subspace_dim))
    prev_residual = math.inf
    for _ in range(_MAX_SWEEPS):
        basis = np.linalg.qr(project(matrix, basis, low, high)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        in_interval = np.flatnonzero((low < values) & (values <= high))[::-1]
        values = values[in_interval]
        vectors = basis[:, in_interval]
        residual = np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max(
            initial=0
        )
        converged = (
            prev_residual / 2
            <= residual
            <= 8 * len(matrix) * _EPSILON * np.trace(matrix)
        )
        if converged and len(values) == expected:
            return values, vectors
        prev_residual = residual
    raise VerificationError(
        f"the {expected} eigenvalues between {low} and {high} did not converge"
    )


def leading_eigenpairs(
    matrix: np.ndarray, count: int, cutoff: float = 16 * _EPSILON
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` eigenvalues (descending) and their unit eigenvectors as columns.

    Eigenvalues below ``cutoff`` times the trace are omitted; the default omits those that are
    numerically zero. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    trace = np.trace(matrix)
    if trace <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / trace
    inertia = Inertia(scaled)
    estimates = inertia.locate(inertia.above([cutoff])[0], cutoff, 2.0)
    intervals = _search_intervals(estimates, count, cutoff)
    eigenpairs = [eigenpairs_between(scaled, inertia, *bounds) for bounds in intervals]
    values, vectors = (
        np.concatenate(parts, axis=-1)[..., :count] for parts in zip(*eigenpairs)
    )
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values * trace, vectors * signs
