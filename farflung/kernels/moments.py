"""Moments of concentric shells around pivots, used to bound the mean distance from any point to each shell.

Let X be the squared distance from a fixed point to a random point of a shell, and t the square root of its mean. Then

    sqrt(X) = (t + X / t) / 2 - (X - t ** 2) ** 2 / (2 t (t + sqrt(X)) ** 2),

so the mean distance is t minus a term bounded by the variance of X and the range of sqrt(X). X is linear in the
lifted point (x, |x| ** 2, 1), so its mean and variance follow from the summed outer products of the lifted points.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from farflung.kernels.arrays import row_slices
from farflung.kernels.distances import squared_distance_matrix
from farflung.kernels.pivots import nearest_pivot

# Shells bucket points by squared distance to their pivot, at powers of two. The outermost shell is unbounded.
_SQUARED_RADII = np.append(2.0 ** np.arange(-10, 9), np.inf)
SHELLS_PER_PIVOT = len(_SQUARED_RADII)

# Conservative relative rounding error bounds for sums (relative to the sum of absolute terms) and for distances.
_SUM_TOLERANCE = 1e-9
_DISTANCE_TOLERANCE = 1e-7
_MIN_ERROR_BOUND = 1e-30


def moment_count(dim: int) -> int:
    """Return the number of moments per shell, which is the size of the outer product's upper triangle."""
    return (dim + 2) * (dim + 3) // 2


def shell_moments(
    coords: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return the id and moments of each non-empty shell. Partial moments of a shell can be merged by summing."""
    cell_ids, sq_dists = nearest_pivot(coords, pivots)
    shell_ids = cell_ids * SHELLS_PER_PIVOT + np.searchsorted(_SQUARED_RADII, sq_dists)
    order = np.argsort(shell_ids, kind="stable")
    triu_idx = np.triu_indices(coords.shape[1] + 2)
    lifted = np.column_stack(
        [coords, np.einsum("ij,ij->i", coords, coords), np.ones(len(coords))]
    )
    unique_ids, offsets = np.unique(shell_ids[order], return_index=True)
    return zip(
        unique_ids.tolist(),
        (
            (members.T @ members)[triu_idx]
            for members in np.split(lifted[order], offsets[1:])
        ),
    )


@dataclass(frozen=True)
class Shells:
    """The ids (``numbers``) and summed ``moments`` of the non-empty shells around ``pivots``."""

    pivots: np.ndarray
    numbers: np.ndarray
    moments: np.ndarray

    def summed_distances(self, coords: np.ndarray) -> np.ndarray:
        """Return lower (row 0) and upper (row 1) bounds on each point's total distance to all points in the shells."""
        mean_moments = self.moments / self.moments[:, -1:]
        slices = row_slices(len(coords), max(mean_moments.shape))
        return np.hstack(
            [
                self._mean_distances(coords[rows], mean_moments) @ self.moments[:, -1]
                for rows in slices
            ]
        )

    def _mean_distances(
        self, coords: np.ndarray, mean_moments: np.ndarray
    ) -> np.ndarray:
        i, j = np.triu_indices(coords.shape[1] + 2)
        sq_norms = np.einsum("ij,ij->i", coords, coords)[:, None]
        coeffs = np.hstack([-2 * coords, np.ones_like(sq_norms), sq_norms])
        first_moment = coeffs @ mean_moments[:, j == j[-1]].T
        second_moment = (
            coeffs[:, i] * coeffs[:, j] * np.where(i == j, 1, 2)
        ) @ mean_moments.T
        mean_error = (
            _SUM_TOLERANCE * (sq_norms + mean_moments[:, -2]) + _MIN_ERROR_BOUND
        )
        variance_error = (
            32 * _SUM_TOLERANCE * (sq_norms * sq_norms + mean_moments[:, -3])
        )
        mean = np.maximum(first_moment, 0) + mean_error
        t = np.sqrt(mean)
        variance = second_moment - 2 * mean * first_moment + mean * mean

        cell_ids, radius_idx = np.divmod(self.numbers, SHELLS_PER_PIVOT)
        pivot_dists = np.sqrt(squared_distance_matrix(coords, self.pivots))[:, cell_ids]
        margin = (
            np.sqrt(_SQUARED_RADII[radius_idx]) * (1 + _DISTANCE_TOLERANCE)
            + pivot_dists * _DISTANCE_TOLERANCE
        )
        min_dists = np.maximum(pivot_dists - margin, 0)
        max_dists = pivot_dists + margin
        lower = (
            t
            - mean_error / t
            - (variance + variance_error) / (2 * t * (t + min_dists) ** 2)
        )
        upper = t - np.maximum(variance - variance_error, 0) / (
            2 * t * (t + max_dists) ** 2
        )
        return np.stack([np.maximum(lower, min_dists), upper])
