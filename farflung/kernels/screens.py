"""Approximate distances between two blocks with error bounds, used to prefilter pairs before exact computation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from farflung.kernels.arrays import row_slices
from farflung.kernels.distances import RELATIVE_TOLERANCE, squared_distance_matrix

_CENTER_SAMPLE = 64
# The range of squared norms that is safe in float32, and an upper bound on values lost to float32 underflow.
_SMALLEST = 1e-20
_LARGEST = 1e30
_UNDERFLOW = 1e-30
_MAX_TOLERANCE = 0.01


@dataclass(frozen=True)
class ApproxDistanceTile:
    """Approximate squared distances (``rough``) from the points indexed by ``rows`` to those indexed by ``columns``.

    Each entry's error is less than its row's absolute ``error`` plus ``tolerance`` times its true value.
    """

    rows: np.ndarray
    columns: np.ndarray
    rough: np.ndarray
    error: np.ndarray
    tolerance: float

    def maybe_within(
        self, sq_radius: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``rough`` of all pairs that may be within their row's squared radius."""
        with np.errstate(over="ignore"):
            thresholds = (sq_radius * (1 + self.tolerance) + self.error).astype(
                self.rough.dtype
            )
        return np.divmod(
            np.flatnonzero(self.rough <= thresholds[:, None]), len(self.columns)
        )

    def at_most(self, row_idx: np.ndarray, column_idx: np.ndarray) -> np.ndarray:
        """Return upper bounds on the squared distances at the given indices into ``rough``."""
        return (self.rough[row_idx, column_idx] + self.error[row_idx]) / (
            1 - self.tolerance
        )

    def enclosing(self, k: int) -> np.ndarray:
        """Return an upper bound on each row's ``k``-th smallest squared distance."""
        kth_smallest = (
            self.rough.min(axis=1)
            if k == 1
            else np.partition(self.rough, k - 1, axis=1)[:, k - 1]
        )
        return (kth_smallest + self.error) / (1 - self.tolerance)


def iter_approx_distance_tiles(
    a: np.ndarray, b: np.ndarray, sq_radius: np.ndarray | float
) -> Iterator[ApproxDistanceTile]:
    """Yield cache-sized tiles covering every pair within ``sq_radius``, which is a scalar or a value per row of ``a``.

    Each row appears in at most one tile. By the triangle inequality, a point far from the center of ``b`` can only be
    near the outermost points of ``b``, so it is compared against only those.
    """
    if not len(a) or not len(b):
        return
    sample = b[:: len(b) // _CENTER_SAMPLE + 1]
    center = np.partition(sample, len(sample) // 2, axis=0)[len(sample) // 2]
    x, y = a - center, b - center
    x_norm = np.einsum("ij,ij->i", x, x)
    y_norm = np.einsum("ij,ij->i", y, y)
    # The product's error is under dim + 5 unit roundoffs times (|x| + |y|)^2, which is at most 5 |x|^2 + 5 |x - y|^2.
    tolerance = 5 * (a.shape[1] + 8) * 2.0**-24
    if (
        not _SMALLEST < x_norm.max() + y_norm.max() < _LARGEST
        or tolerance > _MAX_TOLERANCE
    ):
        for rows in (
            np.arange(*batch.indices(len(a))) for batch in row_slices(len(a), len(b))
        ):
            yield ApproxDistanceTile(
                rows,
                np.arange(len(b)),
                squared_distance_matrix(a[rows], b),
                np.zeros(len(rows)),
                2 * RELATIVE_TOLERANCE,
            )
        return

    by_norm_desc = np.argsort(-y_norm)
    min_norms = np.sqrt(x_norm) * (1 - RELATIVE_TOLERANCE) - np.sqrt(
        sq_radius + _UNDERFLOW
    ) * (1 + RELATIVE_TOLERANCE)
    candidate_counts = np.searchsorted(
        -np.sqrt(y_norm[by_norm_desc]), -min_norms, side="right"
    )
    pending = np.argsort(-candidate_counts)[: np.count_nonzero(candidate_counts)]
    left = _augment_coords(x, x_norm, 1)
    right = _augment_coords(-2 * y, 1, y_norm)[by_norm_desc]
    while len(pending):
        n_columns = candidate_counts[pending[0]]
        rows = pending[next(row_slices(len(pending), n_columns))]
        error = tolerance * x_norm[rows] + _UNDERFLOW
        yield ApproxDistanceTile(
            rows,
            by_norm_desc[:n_columns],
            left[rows] @ right[:n_columns].T,
            error,
            tolerance,
        )
        pending = pending[len(rows) :]


def _augment_coords(
    coords: np.ndarray, first_column: np.ndarray | int, second_column: np.ndarray | int
) -> np.ndarray:
    """Return the coordinates as float32 with two extra columns appended."""
    augmented = np.empty((len(coords), coords.shape[1] + 2), np.float32)
    augmented[:, :-2], augmented[:, -2], augmented[:, -1] = (
        coords,
        first_column,
        second_column,
    )
    return augmented
