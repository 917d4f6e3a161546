"""Voronoi partitioning in any number of dimensions: each point is assigned to the cell of its nearest pivot."""

import math
from dataclasses import dataclass

import numpy as np

from farflung.kernels.arrays import Points, row_slices
from farflung.kernels.distances import squared, squared_distance_matrix

SAMPLE_PER_PIVOT = 32

_KMEANS_ITERATIONS = 5
# Ignore the low-order bits of distances when ranking pivots, since they depend on how rows were batched.
_IGNORED_BITS = 24
# Relative tolerance, set well above the error from ignoring those bits.
_TOLERANCE = 1e-7
# Squared distances above this value may have overflowed.
_MAX_MAGNITUDE = 1e300


@dataclass(frozen=True)
class Cells:
    """Non-empty Voronoi cells with their pivots, bounding radii and total weights. Pivot ids serve as cell ids."""

    pivots: Points
    radii: np.ndarray
    weights: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Cells":
        return Cells(self.pivots[index], self.radii[index], self.weights[index])

    def survey(self, coords: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sort keys for the pivot distances, and lower and upper bounds on the distance to any point of a cell.

        Each array has shape (n_rows, n_cells). The bounds hold because a cell lies within a ball around its pivot and
        on its own side of the hyperplane bisecting that pivot and any other.
        """
        pivots = self.pivots.coords
        sq_dists = squared_distance_matrix(coords, self.pivots.coords)
        sort_keys = _quantize_distances(sq_dists)
        nearest_cells, inverse = np.unique(
            sort_keys.argmin(axis=1), return_inverse=True
        )
        nearest_sq_dists = sq_dists[
            np.arange(len(coords)), nearest_cells[inverse], None
        ]
        with np.errstate(all="ignore"):
            sq_dist_diffs = (
                sq_dists - nearest_sq_dists - _TOLERANCE * (sq_dists + self.radii**2)
            )
            plane_bounds = sq_dist_diffs / (
                2
                * np.sqrt(squared_distance_matrix(pivots[nearest_cells], pivots))[
                    inverse
                ]
                + 1e-150
            )
            ball_bounds = np.sqrt(np.minimum(sq_dists, _MAX_MAGNITUDE)) * (
                1 - _TOLERANCE
            ) - self.radii * (1 + _TOLERANCE)
            lower_bounds = np.fmax(
                np.fmax(plane_bounds, ball_bounds) * (1 - _TOLERANCE) - 1e-150, 0
            )
        return (
            sort_keys,
            lower_bounds,
            (np.sqrt(sq_dists) + self.radii) * (1 + _TOLERANCE) + 1e-150,
        )

    def enclosed(self, cell_idx: int, radius: float) -> np.ndarray:
        """Return a mask of the cells entirely within ``radius`` of every point in cell ``cell_idx``.

        The result is symmetric for any two cells.
        """
        pivot_dists = np.sqrt(squared(self.pivots.coords[cell_idx], self.pivots.coords))
        return (pivot_dists + (self.radii + self.radii[cell_idx])) * (
            1 + _TOLERANCE
        ) + 1e-150 <= radius

    def touched(
        self, coords: np.ndarray, pivot: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return an (n_rows, n_cells) mask of the cells that may intersect the ball around each point.

        The points must be assigned to ``pivot``. Every point of a cell is at least half as far from ``pivot`` as the
        cell's own pivot is, so points near ``pivot`` are checked against only the few nearest cells, and only distant
        points against many.
        """
        half_dists = (
            np.sqrt(np.minimum(squared(pivot, self.pivots.coords), _MAX_MAGNITUDE)) / 2
        )
        search_radii = (np.sqrt(squared(coords, pivot)) + radius) * (
            1 + _TOLERANCE
        ) + 1e-150
        cell_order = np.argsort(half_dists)
        candidate_counts = np.searchsorted(
            half_dists[cell_order], search_radii, side="right"
        )
        pending = np.flatnonzero(candidate_counts)
        may_intersect = np.zeros((len(coords), len(cell_order)), bool)
        while len(pending):
            columns = cell_order[: candidate_counts[pending].max()]
            in_group = 2 * candidate_counts[pending] > len(columns)
            rows = pending[in_group]
            pending = pending[~in_group]
            candidate_cells = self[columns]
            for batch in row_slices(len(rows), len(columns)):
                _, lower_bounds, _ = candidate_cells.survey(coords[rows[batch]])
                may_intersect[np.ix_(rows[batch], columns)] = lower_bounds <= radius
        return may_intersect


def optimal_cell_count(n_points: int) -> int:
    """Return the cell count that roughly balances the cost of ranking pivots against probing a few cells."""
    return math.isqrt(n_points) // 2 + 1


def nearest_pivot(
    coords: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and approximate squared distance to each row's nearest pivot."""
    pivot_idx = np.empty(len(coords), np.int32)
    sq_dists = np.empty(len(coords))
    for rows in row_slices(len(coords), len(pivots)):
        matrix = squared_distance_matrix(coords[rows], pivots)
        pivot_idx[rows] = _quantize_distances(matrix).argmin(axis=1)
        sq_dists[rows] = matrix[np.arange(len(matrix)), pivot_idx[rows]]
    return pivot_idx, sq_dists


def fit_kmeans(coords: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit k-means to a sample using k-means++ initialization and return up to ``n_clusters`` centroids."""
    rng = np.random.default_rng(0)
    seeds = []
    sq_dists = np.full(len(coords), _MAX_MAGNITUDE)
    while len(seeds) < n_clusters and sq_dists.any():
        seeds.append(rng.choice(len(coords), p=sq_dists / sq_dists.sum()))
        offsets = coords - coords[seeds[-1]]
        sq_dists = np.minimum(sq_dists, np.einsum("ij,ij->i", offsets, offsets))
    centroids = coords[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels, sizes = np.unique(
            nearest_pivot(coords, centroids)[0], return_inverse=True, return_counts=True
        )
        centroids = np.nan_to_num(
            np.column_stack(
                [np.bincount(labels, column / sizes[labels]) for column in coords.T]
            )
        )
    return centroids


def partition_by_proximity(
    coords: np.ndarray, weights: np.ndarray, capacity: float
) -> list[np.ndarray]:
    """Partition row indices into groups of nearby points, each weighing at most ``capacity`` or holding one row."""
    groups, stack = [], [np.arange(len(coords))]
    while stack:
        group = stack.pop()
        if len(group) == 1 or weights[group].sum() <= capacity:
            groups.append(group)
            continue
        sq_dists = np.minimum(
            squared_distance_matrix(coords[group], fit_kmeans(coords[group], 2)),
            _MAX_MAGNITUDE,
        )
        margins = sq_dists[:, 0] - sq_dists[:, -1]
        min_size = math.ceil(len(group) / 4)
        split_idx = np.clip(
            np.count_nonzero(margins < 0), min_size, len(group) - min_size
        )
        stack += np.split(group[np.argsort(margins, kind="stable")], [split_idx])
    return groups


def _quantize_distances(matrix: np.ndarray) -> np.ndarray:
    return (matrix.view(np.int64) + (1 << _IGNORED_BITS - 1)) >> _IGNORED_BITS
