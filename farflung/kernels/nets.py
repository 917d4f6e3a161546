"""Greedy r-nets within a block, for one or several radii at once.

A set of radii is encoded as a bitmask in which bit i represents the i-th smallest radius.
"""

import numpy as np

from farflung.kernels.arrays import Points, row_slices
from farflung.kernels.distances import squared
from farflung.kernels.neighbors import pairs_within, sum_neighbor_weights

_POINT_BATCH_SIZE = 128


def extend_nets(
    coords: np.ndarray, sq_radii: np.ndarray, centers: np.ndarray, masks: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the indices of the new centers and, for each, a bitmask of the radii for which it is a center.

    ``sq_radii`` must be ascending. For each radius, points are processed in order, and a point becomes a center unless
    it is within that radius of an earlier new center or of one of ``centers`` with that radius set in ``masks``.
    """

    def coverage_mask(sq_dists: np.ndarray) -> np.ndarray:
        return -1 << np.searchsorted(sq_radii, sq_dists)

    uncovered = np.full(len(coords), (1 << len(sq_radii)) - 1)
    nearby_idx = np.flatnonzero(
        squared(centers, centers.clip(coords.min(axis=0), coords.max(axis=0)))
        <= sq_radii[-1]
    )
    for batch in (
        nearby_idx[rows] for rows in row_slices(len(nearby_idx), len(coords))
    ):
        uncovered &= ~np.bitwise_or.reduce(
            masks[batch, None] & coverage_mask(squared(centers[batch, None], coords))
        )
    remaining = np.flatnonzero(uncovered)
    new_indices = []
    new_masks = []
    while len(remaining):
        new_indices.append(int(remaining[0]))
        new_masks.append(int(uncovered[remaining[0]]))
        uncovered[remaining] &= ~(
            new_masks[-1]
            & coverage_mask(squared(coords[remaining], coords[remaining[0]]))
        )
        remaining = remaining[uncovered[remaining] > 0]
    return new_indices, new_masks


def greedy_net(coords: np.ndarray, sq_radius: float) -> np.ndarray:
    """Select points in order, skipping any within ``sq_radius`` of one already selected, and return their indices."""
    selected = np.empty(0, np.intp)
    for start in range(0, len(coords), _POINT_BATCH_SIZE):
        rows = np.arange(start, min(start + _POINT_BATCH_SIZE, len(coords)))
        rows = rows[
            sum_neighbor_weights(
                coords[rows], coords[selected], np.ones_like(selected), sq_radius
            )
            == 0
        ]
        separated = squared(coords[rows, None], coords[rows]) > sq_radius
        uncovered = np.ones(len(rows), bool)
        for row in range(len(rows)):
            if uncovered[row]:
                uncovered[row + 1 :] &= separated[row, row + 1 :]
        selected = np.append(selected, rows[uncovered])
    return selected


def has_earlier_neighbor(
    queries: Points, targets: Points, sq_radius: float
) -> np.ndarray:
    """Return a mask of the queries that have a target with a smaller id within ``sq_radius``."""
    has_neighbor = np.zeros(len(queries), bool)
    for rows, columns in pairs_within(queries.coords, targets.coords, sq_radius):
        has_neighbor[rows[targets.ids[columns] < queries.ids[rows]]] = True
    return has_neighbor
