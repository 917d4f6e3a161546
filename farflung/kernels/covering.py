"""Greedy covers of weighted points and grid cells (Charikar, Khuller, Mount and Narasimhan, 2001)."""

from bisect import bisect_left

import numpy as np

from farflung.kernels.arrays import Points
from farflung.kernels.distances import iter_distance_tiles
from farflung.kernels.selection import limit_duplicates

# Candidate ball radii for a single grid, in units of the cell size.
_BALL_RADII = np.geomspace(0.9, 6, 16)


def cover_by_boxes(
    corners: np.ndarray,
    box_indices: np.ndarray,
    cell_coords: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> tuple[list[int], int]:
    """Greedily select up to ``k`` boxes and return their indices and the total covered weight.

    Each step selects the box with the most uncovered weight and covers all cells within Chebyshev distance 3 of its
    corner. Corners are in units of the cell size. Cell ``cell_coords[i]`` has weight ``weights[i]`` and lies in box
    ``box_indices[i]``.
    """
    uncovered_weights, selected = weights.copy(), []
    while len(selected) < k and uncovered_weights.any():
        selected.append(int(np.bincount(box_indices, uncovered_weights).argmax()))
        uncovered_weights[
            np.abs(cell_coords - corners[selected[-1]]).max(axis=1) <= 3
        ] = 0
    return selected, int(
        (weights - uncovered_weights)[limit_duplicates(cell_coords, 1)].sum()
    )


def cover_by_balls(
    cells: Points, weights: np.ndarray, cell_size: float, k: int
) -> list[list[int]]:
    """Return the distinct greedy covers found across the candidate ball radii.

    Each step selects the ball with the most uncovered weight and covers only the cells inside it.
    """
    pairs = []
    for rows, columns, tile in iter_distance_tiles(
        cells.coords / cell_size, cells.coords / cell_size
    ):
        a, b = np.nonzero(tile <= _BALL_RADII[-1] ** 2)
        pairs.append((a + rows.start, b + columns.start, tile[a, b]))
    left_idx, right_idx, sq_dists = map(np.concatenate, zip(*pairs))

    def greedy_cover(radius: float) -> tuple[int, ...]:
        ball_idx = left_idx[sq_dists <= radius**2]
        cell_idx = right_idx[sq_dists <= radius**2]
        selected = []
        while len(selected) < k and len(ball_idx):
            selected.append(int(np.bincount(ball_idx, weights[cell_idx]).argmax()))
            uncovered = ~np.isin(
                cell_idx, cell_idx[ball_idx == selected[-1]], kind="table"
            )
            ball_idx = ball_idx[uncovered]
            cell_idx = cell_idx[uncovered]
        return tuple(selected)

    return [list(selected) for selected in sorted(set(map(greedy_cover, _BALL_RADII)))]


def min_radius_cover(
    sq_dists: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_outlier_weight: float,
    expansion: float,
) -> list[int]:
    """Binary search for the smallest radius whose greedy cover leaves at most ``max_outlier_weight`` uncovered.

    Returns the indices of up to ``k`` centers. ``sq_dists`` is the pairwise squared distance matrix. Each step selects
    the ball with the most uncovered weight and covers all points within ``expansion`` times the radius. With an
    expansion of 3, the greedy cover succeeds at any radius for which some k of the points form a feasible cover.
    """

    def greedy_cover(sq_radius: float) -> tuple[list[int], float]:
        in_ball = sq_dists <= sq_radius
        uncovered = weights > 0
        selected = []
        ball_weights = in_ball @ weights
        while len(selected) < k and uncovered.any():
            selected.append(int(ball_weights.argmax()))
            newly_covered = uncovered & (
                sq_dists[selected[-1]] / expansion**2 <= sq_radius
            )
            ball_weights -= in_ball[:, newly_covered] @ weights[newly_covered]
            uncovered &= ~newly_covered
        return selected, weights[uncovered].sum()

    sq_radii = np.unique(sq_dists)
    return greedy_cover(
        sq_radii[
            bisect_left(
                sq_radii,
                True,
                key=lambda sq_radius: greedy_cover(sq_radius)[1] <= max_outlier_weight,
            )
        ]
    )[0]
