"""Mergeable summaries (coresets) of point blocks. Summarizing a union of summaries gives a summary of the full set.

Each function takes coordinates in id order and returns the ascending indices of the points to keep.
"""

from bisect import bisect_left

import numpy as np

from farflung.kernels.arrays import Points
from farflung.kernels.distances import find_best_matches
from farflung.kernels.selection import limit_duplicates

# Fraction of the data's extent. A point farther than this from every hull vertex cannot tie with one through rounding.
_TIE_MARGIN = 2e-7
_DIRECTIONS = 32
# Base-2 exponents of the cell size, from cells that separate all doubles to a single cell that contains them all.
_GRID_LEVELS = range(-1075, 1028)


def convex_layers(coords: np.ndarray, n_picks: int, extent: float) -> np.ndarray:
    """Return all points that can be among the first ``n_picks`` in farthest-pair selection over any superset.

    The farthest point from any location is a convex hull vertex, and each pick exposes at most one more convex
    layer. ``extent`` is the largest coordinate range in the full dataset. Above two dimensions, only excess
    duplicates are dropped.
    """
    if len(coords) <= 8 * n_picks:
        return np.arange(len(coords))
    extent = max(extent, np.ptp(coords, axis=0).max())
    if coords.shape[1] > 2 or not 1e-100 < extent < 1e100:
        return limit_duplicates(coords, n_picks + 1)
    coords_2d = np.pad(coords, [(0, 0), (0, 2 - coords.shape[1])])
    layers = [np.arange(n_picks + 1)]
    remaining = np.arange(len(coords))
    while len(remaining) and len(layers) < n_picks:
        on_hull = _near_hull_vertices(coords_2d[remaining], _TIE_MARGIN * extent)
        layers.append(remaining[on_hull])
        remaining = remaining[~on_hull]
    selected = np.unique(np.concatenate(layers))
    return selected[limit_duplicates(coords[selected], n_picks + 1)]


def _near_hull_vertices(coords_2d: np.ndarray, margin: float) -> np.ndarray:
    """Return a mask of the points within ``margin`` of a convex hull vertex."""
    points = Points(np.arange(len(coords_2d)), coords_2d)
    vertices = points[_hull_vertices(*coords_2d.T.copy())]
    # Prefilter on the x coordinate, which eliminates nearly all points.
    vertex_xs = np.append(np.sort(vertices.coords[:, 0]), np.inf)
    candidates = points[
        vertex_xs[np.searchsorted(vertex_xs, coords_2d[:, 0] - margin)]
        <= coords_2d[:, 0] + margin
    ]
    is_near = np.zeros(len(coords_2d), dtype=bool)
    is_near[candidates.ids] = find_best_matches(candidates, vertices)[1] <= margin**2
    return is_near


def _hull_vertices(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Find the hull vertex indices with Quickhull: split each edge at its farthest outside point until none remain."""
    leftmost = np.flatnonzero(x == x.min())
    rightmost = np.flatnonzero(x == x.max())
    vertices = [
        leftmost[y[leftmost].argmin()],
        rightmost[y[rightmost].argmax()],
        y.argmin(),
        y.argmax(),
    ]
    all_indices = np.arange(len(x))
    edges = [
        (vertices[0], vertices[1], all_indices),
        (vertices[1], vertices[0], all_indices),
    ]
    while edges:
        a, b, outside = edges.pop()
        cross = (x[outside] - x[a]) * (y[b] - y[a]) - (y[outside] - y[a]) * (
            x[b] - x[a]
        )
        if cross.max() > 0:
            vertex = outside[cross.argmax()]
            outside = outside[cross > 0]
            vertices.append(vertex)
            edges += [(a, vertex, outside), (vertex, b, outside)]
    return vertices


def extreme_points(coords: np.ndarray, depth: int) -> np.ndarray:
    """Return the ``depth`` most extreme points along each of a fixed set of directions."""
    if len(coords) <= depth:
        return np.arange(len(coords))
    selected = []
    for direction in _projection_directions(coords.shape[1]):
        projection = coords @ direction
        lowest = np.flatnonzero(
            projection <= np.partition(projection, depth - 1)[depth - 1]
        )
        selected.append(lowest[np.argsort(projection[lowest], kind="stable")[:depth]])
    return np.unique(np.concatenate(selected))


def max_extreme_points(dim: int, depth: int) -> int:
    """Return the maximum number of points that :func:`extreme_points` can select."""
    return len(_projection_directions(dim)) * depth


def _projection_directions(dim: int) -> np.ndarray:
    """Return evenly spaced directions in 2D; otherwise the axes and seeded random vectors, with both signs."""
    if dim == 2:
        angles = np.arange(_DIRECTIONS) * 2 * np.pi / _DIRECTIONS
        return np.column_stack([np.cos(angles), np.sin(angles)])
    vectors = np.vstack(
        [np.eye(dim), np.random.default_rng(dim).normal(size=(_DIRECTIONS, dim))]
    )
    return np.vstack([vectors, -vectors])


def grid_sample(coords: np.ndarray, capacity: int) -> np.ndarray:
    """Return the first point in each cell of the finest nested grid with at most ``capacity`` occupied cells.

    Each step doubles the cell size along one axis. Because the grids are nested, a point stays within one cell of its
    representative no matter how often samples are merged and resampled.
    """
    selected = limit_duplicates(coords, 1)
    dim = coords.shape[1]
    if len(selected) <= capacity:
        return selected

    def first_per_cell(indices: np.ndarray, step: int) -> np.ndarray:
        level = (step + np.arange(dim)) // dim
        # Offsetting alternate levels by a third keeps the grids nested, with no cell boundary common to all levels.
        cells = np.floor(
            np.ldexp(coords[indices], -level) + np.where(level % 2, -1 / 3, 1 / 3)
        )
        return indices[
            limit_duplicates(np.where(np.isinf(cells), coords[indices], cells), 1)
        ]

    steps = range(_GRID_LEVELS.start * dim, _GRID_LEVELS.stop * dim)
    subset = selected[: 2 * capacity]
    step = steps[
        bisect_left(
            steps,
            True,
            key=lambda candidate: len(first_per_cell(subset, candidate)) <= capacity,
        )
    ]
    while len(selected) > capacity:
        selected, step = first_per_cell(selected, step), step + 1
    return selected
