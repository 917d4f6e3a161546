"""Spatial partitioning into k-d tree cells with roughly equal numbers of points.

Cell 1 is the root and covers the whole space. Splitting cell c gives cells 2c (below the split value) and 2c + 1.
"""

from collections.abc import Iterator

import numpy as np


def median_splits(
    coords: np.ndarray, cell: int, depth: int
) -> Iterator[tuple[int, int, float]]:
    """Recursively split a cell's sample at the median to the given ``depth``, yielding each ``cell, axis, value``."""
    if depth == 0 or len(coords) == 0:
        return
    sorted_coords = np.sort(coords, axis=0)
    q1_index = len(coords) // 4
    # Rank axes by interquartile range so that neither outliers nor many duplicate values determine the split axis.
    axis = int(
        np.lexsort(
            [
                sorted_coords[-1] / 2 - sorted_coords[0] / 2,
                sorted_coords[-q1_index - 1] / 2 - sorted_coords[q1_index] / 2,
            ]
        )[-1]
    )
    split_value = float(sorted_coords[len(coords) // 2, axis])
    yield cell, axis, split_value
    is_below = coords[:, axis] < split_value
    yield from median_splits(coords[is_below], 2 * cell, depth - 1)
    yield from median_splits(coords[~is_below], 2 * cell + 1, depth - 1)


def cells_within(
    split_axes: np.ndarray,
    split_values: np.ndarray,
    coords: np.ndarray,
    sq_radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf cells that may lie within squared distance ``sq_radii`` of each point, as list offsets and cells.

    ``split_axes`` and ``split_values`` define each cell's split. A negative radius matches only the point's own cell.
    """
    point_indices = np.arange(len(coords))
    cells = np.ones(len(coords), dtype=np.int32)
    for _ in range(len(split_axes).bit_length() - 1):
        axis_coords = coords[point_indices, split_axes[cells]]
        thresholds = split_values[cells]
        cells = 2 * cells + (axis_coords >= thresholds)
        crosses_split = (
            _squared_distance_across_split(axis_coords, thresholds)
            <= sq_radii[point_indices]
        )
        point_indices = np.concatenate([point_indices, point_indices[crosses_split]])
        cells = np.concatenate([cells, cells[crosses_split] ^ 1])
    order = np.argsort(point_indices, kind="stable")
    return (
        np.searchsorted(point_indices[order], np.arange(len(coords) + 1)).astype(
            np.int32
        ),
        cells[order],
    )


def squared_distance_to_boundary(
    split_axes: np.ndarray, split_values: np.ndarray, coords: np.ndarray, cell: int
) -> np.ndarray:
    """Return a lower bound on the squared distance from each point in a leaf cell to any point in another cell."""
    ancestors = cell >> np.arange(1, cell.bit_length())
    return _squared_distance_across_split(
        coords[:, split_axes[ancestors]], split_values[ancestors]
    ).min(axis=1, initial=np.inf)


def _squared_distance_across_split(
    axis_coords: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the squared distance to the opposite side of a split.

    The lower side ends just below the threshold, so duplicate points lying exactly on it need not cross the split.
    """
    return np.square(
        axis_coords
        - np.where(
            axis_coords >= thresholds, np.nextafter(thresholds, -np.inf), thresholds
        )
    )
