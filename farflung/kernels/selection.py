"""Diverse point selection within a block. Points are sorted by id, so ties are broken by smallest id."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from farflung.kernels.arrays import Points
from farflung.kernels.distances import RELATIVE_TOLERANCE, iter_distance_tiles, squared


class ShortlistCutoff(NamedTuple):
    """The boundary of a shortlist ordered by squared distance (``gap``) descending, then by id.

    Every point ranked before the cutoff is in the shortlist.
    """

    gap: float
    id: int

    def admits(self, sq_dists: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the points ranked at or before the cutoff."""
        return (sq_dists > self.gap) | ((sq_dists == self.gap) & (ids <= self.id))


def farthest_first(
    points: Points, sq_dists: np.ndarray, cutoff: ShortlistCutoff | None = None
) -> Iterator[tuple[int, float]]:
    """Yield the index and squared distance of each center in a farthest-first traversal, until all distances are 0.

    ``sq_dists`` holds each point's squared distance to its nearest center, or infinity if there are no centers yet.
    If the points are a shortlist ending at ``cutoff``, stop as soon as an excluded point might be farther.
    """
    coords = np.asfortranarray(points.coords)
    while len(points):
        best_idx = int(sq_dists.argmax())
        sq_dist = float(sq_dists[best_idx])
        if sq_dist == 0 or (
            cutoff is not None
            and not cutoff.admits(sq_dists[best_idx], points.ids[best_idx])
        ):
            return
        yield best_idx, sq_dist
        sq_dists = np.minimum(sq_dists, squared(coords, coords[best_idx]))


def select_centers(points: Points, k: int) -> list[int]:
    """Return the indices of up to ``k`` farthest-first centers, starting from the first point."""
    return [
        idx
        for idx, _ in islice(farthest_first(points, np.full(len(points), np.inf)), k)
    ]


def farthest_pairs(coords: np.ndarray, k: int) -> list[int]:
    """Return the indices of ``k`` points chosen by repeatedly selecting the farthest remaining pair.

    If ``k`` is odd, the first remaining point is added last. With ``k`` or fewer points, all are returned in order.
    """
    if len(coords) <= k:
        return list(range(len(coords)))
    eligible = limit_duplicates(coords, k)
    coords = coords[eligible]
    # Bound each point's squared distance to any later available point, and lazily tighten only the largest bound.
    upper_bounds = np.zeros(len(coords))
    for rows, _, tile in iter_distance_tiles(coords):
        upper_bounds[rows] = np.maximum(
            upper_bounds[rows], tile.max(axis=1) * (1 + RELATIVE_TOLERANCE)
        )
    available = np.ones(len(coords), dtype=bool)
    selected = []
    while len(selected) + 2 <= k:
        first = int(upper_bounds.argmax())
        sq_dists = np.where(
            available[first:], squared(coords[first:], coords[first]), -1.0
        )
        sq_dists[0] = -1.0
        upper_bounds[first] = sq_dists.max()
        if upper_bounds.argmax() == first:
            pair = [first, first + int(sq_dists.argmax())]
            available[pair], upper_bounds[pair] = False, -1.0
            selected += pair
    return eligible[selected + [available.argmax()] * (k % 2)].tolist()


def limit_duplicates(coords: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted indices of the first ``max_copies`` occurrences of each distinct row."""
    order = np.lexsort(coords.T)
    sorted_coords = coords[order]
    keep_mask = np.ones(len(coords), dtype=bool)
    keep_mask[max_copies:] = (
        sorted_coords[max_copies:] != sorted_coords[:-max_copies]
    ).any(axis=1)
    return np.sort(order[keep_mask])
