"""Euclidean distances between blocks of points.

Comparisons that choose between points use :func:`squared`, which sums in coordinate order and is therefore bitwise
reproducible regardless of partitioning. The faster :func:`squared_distance_matrix` is only used to prefilter
candidates and to compute sums.
"""

import math
from collections.abc import Iterator

import numpy as np

from farflung.kernels.arrays import Points

# Set well above the error of squared_distance_matrix and the rounding error in triangle inequality bounds.
RELATIVE_TOLERANCE = 1e-9

_TILE_ROWS = 384
_SCAN_PAIRS = 1 << 16
_SMALL_PAIR_COUNT = 256
_SMALL_POINT_COUNT = 8
_LOW_DIM_THRESHOLD = 3


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis of two broadcastable arrays."""
    if a.shape[-1] != b.shape[-1]:
        raise ValueError(
            f"points of {a.shape[-1]} and of {b.shape[-1]} coordinates cannot be compared"
        )
    total = np.square(a[..., 0] - b[..., 0])
    if total.size <= _SMALL_PAIR_COUNT:
        return np.square(a - b).cumsum(axis=-1)[..., -1]
    for axis in range(1, a.shape[-1]):
        diff = a[..., axis] - b[..., axis]
        total += np.square(diff, out=diff)
    return total


def squared_distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute squared distances from each row of ``a`` to each row of ``b``, accurate to ``RELATIVE_TOLERANCE``.

    Uses a single matrix product. Entries affected by catastrophic cancellation are recomputed directly.
    """
    dim = a.shape[1]
    if len(a) * len(b) <= _SMALL_PAIR_COUNT:
        return squared(a[:, None], b)
    x, y = a - b[0], b - b[0]
    x_norm = np.einsum("ij,ij->i", x, x)
    y_norm = np.einsum("ij,ij->i", y, y)
    if not x_norm.max() + y_norm.max() < 1e300:
        return squared(a[:, None], b)
    result = (
        np.column_stack([x, x_norm, np.ones(len(x))])
        @ np.column_stack([-2 * y, np.ones(len(y)), y_norm]).T
    )
    imprecise_idx = np.flatnonzero(
        result <= (x_norm * (dim + 8) * 1e-5 + 1e-290)[:, None]
    )
    rows, columns = np.divmod(imprecise_idx, len(b))
    result[rows, columns] = squared(a[rows], b[columns])
    return result


def iter_distance_tiles(
    a: np.ndarray, b: np.ndarray | None = None
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield :func:`squared_distance_matrix` in cache-sized tiles.

    If ``b`` is omitted, the tiles cover the pairs i < j of ``a`` and all other entries are 0.
    """
    other = a if b is None else b
    for row_start in range(0, len(a), _TILE_ROWS):
        for column_start in range(
            row_start if b is None else 0, len(other), _TILE_ROWS
        ):
            rows = slice(row_start, row_start + _TILE_ROWS)
            columns = slice(column_start, column_start + _TILE_ROWS)
            tile = squared_distance_matrix(a[rows], other[columns])
            yield rows, columns, (
                np.triu(tile) if b is None and row_start == column_start else tile
            )


def mean_distance(coords: np.ndarray) -> float | None:
    """Return the mean pairwise distance, or None if there are fewer than two rows.

    Rows are deduplicated and weighted by their counts.
    """
    if len(coords) < 2:
        return None
    as_bytes = np.ascontiguousarray(coords).view(
        f"V{coords.itemsize * coords.shape[1]}"
    )
    _, unique_idx, counts = np.unique(as_bytes, return_index=True, return_counts=True)
    weights = counts.astype(float)
    total = sum(
        weights[rows] @ np.sqrt(tile) @ weights[columns]
        for rows, columns, tile in iter_distance_tiles(coords[unique_idx])
    )
    return float(total / math.comb(len(coords), 2))


def find_best_matches(
    queries: Points, targets: Points, farthest: bool = False, others_only: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and squared distance to each query's nearest (or farthest) target.

    Ties are broken by lowest target index. With ``others_only``, a query skips the target with the same id and gets
    index -1 if there is no other. Queries are recursively split along their widest axis until few pairs remain,
    and each half prunes the targets that cannot be the best match anywhere in its bounding box.
    """
    best_idx = np.empty(len(queries), dtype=np.int32)
    stack = [(np.arange(len(queries)), np.arange(len(targets)))] if len(queries) else []
    while stack:
        query_idx, target_idx = stack.pop()
        if (
            min(len(query_idx), len(target_idx)) <= _SMALL_POINT_COUNT
            or len(query_idx) * len(target_idx) <= _SCAN_PAIRS
        ):
            matches = _scan(
                queries[query_idx], targets[target_idx], farthest, others_only
            )
            best_idx[query_idx] = np.append(target_idx, -1)[matches]
            continue
        coords_by_axis = np.ascontiguousarray(queries.coords[query_idx].T)
        order = np.argpartition(
            coords_by_axis[np.ptp(coords_by_axis, axis=1).argmax()], len(query_idx) // 2
        )
        for half in np.split(order, [len(query_idx) // 2]):
            stack.append(
                (
                    query_idx[half],
                    target_idx[
                        _candidate_target_mask(
                            coords_by_axis[:, half],
                            targets.coords[target_idx],
                            farthest,
                        )
                    ],
                )
            )
    return best_idx, (
        squared(queries.coords, targets.coords[best_idx])
        if len(queries)
        else np.empty(0)
    )


def _candidate_target_mask(
    coords_by_axis: np.ndarray, targets: np.ndarray, farthest: bool
) -> np.ndarray:
    """Return a mask of targets that can rank first or second for a query in the bounding box of ``coords_by_axis``."""
    low = coords_by_axis.min(axis=1)
    high = coords_by_axis.max(axis=1)
    min_sq_dists = squared(targets, np.clip(targets, low, high))
    max_sq_dists = squared(targets, np.where(targets - low > high - targets, low, high))
    best_case, worst_case = (
        (-max_sq_dists, -min_sq_dists) if farthest else (min_sq_dists, max_sq_dists)
    )
    kth = min(1, len(targets) - 1)
    return best_case <= np.partition(worst_case, kth)[kth]


def _scan(
    queries: Points, targets: Points, farthest: bool, others_only: bool
) -> np.ndarray:
    def to_scores(matrix: np.ndarray, ids: np.ndarray) -> np.ndarray:
        matrix = -matrix if farthest else matrix
        return (
            np.where(ids[:, None] == targets.ids, np.inf, matrix)
            if others_only
            else matrix
        )

    best_idx = np.zeros(len(queries), dtype=np.intp)
    ambiguous = np.arange(len(queries))
    if queries.coords.shape[1] > _LOW_DIM_THRESHOLD:
        approx_scores = to_scores(
            squared_distance_matrix(queries.coords, targets.coords), queries.ids
        )
        best_idx = approx_scores.argmin(axis=1)
        thresholds = approx_scores[ambiguous, best_idx] * (
            1 - 2 * RELATIVE_TOLERANCE if farthest else 1 + 2 * RELATIVE_TOLERANCE
        )
        ambiguous = np.flatnonzero(
            np.count_nonzero(approx_scores <= thresholds[:, None], axis=1) > 1
        )
    best_idx[ambiguous] = to_scores(
        squared(queries.coords[ambiguous, None], targets.coords), queries.ids[ambiguous]
    ).argmin(axis=1)
    # A query only matches itself if it is the first target and all scores are infinite; use the next target instead.
    return (
        best_idx + (targets.ids[best_idx] == queries.ids) if others_only else best_idx
    )
