"""Farthest-pair search within a tile: k farthest neighbors, and candidate pairs for greedy selection."""

import numpy as np

from farflung.kernels.arrays import Points, rank_within_runs, row_slices
from farflung.kernels.distances import (
    RELATIVE_TOLERANCE,
    iter_distance_tiles,
    squared,
    squared_distance_matrix,
)


def farthest_targets(
    queries: Points, targets: Points, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, target indices and squared distances for each query's ``k`` farthest targets.

    Targets are ordered farthest first, with ties broken by lowest index. A query skips the target with the same id.
    """
    results = []
    n_candidates = min(k + 1, len(targets))
    for rows in row_slices(len(queries), len(targets)):
        approx_sq_dists = squared_distance_matrix(queries.coords[rows], targets.coords)
        query_idx, target_idx = np.nonzero(
            approx_sq_dists
            >= np.partition(approx_sq_dists, -n_candidates)[:, -n_candidates, None]
            * (1 - 2 * RELATIVE_TOLERANCE)
        )
        query_idx += rows.start
        query_idx, target_idx = np.compress(
            queries.ids[query_idx] != targets.ids[target_idx],
            [query_idx, target_idx],
            axis=1,
        )
        sq_dists = squared(queries.coords[query_idx], targets.coords[target_idx])
        top_k = np.lexsort((-sq_dists, query_idx))[rank_within_runs(query_idx) < k]
        results.append((query_idx[top_k], target_idx[top_k], sq_dists[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def required_pair_count(k: int) -> int:
    """Return the number of top-ranked pairs needed to greedily select ``k`` points.

    Assumes each point appears at most ``k - 1`` times on each side of a pair. The bound holds because every pair ranked
    above the last selected pair contains one of the ``k - 2`` previously selected points.
    """
    return 2 * (k - 1) * (k - 2) + 1


def top_candidate_pairs(
    points: Points, other_points: Points | None, k: int, min_dist: float
) -> tuple[np.ndarray, ...]:
    """Return the smaller ids, larger ids and squared distances of the candidate pairs for selecting ``k`` points.

    Pairs are ordered by descending distance, then by ids. A selected pair ranks in the top ``k - 1`` for both of its
    points, since only pairs with already selected points can rank higher. Pairs closer than ``min_dist`` may be
    omitted.
    """
    right = other_points or points
    min_sq_dist = min_dist * min_dist
    pair_ids = np.empty((2, 0), np.int64)
    sq_dists = np.empty(0)
    for rows, columns, tile in iter_distance_tiles(
        points.coords, other_points and other_points.coords
    ):
        active_rows = np.flatnonzero(
            tile.max(axis=1) >= min_sq_dist * (1 - 2 * RELATIVE_TOLERANCE)
        )
        if not len(active_rows):
            continue
        n_candidates = min(k - 1, tile.shape[1])
        row_thresholds = np.maximum(
            np.partition(tile[active_rows], -n_candidates, axis=1)[:, -n_candidates],
            min_sq_dist,
        )
        a, b = np.nonzero(
            tile[active_rows] >= row_thresholds[:, None] * (1 - 2 * RELATIVE_TOLERANCE)
        )
        a = active_rows[a] + rows.start
        b = b + columns.start
        if other_points is None:
            a, b = a[a < b], b[a < b]
        pair_ids = np.hstack([pair_ids, np.sort([points.ids[a], right.ids[b]], axis=0)])
        pair_ids, sq_dists = _prune_pairs(
            pair_ids,
            np.concatenate([sq_dists, squared(points.coords[a], right.coords[b])]),
            k,
        )
        if len(sq_dists) == required_pair_count(k):
            min_sq_dist = max(min_sq_dist, sq_dists[-1])
    return *pair_ids, sq_dists


def _prune_pairs(
    pair_ids: np.ndarray, sq_dists: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((pair_ids[1], pair_ids[0], -sq_dists))
    for ids in pair_ids:
        by_point = np.argsort(ids[order], kind="stable")
        order = order[np.sort(by_point[rank_within_runs(ids[order][by_point]) < k - 1])]
    order = order[: required_pair_count(k)]
    return pair_ids.take(order, axis=1), sq_dists[order]
