"""Exact neighbor search between two blocks.

A matrix product prefilters the pairs, and borderline distances are recomputed exactly.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from farflung.kernels.arrays import Points, rank_within_runs
from farflung.kernels.distances import squared
from farflung.kernels.pivots import (
    SAMPLE_PER_PIVOT,
    Cells,
    optimal_cell_count,
    fit_kmeans,
    nearest_pivot,
)
from farflung.kernels.screens import iter_approx_distance_tiles
from farflung.kernels.selection import limit_duplicates

_QUERY_BATCH_SIZE = 4096
_INITIAL_TARGET_COUNT = 128
_NO_PAIRS = np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0)


@dataclass(frozen=True)
class FiledTargets:
    """A broadcastable inverted file (IVF) index. ``members`` holds the sorted indices of ``targets`` in each cell."""

    targets: Points
    cells: Cells
    members: list[np.ndarray]

    @staticmethod
    def of(targets: Points) -> "FiledTargets":
        """Build an index over one or more targets.

        Targets are deduplicated, since only the first of several equal points can be a nearest neighbor.
        """
        unique_idx = limit_duplicates(targets.coords, 1)
        coords = targets.coords[unique_idx]
        n_cells = optimal_cell_count(len(unique_idx))
        sample_idx = np.random.default_rng(0).permutation(len(coords))[
            : SAMPLE_PER_PIVOT * n_cells
        ]
        pivots = fit_kmeans(coords[sample_idx], n_cells)
        assignments, sq_dists = nearest_pivot(coords, pivots)
        order = np.argsort(assignments, kind="stable")
        cell_ids, offsets, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        cells = Cells(
            Points(cell_ids, pivots[cell_ids]),
            np.sqrt(np.maximum.reduceat(sq_dists[order], offsets)),
            sizes,
        )
        return FiledTargets(targets, cells, np.split(unique_idx[order], offsets[1:]))

    def nearest(self, queries: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and squared distance to each query's nearest target, breaking ties by lowest index.

        Each query probes its own cell first, then only the cells that could contain an equally near or nearer target.
        """
        best_idx = np.full(len(queries), len(self.targets))
        best_sq_dists = np.full(len(queries), np.inf)

        def probe_cells(rows: np.ndarray, probe_mask: np.ndarray) -> None:
            for cell in np.flatnonzero(probe_mask.any(axis=0)):
                query_idx = rows[probe_mask[:, cell]]
                members = self.members[cell]
                matched, member_idx, sq_dists = nearest_pairs(
                    queries[query_idx],
                    self.targets[members],
                    1,
                    False,
                    best_sq_dists[query_idx],
                )
                query_idx = query_idx[matched]
                improved = (sq_dists < best_sq_dists[query_idx]) | (
                    (sq_dists == best_sq_dists[query_idx])
                    & (members[member_idx] < best_idx[query_idx])
                )
                best_idx[query_idx[improved]], best_sq_dists[query_idx[improved]] = (
                    members[member_idx[improved]],
                    sq_dists[improved],
                )

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            sort_keys, lower_bounds, _ = self.cells.survey(queries.coords[rows])
            is_own_cell = (
                np.arange(len(self.members)) == sort_keys.argmin(axis=1)[:, None]
            )
            probe_cells(rows, is_own_cell)
            probe_cells(
                rows,
                ~is_own_cell & (lower_bounds <= np.sqrt(best_sq_dists[rows, None])),
            )
        return best_idx, best_sq_dists


def nearest_pairs(
    queries: Points,
    targets: Points,
    k: int,
    others_only: bool,
    reach: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, target indices and squared distances for each query's ``k`` nearest targets.

    Neighbors are ordered nearest first, with ties broken by lowest target index. With ``others_only``, a query skips
    the target with the same id. Targets beyond a query's squared search radius ``reach`` may be omitted.
    """
    reach = np.full(len(queries), np.inf) if reach is None else reach
    n_neighbors = k + others_only
    results = [_NO_PAIRS]
    for tile in iter_approx_distance_tiles(queries.coords, targets.coords, reach):
        thresholds = reach[tile.rows]
        can_prune = len(tile.columns) > n_neighbors
        candidates = (
            None
            if can_prune and np.isinf(thresholds).any()
            else tile.maybe_within(thresholds)
        )
        if candidates is None or len(candidates[0]) > 2 * n_neighbors * len(thresholds):
            candidates = tile.maybe_within(
                np.minimum(thresholds, tile.enclosing(n_neighbors))
            )
        query_idx = tile.rows[candidates[0]]
        target_idx = tile.columns[candidates[1]]
        if others_only:
            query_idx, target_idx = np.compress(
                queries.ids[query_idx] != targets.ids[target_idx],
                [query_idx, target_idx],
                axis=1,
            )
        sq_dists = squared(queries.coords[query_idx], targets.coords[target_idx])
        order = np.lexsort((target_idx, sq_dists, query_idx))
        top_k = order[rank_within_runs(query_idx[order]) < k]
        results.append((query_idx[top_k], target_idx[top_k], sq_dists[top_k]))
    query_idx, target_idx, sq_dists = map(np.concatenate, zip(*results))
    order = np.argsort(query_idx, kind="stable")
    return query_idx[order], target_idx[order], sq_dists[order]


def nearest_in_blocks(
    queries: Points,
    blocks: Iterable[tuple[np.ndarray, Points]],
    k: int,
    others_only: bool,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, target ids and squared distances for a superset of the ``k`` nearest within ``reach``.

    Each item in ``blocks`` holds the indices of the queries that probe a block and that block's targets.
    """
    reach, results, n_buffered = reach.copy(), [], 0

    def merge_and_prune() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, target_ids, sq_dists = map(np.concatenate, zip(*results))
        order = np.lexsort((sq_dists, query_idx))
        kth = order[rank_within_runs(query_idx[order]) == k - 1]
        reach[query_idx[kth]] = np.minimum(reach[query_idx[kth]], sq_dists[kth])
        in_range = sq_dists <= reach[query_idx]
        return query_idx[in_range], target_ids[in_range], sq_dists[in_range]

    for rows, targets in blocks:
        query_idx, target_idx, sq_dists = nearest_pairs(
            queries[rows], targets, k, others_only, reach[rows]
        )
        results.append((rows[query_idx], targets.ids[target_idx], sq_dists))
        if (n_buffered := n_buffered + len(sq_dists)) > k * len(queries):
            results, n_buffered = [merge_and_prune()], 0
    return merge_and_prune() if results else _NO_PAIRS


def pairs_within(
    a: np.ndarray, b: np.ndarray, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices into ``a`` and ``b`` for the pairs whose squared distance is at most ``limit``."""
    for tile in iter_approx_distance_tiles(a, b, limit):
        row_idx, column_idx = tile.maybe_within(limit)
        left = tile.rows[row_idx]
        right = tile.columns[column_idx]
        ambiguous = np.flatnonzero(tile.at_most(row_idx, column_idx) > limit)
        false_positives = ambiguous[
            squared(a[left[ambiguous]], b[right[ambiguous]]) > limit
        ]
        yield (
            (np.delete(left, false_positives), np.delete(right, false_positives))
            if len(false_positives)
            else (left, right)
        )


def sum_neighbor_weights(
    queries: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    limit: float,
    early_stop_weight: float = np.inf,
) -> np.ndarray:
    """For each query, sum the weights of the targets whose squared distance is at most ``limit``.

    A query may skip the remaining targets once its sum reaches ``early_stop_weight``.
    """
    totals = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    start = 0
    stop = len(targets) if early_stop_weight == np.inf else _INITIAL_TARGET_COUNT
    while start < len(targets) and len(active):
        for query_idx, target_idx in pairs_within(
            queries[active], targets[start:stop], limit
        ):
            np.add.at(totals, active[query_idx], weights[start:stop][target_idx])
        active = active[totals[active] < early_stop_weight]
        start = stop
        stop = 4 * stop
    return totals
