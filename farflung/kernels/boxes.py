"""Nearest-neighbor search over many low-dimensional targets, using a k-d tree that is broadcast in full."""

from dataclasses import dataclass

import numpy as np

from farflung.kernels.arrays import Points
from farflung.kernels.distances import squared
from farflung.kernels.selection import limit_duplicates

_LEAF_TARGETS = 16


@dataclass(frozen=True)
class BoxedTargets:
    """A k-d tree with bounding boxes from ``low`` to ``high``. Node 1 is the root; node n has children 2n and 2n + 1.

    Each row of ``leaves`` holds the sorted indices into ``coords`` of the targets in one leaf node.
    """

    coords: np.ndarray
    leaves: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(targets: Points) -> "BoxedTargets":
        """Build a tree from one or more targets.

        Duplicate targets are reduced to their first occurrence, then a few are repeated to pad leaves to equal size.
        """
        distinct_indices = limit_duplicates(targets.coords, 1).astype(np.int32)
        n_leaves = 1 << ((len(distinct_indices) - 1) // _LEAF_TARGETS).bit_length()
        nodes = np.resize(
            distinct_indices, (1, -(-len(distinct_indices) // n_leaves) * n_leaves)
        )
        low, high = np.zeros((2, 2 * n_leaves, targets.coords.shape[1]))
        while True:
            coords_by_axis = np.stack([axis[nodes] for axis in targets.coords.T])
            level = slice(len(nodes), 2 * len(nodes))
            low[level], high[level] = (
                coords_by_axis.min(axis=2).T,
                coords_by_axis.max(axis=2).T,
            )
            if len(nodes) == n_leaves:
                return BoxedTargets(targets.coords, np.sort(nodes), low, high)
            widest_axis_coords = coords_by_axis[
                (high[level] / 2 - low[level] / 2).argmax(axis=1), np.arange(len(nodes))
            ]
            split_order = np.argpartition(widest_axis_coords, nodes.shape[1] // 2)
            nodes = np.take_along_axis(nodes, split_order, axis=1).reshape(
                2 * len(nodes), -1
            )

    def nearest(self, queries: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query's nearest target and the squared distance to it. Ties go to the lowest index.

        The traversal is vectorized across queries. Each query visits the nearer child first and prunes nodes that are
        farther away than its current best match.
        """
        best_indices = np.full(len(queries), len(self.coords))
        best_sq_dists = np.full(len(queries), np.inf)
        stack = [
            (
                np.arange(len(queries)),
                np.ones(len(queries), np.intp),
                np.zeros(len(queries)),
            )
        ]
        while stack:
            rows, nodes, lower_bounds = stack.pop()
            active = np.flatnonzero(lower_bounds <= best_sq_dists[rows])
            if not len(active):
                continue
            rows, nodes = rows[active], nodes[active]
            query_coords = queries.coords[rows, None]
            if nodes[0] < len(self.leaves):
                children = 2 * nodes[:, None] + np.arange(2)
                sq_dists = squared(
                    query_coords,
                    query_coords.clip(
                        self.low.take(children, axis=0),
                        self.high.take(children, axis=0),
                    ),
                )
                near_child = 2 * nodes + (sq_dists[:, 1] < sq_dists[:, 0])
                stack += [
                    (rows, near_child ^ 1, np.maximum(*sq_dists.T)),
                    (rows, near_child, np.minimum(*sq_dists.T)),
                ]
                continue
            leaf_targets = self.leaves[nodes - len(self.leaves)]
            sq_dists = squared(query_coords, self.coords.take(leaf_targets, axis=0))
            closest = np.arange(len(rows)), sq_dists.argmin(axis=1)
            candidates = leaf_targets[closest]
            min_sq_dists = sq_dists[closest]
            is_better = (min_sq_dists < best_sq_dists[rows]) | (
                (min_sq_dists == best_sq_dists[rows])
                & (candidates < best_indices[rows])
            )
            best_indices[rows[is_better]], best_sq_dists[rows[is_better]] = (
                candidates[is_better],
                min_sq_dists[is_better],
            )
        return best_indices, best_sq_dists
