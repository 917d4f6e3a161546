"""Continuous relaxation and rounding for max-sum diversity over a bounded candidate pool.

A solution assigns each point a weight from 0 to 1. A point's distance sum is the weighted sum of its distances to all
points, and the objective is the weighted sum of those distance sums. For an integral solution, this equals twice the
sum of pairwise distances.
"""

from dataclasses import dataclass

import numpy as np

from farflung.kernels.distances import RELATIVE_TOLERANCE, squared
from farflung.kernels.selection import limit_duplicates

# Remaining capacity below this threshold is treated as rounding error.
_EPSILON = 1e-12


def weighted_distance_sums(
    coords: np.ndarray, anchors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row's weighted sum of distances to the anchors, bitwise reproducible regardless of batching."""
    coords, total = np.asfortranarray(coords), np.zeros(len(coords))
    for anchor, weight in zip(anchors[weights > 0], weights[weights > 0]):
        total += weight * np.sqrt(squared(coords, anchor))
    return total


@dataclass(frozen=True)
class CandidatePool:
    """Candidate points with zero-based class labels.

    A solution has total weight ``k``, where feasible, and weight at most ``limit`` per class.
    """

    coords: np.ndarray
    classes: np.ndarray
    k: int
    limit: int

    def distances(self, point_idx: int) -> np.ndarray:
        """Return the distances from one point to every point in the pool."""
        return np.sqrt(squared(self.coords, self.coords[point_idx]))

    def strongest(self, scores: np.ndarray) -> np.ndarray:
        """Return the indices of the integral solution with the highest total score, breaking ties by lowest index."""
        order = np.argsort(-scores, kind="stable")
        return order[limit_duplicates(self.classes[order, None], self.limit)][: self.k]

    def assess(
        self, weights: np.ndarray, dist_sums: np.ndarray | None = None
    ) -> tuple[float, float]:
        """Return a solution's objective value and the upper bound on all solutions given by its tangent plane."""
        dist_sums = (
            weighted_distance_sums(self.coords, self.coords, weights)
            if dist_sums is None
            else dist_sums
        )
        objective = float((weights * dist_sums).sum())
        return (
            objective,
            2 * float(dist_sums[self.strongest(dist_sums)].sum()) - objective,
        )

    def ascend(self, weights: np.ndarray, tolerance: float) -> np.ndarray:
        """Run pairwise coordinate ascent until the objective is within relative ``tolerance`` of its upper bound."""
        weights, dist_sums = weights.copy(), weighted_distance_sums(
            self.coords, self.coords, weights
        )
        while True:
            objective, upper_bound = self.assess(weights, dist_sums)
            if not upper_bound > (1 + tolerance) * objective:
                return weights
            source, target, step = self._best_move(weights, dist_sums)
            if not step > 0:
                return weights
            weights[[source, target]] += -step, step
            dist_sums += step * (self.distances(target) - self.distances(source))

    def whole_choice(self, weights: np.ndarray) -> np.ndarray:
        """Round to the highest-weight points, swap until locally optimal, and return the sorted indices."""
        selected = self.strongest(weights)
        dists = np.column_stack([self.distances(point_idx) for point_idx in selected])
        while True:
            dist_sums = dists.sum(axis=1)
            same_class = self.classes[:, None] == self.classes[selected]
            allowed = same_class | (same_class.sum(axis=1, keepdims=True) < self.limit)
            allowed[selected] = False
            gains = np.where(
                allowed, dist_sums[:, None] - dist_sums[selected] - dists, 0
            )
            candidate, slot = np.unravel_index(gains.argmax(), gains.shape)
            if (
                not gains[candidate, slot]
                > RELATIVE_TOLERANCE * dist_sums[selected].mean()
            ):
                return np.sort(selected)
            selected[slot], dists[:, slot] = candidate, self.distances(candidate)

    def _best_move(
        self, weights: np.ndarray, dist_sums: np.ndarray
    ) -> tuple[int, int, float]:
        """Return the source, target and step size of the next weight transfer.

        The target is the point whose distance sum most exceeds that of a feasible source. The source is then chosen to
        maximize the gain.
        """
        sources = np.flatnonzero(weights > 0)
        remaining_quota = self.limit - np.bincount(self.classes, weights)
        remaining_quota[remaining_quota < _EPSILON] = 0
        min_source_sums = np.where(
            remaining_quota > 0, dist_sums[sources].min(), np.inf
        )
        np.minimum.at(min_source_sums, self.classes[sources], dist_sums[sources])
        target = np.where(
            weights < 1 - _EPSILON, dist_sums - min_source_sums[self.classes], -np.inf
        ).argmax()

        quota_limits = np.where(
            self.classes[sources] == self.classes[target],
            1,
            remaining_quota[self.classes[target]],
        )
        max_steps = np.minimum(
            np.minimum(weights[sources], quota_limits), 1 - weights[target]
        )
        slopes = dist_sums[target] - dist_sums[sources]
        dists = self.distances(target)[sources]
        steps = np.clip(
            np.divide(slopes, 2 * dists, out=np.zeros(len(sources)), where=dists > 0),
            0,
            max_steps,
        )
        best_idx = (steps * (slopes - steps * dists)).argmax()
        return sources[best_idx], target, steps[best_idx]
