"""Diverse subset selection within a block, subject to a per-class quota."""

import numpy as np
import pyarrow as pa

from farflung.kernels.distances import squared

# Minimum relative gain in total distance for a swap, so that rounding errors cannot cause an infinite loop.
_MIN_GAIN = 1e-9
# Overflowed distances are clamped to this value to keep sums and their differences finite.
_OVERFLOW = 1e200


def encode_classes(classes: np.ndarray) -> np.ndarray:
    """Dictionary-encode string labels as integers starting at 0. None is treated as its own class."""
    return (
        pa.array(classes, pa.string())
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def select_diverse_with_quota(
    coords: np.ndarray, classes: np.ndarray, k: int, max_per_class: int
) -> list[int]:
    """Return the sorted indices of a locally optimal subset of ``k`` points, or as many as ``max_per_class`` allows.

    The subset is built greedily from the points that add most to its sum of pairwise distances. Local search then
    applies the best swap that respects the quota until none improves the sum. Ties are broken by lowest index.
    """
    coords, remaining_quota = np.asfortranarray(coords), np.minimum(
        np.bincount(classes), max_per_class
    )
    selected = np.zeros(min(k, remaining_quota.sum()), np.intp)
    distances = np.zeros((len(coords), len(selected)))
    available = np.ones(len(coords), bool)

    def assign_slot(slot: int, point_idx: int) -> None:
        selected[slot], available[point_idx] = point_idx, False
        remaining_quota[classes[point_idx]] -= 1
        distances[:, slot] = np.minimum(
            np.sqrt(squared(coords, coords[point_idx])), _OVERFLOW
        )

    for slot in range(len(selected)):
        assign_slot(
            slot,
            np.where(
                available & (remaining_quota[classes] > 0), distances.sum(axis=1), -1
            ).argmax(),
        )
    while True:
        dist_sums = distances.sum(axis=1)
        allowed = available[:, None] & (
            (remaining_quota[classes] > 0)[:, None]
            | (classes[:, None] == classes[selected])
        )
        gains = np.where(
            allowed, dist_sums[:, None] - distances - dist_sums[selected], 0
        )
        candidate, slot = np.unravel_index(gains.argmax(), gains.shape)
        if gains[candidate, slot] <= _MIN_GAIN * dist_sums[selected].sum() / 2:
            return sorted(selected.tolist())
        available[selected[slot]] = True
        remaining_quota[classes[selected[slot]]] += 1
        assign_slot(slot, candidate)
