"""Brute-force, single-machine reference implementations. A point set is a dictionary mapping id to vector."""

import math
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow.parquet as pq


def words(text: str | None) -> list[str]:
    tokens = []
    for line in [] if text is None else re.split("\r\n|\r|\n", text):
        parts = line.split(" ")
        while line and parts and parts[-1] == "":
            parts.pop()
        tokens += parts
    return tokens


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def is_valid_point(vec: list | None, dim: int | None = None) -> bool:
    return (
        bool(vec)
        and dim in (None, len(vec))
        and all(x is not None and math.isfinite(x) for x in vec)
    )


def valid_points_by_id(
    rows: list[dict], dim: int | None = None, id_column: str = "point_id"
) -> dict:
    return {
        row[id_column]: row["vec"] for row in rows if is_valid_point(row["vec"], dim)
    }


def group_points(points: dict, key: Callable) -> dict:
    groups = defaultdict(dict)
    for point_id, vec in points.items():
        groups[key(point_id)][point_id] = vec
    return dict(groups)


def squared(coords: np.ndarray, vec) -> np.ndarray:
    total = np.zeros(len(coords))
    for axis, value in enumerate(vec):
        total += (coords[:, axis] - value) ** 2
    return total


def distances(left: list, right: list) -> np.ndarray:
    coords = np.array(right, order="F")
    return np.sqrt([squared(coords, vec) for vec in left])


def mean_distance(vectors: list) -> float | None:
    n = len(vectors)
    coords = np.array(vectors, order="F")
    return (
        float(
            sum(np.sqrt(squared(coords, vec)).sum() for vec in vectors) / (n * (n - 1))
        )
        if n > 1
        else None
    )


def k_center(points: dict, k: int, first_id: int | None = None) -> dict:
    """Map each center, in selection order, to its distance from the nearest earlier center."""
    ids = sorted(points)
    if not ids:
        return {}
    coords = np.array([points[i] for i in ids])
    last_center = ids[0] if first_id is None else first_id
    centers = {last_center: None}
    min_sq_dists = np.full(len(ids), np.inf)
    while len(centers) < k:
        min_sq_dists = np.minimum(min_sq_dists, squared(coords, points[last_center]))
        if min_sq_dists.max() == 0:
            break
        last_center = ids[min_sq_dists.argmax()]
        centers[last_center] = math.sqrt(min_sq_dists.max())
    return centers


def coreset(points: dict, k: int, buckets: int) -> list[int]:
    groups = group_points(points, lambda point_id: point_id % buckets)
    return [
        center for bucket in sorted(groups) for center in k_center(groups[bucket], k)
    ]


def nearest(points: dict, centers: list) -> dict:
    """Map each id to its nearest center's index and distance. Ties go to the lowest index."""
    coords = np.array(list(points.values()))
    sq_dists = np.array([squared(coords, center) for center in centers])
    return dict(
        zip(
            points,
            zip(
                sq_dists.argmin(axis=0).tolist(), np.sqrt(sq_dists.min(axis=0)).tolist()
            ),
        )
    )


def cluster_summaries(points: dict, centers: list[int]) -> list[tuple]:
    """Return ``rank, id, size, radius`` for each center."""
    assignments = nearest(points, [points[center] for center in centers]).values()
    cluster_dists = [
        [dist for center_idx, dist in assignments if center_idx == idx]
        for idx in range(len(centers))
    ]
    return [
        (idx + 1, center, len(cluster_dists[idx]), max(cluster_dists[idx]))
        for idx, center in enumerate(centers)
    ]


def nearest_or_farthest_neighbors(points: dict, farthest: bool) -> list[tuple]:
    """Return ``id, neighbor, distance`` for each point's nearest or farthest neighbor, excluding itself."""
    ids = sorted(points)
    coords = np.array([points[i] for i in ids], order="F")
    neighbors = []
    for idx, point_id in enumerate(ids if len(ids) > 1 else []):
        sq_dists = np.delete(squared(coords, points[point_id]), idx)
        best_idx = sq_dists.argmax() if farthest else sq_dists.argmin()
        neighbors.append(
            (point_id, ids[best_idx + (best_idx >= idx)], math.sqrt(sq_dists[best_idx]))
        )
    return neighbors


def farthest_pair(points: dict, order: list[int] | None = None) -> tuple:
    """Return the farthest pair as ``id_a, id_b, distance``, breaking ties by ``order`` (id order by default)."""
    order = sorted(points) if order is None else order
    coords = np.array([points[i] for i in order], order="F")
    max_sq_dist = -1.0
    pair = (None, None)
    for idx, point_id in enumerate(order[:-1]):
        sq_dists = squared(coords[idx + 1 :], points[point_id])
        if sq_dists.max() > max_sq_dist:
            max_sq_dist = sq_dists.max()
            pair = (point_id, order[idx + 1 + sq_dists.argmax()])
    return *pair, math.sqrt(max(max_sq_dist, 0.0))


def greedy_diverse_subset(
    points: dict, k: int, order: list[int] | None = None
) -> list[int]:
    remaining_ids, selected_ids = sorted(points) if order is None else order, []
    if len(remaining_ids) <= k:
        return remaining_ids
    for _ in range(k // 2):
        selected_ids += farthest_pair(points, remaining_ids)[:2]
        remaining_ids = [
            point_id for point_id in remaining_ids if point_id not in selected_ids
        ]
    return selected_ids + remaining_ids[: k % 2]


def diversity_score(points: dict, selected_ids: list[int]) -> float | None:
    return mean_distance([points[point_id] for point_id in selected_ids])


def selection_rows(points: dict, selected_ids: list[int]) -> list[tuple]:
    """Return ``pick_no, id, avg_distance`` for each selected point."""
    return [
        (idx + 1, point_id, diversity_score(points, selected_ids))
        for idx, point_id in enumerate(selected_ids)
    ]


def silhouettes(groups: dict) -> dict:
    """Return the mean silhouette score of each group of points."""
    coords = {
        name: np.array(list(members.values()), order="F")
        for name, members in groups.items()
    }

    def silhouette(name, vec) -> float:
        if len(coords) == 1 or len(coords[name]) == 1:
            return 0.0
        a = np.sqrt(squared(coords[name], vec)).sum() / (len(coords[name]) - 1)
        b = min(
            np.sqrt(squared(members, vec)).mean()
            for other, members in coords.items()
            if other != name
        )
        return (b - a) / max(a, b)

    return {
        name: float(np.mean([silhouette(name, vec) for vec in members]))
        for name, members in coords.items()
    }


def delegates(points: dict, k: int, buckets: int, centers: int | None = None) -> dict:
    """Map each point in the delegate coreset to its center."""
    assignments = {}
    for bucket in group_points(points, lambda point_id: point_id % buckets).values():
        center_ids, coords = list(k_center(bucket, centers or k)), np.array(
            list(bucket.values())
        )
        sq_dists = np.array([squared(coords, bucket[center]) for center in center_ids])
        by_distance = sorted(zip(sq_dists.min(axis=0), bucket, sq_dists.argmin(axis=0)))
        for idx, center in enumerate(center_ids):
            assignments |= dict.fromkeys(
                [
                    point_id
                    for _, point_id, center_idx in by_distance
                    if center_idx == idx
                ][:k],
                center,
            )
    return assignments


def k_nearest(queries: dict, targets: dict, k: int, others_only: bool) -> list[tuple]:
    """Return ``id, rank, neighbor, distance`` for the ``k`` nearest targets of each query point."""
    ids = np.array(sorted(targets))
    coords = np.array([targets[i] for i in ids], order="F")
    neighbors = []
    for point_id, vec in queries.items():
        sq_dists = squared(coords, vec)
        order = [
            idx
            for idx in np.argsort(sq_dists, kind="stable")[: k + 1]
            if not others_only or ids[idx] != point_id
        ]
        neighbors += [
            (point_id, rank, int(ids[idx]), math.sqrt(sq_dists[idx]))
            for rank, idx in enumerate(order[:k], 1)
        ]
    return neighbors


def neighborhoods(points: dict, radius: float) -> dict:
    """Map each point to its neighbors within ``radius``, sorted by distance and then by id."""
    ids = np.array(list(points))
    coords = np.array(list(points.values()), order="F")
    neighbors = {}
    for point_id, vec in points.items():
        sq_dists = squared(coords, vec)
        in_radius = np.flatnonzero((sq_dists <= radius * radius) & (ids != point_id))
        neighbors[point_id] = ids[in_radius][
            np.lexsort((ids[in_radius], sq_dists[in_radius]))
        ].tolist()
    return neighbors


def density_clusters(points: dict, radius: float, min_neighbors: int) -> list[tuple]:
    """Cluster the points with DBSCAN and return ``id, is_core, cluster_id``."""
    neighbors = neighborhoods(points, radius)
    cluster_ids = {}
    core_ids = {
        point_id for point_id in points if len(neighbors[point_id]) >= min_neighbors
    }
    for seed_id in sorted(core_ids):
        stack = [seed_id]
        while stack:
            if (point_id := stack.pop()) in core_ids and point_id not in cluster_ids:
                cluster_ids[point_id] = seed_id
                stack += neighbors[point_id]
    return [
        (
            i,
            i in core_ids,
            next((cluster_ids[j] for j in [i, *neighbors[i]] if j in core_ids), None),
        )
        for i in points
    ]
