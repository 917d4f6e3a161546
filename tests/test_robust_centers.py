"""Compare high-dimensional k-center with outliers against brute-force distances and exhaustive center search."""

from itertools import combinations

import numpy as np
import pytest

from farflung.kernels.arrays import Points
from farflung.kernels.covering import min_radius_cover
from farflung.operators.robust_centers import build_layered_coreset, find_robust_centers
from farflung.plans.chunks import Chunks
from farflung.queries.clustering import feature_centers_with_outliers
from farflung.queries.inputs import feature_points
from farflung.settings import Limit
from tests.helpers import make_points_df, collect_rows, generate_points


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(np.square(a[:, None] - b).cumsum(axis=2)[..., -1])


def radius_excluding_outliers(max_outliers: int, center_dists: np.ndarray) -> float:
    return np.sort(center_dists.min(axis=1))[-max_outliers - 1]


def brute_force_best_radius(dists: np.ndarray, k: int, max_outliers: int) -> float:
    return min(
        radius_excluding_outliers(max_outliers, dists[:, centers])
        for centers in combinations(range(dists.shape[1]), k)
    )


def assert_exact_cluster_stats(
    rows: list[tuple], points: dict, max_outliers: int
) -> None:
    _, center_ids, sizes, _, cover_radii, outlier_counts, lower_bounds = zip(
        *sorted(rows)
    )
    dists = distances(
        np.array(list(points.values())),
        np.array([points[center] for center in center_ids]),
    )
    radius = radius_excluding_outliers(max_outliers, dists)
    covered = dists[dists.min(axis=1) <= radius]
    assert (
        set(cover_radii) == {radius}
        and set(outlier_counts) == {len(points) - len(covered)}
        and max(lower_bounds) <= radius
    )
    assert list(sizes) == np.bincount(covered.argmin(axis=1)).tolist()


@pytest.mark.parametrize("shape", ["normal", "grid", "line", "copies", "clusters"])
def test_min_radius_cover_is_within_three_times_optimal(shape):
    for seed in range(20):
        coords = np.array(list(generate_points(shape, 12, 5, seed).values()))
        dists = distances(coords, coords)
        weights = np.random.default_rng(seed).integers(1, 4, 12)
        centers = min_radius_cover(dists**2, weights.astype(float), 3, seed % 5, 3.0)
        repeated_dists = dists.repeat(weights, axis=0)
        assert len(set(centers)) == len(centers) <= 3
        assert radius_excluding_outliers(
            seed % 5, repeated_dists[:, centers]
        ) <= 3.000001 * brute_force_best_radius(repeated_dists, 3, seed % 5)


def test_outliers_are_not_centers_and_bounds_hold_across_blocks(spark, set_limits):
    set_limits({Limit.BLOCK_ROWS: 32, Limit.BROADCAST_BYTES: 2000})
    coords = np.random.default_rng(1).normal(size=(90, 8))
    coords[:30], coords[30:36], coords[36:40] = (
        coords[0] + 50,
        coords[30:36] - 50,
        coords[36:40] * 1e4,
    )
    points = dict(enumerate(coords.tolist(), -40))
    best_radius = brute_force_best_radius(distances(coords, coords), 3, 4)
    rows = collect_rows(
        find_robust_centers(
            make_points_df(spark, points), k=3, outliers=4, layer_points=12
        ).drop("vec")
    )
    assert_exact_cluster_stats(rows, points, 4)
    *_, cover_radius, _, lower_bound = rows[0]
    assert sorted(row[2] for row in rows) == [6, 30, 50]
    assert (
        best_radius / 3 <= lower_bound <= best_radius <= cover_radius <= 2 * best_radius
    )


def test_coreset_is_small_covers_distant_points_and_ignores_partitioning(spark):
    points = generate_points("clusters", 3000, 6) | {
        point_id: [1e6 + point_id] * 6 for point_id in (1, 2, 3)
    }
    points_df = make_points_df(spark, points)
    coreset, repartitioned = (
        build_layered_coreset(Chunks.of(df), 48)
        for df in (points_df, points_df.repartition(2, "vec"))
    )
    nearest = distances(np.array(list(points.values())), coreset.points.coords).argmin(
        axis=1
    )
    assert (
        coreset.weights.tolist()
        == np.bincount(nearest).tolist()
        == repartitioned.weights.tolist()
    )
    assert coreset.points.ids.tolist() == repartitioned.points.ids.tolist()
    assert len(coreset.points) < 300 and {1, 2, 3} & set(coreset.points.ids.tolist())


def test_report_stats_are_exact_for_full_table(spark, folder):
    points = Points.of(feature_points(spark, folder).toArrow())
    rows = collect_rows(feature_centers_with_outliers(spark, folder))
    assert len(rows) <= 24
    assert_exact_cluster_stats(
        rows, dict(zip(points.ids.tolist(), points.coords)), len(points) // 100
    )


def test_empty_input_and_invalid_arguments(spark, empty_folder):
    assert collect_rows(feature_centers_with_outliers(spark, empty_folder)) == []
    with pytest.raises(ValueError, match="outliers"):
        find_robust_centers(make_points_df(spark, {}), 1, -1)
