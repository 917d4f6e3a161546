"""Tests for k-center with very large k: r-net separation and coverage, and the radius approximation bound."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farflung.jobs import thinning as job
from farflung.kernels.nets import extend_nets
from farflung.operators import thinning
from farflung.queries import clustering
from farflung.settings import Limit
from farflung.sources.store import Store
from tests import brute_force as plain
from tests.helpers import assert_rows, make_points_df, collect_rows, generate_points


def covering_radius(points: dict, centers) -> float:
    return max(
        dist
        for _, dist in plain.nearest(
            points, [points[center] for center in centers]
        ).values()
    )


def assert_centers_within_approximation(
    points: dict, centers: list[int], k: int
) -> None:
    assert len(centers) == len({tuple(points[center]) for center in centers}) <= k
    assert covering_radius(
        points, centers
    ) <= thinning.APPROXIMATION_FACTOR * covering_radius(
        points, plain.k_center(points, k)
    )


def assert_memberships(memberships_df, points: dict, k: int) -> list[int]:
    centers = sorted({row[1] for row in collect_rows(memberships_df)})
    nearest = plain.nearest(points, [points[center] for center in centers])
    expected = [
        (point_id, centers[center_index], dist)
        for point_id, (center_index, dist) in nearest.items()
    ]
    assert_rows(
        memberships_df, expected, "point_id bigint, center_id bigint, dist double"
    )
    assert_centers_within_approximation(points, centers, k)
    return centers


def test_extend_nets_matches_sequential_construction():
    rng = np.random.default_rng(0)
    squared_radii = np.array([0.0, 1.0, 2.0, 9.0, 1e4])
    coords = rng.integers(12, size=(200, 2)) * 1.0
    initial_centers = rng.integers(-5, 17, size=(9, 2)) * 1.0
    initial_masks = rng.integers(32, size=9)
    new_indices, new_masks = extend_nets(
        coords, squared_radii, initial_centers, initial_masks
    )
    for bit, squared_radius in enumerate(squared_radii):
        net = initial_centers[initial_masks >> bit & 1 == 1]
        expected = []
        for index, vec in enumerate(coords):
            if (plain.squared(net, vec) > squared_radius).all():
                net = np.vstack([net, vec])
                expected = [*expected, index]
        assert expected == [
            index for index, mask in zip(new_indices, new_masks) if mask >> bit & 1
        ]


@pytest.mark.parametrize("dim", [1, 2, 3])
def test_every_net_is_separated_and_covers_all_points(spark, dim):
    points = {
        point_id: [5 * x for x in vec]
        for point_id, vec in generate_points("cloud", 500, dim).items()
    }
    centers = collect_rows(
        thinning.build_nets(make_points_df(spark, points), dim, [-1, 0])
    )
    for octave, step in ((octave, step) for octave in (-1, 0) for step in (0, 11, 23)):
        net = {
            point_id: vec
            for net_octave, point_id, vec, mask in centers
            if net_octave == octave and mask >> step & 1
        }
        radius = math.sqrt(dim) * 2 ** (octave + (step + 1) / 24)
        distances = plain.distances(*[list(net.values())] * 2)
        assert distances[np.triu_indices(len(net), 1)].min() > radius
        assert covering_radius(points, net) <= radius + math.sqrt(dim) * 2**octave / 16


@pytest.mark.parametrize(
    "least_fitting", [-600 * 24, -75 * 24 + 5, -48, -47, 0, 1, 200 * 24, 600 * 24]
)
def test_radius_search_pass_count_is_logarithmic(least_fitting):
    net_sizes, octaves = {}, [-2, -1]
    while octaves:
        net_sizes |= {
            octave: [1 + (24 * octave + step < least_fitting) for step in range(24)]
            for octave in octaves
        }
        octaves = thinning._next_search_octaves(net_sizes, k=1)
    assert {
        min(max(step // 24, -500), 509) for step in (least_fitting - 1, least_fitting)
    } <= set(net_sizes)
    assert len(net_sizes) <= 4 + 2 * math.log2(1 + abs(least_fitting) / 24)


def test_radius_is_within_approximation_factor_of_optimum(spark):
    # Tiny clusters that straddle cell corners at many grid resolutions, plus one extreme outlier.
    points = {
        n: [1e-3 * (n % 3 - 1) + 64 * (n % 2), 1e-3 * (n % 5 - 2)] for n in range(24)
    } | {99: [1e100, 0.0]}
    centers = [
        row[0]
        for row in collect_rows(thinning.thin(make_points_df(spark, points), 3, 2))
    ]
    distances = plain.distances(list(points.values()), list(points.values()))
    optimum = min(
        distances[list(subset)].min(axis=0).max()
        for subset in combinations(range(25), 3)
    )
    assert (
        len(centers) <= 3
        and covering_radius(points, centers)
        <= thinning.APPROXIMATION_FACTOR * optimum
        < 2.2 * optimum
    )


def test_centers_are_independent_of_partitioning_and_large_k_needs_few_passes(
    spark, monkeypatch
):
    calls = []
    original_build_nets = thinning.build_nets
    monkeypatch.setattr(
        thinning,
        "build_nets",
        lambda *args: calls.append(args) or original_build_nets(*args),
    )
    points = generate_points("clusters", 6000, 2)
    points_df = make_points_df(spark, points)
    first, second = (
        dict(collect_rows(thinning.thin(df, 700, 2)))
        for df in (points_df, points_df.repartition(7))
    )
    assert first == second and len(first) > 600 and len(calls) <= 4
    assert_centers_within_approximation(points, list(first), 700)


def test_all_distinct_points_are_centers_when_at_most_k(spark):
    points = {5: [0.0], 3: [-0.0], 9: [1.0], 8: [1.0]}
    assert_rows(
        thinning.thin(make_points_df(spark, points), 2, 1), [(3, [0.0]), (8, [1.0])]
    )


def test_job_preserves_center_rows_when_too_large_to_broadcast(
    spark, tmp_path, set_limits
):
    set_limits({Limit.BROADCAST_BYTES: 120})
    points = generate_points("far", 300, 2)
    points_df = make_points_df(spark, points).select(
        F.lit("kept").alias("note"), F.col("id").alias("point_id"), "vec"
    )
    centers = assert_memberships(
        job.run(points_df, str(tmp_path), 2, Fraction(7, 100)).table, points, 21
    )
    assert_rows(
        Store(spark, str(tmp_path)).read("centers"),
        [("kept", center, points[center]) for center in centers],
    )


def test_thinning_report_returns_valid_memberships(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "map_points"), 2)
    assert_memberships(
        clustering.k_center_thinning_job(spark, folder),
        points,
        math.ceil(len(points) / 100),
    )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert collect_rows(clustering.k_center_thinning_job(spark, empty_folder)) == []
