"""Radius nets and thinning in high dimensions: the parallel passes match the sequential greedy algorithm."""

import math
from itertools import combinations

import numpy as np
import pytest

from farflung.functions.keys import random_sort_key
from farflung.kernels.nets import greedy_net
from farflung.operators import independent_sets, thinning
from farflung.operators.independent_sets import build_radius_net
from farflung.queries import clustering
from farflung.settings import DEFAULT_SEED, Limit
from tests import brute_force as plain
from tests.helpers import assert_rows, make_points_df, collect_rows, generate_points
from tests.test_thinning import (
    assert_centers_within_approximation,
    assert_memberships,
    covering_radius,
)


def greedy_independent_set(points: dict, order: list[int], radius: float) -> list[int]:
    selected = order[:1]
    for point_id in order[1:]:
        if (
            plain.squared(
                np.array([points[center] for center in selected]), points[point_id]
            )
            > radius * radius
        ).all():
            selected.append(point_id)
    return selected


def build_sequential_net(
    spark, points: dict, radius: float, seed: int = DEFAULT_SEED
) -> dict:
    deduplicated_ids = {
        tuple(vec): point_id for point_id, vec in sorted(points.items(), reverse=True)
    }.values()
    sort_keys = dict(
        collect_rows(
            make_points_df(spark, points).select("id", random_sort_key(seed, "id"))
        )
    )
    return {
        center: points[center]
        for center in sorted(
            greedy_independent_set(
                points, sorted(deduplicated_ids, key=sort_keys.get), radius
            )
        )
    }


@pytest.mark.parametrize(
    "shape", ["cloud", "clusters", "grid", "copies", "line", "far"]
)
@pytest.mark.parametrize("radius", [0.0, 2.0, 1e100])
def test_greedy_net_matches_sequential_algorithm_including_ties(shape, radius):
    coords = np.array(list(generate_points(shape, 450, 4).values()))
    assert greedy_net(coords, radius * radius).tolist() == greedy_independent_set(
        dict(enumerate(coords)), list(range(450)), radius
    )


@pytest.mark.parametrize(
    ("shape", "n", "limits"),
    [
        ("clusters", 600, {}),
        ("grid", 400, {Limit.BLOCK_ROWS: 48}),
        ("cloud", 40, {Limit.BLOCK_ROWS: 32, Limit.BROADCAST_BYTES: 120}),
    ],
    ids=["one-block", "many-blocks", "shuffled-centers"],
)
def test_radius_net_matches_sequential_net_regardless_of_limits(
    spark, set_limits, shape, n, limits
):
    set_limits(limits)
    points = generate_points(shape, n, 4)
    net = build_radius_net(make_points_df(spark, points).repartition(3), 2.0, seed=5)
    assert_rows(
        net,
        build_sequential_net(spark, points, 2.0, seed=5).items(),
        "id bigint, vec array<double>",
    )


def test_dense_region_is_pruned_without_cross_block_comparisons(
    spark, set_limits, monkeypatch
):
    set_limits({Limit.BLOCK_ROWS: 64})
    monkeypatch.setattr(
        independent_sets, "_unopposed", lambda *_: pytest.fail("blocks met blocks")
    )
    points = generate_points("cloud", 5000, 6) | {
        point_id: [100.0 * point_id] * 6 for point_id in range(1, 40)
    }
    sizes = [
        selected.rows
        for selected in independent_sets.passes(
            make_points_df(spark, points), 8.0, seed=1
        )
    ]
    assert len(sizes) <= 3 and sum(sizes) == len(
        build_sequential_net(spark, points, 8.0, seed=1)
    )


@pytest.mark.parametrize("radius", [-1.0, math.nan, math.inf])
def test_rejects_invalid_radius(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        build_radius_net(make_points_df(spark, {1: [0.0]}), radius)


def test_nested_nets_are_within_approximation_factor_of_optimum(spark, monkeypatch):
    monkeypatch.setattr(independent_sets, "_HEAD_START", 1)
    points = generate_points("clusters", 24, 5) | {99: [1e100, 0.0, 0.0, 0.0, 0.0]}
    centers = [
        row[0]
        for row in collect_rows(thinning.thin(make_points_df(spark, points), 4, 5))
    ]
    dists = plain.distances(list(points.values()), list(points.values()))
    optimal_radius = min(
        dists[list(subset)].min(axis=0).max() for subset in combinations(range(25), 4)
    )
    assert (
        len(centers) == 4
        and covering_radius(points, centers)
        <= 2 * independent_sets.RADIUS_GROWTH_FACTOR * optimal_radius
    )
    assert 2 * independent_sets.RADIUS_GROWTH_FACTOR <= thinning.APPROXIMATION_FACTOR


def test_thinning_to_hundreds_of_centers_builds_few_nets(spark, monkeypatch):
    radii, passes = [], independent_sets.passes
    monkeypatch.setattr(
        independent_sets, "passes", lambda *args: radii.append(args[1]) or passes(*args)
    )
    points = generate_points("shell", 1200, 24)
    centers = [
        row[0]
        for row in collect_rows(thinning.thin(make_points_df(spark, points), 400, 24))
    ]
    assert len(centers) == 400 and len(radii) <= 4
    assert_centers_within_approximation(points, centers, 400)


def test_feature_thinning_job_returns_valid_memberships(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)
    assert_memberships(
        clustering.feature_thinning_job(spark, folder),
        points,
        math.ceil(len(points) / 20),
    )


def test_feature_spacing_job_assigns_nearest_center_within_radius(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)
    ids, vectors = zip(*build_sequential_net(spark, points, 5.0).items())
    expected = [
        (point_id, ids[idx], dist)
        for point_id, (idx, dist) in plain.nearest(points, vectors).items()
    ]
    memberships = clustering.feature_spacing_job(spark, folder)
    assert_rows(memberships, expected, "point_id bigint, center_id bigint, dist double")
    assert max(dist for *_, dist in expected) <= 5.0


@pytest.mark.parametrize(
    "report", [clustering.feature_thinning_job, clustering.feature_spacing_job]
)
def test_empty_input_returns_no_rows(spark, empty_folder, report):
    assert collect_rows(report(spark, empty_folder)) == []


def test_nested_nets_select_same_centers_when_exceeding_block_size(
    spark, set_limits, monkeypatch
):
    monkeypatch.setattr(independent_sets, "_HEAD_START", 1)
    points_df = make_points_df(spark, generate_points("shell", 120, 200))
    expected = collect_rows(thinning.thin(points_df, 60, 200).select("id"))
    set_limits({Limit.BLOCK_ROWS: 16})
    assert_rows(thinning.thin(points_df, 60, 200).select("id"), expected)


def test_candidates_are_replicated_per_cell_group_not_per_cell(
    spark, set_limits, shuffled_visitors
):
    set_limits({Limit.BLOCK_ROWS: 128})
    points = generate_points("shell", 700, 16)
    assert_rows(
        build_radius_net(make_points_df(spark, points), 0.6),
        build_sequential_net(spark, points, 0.6).items(),
    )
    assert 0 < sum(shuffled_visitors) < 8 * 700
