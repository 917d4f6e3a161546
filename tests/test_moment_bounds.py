"""Tests for guaranteed bounds on the mean distance in high dimensions."""

import numpy as np
import pytest

from farflung.kernels.moments import Shells, shell_moments
from farflung.operators import moment_bounds
from farflung.operators.distance_bounds import mean_distance_bounds
from farflung.queries import distances
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import make_points_df, collect_rows, generate_points
from tests.test_distance_bounds import assert_bounds_contain_score


@pytest.fixture
def without_all_pairs(monkeypatch) -> None:
    monkeypatch.setattr(
        moment_bounds,
        "spread_summary",
        lambda _: pytest.fail("all pairs were measured"),
    )


@pytest.mark.parametrize(
    "shape", ["cloud", "clusters", "grid", "shell", "copies", "line", "far"]
)
@pytest.mark.parametrize(("dim", "n_pivots"), [(1, 3), (4, 1), (24, 9)])
def test_shell_moments_bound_distance_sum_for_each_point(shape, dim, n_pivots):
    coords = np.array(list(generate_points(shape, 700, dim).values()))
    shell_ids, moments = map(np.array, zip(*shell_moments(coords, coords[-n_pivots:])))
    lower, upper = Shells(coords[-n_pivots:], shell_ids, moments).summed_distances(
        coords
    )
    exact = plain.distances(coords, coords).sum(axis=1)
    assert (
        moments[:, -1].sum() == 700
        and (lower <= exact).all()
        and (exact <= upper).all()
    )


@pytest.mark.parametrize(
    "points",
    [
        generate_points("clusters", 1500, 8),
        generate_points("shell", 1000, 64),
        generate_points("cloud", 500, 5) | {1: [1e140, 0.0, 0.0, 0.0, 0.0]},
        {1: [0.0, -0.0, 1.0, 1.0], 2: [3.0, 4.0, 1.0, 1.0]},
    ],
    ids=["pile", "sphere", "remote", "pair"],
)
def test_moment_bounds_meet_tolerance_without_all_pairs_fallback(
    spark, without_all_pairs, points
):
    dim = len(next(iter(points.values())))
    assert_bounds_contain_score(
        mean_distance_bounds(make_points_df(spark, points).repartition(3), dim),
        points,
        0.01,
    )


def test_falls_back_to_exact_mean_when_moments_exceed_broadcast_limit(
    spark, set_limits
):
    set_limits({Limit.BROADCAST_BYTES: 5000})
    points = generate_points("far", 200, 4)
    assert_bounds_contain_score(
        mean_distance_bounds(make_points_df(spark, points), 4, 1e-5), points, 1e-5
    )


def test_feature_distance_bounds_contain_exact_mean(spark, folder, without_all_pairs):
    points = plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)
    assert_bounds_contain_score(
        distances.feature_distance_bounds(spark, folder), points, 0.01
    )


def test_empty_input_returns_null_bounds(spark, empty_folder):
    assert collect_rows(distances.feature_distance_bounds(spark, empty_folder)) == [
        (0, None, None)
    ]
