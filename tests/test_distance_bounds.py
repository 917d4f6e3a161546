"""Tests for guaranteed lower and upper bounds on the mean pairwise distance."""

import math

import pytest
from pyspark.sql import functions as F

from farflung.operators.distance_bounds import (
    find_well_separated_pairs,
    mean_distance_bounds,
    build_quadtree,
)
from farflung.queries import distances
from tests import brute_force as plain
from tests.helpers import (
    get_physical_plan,
    make_points_df,
    collect_rows,
    generate_points,
)

# Tight clusters at the corners of a lattice, which maximise the variance within each quadtree cell.
CELL_CORNER_POINTS = {
    n: [n % 32 // 2 + 0.999 * (n % 2), n // 64 + 0.999 * (n // 32 % 2)]
    for n in range(1024)
}


def assert_bounds_contain_score(bounds_df, points: dict, tolerance: float) -> None:
    [(n_points, lower, upper)] = collect_rows(bounds_df)
    assert (
        n_points == len(points)
        and lower
        <= plain.diversity_score(points, list(points))
        <= upper
        <= (1 + tolerance) * lower
    )


@pytest.mark.parametrize(
    ("points", "tolerance"),
    [
        (generate_points("clusters", 2000, 2), 0.01),
        (generate_points("cloud", 1500, 2), 0.0005),
        (generate_points("far", 500, 3), 0.05),
        (generate_points("line", 300, 1), 0.01),
        (generate_points("cloud", 1000, 2) | {1: [1e140, 0.0]}, 0.01),
        (generate_points("copies", 2000, 2) | {1: [1.0, 1.0 + 1e-15]}, 0.01),
        ({1: [0.0, -0.0], 2: [3.0, 4.0]}, 1e-5),
        (CELL_CORNER_POINTS, 0.01),
    ],
    ids=["pile", "tight", "far", "line", "remote", "one-off", "pair", "corners"],
)
def test_bounds_contain_mean_distance(spark, points, tolerance):
    dim = len(next(iter(points.values())))
    assert_bounds_contain_score(
        mean_distance_bounds(make_points_df(spark, points), dim, tolerance),
        points,
        tolerance,
    )


def test_handles_squared_distance_overflow(spark):
    [(_, lower, upper)] = collect_rows(
        mean_distance_bounds(
            make_points_df(spark, {1: [1e308], 2: [-1e308], 3: [0.0]}), 1
        )
    )
    assert lower <= 4 / 3 * 1e308 <= upper <= 1.01 * lower


@pytest.mark.parametrize("n", [0, 1, 5])
def test_degenerate_inputs_and_invalid_tolerance(spark, n):
    bound = 0.0 if n > 1 else None
    points_df = make_points_df(spark, {i: [7.0, (-1) ** i * 0.0] for i in range(n)})
    assert collect_rows(mean_distance_bounds(points_df, 2)) == [(n, bound, bound)]
    with pytest.raises(ValueError, match="tolerance"):
        mean_distance_bounds(points_df, 2, 0)


@pytest.mark.parametrize(("dim", "separation"), [(1, 1), (2, 3), (3, 2)])
def test_cell_pairs_cover_each_point_pair_once_with_bounded_fanout(
    spark, dim, separation
):
    scaled_df = spark.range(5000).selectExpr(
        *(f"pow(pmod(hash(id, {i}), 1001) / 1000, 3) AS x{i}" for i in range(dim))
    )
    cells_df = build_quadtree(scaled_df, depth=6)
    pairs_df = find_well_separated_pairs(cells_df, dim, separation)
    n_rows, n_pairs = pairs_df.agg(
        F.count("*"), F.expr("sum(if(a = b, a.n * (a.n - 1) div 2, a.n * b.n))")
    ).first()
    assert (
        n_pairs == math.comb(5000, 2)
        and n_rows <= cells_df.count() * ((4 * separation + 2) ** dim + 1) / 2
    )
    assert not any(
        node in get_physical_plan(pairs_df)
        for node in ("Python", "Cartesian", "NestedLoop", "Broadcast")
    )


def test_bounds_query_is_correct_and_independent_of_partitioning(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "map_points"), 2)
    bounds_df = distances.avg_pairwise_distance_bounds(spark, folder)
    assert bounds_df.dtypes == [
        ("n_points", "bigint"),
        ("lower_bound", "double"),
        ("upper_bound", "double"),
    ]
    assert_bounds_contain_score(bounds_df, points, 0.01)
    assert collect_rows(
        mean_distance_bounds(make_points_df(spark, points).repartition(5), 2)
    ) == collect_rows(bounds_df)
