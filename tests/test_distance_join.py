"""Tests for distance joins against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from farflung.jobs.cli import main
from farflung.operators.distance_join import (
    find_close_pairs,
    route_to_forward_cells,
    range_search,
)
from farflung.operators.points import deduplicate_positions
from farflung.plans.pivots import PivotIndex
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import assert_rows, make_points_df, collect_rows, generate_points
from tests.test_far_pairs import generate_clustered_unit_vectors

PAIRS_SCHEMA = "id_a bigint, id_b bigint, dist double, is_copy boolean"
MATCHES_SCHEMA = "id bigint, neighbor_id bigint, dist double, copies bigint"


def group_ids_by_position(points: dict) -> list[list[int]]:
    ids_by_position = {}
    for point_id, vec in sorted(points.items()):
        ids_by_position.setdefault(tuple(vec), []).append(point_id)
    return list(ids_by_position.values())


def brute_force_range_join(queries: dict, targets: dict, radius: float) -> list[tuple]:
    id_groups = group_ids_by_position(targets)
    rows = []
    coords = np.array([targets[ids[0]] for ids in id_groups])
    for query_id, vec in queries.items():
        sq_dists = plain.squared(coords, vec)
        rows += [
            (query_id, ids[0], math.sqrt(sq_dist), len(ids))
            for ids, sq_dist in zip(id_groups, sq_dists)
            if sq_dist <= radius * radius
        ]
    return rows


@pytest.mark.parametrize(
    ("shape", "dim", "radius"),
    [("clusters", 12, 4.0), ("grid", 4, 2.0), ("grid", 3, 0.0)],
)
def test_each_close_pair_and_duplicate_is_returned_once(
    spark, set_limits, shape, dim, radius
):
    set_limits({Limit.BLOCK_ROWS: 16, Limit.BROADCAST_BYTES: 2000})
    points = generate_points(shape, 400, dim)
    unique_points = {ids[0]: points[ids[0]] for ids in group_ids_by_position(points)}
    close_pairs = [
        (a, b, dist, False)
        for a, b, dist, _ in brute_force_range_join(
            unique_points, unique_points, radius
        )
        if a < b
    ]
    duplicate_pairs = [
        (first, other, 0.0, True)
        for first, *others in group_ids_by_position(points)
        for other in others
    ]
    assert duplicate_pairs and (close_pairs or radius == 0)
    assert_rows(
        find_close_pairs(make_points_df(spark, points), radius),
        close_pairs + duplicate_pairs,
        PAIRS_SCHEMA,
    )


def test_range_search_matches_all_positions_in_radius_regardless_of_ids(
    spark, set_limits
):
    set_limits({Limit.BLOCK_ROWS: 32})
    queries = (
        generate_points("grid", 100, 4, seed=1)
        | {i: [0.0] * 4 for i in range(1, 50)}
        | {-7: [1e100] * 4}
    )
    targets = generate_points("grid", 500, 4)
    matches_df = range_search(
        make_points_df(spark, queries), make_points_df(spark, targets), 2.0
    )
    assert_rows(
        matches_df, brute_force_range_join(queries, targets, 2.0), MATCHES_SCHEMA
    )


def test_clustered_points_are_replicated_to_few_cells(spark):
    points_df = make_points_df(
        spark, generate_clustered_unit_vectors(2000, 24, clusters=20, noise=0.05)
    )
    routes = collect_rows(
        route_to_forward_cells(
            PivotIndex.of(deduplicate_positions(points_df), 40), 0.2
        ).df.select("home", "cells")
    )
    assert all(home_cell == min(cells) for home_cell, cells in routes)
    assert sum(len(cells) for _, cells in routes) < 2.5 * 2000


def test_empty_inputs_and_negative_radius(spark):
    empty_df = make_points_df(spark, {})
    single_point_df = make_points_df(spark, {1: [1.0]})
    assert_rows(find_close_pairs(empty_df, 1.0), [], PAIRS_SCHEMA)
    assert_rows(range_search(single_point_df, empty_df, 1.0), [], MATCHES_SCHEMA)
    assert_rows(range_search(empty_df, single_point_df, 1.0), [], MATCHES_SCHEMA)
    with pytest.raises(ValueError, match="radius"):
        find_close_pairs(single_point_df, -1.0)


def test_cli_writes_close_pairs(spark, tmp_path):
    points = {1: [0.0, 0.0], 2: [3.0, 4.0], 3: [-0.0, 0.0], 4: [9.0, 9.0], 5: None}
    input_path = str(tmp_path / "points")
    output_path = str(tmp_path / "pairs")
    make_points_df(spark, points).withColumnRenamed("id", "point_id").write.parquet(
        input_path
    )
    main(["pairs", input_path, output_path, "5"])
    assert_rows(
        spark.read.parquet(output_path), [(1, 2, 5.0, False), (1, 3, 0.0, True)]
    )
