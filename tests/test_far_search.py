"""Tests for k-farthest-neighbor search in high dimensions."""

import math

import numpy as np
import pytest

from farflung.kernels.arrays import Points
from farflung.kernels.partners import farthest_targets
from farflung.operators.far_search import find_farthest_candidates, k_farthest_neighbors
from farflung.plans.checkpoints import materialize
from farflung.plans.pivots import PivotIndex
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import assert_rows, make_points_df, collect_rows, generate_points
from tests.test_far_pairs import generate_clustered_unit_vectors


def brute_force_k_farthest(points: dict, k: int) -> list[tuple]:
    ids = np.array(list(points))
    coords = np.array(list(points.values()))
    rows = []
    for point_id, vec in sorted(points.items()):
        sq_dists = plain.squared(coords, vec)
        order = [
            idx for idx in np.lexsort((ids, -sq_dists))[: k + 1] if ids[idx] != point_id
        ][:k]
        rows += [
            (point_id, rank, int(ids[idx]), math.sqrt(sq_dists[idx]))
            for rank, idx in enumerate(order, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "shape", ["clusters", "grid", "shell", "copies", "line", "far"]
)
@pytest.mark.parametrize(("n", "k"), [(1, 1), (3, 5), (600, 4)])
def test_farthest_targets_matches_brute_force_including_ties(shape, n, k):
    points = dict(sorted(generate_points(shape, n, 6).items()))
    block = Points(np.array(list(points)), np.array(list(points.values())))
    query_indices, target_indices, sq_dists = farthest_targets(block, block, k)
    expected = [
        (point_id, neighbor_id, dist)
        for point_id, _, neighbor_id, dist in brute_force_k_farthest(points, k)
    ]
    assert (
        list(
            zip(block.ids[query_indices], block.ids[target_indices], np.sqrt(sq_dists))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("shape", "n"),
    [("clusters", 400), ("grid", 200), ("copies", 100), ("far", 3), ("far", 1)],
)
def test_k_farthest_neighbors_matches_brute_force_across_blocks(
    spark, set_limits, shape, n
):
    set_limits({Limit.BLOCK_ROWS: 64})
    points = generate_points(shape, n, 10)
    neighbors_df = k_farthest_neighbors(make_points_df(spark, points), 3)
    assert_rows(
        neighbors_df,
        brute_force_k_farthest(points, 3),
        "id bigint, partner_rank int, partner_id bigint, dist double",
    )


def test_candidates_probe_few_cells_on_clustered_data(spark):
    points = generate_clustered_unit_vectors(2000, 24, clusters=20, noise=0.05)
    materialized = materialize(make_points_df(spark, points))
    index = PivotIndex.of(materialized, 40)
    cell_by_id = dict(collect_rows(index.points.select("id", "cell")))
    probed_cells = dict(
        collect_rows(
            find_farthest_candidates(materialized.df, index, 2).df.select("id", "cells")
        )
    )
    assert all(
        cell_by_id[point_id] in probed_cells[neighbor_id]
        for point_id, _, neighbor_id, _ in brute_force_k_farthest(points, 2)
    )
    assert sum(map(len, probed_cells.values())) < 0.25 * len(points) * len(
        index.cells.pivots
    )
