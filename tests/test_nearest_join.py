"""Nearest-neighbor join in low dimensions: after one full shuffle, only points near cell boundaries are reshuffled."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farflung.kernels.cells import (
    cells_within,
    median_splits,
    squared_distance_to_boundary,
)
from farflung.kernels.distances import squared
from farflung.operators import neighbors
from farflung.operators.points import as_points
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import assert_rows, make_df, make_points_df, generate_points


def test_self_join_shuffles_table_once_then_only_boundary_points(
    spark, set_limits, monkeypatch
):
    set_limits({Limit.BLOCK_ROWS: 4096})
    shuffled_counts = []
    target_counts = []
    match_blocks = neighbors._match_blocks

    def record_input_count(step):
        def wrapper(df, *args, **kwargs):
            shuffled_counts.append(df.count())
            return step(df, *args, **kwargs)

        return wrapper

    def match_and_count_targets(blocks, **kwargs):
        target_counts.append(blocks.agg(F.sum(F.size("others"))).first()[0])
        return match_blocks(blocks, **kwargs)

    monkeypatch.setattr(neighbors, "pack", record_input_count(neighbors.pack))
    monkeypatch.setattr(
        neighbors, "contenders", record_input_count(neighbors.contenders)
    )
    monkeypatch.setattr(neighbors, "_match_blocks", match_and_count_targets)
    points = dict(enumerate(np.random.default_rng(0).random((8000, 2)).tolist()))
    assert_rows(
        neighbors.find_nearest_neighbors(make_points_df(spark, points)),
        plain.nearest_or_farthest_neighbors(points, farthest=False),
    )
    assert 8000 < sum(shuffled_counts) < 1.2 * 8000
    assert 0 < target_counts[-1] < 0.3 * 8000


@pytest.mark.parametrize("shape", ["cloud", "grid", "line", "far"])
@pytest.mark.parametrize("scale", [1e-170, 1.0])
def test_boundary_pruning_misses_no_points_in_other_cells(shape, scale):
    coords = scale * np.array(list(generate_points(shape, 300, 2).values()))
    axes, values = np.zeros(8, np.int32), np.zeros(8)
    for cell, axis, value in median_splits(coords, 1, 3):
        axes[cell], values[cell] = axis, value
    assigned_cells = cells_within(axes, values, coords, np.full(300, -1.0))[1]
    sq_dists = squared(coords[:, None], coords)
    for cell in np.unique(assigned_cells).tolist():
        assert (
            squared_distance_to_boundary(
                axes, values, coords[assigned_cells == cell], cell
            )
            <= sq_dists[assigned_cells != cell][:, assigned_cells == cell]
        ).all()
        _, probed_cells = cells_within(
            axes, values, coords, sq_dists[assigned_cells == cell].min(axis=0)
        )
        assert np.count_nonzero(probed_cells == cell) == 300


def test_duplicates_on_split_boundary_probe_only_their_own_cell():
    _, probed_cells = cells_within(
        np.zeros(2, np.int32), np.full(2, 5.0), np.array([[5.0, 1.0]]), np.zeros(1)
    )
    assert probed_cells.tolist() == [3]


def test_duplicate_queries_find_nearest_target_across_split_boundary(spark, set_limits):
    set_limits({Limit.BLOCK_ROWS: 16})
    targets = {target_id: [float(target_id)] for target_id in range(30)}
    queries = {query_id: [query_id % 30 - 0.25] for query_id in range(1500)}
    matches_df = neighbors.nearest_join(
        make_points_df(spark, queries), make_points_df(spark, targets)
    )
    assert_rows(matches_df, [(query_id, query_id % 30, 0.0625) for query_id in queries])


def test_handles_duplicate_ids_null_ids_and_invalid_vectors(spark):
    rows = [
        (1, [0.0]),
        (1, [0.0]),
        (2, [0.0]),
        (3, [2.0]),
        (3, [7.0]),
        (None, [20.0]),
        (4, None),
        (5, []),
        (6, [None]),
    ]
    points = as_points(make_df(spark, rows, "id bigint, vec array<double>"), "id")
    summary_df = (
        neighbors.find_nearest_neighbors(points)
        .groupBy("id", "partner_id")
        .agg(F.count("*"), F.sum("dist"))
    )
    assert_rows(summary_df, [(1, 3, 2, 4.0), (2, 1, 1, 0.0), (3, 1, 2, 9.0)])
    assert_rows(neighbors.find_nearest_neighbors(points.filter("id > 3")), [])
