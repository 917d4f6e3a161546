"""Tests that queries are shuffled once per district (group of cells) and probe each requested block exactly once."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.distances import squared
from farflung.kernels.pivots import Cells, nearest_pivot
from farflung.kernels.screens import iter_approx_distance_tiles
from farflung.operators import search
from farflung.operators.distance_join import find_close_pairs
from farflung.operators.isolation import find_isolated_points
from farflung.operators.points import as_points
from farflung.operators.vicinity import count_neighbors
from farflung.plans.checkpoints import materialize
from farflung.plans.pivots import PivotIndex
from farflung.plans.tours import RoutedQueries
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import (
    assert_rows,
    make_df,
    make_points_df,
    collect_rows,
    generate_points,
)

SMALL_LIMITS = {Limit.BLOCK_ROWS: 32, Limit.BROADCAST_BYTES: 2000}


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    "shape", ["cloud", "clusters", "grid", "shell", "copies", "line", "far"]
)
@pytest.mark.parametrize("scale", [1e-170, 1e-18, 1e-9, 1.0, 1e13, 1e160])
def test_distance_prefilter_has_no_false_negatives_at_threshold(shape, scale):
    coords = scale * np.array(list(generate_points(shape, 300, 7).values()))
    squared_dists = squared(coords[:200, None], coords[100:])
    thresholds = np.sort(squared_dists, axis=1)[:, 5]
    is_candidate = np.zeros(squared_dists.shape, bool)
    for tile in iter_approx_distance_tiles(coords[:200], coords[100:], thresholds):
        row, column = tile.maybe_within(thresholds[tile.rows])
        is_candidate[tile.rows[row], tile.columns[column]] = True
        assert (
            tile.at_most(row, column)
            >= squared_dists[tile.rows[row], tile.columns[column]]
        ).all()
    assert is_candidate[squared_dists <= thresholds[:, None]].all()


@pytest.mark.parametrize(
    "limits",
    [{}, SMALL_LIMITS, SMALL_LIMITS | {Limit.DISTRICT_BYTES: 2000}],
    ids=["in-place", "districts", "layers"],
)
def test_each_query_is_paired_once_with_each_point_in_probed_cells(
    spark, set_limits, limits
):
    set_limits(limits)
    points_df = make_points_df(spark, generate_points("clusters", 240, 4))
    index = PivotIndex.of(materialize(points_df), 20)
    probed_cells = F.filter(
        F.lit(index.cells.pivots.ids.tolist()), lambda cell: F.hash("id", cell) % 7 == 0
    )
    routed_df = points_df.withColumn("cells", probed_cells)

    def emit_pairs(queries, probes):
        for probe in probes:
            pairs = np.meshgrid(
                queries["id"].to_numpy()[probe.rows], probe.residents["id"].to_numpy()
            )
            yield pa.record_batch([side.ravel() for side in pairs], ["visitor", "id"])

    expected = routed_df.selectExpr("id AS visitor", "explode(cells) AS cell").join(
        index.points, "cell"
    )
    assert_rows(
        RoutedQueries(index, routed_df).look_up(emit_pairs, "visitor long, id long"),
        collect_rows(expected.select("visitor", "id")),
    )


def test_routed_queries_pass_no_null_arrays_to_arrow_writer(spark):
    points_df = make_points_df(spark, generate_points("cloud", 100, 4))
    index = PivotIndex.of(materialize(points_df), 4)
    shuffle_df, _ = RoutedQueries(index, index.homeward(points_df)).travellers()
    assert shuffle_df.filter("others IS NULL").count() == 0
    assert (
        shuffle_df.filter(
            "visitor IS NOT NULL AND cell IS NULL AND size(others) = 0"
        ).count()
        == 100
    )


def test_exact_search_does_not_replicate_queries_per_cell(
    spark, set_limits, shuffled_visitors
):
    set_limits(SMALL_LIMITS)
    points = generate_points("shell", 600, 16)
    points_df = make_points_df(spark, points)
    result_df = search.nearest_neighbors(
        points_df, points_df, 3, recall=1, others_only=True, cells=150
    )
    assert_rows(result_df, plain.k_nearest(points, points, 3, others_only=True))
    assert 600 < sum(shuffled_visitors) < 30 * 600


def test_points_with_enough_neighbors_in_own_block_are_not_shuffled(
    spark, set_limits, shuffled_visitors
):
    set_limits({Limit.BLOCK_ROWS: 1024})
    points = generate_points("cloud", 1000, 6)
    points |= {i: [9.0] * 6 for i in range(1, 5)} | {
        -i: [-9.0] * 6 for i in range(1, 6)
    }
    expected = [
        (point_id, len(neighbors))
        for point_id, neighbors in plain.neighborhoods(points, 2.0).items()
        if len(neighbors) < 4
    ]
    assert_rows(
        find_isolated_points(make_points_df(spark, points), 6, 2.0, 4), expected
    )
    assert len(expected) > 4 and 0 < sum(shuffled_visitors) < 200


def test_count_neighbors_replicates_points_per_district_not_per_cell(
    spark, set_limits, shuffled_visitors
):
    set_limits({Limit.BLOCK_ROWS: 256})
    points = generate_points("shell", 900, 16)
    expected = [
        (point_id, len(neighbors))
        for point_id, neighbors in plain.neighborhoods(points, 1.0).items()
    ]
    assert_rows(count_neighbors(make_points_df(spark, points), 1.0), expected)
    assert 900 <= sum(shuffled_visitors) < 10 * 900


def test_count_neighbors_shuffles_in_one_direction_per_district_pair(
    spark, set_limits, shuffled_visitors
):
    set_limits({Limit.BLOCK_ROWS: 64})
    points_df = make_points_df(spark, generate_points("shell", 900, 16))
    bidirectional_counts = collect_rows(count_neighbors(points_df, 1.0, below=900))
    assert_rows(count_neighbors(points_df, 1.0), bidirectional_counts)
    assert shuffled_visitors[1] < 0.6 * shuffled_visitors[0]


@pytest.mark.parametrize("radius", [0.0, 1.0, 3.0, 5.0, 50.0])
def test_duplicates_are_counted_on_both_sides_with_or_without_enclosed_cells(
    spark, set_limits, radius
):
    set_limits({Limit.BLOCK_ROWS: 16, Limit.DISTRICT_BYTES: 600})
    points = generate_points("cloud", 200, 2) | generate_points("grid", 200, 2, seed=1)
    expected = [
        (point_id, len(neighbors))
        for point_id, neighbors in plain.neighborhoods(points, radius).items()
    ]
    assert_rows(count_neighbors(make_points_df(spark, points), radius), expected)


def test_count_neighbors_handles_duplicate_ids_and_invalid_vectors(spark, set_limits):
    set_limits({Limit.BLOCK_ROWS: 8})
    rows = [
        (1, [0.0]),
        (1, [0.0]),
        (2, [1.0]),
        (3, [2.0]),
        (3, [3.0]),
        (4, [9.0]),
        (5, None),
        (6, []),
        (7, [None]),
    ]
    points_df = as_points(make_df(spark, rows, "id bigint, vec array<double>"), "id")
    assert_rows(count_neighbors(points_df, 1.0), [(1, 2), (2, 3), (3, 3), (4, 0)])
    assert_rows(count_neighbors(points_df.filter("id > 4"), 1.0), [])


def test_cell_pruning_checks_few_cells_per_indexed_point_without_missing_neighbors(
    monkeypatch,
):
    coords = np.random.default_rng(0).standard_t(3, size=(4000, 2))
    cell_ids, squared_dists = nearest_pivot(coords, coords[:200])
    radii = np.sqrt([squared_dists[cell_ids == cell].max() for cell in range(200)])
    cells = Cells(Points(np.arange(200), coords[:200]), radii, np.bincount(cell_ids))
    comparison_counts = []
    original_survey = Cells.survey

    def survey_spy(candidate_cells: Cells, rows: np.ndarray) -> tuple:
        comparison_counts.append(len(candidate_cells.pivots) * len(rows))
        return original_survey(candidate_cells, rows)

    monkeypatch.setattr(Cells, "survey", survey_spy)
    for cell in range(200):
        rows, neighbors = np.nonzero(
            squared(coords[cell_ids == cell, None], coords) <= 0.01
        )
        assert cells.touched(coords[cell_ids == cell], coords[cell], 0.1)[
            rows, cell_ids[neighbors]
        ].all()
    assert sum(comparison_counts) < 4000 * 200 / 5


def test_distance_join_replicates_points_per_district_not_per_cell(
    spark, set_limits, shuffled_visitors
):
    set_limits({Limit.BLOCK_ROWS: 256})
    points = generate_points("shell", 900, 16)
    ids = np.array(list(points))
    vectors = list(points.values())
    is_close_pair = (plain.distances(vectors, vectors) <= 0.9) & (ids[:, None] < ids)
    pair_ids = (ids[side].tolist() for side in np.nonzero(is_close_pair))
    assert_rows(
        find_close_pairs(make_points_df(spark, points), 0.9).select("id_a", "id_b"),
        zip(*pair_ids),
    )
    assert 900 <= sum(shuffled_visitors) < 8 * 900
