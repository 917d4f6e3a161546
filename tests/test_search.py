"""Tests for high-dimensional nearest-neighbor search and neighbor counts using a pivot index."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farflung.kernels import boxes
from farflung.kernels import neighbors as kernels
from farflung.kernels.arrays import Points
from farflung.kernels.boxes import BoxedTargets
from farflung.kernels.pivots import Cells, fit_kmeans, nearest_pivot
from farflung.operators import neighbors, search, vicinity
from farflung.operators.points import deduplicate_positions
from farflung.operators.sampling import sample_points
from farflung.plans import pivots
from farflung.plans.checkpoints import materialize
from farflung.plans.pivots import PivotIndex
from farflung.queries import distances
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import (
    assert_rows,
    make_df,
    get_physical_plan,
    make_points_df,
    collect_rows,
    generate_points,
)

EXTREME_POINTS = {1: [1e308] * 6, 2: [-1e308] * 6, 3: [1e308] * 6, 4: [1e-200] * 6}


def generate_clustered_points(n: int, dim: int, n_clusters: int) -> dict:
    rng = np.random.default_rng(0)
    coords = 6 * rng.normal(size=(n_clusters, dim))[
        np.arange(n) % n_clusters
    ] + rng.normal(size=(n, dim))
    return dict(enumerate(coords.tolist()))


def validate_and_compute_recall(
    actual: list[tuple], queries: dict, targets: dict, k: int
) -> float:
    """Assert that the results are complete, ranked and have exact distances, then return recall@k."""
    expected = plain.k_nearest(queries, targets, k, others_only=True)
    kth_dists, actual = {query: dist for query, _, _, dist in expected}, sorted(actual)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert len(
        {(query, neighbor) for query, _, neighbor, _ in actual if neighbor != query}
    ) == len(actual)
    pairs = np.array([[queries[row[0]], targets[row[2]]] for row in actual])
    assert [row[3] for row in actual] == np.sqrt(
        np.square(pairs[:, 0] - pairs[:, 1]).cumsum(axis=1)[:, -1]
    ).tolist()
    return float(np.mean([dist <= kth_dists[query] for query, _, _, dist in actual]))


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    "shape", ["clusters", "grid", "shell", "copies", "line", "far"]
)
@pytest.mark.parametrize("extremes", [{}, EXTREME_POINTS])
def test_cell_distance_bounds_hold_for_all_members(shape, extremes):
    coords = np.array([*generate_points(shape, 300, 6).values(), *extremes.values()])
    centroids = fit_kmeans(coords[::3], 9)
    assignments, sq_dists = nearest_pivot(coords, centroids)
    cell_ids = np.unique(assignments)
    dists = plain.distances(coords, coords)
    radii = np.sqrt([sq_dists[assignments == cell].max() for cell in cell_ids])
    _, lower, upper = Cells(
        Points(cell_ids, centroids[cell_ids]), radii, np.bincount(assignments)[cell_ids]
    ).survey(coords)
    for i, cell in enumerate(cell_ids):
        assert (lower[:, i] <= dists[:, assignments == cell].min(axis=1)).all()
        assert (upper[:, i] >= dists[:, assignments == cell].max(axis=1)).all()


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_exact_search_handles_duplicates_ties_and_extreme_values(spark, both_limits):
    points = (
        generate_points("clusters", 300, 6)
        | generate_points("grid", 150, 6, seed=1)
        | EXTREME_POINTS
    )
    points_df = make_points_df(spark, points)
    result_df = search.nearest_neighbors(
        points_df, points_df, 4, recall=1, others_only=True
    )
    assert_rows(result_df, plain.k_nearest(points, points, 4, others_only=True))


def test_separate_queries_with_fewer_than_k_targets(spark):
    queries = generate_points("cloud", 20, 3)
    targets = generate_points("cloud", 7, 3, seed=1)
    index = PivotIndex.of(materialize(make_points_df(spark, targets)), 4)
    result_df = search.search(index, make_points_df(spark, queries), 10, probes=1)
    assert_rows(result_df, plain.k_nearest(queries, targets, 10, others_only=False))
    with pytest.raises(ValueError, match="recall"):
        search.nearest_neighbors(
            make_points_df(spark, queries), make_points_df(spark, targets), 3, recall=0
        )


def make_points_block(points: dict) -> Points:
    return Points(
        np.array(sorted(points)),
        np.array([points[point_id] for point_id in sorted(points)]),
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    "shape", ["clusters", "grid", "shell", "copies", "line", "far"]
)
def test_cell_index_returns_first_nearest_target(shape):
    queries = make_points_block(generate_points(shape, 200, 6, seed=1) | EXTREME_POINTS)
    targets = make_points_block(generate_points(shape, 400, 6) | {2: EXTREME_POINTS[2]})
    sq_dists = np.array([plain.squared(targets.coords, vec) for vec in queries.coords])
    indices, min_sq_dists = kernels.FiledTargets.of(targets).nearest(queries)
    assert (
        indices.tolist() == sq_dists.argmin(axis=1).tolist()
        and min_sq_dists.tolist() == sq_dists.min(axis=1).tolist()
    )


def test_cell_index_prunes_most_pairs_on_clustered_data(monkeypatch):
    points = make_points_block(generate_clustered_points(9000, 32, 30))
    pair_counts = []
    nearest_pairs = kernels.nearest_pairs

    def nearest_pairs_spy(queries, targets, *args, **kwargs):
        pair_counts.append(len(queries) * len(targets))
        return nearest_pairs(queries, targets, *args, **kwargs)

    monkeypatch.setattr(kernels, "nearest_pairs", nearest_pairs_spy)
    kernels.FiledTargets.of(points[:8000]).nearest(points[8000:])
    assert sum(pair_counts) < 8000 * 1000 / 10


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_assigns_to_many_high_dimensional_centers_with_string_ids(
    spark, set_limits, broadcast_bytes
):
    set_limits({Limit.BROADCAST_BYTES: broadcast_bytes})
    vectors = np.round(list(generate_clustered_points(2400, 12, 20).values())).tolist()
    points = dict(enumerate(vectors[2000:]))
    center_ids = [f"center {i:04}" for i in range(2100)]
    centers_df = make_df(
        spark, zip(center_ids, vectors), "id string, vec array<double>"
    )
    result_df = neighbors.assign_to_centers(
        make_points_df(spark, points), centers_df
    ).select("id", "center_id", "dist")
    nearest = plain.nearest(points, vectors[:2100])
    assert_rows(
        result_df,
        [(point_id, center_ids[i], dist) for point_id, (i, dist) in nearest.items()],
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (broadcast_bytes == 1000)


def test_single_point_has_no_neighbors(spark):
    single_point_df = make_points_df(spark, {7: [1.0, 2.0]})
    assert (
        collect_rows(
            search.nearest_neighbors(
                single_point_df, single_point_df, 3, others_only=True
            )
        )
        == []
    )


def test_approximate_search_is_independent_of_partitioning(spark):
    points = generate_points("grid", 1500, 8)
    points_df = make_points_df(spark, points)
    input_dfs = points_df.coalesce(1), points_df.orderBy(F.desc("id")).repartition(5)
    first, second = (
        sorted(collect_rows(search.nearest_neighbors(df, df, 5, others_only=True)))
        for df in input_dfs
    )
    assert (
        first == second
        and 0.9 <= validate_and_compute_recall(first, points, points, 5) < 1
    )


def test_clustered_data_needs_few_probes_and_candidate_cells(spark, monkeypatch):
    monkeypatch.setattr(pivots, "_FAN_OUT", 8)
    positions = deduplicate_positions(
        make_points_df(spark, generate_clustered_points(4000, 16, 40))
    )
    index = PivotIndex.of(positions, 40)
    assert 30 <= len(index.cells.pivots) <= 50 and index.cells.weights.sum() == 4000
    assert (
        search.tune_num_probes(
            index, sample_points(positions.df, 100), 10, 0.96, others_only=True
        )
        <= 3
    )
    assert (
        vicinity.with_candidate_cells(positions.df, index.cells, 4.0)
        .agg(F.avg(F.size("cells")))
        .first()[0]
        < 3
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    ("radius", "broadcast_bytes"), [(0.0, 1 << 20), (3.0, 120), (60.0, 1 << 20)]
)
def test_neighbor_counts_handle_many_duplicates_and_boundary_distances(
    spark, set_limits, radius, broadcast_bytes
):
    set_limits({Limit.BLOCK_ROWS: 32, Limit.BROADCAST_BYTES: broadcast_bytes})
    points = (
        generate_points("clusters", 600, 6)
        | generate_points("grid", 200, 6, seed=1)
        | EXTREME_POINTS
    )
    points |= {5: [0.0] * 6, 6: [-0.0] * 6}
    expected = [
        (point_id, len(neighborhood))
        for point_id, neighborhood in plain.neighborhoods(points, radius).items()
    ]
    assert_rows(
        vicinity.count_neighbors(make_points_df(spark, points), radius), expected
    )


def test_approx_nearest_neighbors_schema_and_recall(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)
    report_df = distances.approx_nearest_neighbors(spark, folder)
    assert (
        report_df.schema.simpleString()
        == "struct<point_id:bigint,neighbor_rank:int,neighbor_id:bigint,dist:double>"
    )
    assert (
        validate_and_compute_recall(collect_rows(report_df), points, points, 10) >= 0.93
    )


def test_embedding_search_recall(spark, sample_folder):
    rows = [
        row | {"vec": row["embedding"]}
        for row in plain.table(sample_folder, "embeddings")
    ]
    points = plain.valid_points_by_id(rows, 64, "vec_id")
    queries = {vec_id: vec for vec_id, vec in points.items() if vec_id % 100 == 0}
    assert (
        validate_and_compute_recall(
            collect_rows(distances.embedding_search(spark, sample_folder)),
            queries,
            points,
            10,
        )
        >= 0.93
    )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert collect_rows(distances.approx_nearest_neighbors(spark, empty_folder)) == []
    targets_df = make_points_df(spark, {1: [0.0], 2: [1.0]})
    assert (
        collect_rows(
            search.nearest_neighbors(targets_df.filter("id > 2"), targets_df, 1)
        )
        == []
    )


def test_pivot_index_preserves_existing_gap_column(spark):
    points = generate_points("cloud", 30, 4)
    index = PivotIndex.of(
        materialize(make_points_df(spark, points).withColumn("gap", F.lit(99.0))), 3
    )
    assert_rows(
        index.points.select("id", "gap"), [(point_id, 99.0) for point_id in points]
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(
    "shape", ["clusters", "grid", "shell", "copies", "line", "far"]
)
@pytest.mark.parametrize("dim", [1, 2, 3])
def test_bounding_box_index_returns_first_nearest_target(shape, dim):
    extremes = {point_id: vec[:dim] for point_id, vec in EXTREME_POINTS.items()}
    queries = make_points_block(
        generate_points(shape, 200, dim, seed=1) | extremes | {5: [0.5] * dim}
    )
    targets = make_points_block(generate_points(shape, 400, dim) | {2: extremes[2]})
    sq_dists = np.array([plain.squared(targets.coords, vec) for vec in queries.coords])
    indices, min_sq_dists = BoxedTargets.of(targets).nearest(queries)
    assert (
        indices.tolist() == sq_dists.argmin(axis=1).tolist()
        and min_sq_dists.tolist() == sq_dists.min(axis=1).tolist()
    )


def test_2d_query_cost_grows_sublinearly_with_center_count(monkeypatch):
    rng = np.random.default_rng(0)
    input_sizes = []
    squared = boxes.squared
    costs = []
    monkeypatch.setattr(
        boxes, "squared", lambda a, b: input_sizes.append(b.size) or squared(a, b)
    )
    for n_centers in (4000, 128_000):
        index = neighbors._index_targets(
            Points(np.arange(n_centers), rng.normal(size=(n_centers, 2)))
        )
        index.nearest(Points(np.arange(500), rng.normal(size=(500, 2))))
        costs.append(sum(input_sizes) - sum(costs))
    assert 0 < costs[1] < 2 * costs[0]
