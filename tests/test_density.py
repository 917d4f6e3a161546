"""Tests for density-based clustering against a brute-force flood fill from every core point."""

import math

import numpy as np
import pytest

from farflung.kernels.arrays import Points
from farflung.operators import density, vicinity
from farflung.plans.components import merge_classes, empty_components
from farflung.queries import clustering
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import (
    assert_rows,
    make_df,
    make_points_df,
    collect_rows,
    generate_points,
)


def assert_clusters(spark, points: dict, radius: float, min_neighbors: int) -> set:
    dim = len(next(iter(points.values())))
    expected = plain.density_clusters(points, radius, min_neighbors)
    assert_rows(
        density.density_clusters(
            make_points_df(spark, points), dim, radius, min_neighbors
        ).drop("vec"),
        expected,
    )
    return {row[2] for row in expected} - {None}


def test_clusters_with_heavily_duplicated_position(spark, both_limits):
    assert len(assert_clusters(spark, generate_points("clusters", 900, 2), 0.25, 4)) > 5


def test_ties_and_distances_equal_to_radius_in_3d(spark):
    assert len(assert_clusters(spark, generate_points("grid", 150, 3), 1.0, 4)) > 2


def test_interleaved_spirals_form_separate_clusters(spark):
    angles = np.sqrt(np.arange(20, 700))
    spiral = np.column_stack([angles * np.cos(angles), angles * np.sin(angles)])
    ids = np.random.default_rng(0).permutation(2 * len(spiral)).tolist()
    assert (
        len(
            assert_clusters(
                spark, dict(zip(ids, np.vstack([spiral, -spiral]).tolist())), 1.0, 2
            )
        )
        == 2
    )


@pytest.mark.parametrize(("bulge", "n_clusters"), [(0.0, 2), (0.03, 1)])
def test_cells_connected_only_by_outermost_points(spark, set_limits, bulge, n_clusters):
    set_limits({Limit.BLOCK_ROWS: 16})
    diagonal = [[0.01 * step, 0.49 - 0.01 * step] for step in range(50)]
    vectors = [
        *diagonal,
        *([x + 1.0, y + 0.5] for x, y in diagonal),
        [0.37 + bulge, 0.12 + bulge],
        [1.12 - bulge, 0.87],
    ]
    assert len(assert_clusters(spark, dict(enumerate(vectors)), 1.0, 3)) == n_clusters


def test_spirals_duplicates_and_ties_in_high_dimensions(spark, both_limits):
    angles = np.sqrt(np.arange(20, 200))
    spiral = np.column_stack([angles * np.cos(angles), angles * np.sin(angles)])
    embedded_spirals = (
        np.vstack([spiral, -spiral])
        @ np.linalg.qr(np.random.default_rng(0).normal(size=(10, 2)))[0].T
    )
    lattice = np.pad(
        list(generate_points("grid", 150, 3).values()),
        [(0, 0), (0, 7)],
        constant_values=50,
    )
    vectors = [*embedded_spirals.tolist(), *lattice.tolist(), *[[-70.0] * 10] * 250]
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    assert len(assert_clusters(spark, dict(zip(ids, vectors)), 1.0, 2)) > 4


@pytest.mark.parametrize("radius", [0.0, 0.25, 99.0])
def test_spanning_forest_preserves_connectivity_with_fewer_edges_than_points(radius):
    points = generate_points("cloud", 500, 3)
    block = Points(np.array(list(points)), np.array(list(points.values())))
    edges = list(zip(*vicinity.spanning_forest(block, block[::-1], radius * radius)))
    assert sorted(edges) == sorted(
        (i, root)
        for i, _, root in plain.density_clusters(points, radius, 0)
        if i != root
    )


def test_long_path_graph_is_merged_without_collecting_edges(spark, set_limits):
    set_limits({Limit.BLOCK_BYTES: 200})
    nodes = np.random.default_rng(0).permutation(120).tolist()
    components = merge_classes(
        empty_components(spark),
        make_df(spark, zip(nodes, nodes[1:]), "a bigint, b bigint"),
    )
    assert_rows(components.df, [(node, 0) for node in range(1, 120)])


def test_density_clusters_query_matches_brute_force(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "map_points"), 2)
    rows = plain.density_clusters(points, 1.0, 10)
    clusters = plain.group_points(
        points, {point_id: cluster_id for point_id, _, cluster_id in rows}.get
    )
    cluster_stats = {
        cluster_id: (len(members), plain.farthest_pair(members)[2])
        for cluster_id, members in clusters.items()
        if cluster_id is not None
    }
    assert_rows(
        clustering.density_clusters_job(spark, folder),
        [(*row, *cluster_stats.get(row[2], (None, None))) for row in rows],
        "point_id bigint, is_core boolean, cluster_id bigint, cluster_size bigint, cluster_diameter double",
    )


def test_empty_and_noise_only_inputs_have_no_clusters(spark, empty_folder):
    assert collect_rows(clustering.density_clusters_job(spark, empty_folder)) == []
    assert (
        assert_clusters(spark, {1: [0.0], 2: [0.5], 3: [math.ldexp(1, 200)]}, 1.0, 2)
        == set()
    )


def test_skips_comparisons_within_known_components(monkeypatch):
    comparison_counts = []
    original_pairs_within = vicinity.pairs_within
    monkeypatch.setattr(
        vicinity,
        "pairs_within",
        lambda a, b, r: comparison_counts.append(len(a) * len(b))
        or original_pairs_within(a, b, r),
    )
    block = Points(np.arange(2000), np.random.default_rng(0).normal(size=(2000, 6)))
    nodes, roots = vicinity.spanning_forest(block, block, 16.0)
    assert (
        nodes.tolist() == list(range(1, 2000))
        and not roots.any()
        and sum(comparison_counts) < 2000 * 2000 / 20
    )


def test_dense_region_emits_fewer_edges_than_points(spark, set_limits, monkeypatch):
    set_limits({Limit.BLOCK_ROWS: 1024})
    edge_counts = []
    monkeypatch.setattr(
        vicinity,
        "merge_classes",
        lambda a, b: edge_counts.append(b.count()) or merge_classes(a, b),
    )
    points = generate_points("shell", 2000, 6)
    components_df = vicinity.connected_components_within_radius(
        make_points_df(spark, points), 1.0
    )
    assert_rows(components_df, [(point_id, min(points)) for point_id in points])
    assert edge_counts[0] < 200
