"""Block kernels match the brute-force reference, especially with distance ties and floating-point rounding."""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.kernels.arrays import Points, row_values, to_matrix
from farflung.kernels.cells import cells_within, median_splits
from farflung.kernels.distances import (
    RELATIVE_TOLERANCE,
    find_best_matches,
    mean_distance,
    squared,
    squared_distance_matrix,
)
from farflung.kernels.selection import ShortlistCutoff, farthest_first, farthest_pairs
from farflung.kernels.summaries import (
    extreme_points,
    max_extreme_points,
    grid_sample,
    convex_layers,
)
from tests import brute_force as plain
from tests.helpers import generate_points

pytestmark = pytest.mark.filterwarnings(
    "ignore:overflow encountered", "ignore:invalid value encountered"
)

SHAPES = ["cloud", "grid", "shell", "line", "copies", "far", "clusters"]
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


@st.composite
def point_sets(
    draw,
    dims=(1, 2, 3, 5, 32),
    sizes=(1, 2, 3, 9, 60, 450),
    scales=(1.0, 1.0, 1.0, 1e-170, 1e160),
) -> dict:
    """Generate points with IDs starting at 0. The extreme scales make squared distances underflow or overflow."""
    choices = (draw(st.sampled_from(options)) for options in (SHAPES, sizes, dims))
    coords = np.array(
        list(generate_points(*choices, seed=draw(st.integers(0, 999))).values())
    )
    return dict(enumerate((coords * draw(st.sampled_from(scales))).tolist()))


def make_points_block(points: dict) -> Points:
    return Points(np.array(list(points)), np.array(list(points.values())))


@deterministic_settings
@given(point_sets())
def test_squared_distance_sums_in_coordinate_order(points):
    coords = make_points_block(points).coords
    assert np.array_equal(squared(coords, coords[0]), plain.squared(coords, coords[0]))


@deterministic_settings
@given(point_sets())
def test_distance_matrix_is_accurate_even_for_close_points(points):
    coords = make_points_block(points).coords
    exact = np.array([plain.squared(coords, vec) for vec in coords])
    np.testing.assert_allclose(
        squared_distance_matrix(coords, coords),
        exact,
        rtol=RELATIVE_TOLERANCE / 10,
        atol=0,
    )
    assert mean_distance(coords) == pytest.approx(
        plain.mean_distance(list(points.values()))
    )


@deterministic_settings
@given(point_sets(), st.booleans())
def test_nearest_and_farthest_neighbors_match_brute_force(points, farthest):
    match_indices, sq_dists = find_best_matches(
        make_points_block(points), make_points_block(points), farthest, others_only=True
    )
    matches = [
        (point_id, match_indices[point_id], math.sqrt(sq_dists[point_id]))
        for point_id in points
        if match_indices[point_id] >= 0
    ]
    assert matches == plain.nearest_or_farthest_neighbors(points, farthest)


@deterministic_settings
@given(point_sets(), st.integers(1, 12))
def test_farthest_first_matches_brute_force(points, k):
    traversal = farthest_first(make_points_block(points), np.full(len(points), np.inf))
    assert [idx for idx, _ in islice(traversal, k)] == list(plain.k_center(points, k))


def test_farthest_first_stops_at_shortlist_cutoff():
    shortlist = make_points_block({1: [9.0], 2: [-5.0], 3: [8.0]})
    sq_dists = np.array([81.0, 25.0, 64.0])
    assert list(farthest_first(shortlist, sq_dists, ShortlistCutoff(25.0, 2))) == [
        (0, 81.0),
        (1, 25.0),
    ]
    assert list(farthest_first(shortlist, sq_dists, ShortlistCutoff(25.0, 1))) == [
        (0, 81.0)
    ]


@deterministic_settings
@given(point_sets(), st.integers(1, 11))
def test_farthest_pairs(points, k):
    assert farthest_pairs(
        make_points_block(points).coords, k
    ) == plain.greedy_diverse_subset(points, k)


@deterministic_settings
@given(
    point_sets(dims=(1, 2, 2, 3), sizes=(60, 450)),
    st.integers(1, 7),
    st.sampled_from([0, 1e3, 1e9, 1e15, 1e30]),
)
def test_per_partition_convex_layers_preserve_greedy_selection(
    points, k, outlier_offset
):
    # With a sufficiently distant outlier, rounding makes many points tie in their distance to it.
    points[len(points)] = [x + outlier_offset for x in points[0]]
    coords = make_points_block(points).coords
    partitions = [np.arange(start, len(coords), 2) for start in (0, 1)]
    candidates = np.concatenate(
        [
            partition[convex_layers(coords[partition], k, np.ptp(coords, axis=0).max())]
            for partition in partitions
        ]
    )
    assert plain.greedy_diverse_subset(
        points, k, sorted(candidates)
    ) == plain.greedy_diverse_subset(points, k)


@pytest.mark.parametrize(
    "shape", ["cloud", "grid", "line", "copies", "far", "clusters"]
)
def test_convex_layers_are_small_in_2d(shape):
    assert (
        len(
            convex_layers(
                make_points_block(generate_points(shape, 20_000, 2)).coords, 2, 0.0
            )
        )
        < 40
    )


@deterministic_settings
@given(
    point_sets(dims=(2,), sizes=(3000,), scales=(1.0, 1e-9)),
    st.integers(1, 3),
    st.booleans(),
)
def test_merged_grid_samples_preserve_radius_bound(points, k, has_drift):
    coords = make_points_block(points).coords
    order = (
        np.argsort(coords[:, 0], kind="stable") if has_drift else np.arange(len(coords))
    )
    sample_indices = order[:0]
    for batch in np.array_split(order, 15):
        merged = np.sort(np.concatenate([sample_indices, batch]))
        sample_indices = merged[grid_sample(coords[merged], 100 * k)]
        assert len(sample_indices) <= 100 * k

    def compute_covering_radius(candidates) -> float:
        centers = plain.k_center(
            {point_id: points[point_id] for point_id in candidates}, k
        )
        return max(
            dist
            for _, dist in plain.nearest(
                points, [points[center] for center in centers]
            ).values()
        )

    assert compute_covering_radius(sample_indices) <= 2.5 * compute_covering_radius(
        points
    )


def test_near_max_doubles_do_not_coarsen_grid_sample():
    coords = np.vstack(
        [
            [[1.7e308, 0.0], [1e308, 0.0]],
            make_points_block(generate_points("cloud", 2000, 2)).coords,
        ]
    )
    sample_indices = grid_sample(coords, 100)
    assert len(sample_indices) > 50 and sample_indices[:2].tolist() == [0, 1]


def test_grid_sample_uses_over_half_its_capacity_in_high_dimensions():
    assert (
        50
        < len(
            grid_sample(
                make_points_block(generate_points("cloud", 2000, 32)).coords, 100
            )
        )
        <= 100
    )


@deterministic_settings
@given(point_sets(dims=(2,), scales=(1.0,)))
def test_extreme_points_approximate_diameter(points):
    extreme_indices = extreme_points(make_points_block(points).coords, 4).tolist()
    assert min(4, len(points)) <= len(extreme_indices) <= max_extreme_points(2, 4)
    assert (
        plain.farthest_pair(points, extreme_indices)[2]
        >= 0.99 * plain.farthest_pair(points)[2]
    )


@deterministic_settings
@given(point_sets(dims=(1, 2, 5), sizes=(60, 450)))
def test_range_query_returns_cell_of_every_point_within_radius(points):
    coords = make_points_block(points).coords
    axes = np.zeros(16, dtype=np.int32)
    values = np.zeros(16)
    for cell, axis, value in median_splits(coords, 1, 4):
        axes[cell], values[cell] = axis, value
    _, assigned_cells = cells_within(axes, values, coords, np.full(len(coords), -1.0))
    offsets, cells = cells_within(axes, values, coords, squared(coords, coords[::-1]))
    assert all(
        assigned_cell in cells[start:end]
        for assigned_cell, start, end in zip(assigned_cells[::-1], offsets, offsets[1:])
    )


def test_decodes_sliced_blocks_of_different_dimensions():
    rows = [
        [{"id": 0, "vec": [9.0]}],
        None,
        [],
        [{"id": 1, "vec": [1.0, 2.0]}],
        [{"id": 2, "vec": [3.0]}],
    ]
    null_block, empty_block, block_2d, block_1d = row_values(pa.array(rows)[1:])
    assert (
        null_block,
        len(empty_block),
        block_2d.coords.tolist(),
        block_1d.ids.tolist(),
    ) == (None, 0, [[1.0, 2.0]], [2])


def test_rejects_mixed_dimensions():
    with pytest.raises(ValueError, match="cannot be compared"):
        to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]))
    with pytest.raises(ValueError, match="cannot be compared"):
        find_best_matches(
            make_points_block({1: [1.0]}), make_points_block({2: [1.0, 2.0]})
        )
