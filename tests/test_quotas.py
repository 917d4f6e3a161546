"""Tests for diverse subset selection under a per-class quota."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from farflung.kernels.quotas import select_diverse_with_quota
from farflung.operators.coresets import Quota, build_delegate_coreset
from farflung.operators.diversity import diverse_under_quota
from farflung.queries import diversity
from farflung.settings import Limit
from tests import brute_force as plain
from tests.helpers import assert_rows, make_df, collect_rows, generate_points

SHAPES = ["clusters", "grid", "shell", "copies", "line", "far", "cloud"]


def assign_skewed_labels(points: dict, labels: list) -> dict:
    """Assign the first label to half of the points and cycle through all labels for the rest."""
    return {
        point_id: labels[i % 2 and i // 2 % len(labels)]
        for i, point_id in enumerate(points)
    }


def make_labelled_df(spark, points: dict, labels: dict):
    rows = [(point_id, vec, labels[point_id]) for point_id, vec in points.items()]
    return make_df(spark, rows, "id bigint, vec array<double>, label string")


def satisfies_quota(ids, labels: dict, limit: int) -> bool:
    return max(Counter(labels[point_id] for point_id in ids).values()) <= limit


def brute_force_best_score(
    points: dict, candidates, labels: dict, k: int, limit: int
) -> float:
    return max(
        plain.diversity_score(points, ids)
        for ids in combinations(candidates, k)
        if satisfies_quota(ids, labels, limit)
    )


def select_reference_delegates(
    points: dict, labels: dict, k: int, buckets: int, limit: int
) -> dict:
    """Map delegate IDs to center IDs, taking up to k points per center, nearest first, skipping classes at quota."""
    delegates = {}
    for bucket in plain.group_points(
        points, lambda point_id: point_id % buckets
    ).values():
        centers = list(plain.k_center(bucket, k))
        assignments = plain.nearest(bucket, [bucket[center] for center in centers])
        for point_id in sorted(
            bucket, key=lambda point_id: (assignments[point_id][1], point_id)
        ):
            center = centers[assignments[point_id][0]]
            center_delegates = [
                delegate
                for delegate, assigned_center in delegates.items()
                if assigned_center == center
            ]
            if len(center_delegates) < k and satisfies_quota(
                [*center_delegates, point_id], labels, limit
            ):
                delegates[point_id] = center
    return delegates


@pytest.mark.parametrize("shape", SHAPES)
def test_swap_search_reaches_local_optimum_near_global_optimum(shape):
    points = dict(enumerate(generate_points(shape, 12, 3).values()))
    labels = assign_skewed_labels(points, [0, 1, 2, 3])
    selected = select_diverse_with_quota(
        np.array(list(points.values())), np.array(list(labels.values())), 6, 2
    )
    assert len(set(selected)) == 6 and satisfies_quota(selected, labels, 2)
    swapped = (
        {*selected, added_id} - {removed_id}
        for removed_id in selected
        for added_id in points.keys() - selected
    )
    score = plain.diversity_score(points, selected)
    assert all(
        plain.diversity_score(points, ids) <= score * (1 + 1e-8)
        for ids in swapped
        if satisfies_quota(ids, labels, 2)
    )
    assert score >= 0.9 * brute_force_best_score(points, points, labels, 6, 2)


def test_delegate_coreset_skips_classes_at_quota(spark, both_limits):
    points = generate_points("clusters", 600, 3) | generate_points(
        "grid", 300, 3, seed=1
    )
    labels = assign_skewed_labels(points, [None, "", "null", "fig"])
    coreset_df = build_delegate_coreset(
        make_labelled_df(spark, points, labels), 5, 2, quota=Quota("label", 2)
    )
    assert_rows(
        coreset_df.select("id", "center_id"),
        select_reference_delegates(points, labels, 5, 2, 2).items(),
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_best_delegate_subset_satisfies_approximation_bound(shape):
    points = generate_points(shape, 24, 2)
    labels = assign_skewed_labels(points, ["fig", "pear", "plum", None])
    radius = max(
        cluster[3]
        for cluster in plain.cluster_summaries(points, list(plain.k_center(points, 3)))
    )
    coreset_score = brute_force_best_score(
        points, select_reference_delegates(points, labels, 3, 1, 1), labels, 3, 1
    )
    assert (
        coreset_score
        >= brute_force_best_score(points, points, labels, 3, 1) - 4 * radius
    )


def test_rare_class_among_duplicate_points_survives_second_reduction(spark, set_limits):
    set_limits({Limit.BLOCK_ROWS: 8})
    points = {point_id: [1000.0 * (point_id % 2)] for point_id in range(200)}
    labels = dict.fromkeys(points, "common") | {198: "rare", 199: None}
    result_df = diverse_under_quota(
        make_labelled_df(spark, points, labels), 4, 5, Quota("label", 2)
    )
    assert_rows(
        result_df.drop("vec"),
        [(point_id, labels[point_id], 4000 / 6) for point_id in (0, 1, 198, 199)],
    )


def test_too_few_classes_yield_fewer_points_and_zero_quota_raises(spark):
    points_df = make_labelled_df(
        spark, {1: [0.0], 2: [5.0], 3: [9.0]}, {1: "fig", 2: "fig", 3: "fig"}
    )
    assert_rows(
        diverse_under_quota(points_df, 3, 2, Quota("label", 1)),
        [(1, [0.0], "fig", None)],
    )
    with pytest.raises(ValueError, match="limit must be at least 1"):
        Quota("label", 0)


def test_report_score_is_close_to_swap_search_over_all_points(spark, folder):
    rows = plain.table(folder, "feature_points")
    points = plain.valid_points_by_id(rows, 32)
    labels = {row["point_id"]: row["label"] for row in rows}
    report_df = diversity.diverse_subset_under_quota(spark, folder).checkpoint()
    selected = [row[0] for row in collect_rows(report_df)]
    assert len(selected) == min(
        16, len({labels[point_id] for point_id in points})
    ) and satisfies_quota(selected, labels, 1)
    assert_rows(
        report_df,
        [
            (point_id, labels[point_id], plain.diversity_score(points, selected))
            for point_id in selected
        ],
    )

    classes = np.unique(
        [repr(labels[point_id]) for point_id in points], return_inverse=True
    )[1]
    baseline = select_diverse_with_quota(
        np.array(list(points.values())), classes, 16, 1
    )
    assert plain.diversity_score(points, selected) >= 0.95 * plain.diversity_score(
        points, [list(points)[i] for i in baseline]
    )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert collect_rows(diversity.diverse_subset_under_quota(spark, empty_folder)) == []
