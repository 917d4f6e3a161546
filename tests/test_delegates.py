"""Tests for the delegate coreset, which preserves diversity that a centers-only coreset loses."""

from itertools import combinations

import pytest

from farflung.incremental.points import merge_delegates
from farflung.jobs import delegates
from farflung.operators.coresets import build_delegate_coreset
from farflung.operators.diversity import select_diverse_subset, greedy_diverse
from farflung.queries import diversity
from farflung.sources import store as stores
from farflung.sources.store import Store
from tests import brute_force as plain
from tests.helpers import (
    assert_rows,
    make_grouped_points_df,
    make_points_df,
    collect_rows,
    generate_points,
)

# Ten duplicate points at one distant position, plus nineteen evenly spaced points on a line.
DUPLICATE_AND_COLLINEAR_POINTS = {
    i: [1000.0 if i < 10 else i - 10.0] for i in range(29)
}
SHAPES = ["clusters", "grid", "shell", "copies", "line", "far", "cloud"]


def collect_group_scores(selected_df) -> dict:
    return dict(collect_rows(selected_df.select("group", "avg_distance").distinct()))


def test_coreset_retains_distant_duplicates(spark, tmp_path):
    points_df = make_points_df(spark, DUPLICATE_AND_COLLINEAR_POINTS)
    baseline_score = plain.diversity_score(
        DUPLICATE_AND_COLLINEAR_POINTS,
        plain.greedy_diverse_subset(DUPLICATE_AND_COLLINEAR_POINTS, 20),
    )
    report = delegates.run(
        points_df.withColumnRenamed("id", "point_id"),
        str(tmp_path),
        k=20,
        buckets=1,
        dim=1,
    )
    assert report.table.first().avg_distance == pytest.approx(baseline_score)
    assert (
        select_diverse_subset(points_df, 20, 1).first().avg_distance
        < 0.21 * baseline_score
    )
    assert_rows(
        Store(spark, str(tmp_path)).read("coreset").select("point_id", "vec"),
        DUPLICATE_AND_COLLINEAR_POINTS.items(),
    )


def test_delegate_coreset_with_skewed_groups(spark, both_limits):
    group_specs = {
        None: ("clusters", 900),
        "tied": ("grid", 400),
        "copies": ("copies", 300),
        "lone": ("cloud", 1),
    }
    groups = {
        group: generate_points(shape, n, 3) for group, (shape, n) in group_specs.items()
    }
    expected = [
        (group, point_id % 2, center, point_id, points[point_id])
        for group, points in groups.items()
        for point_id, center in plain.delegates(points, 3, 2, centers=4).items()
    ]
    assert_rows(
        build_delegate_coreset(
            make_grouped_points_df(spark, groups), 3, 2, ["group"], centers=4
        ),
        expected,
    )


def test_coreset_selection_approximates_full_dataset_score(spark):
    groups = {
        f"{shape}{dim}": generate_points(shape, 200, dim, seed=dim)
        for shape in SHAPES
        for dim in (1, 2, 5, 16)
    }
    coreset_df = build_delegate_coreset(
        make_grouped_points_df(spark, groups), 8, 2, ["group"]
    ).select("group", "id", "vec")
    scores = collect_group_scores(greedy_diverse(coreset_df, 8, ["group"], at_most=128))
    assert all(
        scores[name]
        >= 0.85 * plain.diversity_score(points, plain.greedy_diverse_subset(points, 8))
        for name, points in groups.items()
    )


def test_optimal_coreset_subset_satisfies_approximation_bound(spark):
    groups = {
        f"{shape}{seed}": generate_points(shape, 16, 2, seed)
        for shape in SHAPES
        for seed in range(2)
    }
    coreset_rows = collect_rows(
        build_delegate_coreset(
            make_grouped_points_df(spark, groups), 3, 1, ["group"]
        ).select("group", "id")
    )
    for name, points in groups.items():
        candidate_sets = points, [
            point_id for group, point_id in coreset_rows if group == name
        ]
        optimum, coreset_optimum = (
            max(
                plain.diversity_score(points, subset) for subset in combinations(ids, 3)
            )
            for ids in candidate_sets
        )
        radius = max(
            cluster[3]
            for cluster in plain.cluster_summaries(
                points, list(plain.k_center(points, 3))
            )
        )
        assert coreset_optimum >= max(optimum - 4 * radius, optimum / 5)


def test_solution_with_wrong_size_is_not_committed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        delegates,
        "greedy_diverse",
        lambda points, k, at_most: greedy_diverse(points, k - 1),
    )
    with pytest.raises(RuntimeError, match="expected 4 different picks"):
        delegates.run(
            make_points_df(spark, DUPLICATE_AND_COLLINEAR_POINTS).toDF(
                "point_id", "vec"
            ),
            str(tmp_path),
            4,
            1,
            1,
        )
    assert Store(spark, str(tmp_path)).version == 0
    with pytest.raises(ValueError, match="centers must be at least"):
        build_delegate_coreset(
            make_points_df(spark, DUPLICATE_AND_COLLINEAR_POINTS), 4, 1, centers=3
        )


def test_diversity_query_matches_brute_force(spark, folder):
    points = plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)
    center_by_id = plain.delegates(points, 16, 32)
    selected_ids = plain.greedy_diverse_subset(
        {point_id: points[point_id] for point_id in center_by_id}, 16
    )
    rank_by_id = {point_id: rank for rank, point_id in enumerate(selected_ids, 1)}
    score = plain.diversity_score(points, selected_ids)
    assert_rows(
        diversity.delegate_coreset_diversity_job(spark, folder),
        [
            (point_id, center, rank_by_id.get(point_id), score)
            for point_id, center in center_by_id.items()
        ],
        "point_id bigint, center_id bigint, pick_no int, avg_distance double",
    )
    assert (
        score
        >= 0.9 * diversity.greedy_diverse_features(spark, folder).first().avg_distance
    )


def test_incremental_merge_bounds_coreset_size_and_retains_duplicates_across_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "_FOLDERS_PER_LEVEL", 2)
    store = Store(spark, str(tmp_path))
    all_points = {}
    for load_no in range(4):
        cloud = enumerate(
            generate_points("cloud", 150, 12, seed=load_no).values(),
            1000 * load_no + 10,
        )
        batch = dict(cloud) | dict.fromkeys([0, load_no], [1000.0] * 12)
        all_points |= batch
        merge_delegates(
            store,
            make_points_df(spark, batch).toDF("point_id", "vec"),
            k=6,
            buckets=1,
            dim=12,
        )
    assert (
        len(store.folders("delegates")) == 1 and store.read("delegates").count() <= 36
    )
    selected_ids = [row.id for row in store.read("subset").collect()]
    assert len(set(selected_ids)) == 6 and plain.diversity_score(
        all_points, selected_ids
    ) >= 0.99 * plain.diversity_score(
        all_points, plain.greedy_diverse_subset(all_points, 6)
    )


def test_incremental_merge_query_matches_brute_force(spark, folder):
    rows = plain.table(folder, "point_feed")
    points = plain.valid_points_by_id(rows, 2)
    load_no_by_id = {row["point_id"]: row["load_no"] for row in rows}
    coreset_ids = set().union(
        *(
            plain.delegates(batch, 12, 8)
            for batch in plain.group_points(points, load_no_by_id.get).values()
        )
    )
    selected_ids = plain.greedy_diverse_subset(
        {point_id: points[point_id] for point_id in coreset_ids}, 12
    )
    assert_rows(
        diversity.delegate_coreset_incremental_merge(spark, folder),
        plain.selection_rows(points, selected_ids),
    )
    assert plain.diversity_score(points, selected_ids) >= 0.9 * plain.diversity_score(
        points, plain.greedy_diverse_subset(points, 12)
    )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert (
        collect_rows(diversity.delegate_coreset_incremental_merge(spark, empty_folder))
        == []
    )
    assert (
        collect_rows(diversity.delegate_coreset_diversity_job(spark, empty_folder))
        == []
    )
