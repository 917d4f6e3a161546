"""Tests for k-nearest-neighbor label voting against a brute-force SQL reference."""

from farflung.operators.votes import neighbor_votes
from farflung.queries.clustering import suspect_labels
from farflung.queries.clustering_sql import NEIGHBOR_VOTES
from farflung.queries.inputs import feature_points
from farflung.settings import Limit
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    generate_points,
)


def test_exact_votes_match_sql_on_edge_cases(spark, odd_folder):
    votes_df = neighbor_votes(feature_points(spark, odd_folder, "label"), 10, recall=1)
    assert_matches_sql(
        votes_df.withColumnRenamed("id", "point_id"), NEIGHBOR_VOTES, odd_folder
    )


def test_suspect_labels_includes_all_points_and_closely_matches_exact_results(
    spark, sample_folder
):
    results = suspect_labels(spark, sample_folder), run_sql(
        NEIGHBOR_VOTES, sample_folder
    )
    actual, expected = (sorted(collect_rows(result)) for result in results)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert sum(
        (a[2], a[-1]) == (b[2], b[-1]) for a, b in zip(actual, expected)
    ) >= 0.98 * len(expected)


def test_handles_ties_outvoted_labels_and_null_labels(spark):
    rows = [(1, [0.0], 7), (2, [1.0], 8), (3, [3.0], 7), (4, [2.5], None)]
    votes_df = neighbor_votes(
        make_df(spark, rows, "id bigint, vec array<double>, kind int"),
        2,
        "kind",
        recall=1,
    )
    tied_rows = [
        (1, 7, 8, 1, 1, 2, False),
        (3, 7, 8, 1, 1, 2, False),
        (4, None, 7, 1, 0, 2, False),
    ]
    assert_rows(votes_df, [*tied_rows, (2, 8, 7, 2, 0, 2, True)])


def test_handles_no_neighbors_and_empty_input(spark, empty_folder):
    single_point_df = make_df(
        spark, [(1, [0.0], None)], "id bigint, vec array<double>, label string"
    )
    assert_rows(neighbor_votes(single_point_df, 3), [(1, None, None, 0, 0, 0, False)])
    assert collect_rows(suspect_labels(spark, empty_folder)) == []


def test_avoids_unnecessary_shuffles_of_points_and_votes(
    spark, set_limits, shuffled_visitors
):
    rows = [
        (point_id, vec, point_id % 3)
        for point_id, vec in generate_points("shell", 900, 16).items()
    ]
    points_df = make_df(spark, rows, "id bigint, vec array<double>, label int")
    expected = collect_rows(neighbor_votes(points_df, 5))
    set_limits({Limit.BROADCAST_BYTES: 100_000})
    votes_df = neighbor_votes(points_df, 5)
    assert not [
        line
        for line in get_physical_plan(votes_df).splitlines()
        if "hashpartitioning" in line and "vote#" in line
    ]
    assert_rows(votes_df, expected)
    assert shuffled_visitors == [900, 900]
