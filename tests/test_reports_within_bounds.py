"""Tests that sampled and approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from farflung.queries import classes, clustering, distances, diversity, words
from tests import brute_force as plain
from tests.helpers import collect_rows


@pytest.fixture(scope="module")
def map_points(folder) -> dict:
    return plain.valid_points_by_id(plain.table(folder, "map_points"), 2)


@pytest.fixture(scope="module")
def features(folder) -> dict:
    return plain.valid_points_by_id(plain.table(folder, "feature_points"), 32)


@pytest.fixture(scope="module")
def records(folder) -> list[dict]:
    return plain.table(folder, "class_records")


def test_vocabulary_size(spark, folder):
    vocabularies, n_docs = defaultdict(set), Counter()
    for row in plain.table(folder, "corpus_docs"):
        for corpus in {row["corpus"], None}:
            vocabularies[corpus].update(plain.words(row["text"]))
            n_docs[corpus] += 1
    actual = collect_rows(words.approx_vocabulary_size(spark, folder))
    assert len(actual) == len(n_docs)
    for corpus, doc_count, estimate in actual:
        assert doc_count == n_docs[corpus]
        assert estimate == pytest.approx(len(vocabularies[corpus]), rel=0.03)


def test_frequent_words(spark, folder):
    counts = Counter(
        word
        for row in plain.table(folder, "corpus_docs")
        for word in plain.words(row["text"])
    )
    total = counts.total()
    actual = collect_rows(words.approx_frequent_words(spark, folder))
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= {
        word for word, _, _ in actual
    }
    for word, estimate, n_words in actual:
        assert n_words == total
        assert 0.0009 * total <= estimate <= counts[word] <= estimate + 0.0001 * total


def test_sampled_class_counts(spark, folder, records):
    counts = Counter(row["label"] for row in records if row["label"] is not None)
    actual = dict(collect_rows(classes.approx_class_counts(spark, folder)))
    assert (
        {label for label, n in counts.items() if n >= 250} <= set(actual) <= set(counts)
    )
    for label, estimate in actual.items():
        assert estimate % 10 == 0
        assert abs(estimate - counts[label]) <= 60 + 18 * math.sqrt(counts[label])
    assert actual == dict(collect_rows(classes.approx_class_counts(spark, folder)))


def test_partitions_are_balanced(spark, folder, records):
    partition_ids, sizes, max_sizes, totals = zip(
        *sorted(collect_rows(classes.spread_partitions(spark, folder)))
    )
    assert partition_ids == tuple(range(16))
    assert set(totals) == {sum(sizes)} == {len(records)}
    assert set(max_sizes) == {max(sizes)}
    assert max(sizes) - min(sizes) <= 16


def test_random_buckets_distribute_patterned_ids_evenly(spark, folder, records):
    actual = collect_rows(classes.random_buckets(spark, folder))
    assert sorted(record_id for record_id, _ in actual) == sorted(
        {row["record_id"] for row in records}
    )
    for remainder in range(16):
        sizes = Counter(
            bucket for record_id, bucket in actual if record_id % 16 == remainder
        )
        mean = sizes.total() / 16
        assert all(
            abs(sizes[bucket] - mean) <= 6 + 6 * math.sqrt(mean) for bucket in range(16)
        )


def test_sample_split(spark, folder, map_points):
    actual = collect_rows(distances.sample_split(spark, folder))
    assert {point_id: vec for point_id, vec, _ in actual} == map_points
    assert Counter(sampled for _, _, sampled in actual) == {
        True: 100,
        False: len(map_points) - 100,
    }


def test_sampled_diameter(spark, folder, features):
    actual = collect_rows(distances.diameter_sampled(spark, folder))
    unsampled_ids = sorted(set(features) - {row[0] for row in actual})
    assert len(unsampled_ids) == len(features) - 16
    for sample_id, farthest_id, dist, estimate in actual:
        dists = plain.distances(
            [features[sample_id]], [features[point_id] for point_id in unsampled_ids]
        )[0]
        assert (farthest_id, dist) == (unsampled_ids[dists.argmax()], dists.max())
        assert estimate == max(row[2] for row in actual)
    assert 0.5 <= actual[0][3] / plain.farthest_pair(features)[2] <= 1


def test_mean_distances(spark, folder, features):
    labels = {
        row["point_id"]: row["label"] for row in plain.table(folder, "feature_points")
    }
    groups = {**plain.group_points(features, labels.get), None: features}
    actual = collect_rows(distances.approx_avg_pairwise_distance(spark, folder))
    assert len(actual) == len(groups)
    for label, n_points, estimate in actual:
        assert n_points == len(groups[label])
        exact = plain.mean_distance(list(groups[label].values()))
        assert estimate == (None if exact is None else pytest.approx(exact, rel=0.005))


def test_distance_quantiles(spark, folder, map_points):
    percentiles, estimates = map(
        np.array,
        zip(*sorted(collect_rows(distances.approx_distance_quantiles(spark, folder)))),
    )
    coords = np.array(list(map_points.values()), order="F")
    n_below, n_at_or_below = np.zeros((2, len(percentiles)))
    for i, vec in enumerate(coords):
        dists = np.sqrt(plain.squared(coords[:i], vec))
        n_below += np.count_nonzero(dists < estimates[:, None], axis=1)
        n_at_or_below += np.count_nonzero(dists <= estimates[:, None], axis=1)
    assert percentiles.tolist() == [1, 10, 25, 50, 75, 90, 99]
    assert all(100 * n_below / math.comb(len(coords), 2) <= percentiles + 0.3)
    assert all(100 * n_at_or_below / math.comb(len(coords), 2) >= percentiles - 0.3)


def test_silhouettes(spark, folder, map_points):
    hubs = dict(
        sorted(
            plain.valid_points_by_id(plain.table(folder, "hubs"), 2, "hub_id").items()
        )
    )
    nearest = plain.nearest(map_points, list(hubs.values()))
    groups = plain.group_points(
        map_points, lambda point_id: list(hubs)[nearest[point_id][0]]
    )
    actual = collect_rows(clustering.approx_silhouette(spark, folder))
    assert {hub_id: n for hub_id, n, _ in actual} == {
        hub_id: len(members) for hub_id, members in groups.items()
    }
    assert {hub_id: value for hub_id, _, value in actual} == pytest.approx(
        plain.silhouettes(groups), abs=0.02
    )


def test_refined_subset_is_locally_optimal_within_tolerance(spark, folder, features):
    actual = collect_rows(diversity.diversity_swap_refinement(spark, folder))
    subset = [point_id for point_id, _ in actual]
    score = plain.diversity_score(features, subset)
    assert len(set(subset)) == 10
    assert [value for _, value in actual] == pytest.approx([score] * 10)
    candidates = [vec for point_id, vec in features.items() if point_id not in subset]
    for removed_id in subset:
        retained = [features[point_id] for point_id in subset if point_id != removed_id]
        best_sum = (
            plain.distances(retained, retained).sum() / 2
            + plain.distances(retained, candidates).sum(axis=0).max()
        )
        assert best_sum / 45 <= 1.01 * score


def test_excluding_outliers_reduces_cover_radius(spark, folder, map_points):
    actual = sorted(collect_rows(clustering.k_center_with_outliers(spark, folder)))
    max_outliers, (cover_radius, n_outliers) = len(map_points) // 100, actual[0][-2:]

    def get_sorted_distances(centers: list) -> list[float]:
        return sorted(
            (dist for _, dist in plain.nearest(map_points, centers).values()),
            reverse=True,
        )

    assert len(actual) <= 32
    assert all(map_points[row[1]] == row[2] for row in actual)
    assert (
        cover_radius
        == get_sorted_distances([row[2] for row in actual])[max_outliers]
        == max(row[4] for row in actual)
    )
    assert len(map_points) - sum(row[3] for row in actual) == n_outliers <= max_outliers
    assert (
        cover_radius
        < get_sorted_distances(
            [map_points[center] for center in plain.k_center(map_points, 32)]
        )[max_outliers]
    )


def test_diverse_words_are_distinct_and_in_vocabulary(spark, sample_folder):
    vocabulary = {
        word
        for row in plain.table(sample_folder, "corpus_docs")
        for word in plain.words(row["text"])
    }
    ranks, selected, scores = zip(
        *sorted(
            collect_rows(
                diversity.diverse_words_from_learned_vectors(spark, sample_folder)
            )
        )
    )
    assert ranks == tuple(range(1, 17))
    assert len(set(selected) & vocabulary) == 16
    assert 1 < scores[0] <= 2


@pytest.mark.parametrize(
    "report",
    [
        words.approx_frequent_words,
        classes.approx_class_counts,
        distances.sample_split,
        distances.diameter_sampled,
        distances.diameter_estimate_quality,
        distances.approx_distance_quantiles,
        clustering.approx_silhouette,
        clustering.k_center_first_point,
        clustering.k_center_curve,
        clustering.k_center_until_radius,
        clustering.k_center_per_source,
        clustering.k_center_via_coreset,
        clustering.k_center_with_outliers,
        clustering.k_center_clustering_job,
        clustering.cluster_majority_class,
        clustering.kmeans_from_k_center,
        diversity.diverse_subset,
        diversity.greedy_diverse,
        diversity.diversity_swap_refinement,
        diversity.weighted_coreset,
        diversity.coreset_quality_per_set,
        diversity.coreset_daily_merge,
        diversity.diverse_documents,
        diversity.diverse_words_from_learned_vectors,
    ],
    ids=lambda report: report.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_folder, report):
    assert collect_rows(report(spark, empty_folder)) == []


def test_empty_input_still_returns_summary_rows(spark, empty_folder):
    assert collect_rows(words.approx_vocabulary_size(spark, empty_folder)) == [
        (None, 0, 0)
    ]
    assert collect_rows(
        distances.approx_avg_pairwise_distance(spark, empty_folder)
    ) == [(None, 0, None)]
    assert collect_rows(distances.diameter_from_centers(spark, empty_folder)) == [
        (0.0,)
    ]
    assert collect_rows(classes.spread_partitions(spark, empty_folder)) == [
        (i, 0, 0, 0) for i in range(16)
    ]
    assert [
        row[2:]
        for row in collect_rows(
            diversity.diversity_parameter_sweep(spark, empty_folder)
        )
    ] == [(0, None)] * 9
