"""Compare every report that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farflung.queries import (
    classes,
    classes_sql,
    clustering,
    clustering_sql,
    distances,
    distances_sql,
    diversity,
    diversity_sql,
    words,
    words_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_REPORT = {
    words.tokenize_documents: words_sql.TOKENS,
    words.term_frequencies: words_sql.TERM_FREQUENCIES,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_by_random_keys: words_sql.WORD_COUNT,
    words.word_count_by_partition: words_sql.WORD_COUNT,
    words.vocabulary_stats: words_sql.VOCABULARY_STATS,
    words.corpus_word_stats: words_sql.CORPUS_WORD_STATS,
    words.document_word_stats: words_sql.DOCUMENT_WORD_STATS,
    words.top_words_per_corpus: words_sql.TOP_WORDS_PER_CORPUS,
    words.word_length_histogram: words_sql.WORD_LENGTH_HISTOGRAM,
    words.vocabulary_growth: words_sql.VOCABULARY_GROWTH,
    words.vocabulary_overlap: words_sql.VOCABULARY_OVERLAP,
    words.word_count_incremental_merge: words_sql.WORD_COUNT_WITH_LOADS,
    words.word_count_classifier: words_sql.PREDICTED_CORPUS,
    classes.record_count: classes_sql.RECORD_COUNT,
    classes.sorted_class_counts: classes_sql.SORTED_CLASS_COUNTS,
    classes.most_frequent_class: classes_sql.MOST_FREQUENT_CLASS,
    classes.class_count_by_bucket: classes_sql.CLASS_COUNT_BY_BUCKET,
    classes.class_count_lookup: classes_sql.ONE_CLASS_COUNT,
    classes.class_frequency_ranking: classes_sql.CLASS_FREQUENCY_RANKING,
    classes.class_count_relabel_upsert: classes_sql.CURRENT_CLASS_COUNTS,
    classes.label_transitions: classes_sql.LABEL_TRANSITIONS,
    classes.bucket_skew_sweep: classes_sql.BUCKET_SKEW,
    classes.record_id_audit: classes_sql.RECORD_ID_AUDIT,
    classes.point_file_validation: classes_sql.POINT_FILE_VALIDATION,
    distances.pairwise_distances_within_sets: distances_sql.DISTANCES_WITHIN_SETS,
    distances.distances_to_hubs: distances_sql.DISTANCES_TO_HUBS,
    distances.avg_pairwise_distance: distances_sql.EMBEDDING_SPREAD,
    distances.set_spread_summary: distances_sql.SET_SPREAD,
    distances.farthest_pair: distances_sql.FARTHEST_PAIR,
    distances.farthest_embeddings: distances_sql.FARTHEST_EMBEDDINGS,
    distances.diameter_per_source: distances_sql.DIAMETER_PER_SOURCE,
    distances.nearest_other_point: distances_sql.NEAREST_OTHER_POINT,
    distances.farthest_partner_per_point: distances_sql.FARTHEST_OTHER_POINT,
    distances.farthest_features_per_point: distances_sql.FIVE_FARTHEST_FEATURES,
    distances.exact_nearest_neighbors: distances_sql.TEN_NEAREST_FEATURES,
    distances.stored_index_search: distances_sql.TEN_NEAREST_IN_FEED,
    distances.neighbor_counts_within_distance: distances_sql.NEIGHBOR_COUNTS,
    distances.close_feature_pairs: distances_sql.CLOSE_FEATURE_PAIRS,
    distances.feature_range_search: distances_sql.FEATURES_IN_RANGE,
    clustering.assign_to_centers: clustering_sql.NEAREST_SITE,
    clustering.worst_served_points: clustering_sql.WORST_SERVED_POINTS,
    clustering.site_cluster_summary: clustering_sql.SITE_CLUSTER_SUMMARY,
    clustering.isolated_points_job: clustering_sql.ISOLATED_POINTS,
    clustering.nearest_center_classifier: clustering_sql.NEAREST_CLASS_MEAN,
    clustering.isolated_features_job: clustering_sql.ISOLATED_FEATURES,
    clustering.density_clusters_job: clustering_sql.DENSE_MAP_REGIONS,
    clustering.feature_density_clusters_job: clustering_sql.DENSE_FEATURE_REGIONS,
    clustering.labels_from_nearest_neighbor: clustering_sql.NEAREST_LABELS,
    diversity.greedy_diverse_features: diversity_sql.GREEDY_DIVERSE_FEATURES,
    diversity.delegate_coreset_diversity_job: diversity_sql.DELEGATES_AND_PICKS,
}


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder", "empty_folder"])
def comparisons(spark, request):
    """Run all comparisons for one folder in a thread pool, since a single small query leaves most cores idle."""
    folder = request.getfixturevalue(request.param)

    def compare(report) -> None:
        assert_matches_sql(report(spark, folder), SQL_BY_REPORT[report], folder)

    with ThreadPoolExecutor(4) as pool:
        yield {report: pool.submit(compare, report) for report in SQL_BY_REPORT}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(comparisons, report):
    comparisons[report].result()
