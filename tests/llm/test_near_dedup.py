"""Tests for BagMinHash, connected components and near-duplicate clustering."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farflung.llm import bagminhash, linking, queries
from farflung.llm.bagminhash import Similarity, exact_bags, overlap_matrix
from farflung.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from farflung.plans.components import merge_classes, empty_components
from farflung.settings import Limit
from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int = 5) -> Counter:
    words = split_on_whitespace(text)
    return Counter(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def reference_clusters(rows: list[tuple]) -> list[list[tuple]]:
    bags, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    inverted_index = defaultdict(list)
    for row_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(row_index)
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def min_doc_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def memberships(rows: list[tuple]) -> Counter:
    return Counter(
        (doc_id, min_doc_id(members), len(members))
        for members in reference_clusters(rows)
        for doc_id, _ in members
    )


def assert_clusters_match_reference(spark, rows: list[tuple]) -> None:
    assert Counter(
        collect_rows(
            near_duplicate_classes(
                with_conflicting_columns(make_documents_df(spark, rows))
            )
        )
    ) == memberships(rows)


def mixed_corpus() -> list[tuple]:
    edit_chain = [generate_text(200, "chain")]
    base_text = generate_text(104, "exact")
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    at_and_below_threshold = [
        base_text,
        " ".join(base_text.split()[:84]),
        " ".join(base_text.split()[21:]),
    ]
    same_shingle_set = ["a b c d e " * 10, "a b c d e " * 12, "a b c d e " * 30]
    texts = [
        *edit_chain,
        *at_and_below_threshold,
        *same_shingle_set,
        "two words",
        "two\nwords ",
        "words two",
        *[base_text] * 3,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (None, base_text), *edge_case_rows()]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("a b c d", "a b c e f"),
        ("a " * 100 + "b", "a " * 37 + "b b b c"),
        ("a", "a a a"),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    a, b = shingles(first, 1), shingles(second, 1)
    bags = bagminhash.shingle_bags(pa.array([first, second]), 1)
    estimated_jaccard = np.mean(
        [
            np.equal(*bagminhash.compute_signatures(bags, 512, seed))
            for seed in range(40)
        ]
    )
    assert estimated_jaccard == pytest.approx(
        (a & b).total() / (a | b).total(), abs=0.012
    )
    assert overlap_matrix(bags)[0, 1] == (a & b).total()


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [None, *(generate_text(n, n) for n in (1, 7, 60, 3000)), "x " * 500]
    )
    batched = bagminhash.compute_signatures(bagminhash.shingle_bags(texts, 5), 128, 1)
    per_row = [
        bagminhash.compute_signatures(
            bagminhash.shingle_bags(texts.slice(row, 1), 5), 128, 1
        )[0]
        for row in range(6)
    ]
    assert np.array_equal(batched, per_row) and np.isfinite(batched[1:]).all()


@pytest.mark.parametrize("width", [1, 5, 12])
def test_exact_bag_overlaps_match_reference_shingles(width):
    texts = [text for _, text in mixed_corpus()]
    reference_bags = [shingles(text, width) for text in texts]
    overlaps = overlap_matrix(exact_bags(pa.array(texts), width))
    assert all(
        overlaps[a, b] == (reference_bags[a] & reference_bags[b]).total()
        for a, b in combinations(range(len(texts)), 2)
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    colliding_words = ["rqyjcfr", "PX>w`^R&"]
    assert len(set(bagminhash.shingle_bags(pa.array(colliding_words), 5).shingles)) == 1
    assert_clusters_match_reference(spark, list(enumerate(colliding_words)))


def test_lsh_bands_are_derived_from_threshold():
    assert Similarity.at(0.8) == Similarity() and Similarity.at(1).bands == 1
    with pytest.raises(ValueError, match="too few"):
        Similarity.at(0.01)


def test_lower_threshold_finds_duplicates_with_up_to_five_percent_of_words_changed(
    spark,
):
    originals = [
        f"{generate_text(40, 'licence')} {generate_text(160, n)}" for n in range(100)
    ]
    near_duplicates = [
        replace_random_words(text, 2 * (1 + n % 5), n)
        for n, text in enumerate(originals)
    ]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, enumerate(originals + near_duplicates)),
        Similarity.at(0.55),
    )
    assert sorted(collect_rows(clusters_df)) == [(n, n % 100, 2) for n in range(200)]


def test_connected_components_of_path_and_star_graphs(spark, both_limits):
    path = random.Random(3).sample(range(24), 24)
    edges_df = make_df(
        spark,
        [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 130))],
        "a bigint, b bigint",
    )
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
    assert (
        dict(collect_rows(merge_classes(empty_components(spark), edges_df).df))
        == expected
    )


def test_clusters_match_brute_force(spark):
    assert_clusters_match_reference(spark, mixed_corpus())


def test_oversized_buckets_do_not_drop_matches(spark, set_limits, monkeypatch):
    set_limits({Limit.BLOCK_ROWS: 128, Limit.BROADCAST_BYTES: 120})
    monkeypatch.setattr(linking, "_MAX_BLOCKS", 3)
    monkeypatch.setattr(linking, "_BLOCKS_PER_LANE", 3)
    base_text = generate_text(150, "base")
    passage = generate_text(100, "passage")
    shared_prefix_texts = [f"{passage} {generate_text(10 + n, n)}" for n in range(30)]
    shared_middle_texts = [
        f"{generate_text(24, ('left', n % 5))} {generate_text(100, 'middle')} {generate_text(24, ('right', n // 5))}"
        for n in range(20)
    ]
    near_duplicates = [replace_random_words(base_text, 1 + n % 5, n) for n in range(50)]
    texts = [
        *near_duplicates,
        *shared_prefix_texts,
        *(f"{text} more" for text in shared_prefix_texts[::3]),
        *shared_middle_texts,
    ]
    assert_clusters_match_reference(spark, list(enumerate(texts)))


def test_prefix_filter_prunes_texts_that_only_share_a_passage(spark):
    passage = generate_text(100, "passage")
    texts_df = make_df(
        spark,
        [(n, f"{passage} {generate_text(30, n)}") for n in range(50)],
        "node bigint, text string",
    )
    assert linking._prefix_filter_entries(texts_df, Similarity()).count() == 0


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    input_rows = [
        *mixed_corpus(),
        (-1, generate_text(90, "tie")),
        (-1, generate_text(90, "tie") + " more"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, input_rows))
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_dicts(deduplicated_df)
    clusters = reference_clusters(input_rows)
    assert deduplicated_df.columns == docs.columns and len(rows) == len(clusters)
    for members in clusters:
        assert [
            row["doc_id"] for row in rows if (row["doc_id"], row["text"]) in members
        ] == [min_doc_id(members)]
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("given", [[], [(1, None), (2, None), (3, "alone")]])
def test_handles_corpus_without_duplicates(spark, given):
    assert_clusters_match_reference(spark, given)


def test_report_matches_brute_force(spark, sample_folder):
    rows = collect_rows(
        pq.read_table(f"{sample_folder}/documents.parquet", columns=["doc_id", "text"])
    )
    assert Counter(
        collect_rows(queries.near_duplicates(spark, sample_folder))
    ) == memberships(rows)
