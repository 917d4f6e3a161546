"""Tests for the word and class operators on small edge-case inputs."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from farflung.operators import (
    bayes,
    classes,
    diversity,
    partitioning,
    text_points,
    word_sketches,
    words,
)
from farflung.plans.checkpoints import materialize
from tests import brute_force as plain
from tests.helpers import assert_rows, make_df, collect_rows

# Synthetic texts covering whitespace, line-ending and Unicode edge cases.
EXPECTED_TOKENS = {
    "a b": ["a", "b"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "a  ": ["a"],
    "": [""],
    "  ": [],
    None: [],
    "a\tb\u00a0c\u2028d": ["a\tb\u00a0c\u2028d"],
    "a \nb": ["a", "b"],
    "a\r\nA,\r\rb\n": ["a", "A,", "", "b", ""],
    " \n \r a": ["", "a"],
    "\u00e9 e\u0301 \U0001d42f \uff56": ["\u00e9", "e\u0301", "\U0001d42f", "\uff56"],
}
FRUIT_ROWS = [(0, "pear"), (1, "fig"), (2, "pear"), (-3, "fig"), (4, "plum"), (4, None)]


def make_documents_df(spark, texts):
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def generate_topic_documents(n: int, seed: int) -> list[tuple]:
    """Generate documents that mix topic-specific words with words shared by all topics."""
    rng = random.Random(seed)
    topics = rng.choices(["sea", "sky", "soil"], k=n)
    texts = [
        " ".join(f"{rng.choice([topic, 'any'])}{rng.randrange(12)}" for _ in range(20))
        for topic in topics
    ]
    return list(zip(range(n), topics, texts))


def test_tokens_positions_and_term_frequencies(spark):
    docs_df = make_documents_df(spark, EXPECTED_TOKENS)
    expected = [
        (doc_id, *indexed_token)
        for doc_id, tokens in enumerate(EXPECTED_TOKENS.values())
        for indexed_token in enumerate(tokens)
    ]
    assert_rows(words.tokenize(docs_df), expected)
    term_counts = Counter((doc_id, word) for doc_id, _, word in expected)
    assert_rows(
        words.term_frequencies(docs_df), [(*term, n) for term, n in term_counts.items()]
    )
    assert list(map(plain.words, EXPECTED_TOKENS)) == list(EXPECTED_TOKENS.values())


@pytest.mark.parametrize("mode", words.COUNTING_MODES)
def test_counting_modes_agree(spark, mode):
    counts = Counter(word for tokens in EXPECTED_TOKENS.values() for word in tokens)
    assert_rows(
        words.word_count(make_documents_df(spark, EXPECTED_TOKENS), mode=mode, parts=3),
        counts.items(),
    )


def test_average_length_is_over_distinct_words_and_rounds_down(spark):
    assert_rows(
        words.word_stats(make_documents_df(spark, ["a a a a bcde", None])),
        [(2, 5, 2, 2)],
    )
    assert_rows(words.word_stats(make_documents_df(spark, ["  "])), [(1, 0, 0, None)])


def test_document_stats_use_code_points(spark):
    stats_df = words.document_stats(
        make_documents_df(spark, ["\U0001d42f \uff56", "b   a b", " ", None])
    )
    assert_rows(
        stats_df,
        [
            (0, 2, 2, 1, "\uff56"),
            (1, 5, 3, 0, ""),
            (2, 0, 0, None, None),
            (3, 0, 0, None, None),
        ],
    )


def test_vocabulary_size_carries_over_empty_periods(spark):
    docs_df = make_df(
        spark, [(3, "b c"), (1, "a b"), (2, None), (None, "z")], "day int, text string"
    )
    assert_rows(
        words.vocabulary_growth(docs_df, "day"),
        [(1, 2, 2, 2), (2, 0, 0, 2), (3, 2, 1, 3)],
    )


def test_vocabulary_overlap_across_many_corpora(spark, both_limits):
    texts = {f"c{i:02}": f"all own{i} mod{i % 3}" for i in range(70)} | {"apart": "x x"}
    docs_df = make_df(
        spark,
        [*texts.items(), ("blank", " "), (None, "all")],
        "corpus string, text string",
    )
    vocabularies = {name: set(text.split()) for name, text in texts.items()}
    overlap_counts = {
        (a, b): len(vocabularies[a] & vocabularies[b])
        for a, b in combinations(sorted(vocabularies), 2)
    }
    assert_rows(
        words.vocabulary_overlap(docs_df, "corpus"),
        [
            (a, b, n, n / len(vocabularies[a] | vocabularies[b]))
            for (a, b), n in overlap_counts.items()
        ],
    )


def test_merges_sketches_from_separate_loads(spark):
    first_df = word_sketches.build_vocabulary_sketches(
        make_df(spark, [("x", "a  b"), ("y", None)], "key string, text string"), "key"
    )
    second_df = word_sketches.build_vocabulary_sketches(
        make_df(spark, [("x", "b c"), (None, "d")], "key string, text string"), "key"
    )
    merged_df = word_sketches.merge_sketches(first_df.union(second_df), "key")
    assert_rows(
        word_sketches.estimate_vocabulary(merged_df, "key"),
        [("x", 2, 4), ("y", 1, 0), (None, 4, 5)],
    )


def test_finds_frequent_words_in_long_tailed_data(spark):
    docs_df = spark.range(150_000, numPartitions=1).selectExpr(
        "concat('rare', id, if(id % 4 = 0, ' often', ' mostly')) AS text"
    )
    actual = {
        word: (estimate, total)
        for word, estimate, total in collect_rows(
            word_sketches.frequent_words(docs_df, 0.1, 0.01)
        )
    }
    assert actual == {
        "often": (pytest.approx(37_500, abs=3000), 300_000),
        "mostly": (pytest.approx(112_500, abs=3000), 300_000),
    }


def test_classifier_on_held_out_documents(spark, both_limits):
    schema = "doc_id bigint, label string, text string"
    held_out_rows = generate_topic_documents(60, seed=2)
    predictions_df = bayes.predict(
        make_df(spark, held_out_rows, schema),
        bayes.train(make_df(spark, generate_topic_documents(90, seed=1), schema)),
    )
    assert_rows(predictions_df.drop("score"), [row[:2] for row in held_out_rows])


def test_classifier_with_classes_spanning_multiple_blocks(spark):
    rows = [(i, f"class {i}", f"shared own{i} own{i}") for i in range(70)]
    docs_df = make_df(spark, rows, "doc_id bigint, label string, text string")
    score = math.log(1 / 70) + math.log(2 / 74) + 2 * math.log(3 / 74)
    assert_rows(
        bayes.predict(docs_df, bayes.train(docs_df)),
        [(doc_id, label, score) for doc_id, label, _ in rows],
    )


def test_classifier_falls_back_to_priors(spark):
    docs_df = make_df(
        spark,
        [(1, "b", None), (2, "a", " "), (3, None, "unknown")],
        "doc_id bigint, label string, text string",
    )
    assert_rows(
        bayes.predict(docs_df, bayes.train(docs_df)),
        [(doc_id, "a", math.log(0.5)) for doc_id in (1, 2, 3)],
    )


def test_classifier_scores_and_ties_are_independent_of_word_order(spark, both_limits):
    schema = "doc_id bigint, label string, text string"
    vocabulary = [f"w{i}" for i in range(40)]

    def repeat_by_position(tokens: list[str]) -> str:
        return " ".join(
            word for position, word in enumerate(tokens, 1) for _ in range(position)
        )

    training_rows = [
        (1, "b", repeat_by_position(vocabulary)),
        (2, "a", repeat_by_position(vocabulary[::-1])),
    ]
    permuted_rows = [
        (seed, None, " ".join(np.random.default_rng(seed).permutation(vocabulary * 9)))
        for seed in range(20)
    ]
    predictions = collect_rows(
        bayes.predict(
            make_df(spark, permuted_rows, schema),
            bayes.train(make_df(spark, training_rows, schema)),
        )
    )
    ((label, _),) = {row[1:] for row in predictions}
    assert label == "a" and len(predictions) == 20


def test_nearest_word_vectors_share_a_topic(spark):
    docs_df = make_df(
        spark,
        generate_topic_documents(600, seed=3),
        "doc_id bigint, label string, text string",
    )
    vectors = {
        word: vec
        for _, vec, word in collect_rows(
            text_points.word_vectors(docs_df, dim=8, prior_pairs=0)
        )
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(np.ones(48))
    for word, nearest, _ in plain.nearest_or_farthest_neighbors(
        vectors, farthest=False
    ):
        assert word.startswith("any") or word[:3] == nearest[:3]


def test_every_cooccurring_word_gets_a_vector(spark):
    texts = [
        " ".join(f"w{15 * doc_id + position}" for position in range(15))
        for doc_id in range(12)
    ]
    points_df = text_points.word_vectors(
        make_documents_df(spark, [*texts, "alone", None])
    )
    norms = {word: np.linalg.norm(vec) for _, vec, word in collect_rows(points_df)}
    assert set(norms) == set(" ".join(texts).split())
    assert (norms["w0"], norms["w7"]) == pytest.approx((2 / 42, 4 / 44))
    assert diversity.select_diverse_subset(points_df, k=16, buckets=8).count() == 16


def test_diverse_words_cover_all_topics_and_exclude_rare_words(spark):
    rows = [
        (doc_id, topic, f"{text} rare{doc_id}")
        for doc_id, topic, text in generate_topic_documents(600, seed=4)
    ]
    points_df = text_points.word_vectors(
        make_df(spark, rows, "doc_id bigint, label string, text string"), dim=8
    )
    selected_rows = diversity.select_diverse_subset(
        points_df, k=12, buckets=2
    ).collect()
    assert (
        {"sea", "sky", "soi"}
        <= {row.word[:3] for row in selected_rows}
        <= {"sea", "sky", "soi", "any"}
    )


def test_sampled_class_counts_are_independent_of_file_layout(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(classes, "_COPIES_PER_RUN", 700)
    rows = [
        (record_id, f"class {load_no}", load_no)
        for load_no in range(40)
        for record_id in range(300)
    ] + [(0, "copied", 0)] * 9000
    records_df = make_df(spark, rows, "record_id bigint, label string, load_no int")
    records_df.coalesce(1).write.parquet(f"{tmp_path}/by_load", partitionBy="load_no")
    records_df.repartition(5).write.parquet(f"{tmp_path}/dealt")
    first, second = (
        dict(
            collect_rows(
                classes.estimate_class_counts(
                    spark.read.parquet(f"{tmp_path}/{name}"), 10
                )
            )
        )
        for name in ("by_load", "dealt")
    )
    assert first == second
    assert all(
        abs(first[label] - n) <= 60 + 18 * math.sqrt(n)
        for label, n in Counter(row[1] for row in rows).items()
    )
    assert_rows(
        classes.estimate_class_counts(records_df, 1),
        Counter(row[1] for row in rows).items(),
    )


@pytest.mark.parametrize("mode", classes.COUNTING_MODES)
def test_class_counts_and_tie_breaking(spark, mode):
    counts_df = classes.class_count(
        make_df(spark, FRUIT_ROWS, "record_id bigint, label string"), mode, buckets=2
    )
    assert collect_rows(classes.sort_by_label(counts_df)) == [
        ("fig", 2, 1),
        ("pear", 2, 2),
        ("plum", 1, 3),
    ]
    assert collect_rows(classes.most_frequent_class(counts_df)) == [("fig", 2)]
    assert collect_rows(classes.get_class_count(counts_df, "Fig")) == []


def test_rejects_unknown_modes(spark):
    with pytest.raises(ValueError, match="mode must be one of"):
        classes.class_count(
            make_df(spark, FRUIT_ROWS, "record_id bigint, label string"), "fast"
        )
    with pytest.raises(ValueError, match="mode must be one of"):
        words.word_count(make_documents_df(spark, ["a"]), mode="fast")


def test_repartition_evenly_preserves_rows(spark):
    records_df = materialize(
        make_df(spark, FRUIT_ROWS * 10, "record_id bigint, label string").coalesce(1)
    ).df
    repartitioned_df = partitioning.repartition_evenly(records_df, 4, cache=True)
    assert repartitioned_df.is_cached
    assert_rows(repartitioned_df, FRUIT_ROWS * 10)
    assert collect_rows(partitioning.max_partition_size(records_df)) == [(60,)]
    assert collect_rows(partitioning.max_partition_size(repartitioned_df)) == [(15,)]
    repartitioned_df.unpersist()


def test_bucket_skew_without_a_small_common_multiple(spark):
    skew_df = partitioning.bucket_skew(
        make_df(spark, FRUIT_ROWS, "record_id bigint, label string"),
        "record_id",
        [7, 1_000_003],
    )
    assert_rows(skew_df, [(7, 4, 4, 3, 3.5), (1_000_003, 5, 4, 2, 1_000_003 / 3)])
