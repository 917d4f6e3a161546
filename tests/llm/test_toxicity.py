"""Tests for the toxicity classifier chain. The abusive words are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farflung.llm import queries, toxicity
from farflung.llm.frames import bounded_sample
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def generate_labelled_rows(count: int, seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        toxic_words = rng.choices(["blorp", "Zibbit", "wug"], k=2 * insult)
        toxic_words += rng.choices(["fraxing", "fraxed"], k=2 * threat)
        text = " ".join([generate_text(rng.randint(10, 120), (seed, i)), *toxic_words])
        rows.append((text, int(insult), int(threat), int(insult or threat)))
    return rows


def test_held_out_accuracy_and_edge_case_rows(spark):
    training_rows = [
        *generate_labelled_rows(600, 1),
        (None, 1, 1, 1),
        ("unlabelled", None, None, None),
        ("wug wug", 1, None, None),
    ]
    chain = toxicity.train_chain(
        with_conflicting_columns(make_df(spark, training_rows, LABELLED_SCHEMA)),
        CATEGORIES,
    )
    rows = collect_dicts(
        toxicity.score_toxicity(
            make_df(spark, generate_labelled_rows(300, 2), LABELLED_SCHEMA), chain
        )
    )
    for category in CATEGORIES:
        assert (
            np.mean(
                [(row["toxicity"][category] > 0.5) == row[category] for row in rows]
            )
            > 0.98
        )
    assert (chain["toxic"].chain_weights[1:] > 0).all()

    edge_results = collect_dicts(
        toxicity.score_toxicity(
            with_conflicting_columns(
                make_documents_df(spark, edge_case_rows()), "toxicity"
            ),
            chain,
        )
    )
    assert len(edge_results) == len(edge_case_rows()) and all(
        0 <= row["toxicity"]["toxic"] < 0.5 for row in edge_results
    )
    assert_conflicting_columns_preserved(edge_results)
    assert (
        collect_dicts(toxicity.score_toxicity(make_documents_df(spark, []), chain))
        == []
    )


def test_downstream_classifiers_are_trained_on_out_of_fold_predictions():
    # The first classifier can only memorise these labels. Its in-sample predictions would leak them to the second.
    texts = pa.array([f"w{i} x{i} y{i}" for i in range(90) for _ in range(20)])
    labels = np.repeat(np.random.default_rng(0).random(90) < 0.3, 20).astype(float)
    chain = toxicity.fit_chain(texts, {"first": labels, "second": labels})
    assert (
        (toxicity.predict_chain(chain, texts).field("first").to_numpy() > 0.5) == labels
    ).all()
    assert abs(chain["second"].chain_weights[1]) < 0.1


def fit_reference_logistic_regression(
    counts: np.ndarray,
    chain_features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
):
    """Fit an L2-regularised logistic regression on dense word counts using Newton's method.

    Return a prediction function that takes the intercept column and the upstream classifiers' probabilities.
    """
    present = counts[train_mask] > 0
    prior = labels[train_mask].sum() / (train_mask.sum() + 1)
    positive_freq = labels[train_mask] @ present
    doc_freq = present.sum(axis=0)
    log_odds_ratios = np.log(
        (positive_freq + 10 * prior)
        / (doc_freq - positive_freq + 10 * (1 - prior))
        * (1 - prior)
        / prior
    )
    selected_terms = (positive_freq - prior * doc_freq) / np.sqrt(
        (doc_freq + 10) * prior * (1 - prior)
    ) > 3
    term_features = (
        np.sqrt(counts * 200 / (200 + counts.sum(axis=1, keepdims=True)))
        * log_odds_ratios
    )[:, selected_terms]
    features = np.hstack([chain_features, term_features])[train_mask]
    weights, penalty = np.zeros(features.shape[1]), np.diag(
        np.arange(features.shape[1]) > 0
    )
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        gradient = (fitted - labels[train_mask]) @ features + penalty @ weights
        weights -= np.linalg.solve(
            features.T * fitted * (1 - fitted) @ features + penalty, gradient
        )
    return lambda chain_inputs: 1 / (
        1 + np.exp(-np.hstack([chain_inputs, term_features]) @ weights)
    )


def test_chain_matches_reference_logistic_regressions():
    rng = np.random.default_rng(0)
    first = rng.random(900) < 0.3
    second = rng.random(900) < np.where(first, 0.7, 0.1)
    counts = rng.poisson(
        0.3 + np.outer(first, np.arange(40) < 4) + np.outer(second, np.arange(40) > 37)
    )
    texts = pa.array(
        [" ".join(f"w{word}" for word in np.arange(40).repeat(row)) for row in counts]
    )
    intercept = np.ones((900, 1))
    all_rows = np.ones(900, bool)
    fold = np.arange(900) % 3
    p_out_of_fold = sum(
        (fold == n)
        * fit_reference_logistic_regression(counts, intercept, first * 1.0, fold != n)(
            intercept
        )
        for n in range(3)
    )
    p_first = fit_reference_logistic_regression(
        counts, intercept, first * 1.0, all_rows
    )(intercept)
    p_second = fit_reference_logistic_regression(
        counts, np.c_[intercept, p_out_of_fold], second * 1.0, all_rows
    )(np.c_[intercept, p_first])

    predictions = toxicity.predict_chain(
        toxicity.fit_chain(texts, {"first": first * 1.0, "second": second * 1.0}), texts
    )
    assert predictions.field("first").to_numpy() == pytest.approx(p_first, abs=0.01)
    assert predictions.field("second").to_numpy() == pytest.approx(p_second, abs=0.01)


def test_classifier_keeps_all_positively_associated_terms():
    toxic_texts = [
        " ".join(f"{word:04}" for word in range(i % 3, 3000, 3)) for i in range(90)
    ]
    chain = toxicity.fit_chain(
        pa.array(toxic_texts + ["fine"] * 900),
        {"toxic": np.repeat([1.0, 0.0], [90, 900])},
    )
    assert len(chain["toxic"].vocabulary) == 3000


def test_score_at_threshold_is_flagged(spark):
    zero_weight_chain = {
        "toxic": toxicity.LogisticModel(
            np.zeros(0, np.uint32), np.zeros(0), np.zeros(1)
        )
    }
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, [(1, "wug")]), zero_weight_chain
    )
    assert tuple(
        scored_df.select("toxicity.toxic", toxicity.is_flagged("toxic")).first()
    ) == (0.5, True)


def test_empty_training_set_gives_near_zero_scores(spark):
    chain = toxicity.train_chain(make_df(spark, [], LABELLED_SCHEMA), CATEGORIES)
    assert (
        max(toxicity.predict_chain(chain, pa.array(["wug"])).to_pylist()[0].values())
        < 1e-9
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = make_df(spark, generate_labelled_rows(400, 3), LABELLED_SCHEMA)
    sample = collect_dicts(bounded_sample(df, 50, 1 << 20))
    assert 30 < len(sample) <= 50 and sample == collect_dicts(
        bounded_sample(df.repartition(5), 50, 1 << 20)
    )
    assert bounded_sample(df, 400, 20_000).toArrow().nbytes < 30_000


def test_toxic_documents_query_matches_labels(spark, sample_folder):
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in collect_dicts(queries.toxic_documents(spark, sample_folder))
    }
    labels = pq.read_table(f"{sample_folder}/labels.parquet").drop_null().to_pylist()
    assert (
        len(predictions)
        == pq.read_metadata(f"{sample_folder}/documents.parquet").num_rows
    )
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) > 0.95
    )


def test_toxic_documents_precision_and_recall_on_held_out_labels(
    spark, sample_folder, tmp_path
):
    larger_folder = Path(sample_folder).with_name("sf0.1")
    labels = pq.read_table(larger_folder / "labels.parquet").sort_by("doc_id")
    held_out = np.arange(len(labels)) % 3 == 0
    pq.write_table(labels.filter(~held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(larger_folder / "documents.parquet")
    flagged_ids = {
        row["doc_id"]
        for row in collect_dicts(queries.toxic_documents(spark, str(tmp_path)))
        if row["toxic"]
    }
    held_out_rows = labels.filter(held_out).drop_null().to_pylist()
    assert (
        np.mean([row["doc_id"] in flagged_ids for row in held_out_rows if row["toxic"]])
        >= 0.9
    )
    assert (
        np.mean([row["toxic"] for row in held_out_rows if row["doc_id"] in flagged_ids])
        >= 0.95
    )
