"""Tests for language identification."""

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from farflung.llm import queries
from farflung.llm.language import (
    identify_languages,
    select_mixtures,
    train_language_model,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ren tus", "bb": "sch ung pf ä ver", "cc": "жи ло да ны щу"}


def generate_language_text(lang: str, n_words: int, seed: object) -> str:
    return " ".join(generate_text(2 * n_words, seed, SYLLABLES[lang]).split()[::2])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 100, n), lang)
        for lang in SYLLABLES
        for n in range(5)
    ]
    edge_cases = [
        (1, None, "aa"),
        (2, "123", "dd"),
        (None, generate_language_text("bb", 9000, 0), None),
    ]
    return train_language_model(
        with_conflicting_columns(make_documents_df(spark, rows + edge_cases)),
        max_cells=50_000,
    )


def test_model_respects_max_cells_and_excludes_languages_without_words(model):
    assert (
        model.languages == ["aa", "bb", "cc"] and model.log_probabilities.size <= 50_000
    )


def test_per_language_model_is_unaffected_by_other_languages(spark, model):
    rows = [(n, generate_language_text("aa", 100, n), "aa") for n in range(5)] + [
        (n, generate_text(3, n), f"x{n}") for n in range(300)
    ]
    large_model = train_language_model(make_documents_df(spark, rows))
    assert (
        len(large_model.languages) == 301
        and (next(large_model.rows()) == next(model.rows())).all()
    )
    with pytest.raises(ValueError, match="max_cells"):
        train_language_model(make_documents_df(spark, rows), max_cells=100)


def reference_fit(
    likelihoods: np.ndarray, languages: tuple[int, ...]
) -> tuple[float, np.ndarray]:
    """Return the penalised log-likelihood and mixture proportions after 1,500 standard EM iterations."""
    proportions = np.isin(range(len(likelihoods)), languages) / len(languages)
    for _ in range(1500):
        proportions = (
            proportions
            * (likelihoods @ (1 / (proportions @ likelihoods)))
            / likelihoods.shape[1]
        )
    return (
        np.log(proportions @ likelihoods).sum()
        - 8 * len(languages) * np.log1p(likelihoods.shape[1]),
        proportions,
    )


def test_similar_language_mixtures_match_reference_em_and_exhaustive_search():
    rng = np.random.default_rng(0)
    token_probs = rng.dirichlet(np.full(300, 4.0), size=3)
    mixtures = [
        ([0.8, 0.2, 0], 20_000),
        ([0, 0, 1], 3000),
        ([0.3, 0.3, 0.4], 20_000),
        ([0.9, 0, 0.1], 200),
    ]
    doc_likelihoods = [
        token_probs[:, rng.choice(300, n, p=proportions @ token_probs)]
        for proportions, n in mixtures
    ]
    selected, unconstrained = select_mixtures(
        np.log(np.hstack(doc_likelihoods)), np.array([n for _, n in mixtures])
    )
    for doc_index, likelihoods in enumerate(doc_likelihoods):
        fits = [
            reference_fit(likelihoods, languages)
            for size in (1, 2, 3)
            for languages in combinations(range(3), size)
        ]
        assert selected[:, doc_index] == pytest.approx(
            max(fits, key=lambda fit: fit[0])[1], abs=0.002
        )
        assert unconstrained[:, doc_index] == pytest.approx(fits[-1][1], abs=0.002)
    assert (
        selected[:, 0] == pytest.approx([0.8, 0.2, 0], abs=0.03)
        and selected[:, 2].all()
    )


def test_proportions_and_language_sets_are_recovered(spark, model):
    mixtures = [
        {"aa": 1},
        {"cc": 300},
        {"aa": 140, "bb": 60},
        {"bb": 150, "cc": 100, "aa": 50},
    ]
    texts = [
        " ".join(
            generate_language_text(lang, n, "new") for lang, n in mixture.items()
        ).upper()
        for mixture in mixtures
    ]
    rows = collect_dicts(
        identify_languages(
            make_documents_df(
                spark,
                enumerate([*texts, generate_language_text("aa", 500, 1) + " ung"]),
            ),
            model,
        )
    )
    for row, mixture in zip(rows, [*mixtures, {"aa": 1}], strict=True):
        assert [component["lang"] for component in row["languages"]] == list(
            mixture
        ) and row["lang_pred"] == next(iter(mixture))
        proportions = np.array([*mixture.values()]) / sum(mixture.values())
        assert [component["share"] for component in row["languages"]] == pytest.approx(
            proportions, abs=0.01
        )
        assert row["score"] == pytest.approx(proportions[0], abs=0.01)


def test_tie_resolves_to_first_language():
    selected, unconstrained = select_mixtures(
        np.zeros((2, 3), np.float32), np.array([3])
    )
    assert selected.ravel().tolist() == [1, 0] and unconstrained.ravel().tolist() == [
        0.5,
        0.5,
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    input_rows = [*edge_case_rows(), (1, "12 + 3 € \U0001f600")]
    rows = collect_dicts(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, input_rows), "score"),
            model,
        )
    )
    assert len(rows) == len(input_rows) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        (row["lang_pred"] == "und") == (not any(map(str.isalpha, row["text"] or "")))
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert collect_dicts(identify_languages(make_documents_df(spark, []), model)) == []
    (row,) = collect_dicts(
        identify_languages(
            make_documents_df(spark, [(1, "text")]),
            train_language_model(make_documents_df(spark, [])),
        )
    )
    assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_held_out_accuracy(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
    held_out = [
        row
        for row in collect_dicts(queries.document_languages(spark, sample_folder))
        if row["held_out"]
    ]
    assert 0.28 < len(held_out) / len(true_labels) < 0.39
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in held_out
                if true_labels[row["doc_id"]]
            ]
        )
        > 0.97
    )
