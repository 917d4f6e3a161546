"""Tests for rule-based quality filtering."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from farflung.llm import queries
from farflung.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_rows = [
        (n, "".join(rng.choices(["a ", "b ", "é ", "#<", "\n", "\r", " "], k=n)))
        for n in range(120)
    ]
    rows = collect_dicts(
        assess_quality(
            with_conflicting_columns(
                make_documents_df(spark, random_rows + edge_case_rows()),
                "N_WORDS",
                "kept",
            )
        )
    )
    assert len(rows) == len(random_rows + edge_case_rows())
    assert all(
        tuple(map(row.get, COUNT_COLUMNS)) == counts(row["text"]) for row in rows
    )
    assert not any(row["kept"] for row in rows if not row["text"])
    assert_conflicting_columns_preserved(rows)


def test_each_rule_flags_low_quality_text(spark):
    clean = generate_text(200, 0)
    failing_text_by_rule = {
        "n_words": generate_text(49, 0),
        "mean_word_length": clean.replace("a", "a" * 30),
        "symbols_per_word": clean.replace(" ", " | "),
        "exclamations_per_word": clean.replace(" ", "!! "),
        "stop_word_ratio": " ".join(clean.split()[::2]),
        "repeat_word_ratio": f"{clean} {clean}",
        "dup_line_ratio": clean + "\nmenu" * 9,
        "bullet_line_ratio": "- " + clean.replace(" the", "\n- the"),
        "ellipsis_line_ratio": clean.replace(" the", "...\nthe"),
    }
    texts = [*failing_text_by_rule.values(), clean, generate_text(50, 0)]
    failed_rules = {
        row["text"]: row["failed_rules"]
        for row in collect_dicts(
            assess_quality(make_documents_df(spark, enumerate(texts)))
        )
    }
    assert all(
        rule in failed_rules[text] for rule, text in failing_text_by_rule.items()
    )
    assert failed_rules[clean] == failed_rules[generate_text(50, 0)] == []


def test_stop_word_case_variants_and_ellipses_with_trailing_whitespace(spark):
    (row,) = collect_dicts(
        assess_quality(
            make_documents_df(
                spark, [(1, "The cat...\t\r\nFÜR\vthe…  \n\nother... words!\nof.. a")]
            )
        )
    )
    assert (
        row["stop_word_ratio"],
        row["ellipsis_line_ratio"],
        row["exclamations_per_word"],
    ) == (3 / 8, 2 / 4, 1 / 8)


def test_custom_rules_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    assert [
        row["doc_id"]
        for row in collect_dicts(
            filter_by_quality(docs, [QualityRule("n_words", 1, 2)])
        )
    ] == [1]
    assert collect_dicts(assess_quality(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="unknown measure"):
        assess_quality(docs, [QualityRule("beauty", 1)])


def test_plan_is_projection_of_builtin_functions(spark, sample_folder):
    plan = get_physical_plan(
        assess_quality(queries.read_table(spark, sample_folder, "documents"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    assert plan.count("array_remove(split(") == 1


def test_verdicts_match_labels(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
    for row in collect_dicts(queries.quality_verdicts(spark, sample_folder)):
        n_words, *_, n_repeats = expected = counts(texts[row["doc_id"]])
        assert tuple(map(row.get, COUNT_COLUMNS)) == expected
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeats > n_words)
        assert labels.get(row["doc_id"]) is None or row["kept"] == (
            labels[row["doc_id"]] == 1 and not row["base_failed"]
        )
