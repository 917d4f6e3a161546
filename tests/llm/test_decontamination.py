"""Tests for benchmark decontamination."""

import random
import re

from farflung.llm import queries, queries_sql
from farflung.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    assert_conflicting_columns_preserved,
    count_rows_by,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(20, "question")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Été à Paris"),
    (None, "no id here"),
    (3, None),
    (4, "?!"),
    (5, "x y x"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id bigint, text string")


def normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlap(text: str | None) -> tuple:
    words = normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, normalized_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if normalized_words(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    clean_words = tuple(
        word for position, word in enumerate(words) if position not in matched_positions
    )
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        clean_words,
    )


def test_contamination_matches_brute_force_on_broadcast_and_join_paths(
    spark, both_limits
):
    rng, words = random.Random(2), QUESTION.split()
    texts = [
        f"{generate_text(380, 1)} {QUESTION}",
        f"{generate_text(381, 1)} {QUESTION}",
        "\U0001f600 " + ",\n".join(words[2:15]).upper() + " end",
        " ".join(words[:12]),
        " ".join(words[12:]),
        "ÉTÉ à paris, Été à PARIS; no-id-here",
        *(" ".join(rng.choices("xyz", k=n)) for n in range(30)),
    ]
    input_rows = [*enumerate(texts), (0, texts[0]), (None, QUESTION), *edge_case_rows()]
    docs = with_conflicting_columns(make_documents_df(spark, input_rows))
    rows = collect_dicts(
        find_contamination(
            docs.withColumn("items", docs.source),
            with_conflicting_columns(make_benchmark_df(spark)),
        )
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        actual = (
            row["n_words"],
            row["n_hit"],
            row["items"],
            row["contaminated"],
            normalized_words(row["clean_text"]),
        )
        assert actual == reference_overlap(row["text"])
        assert (
            sum(
                len(normalized_words(row["text"][span["start"] : span["end"]]))
                for span in row["spans"]
            )
            == row["n_hit"]
        )
    assert_conflicting_columns_preserved(rows)
    decontaminated_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert decontaminated_df.columns == docs.columns
    assert count_rows_by(
        collect_dicts(decontaminated_df), "doc_id", "text"
    ) == count_rows_by(
        (row for row in rows if not row["contaminated"]), "doc_id", "text"
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        collect_dicts(
            find_contamination(make_documents_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    (row,) = collect_dicts(
        find_contamination(
            make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        )
    )
    assert (row["n_hit"], row["items"], row["clean_text"]) == (0, [], QUESTION)


def test_corpus_is_not_shuffled(spark, sample_folder):
    plan = get_physical_plan(
        drop_contaminated(
            queries.read_table(spark, sample_folder, "documents"),
            make_benchmark_df(spark),
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_report_matches_sql(spark, sample_folder):
    report = queries.benchmark_contamination(spark, sample_folder)
    assert_matches_corpus_sql(
        report, queries_sql.BENCHMARK_CONTAMINATION, sample_folder
    )
