"""End-to-end tests for the corpus pipeline. All PII and credentials in the test data are synthetic."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    count_rows_by,
    collect_dicts,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)

QUESTION = generate_text(30, "question")


def tables(spark, input_dir, rows: list[tuple]) -> str:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, generate_text(200, n), "en", "big" if n % 8 else "small") for n in range(40)
    ]
    dirty_rows = [
        (100, generate_text(200, "junk").replace(" ", " ### ")),
        (101, clean_rows[1][1]),
        (102, replace_random_words(clean_rows[2][1], 2, 0)),
        (103, f"{generate_text(100, 'leak')} {QUESTION}"),
        (104, f"{generate_text(100, 'mail')} kim@mail.example api_key=x7Kp2mQ9zT4v"),
    ]
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda session, docs, input_dir: stage(
            session, stage_inputs.setdefault(name, docs.checkpoint()), input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    mixture = collect_dicts(
        corpus_pipeline.run(
            spark, tables(spark, tmp_path, clean_rows + dirty_rows + edge_case_rows())
        )
    )

    assert len({tuple(docs.dtypes) for docs in stage_inputs.values()}) == 1
    input_rows = {name: collect_dicts(docs) for name, docs in stage_inputs.items()}
    input_ids = {
        name: sorted(row["doc_id"] or 0 for row in stage_rows)
        for name, stage_rows in input_rows.items()
    }
    assert input_ids["near_dedup"] == [
        0,
        *range(40),
        101,
        102,
        103,
        104,
        9005,
        9007,
        9007,
        9008,
        9008,
    ]
    assert input_ids["decontamination"] == [
        0,
        *range(40),
        103,
        104,
        9005,
        9007,
        9007,
        9008,
    ]
    assert (
        input_ids["pii"]
        == input_ids["source_mixing"]
        == [0, *range(40), 104, 9005, 9007, 9007, 9008]
    )
    (redacted,) = (
        row for row in input_rows["source_mixing"] if row not in input_rows["pii"]
    )
    assert redacted[
        "text"
    ] == f"{generate_text(100, 'mail')} [EMAIL] [SECRET]" and redacted[
        "n_chars"
    ] == len(
        redacted["text"]
    )
    assert sum(row["source"] == "small" for row in mixture) == 4 * 5
    assert_conflicting_columns_preserved(mixture)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    non_blank_rows = [row for row in edge_case_rows() if split_on_whitespace(row[1])]
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows()),
        "weight",
        "position",
        "kept",
        "pii",
        "spans",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, tables(spark, tmp_path, [])
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
    rows = collect_dicts(result_df)
    assert_conflicting_columns_preserved(rows)
    assert all(
        row["n_chars"] == (len(row["text"] or "") or None) and row["pii"] == "pii"
        for row in rows
    )
    if name == "source_mixing":
        assert set(count_rows_by(rows, "doc_id", "text", "_input_weight")) == {
            (*row, "weight") for row in non_blank_rows
        }
    else:
        long_rows = [
            row for row in non_blank_rows if len(split_on_whitespace(row[1])) >= 50
        ]
        expected = {
            "quality_rules": long_rows,
            "near_dedup": set(edge_case_rows()),
        }.get(name, edge_case_rows())
        assert count_rows_by(rows, "doc_id", "text", "weight") == Counter(
            (*row, "weight") for row in expected
        )


def test_applies_extra_stop_words_and_retains_only_last_stage_output(
    spark, tmp_path, monkeypatch
):
    russian_text = re.sub("[a-z]+", "и", generate_text(80, 0, "жи ло да ны щу ре мо"))
    (tmp_path / "words.txt").write_text("и в не", "utf-8")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:3:2])
    options = ["--work", f"{tmp_path}/work", "--stop-words", f"{tmp_path}/words.txt"]
    corpus_pipeline.main(
        [
            tables(spark, tmp_path, [(1, russian_text), (2, "short")]),
            f"{tmp_path}/output",
            *options,
        ]
    )
    assert [
        row["doc_id"] for row in collect_dicts(spark.read.parquet(f"{tmp_path}/output"))
    ] == [1]
    assert len(list((tmp_path / "work" / "documents").iterdir())) == 1


def test_lower_similarity_threshold_removes_less_similar_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    input_dir = tables(
        spark,
        tmp_path,
        [
            (1, generate_text(200, 1)),
            (2, replace_random_words(generate_text(200, 1), 9, 0)),
            (3, generate_text(200, 3)),
        ],
    )
    corpus_pipeline.main([input_dir, f"{tmp_path}/output", "--similarity", "0.55"])
    assert sorted(
        row["doc_id"] for row in collect_dicts(spark.read.parquet(f"{tmp_path}/output"))
    ) == [1, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_dicts(corpus_pipeline.run(spark, tables(spark, tmp_path, []))) == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def fail_on_write(session, docs, input_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    first_stage = Mock(wraps=corpus_pipeline.filter_quality)
    work_dir = f"{tmp_path}/work"
    output_dir = f"{tmp_path}/output"
    rows = [
        (1, generate_text(200, 1)),
        (2, "short"),
        (3, f"{generate_text(100, 'leak')} {QUESTION}"),
    ]
    arguments = [tables(spark, tmp_path, rows), output_dir, "--work", work_dir]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", fail_on_write)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(arguments)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("second", corpus_pipeline.decontaminate)],
    )
    corpus_pipeline.main(arguments)

    assert first_stage.call_count == 1 and [
        row["doc_id"] for row in collect_dicts(spark.read.parquet(output_dir))
    ] == [1]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_pending_stages(
            spark, tables(spark, tmp_path / "other", rows), work_dir
        )
