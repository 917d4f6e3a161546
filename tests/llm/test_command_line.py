"""Tests for the corpus report CLI."""

import pytest

from farflung.llm.__main__ import main
from tests.helpers import assert_rows
from tests.llm.corpora import make_documents_df, generate_text


def test_writes_report_as_parquet(spark, tmp_path):
    make_documents_df(
        spark, [(1, generate_text(60, 1)), (2, generate_text(60, 1)), (3, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    main(["near_duplicates", str(tmp_path), f"{tmp_path}/classes"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/classes"), [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    )


def test_unknown_report_exits_with_usage_message(capsys):
    with pytest.raises(SystemExit):
        main(["beauty", "tables", "output"])
    assert "near_duplicates" in capsys.readouterr().err
