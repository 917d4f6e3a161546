"""Small corpora for the tests. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row node digest key tokens draw count size place words _entry _fields _overlap _removal _place _draw a.b"


def generate_text(
    n_words: int, seed: object, syllables: str = "ka lo mi ren tus ab or el in du sa ve"
) -> str:
    """Generate text from random syllables, with a stop word as every fourth word."""
    rng = random.Random(str(seed))
    words = ("".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words))
    return " ".join(
        rng.choice(["the", "of", "and"]) if idx % 4 == 1 else word
        for idx, word in enumerate(words)
    )


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), n_replacements):
        words[idx] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return ``doc_id, text`` rows with nulls, blanks, very long texts and words, unusual characters and duplicates."""
    duplicate_row = (9008, generate_text(60, "repeated"))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text(70, "unnamed")),
        (None, None),
        (9004, "\U0001f600 ÉTÉ été x\x00y \x1c İ"),
        (9005, generate_text(30_000, "long")),
        (9006, "z" * 200_000),
        (9007, generate_text(55, "one")),
        (9007, generate_text(55, "two")),
        duplicate_row,
        duplicate_row,
        (-(1 << 62), "word"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``doc_id, text`` and, optionally, ``lang`` and ``source``."""
    return make_df(
        spark,
        [(*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS.split(), *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that the default columns added by ``with_conflicting_columns`` are present and unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS.split()
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def count_rows_by(rows: Iterable[dict], *columns: str) -> Counter:
    """Count rows grouped by the given columns."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def assert_matches_corpus_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that columns and rows match the result of a DuckDB query against the corpus tables in a folder."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(query))
    assert actual.columns == expected.column_names
    assert Counter(collect_rows(actual)) == Counter(collect_rows(expected))
