"""Helpers for building small test inputs and comparing results."""

import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farflung.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a schema of ``name type`` pairs."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a schema of ``name type`` pairs."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_points_df(spark: SparkSession, points: dict) -> DataFrame:
    """Build an ``id, vec`` DataFrame from a dictionary, preserving its order."""
    return make_df(spark, points.items(), "id bigint, vec array<double>")


def make_grouped_points_df(spark: SparkSession, groups: dict) -> DataFrame:
    """Build a ``group, id, vec`` DataFrame from a nested dictionary."""
    rows = [
        (group, *point) for group, points in groups.items() for point in points.items()
    ]
    return make_df(spark, rows, "group string, id bigint, vec array<double>")


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables to a data folder and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def instant(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def generate_points(shape: str, n: int, dim: int, seed: int = 0) -> dict:
    """Generate points with an edge-case distribution, keyed by shuffled positive and negative 64-bit ids."""
    rng = np.random.default_rng(seed)
    coords = rng.normal(size=(n, dim))
    match shape:
        case "grid":
            coords = rng.integers(-3, 4, size=(n, dim)) * rng.choice(
                [-1.0, 1.0], size=(n, dim)
            )
        case "shell":
            coords /= np.linalg.norm(coords, axis=1, keepdims=True)
        case "line":
            coords = rng.integers(0, 50, size=(n, 1)) * np.ones(dim)
        case "copies":
            coords = np.ones((n, dim))
        case "far":
            coords = 1e9 + coords.round(3)
        case "clusters":
            coords = (
                coords * rng.choice([1.0, 15.0], size=(n, 1), p=[0.97, 0.03])
                + 20 * coords[np.arange(n) % 3]
            )
            coords[: n // 3] = coords[np.abs(coords).sum(axis=1).argmax()]
    ids = (rng.permutation(3 * n)[:n] - n) * 5_000_000_011
    return dict(zip(ids.tolist(), coords.tolist()))


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = _ARROW_TYPES["timestamp"]
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], schema: str | None = None
) -> None:
    """Assert that rows match in any order (doubles to nine digits), and that ``schema``, if given, matches exactly."""
    if schema is not None:
        assert ", ".join(f"{name} {dtype}" for name, dtype in actual.dtypes) == schema
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that column names, integer widths and rows match the result of a DuckDB query."""
    expected = run_sql(query, folder)
    assert actual.columns == expected.column_names
    for (name, dtype), field in zip(actual.dtypes, expected.schema):
        assert (
            not pa.types.is_integer(field.type) or _ARROW_TYPES.get(dtype) == field.type
        ), name
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list | datetime.date)
    ]
    return exact, [str(value) for value in row if isinstance(value, datetime.date)]


def _values_match(found, expected) -> bool:
    if isinstance(found, tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9)
    return found == expected
