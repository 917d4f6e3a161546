"""Shared DataFrame helpers for corpus operators: batched text UDFs, unique column names, joins and sampling."""

import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.functions.keys import random_fraction
from farflung.llm.bitset import build_bitset, may_contain
from farflung.llm.tokens import find_run_starts
from farflung.plans.arrow import call_arrow_udf
from farflung.plans.checkpoints import Materialized, estimate_row_bytes
from farflung.plans.joins import fits_hash_join, broadcast_if_small
from farflung.settings import DEFAULT_SEED

# Process texts in slices of roughly this size to bound worker memory and improve cache locality.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

_BITS_PER_KEY = 64
_SMALL_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_slices(
    *columns: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(offset, length)`` for consecutive row slices of about ``size`` bytes of text. Texts are never split."""
    lengths = (
        pc.binary_length(column).fill_null(0).to_numpy()
        for column in columns
        if column.type in _TEXT_TYPES
    )
    starts = find_run_starts(np.cumsum(sum(lengths, np.int64(_ROW_BYTES))) // size)
    return zip(starts.tolist(), np.diff(starts, append=len(columns[0])).tolist())


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *other_cols: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to row slices containing about ``size`` bytes of text each."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = list(text_slices(*arrays, size=size)) or [(0, 0)]
        return pa.concat_arrays(
            [func(*(array.slice(*span) for array in arrays)) for span in slices]
        )

    return call_arrow_udf(
        apply_in_slices, return_type, text, *other_cols, filtered=True
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    return nested_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def look_up(
    df: DataFrame, table: DataFrame, how: str, **keys: Column
) -> tuple[DataFrame, str]:
    """Join ``df`` to ``table`` with null-safe equality. ``keys`` maps columns of ``table`` to expressions on ``df``.

    The matched row is added as a single, uniquely named struct column to avoid name collisions with ``df``. Returns the
    joined DataFrame and the name of that column.
    """
    entry_col = unique_column_name(df, "entry")
    condition = reduce(
        operator.and_,
        (value.eqNullSafe(F.col(entry_col)[key]) for key, value in keys.items()),
    )
    return (
        df.join(table.select(F.struct("*").alias(entry_col)), condition, how),
        entry_col,
    )


def sparse_lookup_join(
    df: DataFrame, table: Materialized, how: str, **keys: Column
) -> tuple[DataFrame, str]:
    """Run an inner or left ``look_up`` optimized for wide rows with a low match rate.

    If the table is too large to broadcast, a bitset of its join keys is broadcast as a prefilter. Rows that the bitset
    rules out skip the shuffle.
    """
    if fits_hash_join(table):
        return look_up(df, broadcast_if_small(table), how, **keys)
    bitset = df.sparkSession.sparkContext.broadcast(
        build_bitset(table, F.xxhash64(*keys), _BITS_PER_KEY)
    )

    def probe_bitset(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(bitset.value, hashes.to_numpy()))

    may_match = call_arrow_udf(
        probe_bitset, "boolean", F.xxhash64(*keys.values()), filtered=True
    )
    joined_df, entry_col = look_up(
        df.filter(may_match), broadcast_if_small(table), how, **keys
    )
    return (
        joined_df.union(df.filter(~may_match).withColumn(entry_col, F.lit(None)))
        if how == "left"
        else joined_df
    ), entry_col


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each job's shuffle files on completion, which is safe after a checkpoint."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame, which may be a single row group, across all cores. Larger ones are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes <= n_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of at most ``max_rows`` rows and, in expectation, at most ``max_bytes`` bytes.

    Rows are selected by a hash of their values, so the sample and its order do not depend on partitioning.
    Duplicate rows are selected together and then deduplicated.
    """
    n_rows, total_bytes = df.agg(
        F.count("*"), F.sum(estimate_row_bytes(df.schema))
    ).first()
    fraction = min(max_rows / max(n_rows, 1), max_bytes / (total_bytes or 1))
    rand_col = unique_column_name(df, "draw")
    sampled_df = df.withColumn(rand_col, random_fraction(seed, *df.columns)).filter(
        F.col(rand_col) < fraction
    )
    return sampled_df.distinct().orderBy(rand_col).limit(max_rows).drop(rand_col)
