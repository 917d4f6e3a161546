"""Ranks and running totals that avoid shuffling an entire table or large group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farflung.plans.checkpoints import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running total for each integer column in ``amounts``, and return the result with the grand totals.

    ``order_by`` must define a total order. A running total of 1 gives the row's rank. Rows are range-partitioned and
    summed within each partition; only one row of subtotals per shuffle partition is collected.
    """
    partitioned = (
        df.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    checkpoint = materialize(partitioned).df
    subtotals = (
        checkpoint.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .toArrow()
        .sort_by("_range")
    )
    prefix_sums = {
        name: list(accumulate(subtotals[name].to_pylist(), initial=0))
        for name in amounts
    }
    offsets = {
        f"_before_{name}": pa.array(sums[:-1], pa.int64())
        for name, sums in prefix_sums.items()
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": subtotals["_range"], **offsets})
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(window) + F.col(f"_before_{name}") for name in amounts
    }
    result = (
        checkpoint.join(F.broadcast(offsets_df), "_range")
        .withColumns(running_totals)
        .drop("_range", *offsets)
    )
    return result, {name: sums[-1] for name, sums in prefix_sums.items()}
