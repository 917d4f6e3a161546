"""Mergeable summaries of point groups, computed within each partition and then tree-reduced in bounded blocks."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farflung.kernels.arrays import row_values
from farflung.plans.arrow import Batches, coalesce_batches, map_batches
from farflung.plans.blocks import Blocks, Selector, pack
from farflung.plans.checkpoints import materialize
from farflung.settings import Limit

# The amount of input a task reduces at a time, measured in blocks.
_BLOCKS_PER_BATCH = 8


def summarize_groups(
    points: DataFrame, keys: Sequence[str], selector: Selector, size: int | None = None
) -> DataFrame:
    """Return the rows that a mergeable summary selects from each group, using partial and final aggregation."""
    return tree_reduce(points, keys, selector, size).keeping(selector).rows()


def tree_reduce(
    points: DataFrame, keys: Sequence[str], selector: Selector, size: int | None = None
) -> Blocks:
    """Apply a mergeable summary until each group fits in one block or the largest group stops shrinking.

    ``selector`` first runs map-side, before any shuffle, and then on blocks of the remaining rows.
    """
    remaining = _reduce_within_partitions(points, list(keys), selector)
    previous_width = math.inf
    while True:
        checkpoint = materialize(remaining)
        blocks = pack(checkpoint.df, keys, size, at_most=checkpoint.rows)
        if not blocks.worth_another_pass(previous_width):
            return blocks
        remaining = blocks.keeping(selector).rows()
        previous_width = blocks.width


def _reduce_within_partitions(
    points: DataFrame, keys: list[str], selector: Selector
) -> DataFrame:
    table_bytes = _BLOCKS_PER_BATCH * Limit.BLOCK_BYTES.of(points)

    def reduce_partition(batches: Batches) -> Batches:
        for table in coalesce_batches(batches, table_bytes):
            table = table.sort_by("id")
            row_indices = _group_row_indices(table, keys)
            members = (
                table.select(["id", "vec"])
                .take(row_indices.flatten())
                .to_struct_array()
                .combine_chunks()
            )
            groups = zip(
                row_values(row_indices),
                row_values(pa.ListArray.from_arrays(row_indices.offsets, members)),
            )
            yield from table.take(
                np.concatenate([indices[selector(group)] for indices, group in groups])
            ).to_batches()

    return map_batches(points, reduce_partition, points.schema)


def _group_row_indices(table: pa.Table, keys: list[str]) -> pa.ListArray:
    """Return the row indices of each group in ascending order."""
    row_indices = np.arange(table.num_rows)
    if not keys:
        return pa.array([row_indices])
    indexed = table.select(keys).append_column("_row", pa.array(row_indices))
    return (
        indexed.group_by(keys, use_threads=False)
        .aggregate([("_row", "list")])["_row_list"]
        .combine_chunks()
    )
