"""A bounded-size Bloom filter with one bit per 64-bit hash. False positives are possible; false negatives are not."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from farflung.plans.checkpoints import Materialized
from farflung.settings import Limit


def build_bitset(
    table: Materialized, hash_col: Column, bits_per_row: int
) -> np.ndarray:
    """Build the bitset on the cluster, capping its size so that the collected cells fit within the broadcast limit."""
    target_cells = min(
        table.rows * bits_per_row // 64, Limit.BROADCAST_BYTES.of(table.df) // 16
    )
    cells = np.zeros(1 << max(target_cells.bit_length() - 1, 0), np.uint64)
    cell_index = (
        F.shiftrightunsigned("hash", 6).bitwiseAND(len(cells) - 1).alias("cell")
    )
    bits = F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    nonzero_cells = (
        table.df.select(hash_col.alias("hash")).groupBy(cell_index).agg(bits).toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells


def may_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes whose bit is set."""
    hashes = hashes.view(np.int64)
    return (
        cells[(hashes >> 6) & (len(cells) - 1)].view(np.int64) >> (hashes & 63) & 1 == 1
    )
