"""An inverted file (IVF) index that assigns each point to its nearest pivot and stores each cell in bounded blocks.

Only the pivots and each cell's radius and weight are collected and sent to the tasks. They determine which cells a
query point must probe before it is shuffled to the blocks of those cells. Queries that fit the broadcast limit are
broadcast to avoid shuffling a large index.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import random_fraction
from farflung.kernels.arrays import Points, to_matrix
from farflung.kernels.pivots import SAMPLE_PER_PIVOT, Cells, fit_kmeans, nearest_pivot
from farflung.plans.arrow import call_arrow_udf
from farflung.plans.blocks import pack, apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.settings import validate_positive

_MAX_PIVOT_BYTES = 32 << 20
# Approximate maximum number of pivots that replace each pivot in one pass.
_FAN_OUT = 256
_SAMPLE_BLOCK_ROWS = SAMPLE_PER_PIVOT * _FAN_OUT


@dataclass(frozen=True)
class PivotIndex:
    """An IVF index: ``cells`` holds the cell metadata and ``blocks`` holds rows of ``cell, part, others``."""

    cells: Cells
    blocks: Materialized

    @staticmethod
    def of(points: Materialized, n_cells: int) -> "PivotIndex":
        """Index non-empty ``points`` into about ``n_cells`` cells, using the ``weight`` column if present.

        Pivots are fitted on a sample of ``SAMPLE_PER_PIVOT`` points per pivot and are limited to about 32 MB. They
        only affect how points are grouped: a cell that is too large for one block is split into several.
        """
        validate_positive(n_cells=n_cells)
        pivots = fit_pivots(
            points,
            min(n_cells, math.ceil(_MAX_PIVOT_BYTES * points.rows / points.size)),
        )
        return PivotIndex.under(pivots, points)

    @staticmethod
    def under(pivots: Points, points: Materialized) -> "PivotIndex":
        """Index non-empty ``points`` using ``pivots``, which must be sorted by id. Empty cells are dropped."""
        assigned = materialize(_assign_cells(points.df, pivots)).df
        weight = F.sum("weight") if "weight" in assigned.columns else F.count("*")
        cell_stats = (
            assigned.groupBy("cell")
            .agg(F.sqrt(F.max("_gap")), weight)
            .toArrow()
            .sort_by("cell")
        )
        cell_ids, radii, weights = (column.to_numpy() for column in cell_stats.columns)
        blocks = pack(assigned.drop("_gap"), ["cell"], at_most=points.rows).df
        checkpoint = materialize(
            blocks.selectExpr("cell", "block AS part", "members AS others")
        )
        return PivotIndex(
            Cells(pivots[np.searchsorted(pivots.ids, cell_ids)], radii, weights),
            checkpoint,
        )

    @property
    def points(self) -> DataFrame:
        """The indexed points, one per row, with their ``cell``."""
        return self.blocks.df.select("cell", F.inline("others"))

    @property
    def leading(self) -> "PivotIndex":
        """The index restricted to the first block of each cell."""
        return replace(
            self, blocks=replace(self.blocks, df=self.blocks.df.filter("part = 0"))
        )

    def homeward(self, points: DataFrame) -> DataFrame:
        """Return ``id, vec, cells``, where ``cells`` contains only the point's nearest cell."""
        return _assign_cells(points.select("id", "vec"), self.cells.pivots).selectExpr(
            "id", "vec", "array(cell) AS cells"
        )

    def visit(self, queries: Materialized, *keep: str) -> DataFrame:
        """Join query blocks to every index block of the cells listed in the queries' ``cells`` column.

        In the result, ``members`` holds the queries' ``id, vec`` and ``keep`` columns, and ``others`` the index block.
        """
        probes = queries.df.select("id", "vec", *keep, F.explode("cells").alias("cell"))
        return _join_queries_to_blocks(pack(probes, ["cell"]).df, self.blocks)


def _join_queries_to_blocks(query_blocks: DataFrame, blocks: Materialized) -> DataFrame:
    if blocks.fits_broadcast:
        return join_lookup(query_blocks, blocks, ["cell"])
    queries = materialize(query_blocks)
    stream_side, lookup_side = (
        (blocks, queries) if queries.fits_broadcast else (queries, blocks)
    )
    return join_lookup(stream_side.df, lookup_side, ["cell"])


def fit_pivots(points: Materialized, count: int) -> Points:
    """Fit about ``count`` pivots with hierarchical k-means.

    Each pass subdivides every cell in its own task, using a sample of that cell's points.
    """
    pivots = None
    for passes_left in reversed(range(max(math.ceil(math.log(count, _FAN_OUT)), 1))):
        sample_size = SAMPLE_PER_PIVOT * math.ceil(count / _FAN_OUT**passes_left)
        sample = points.df.filter(
            random_fraction(passes_left, "id") * points.rows < sample_size
        ).select("id", "vec")
        assigned = (
            sample.withColumn("cell", F.lit(0))
            if pivots is None
            else _assign_cells(sample, pivots).drop("_gap")
        )
        n_means = F.ceil(
            F.size("members")
            * (sample_size / SAMPLE_PER_PIVOT / min(sample_size, points.rows))
        )
        means = apply_block_kernel(
            lambda block, k: list(fit_kmeans(block.coords, k)),
            "array<array<double>>",
            "members",
            n_means,
        )
        blocks = pack(
            assigned, ["cell"], _SAMPLE_BLOCK_ROWS, at_most=sample_size
        ).df.select(means.alias("means"))
        coords = np.unique(
            to_matrix(blocks.toArrow()["means"].combine_chunks().flatten()), axis=0
        )
        pivots = Points(np.arange(len(coords), dtype=np.int32), coords)
    return pivots


def _assign_cells(points: DataFrame, pivots: Points) -> DataFrame:
    def find_nearest_cell(vec: pa.Array) -> pa.Array:
        indices, sq_distances = nearest_pivot(to_matrix(vec), pivots.coords)
        return pa.StructArray.from_arrays(
            [pivots.ids[indices], sq_distances], ["cell", "_gap"]
        )

    nearest = call_arrow_udf(
        find_nearest_cell, "struct<cell: int, _gap: double>", "vec"
    )
    return points.withColumn("_home", nearest).select(*points.columns, "_home.*")
