"""Exact k-farthest-neighbor search in any number of dimensions.

A few well-separated probe points give each point a lower bound on the distance to its k-th farthest neighbor. By the
triangle inequality, that neighbor is also far from the point's pivot. Query points therefore stay in the cells of an
inverted file index, and each candidate is routed only to cells whose pivots are far enough from it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points, row_slices, to_matrix
from farflung.kernels.distances import squared, squared_distance_matrix
from farflung.kernels.partners import farthest_targets
from farflung.kernels.pivots import optimal_cell_count
from farflung.operators.kcenter import k_center
from farflung.operators.search import contenders
from farflung.plans.arrow import call_arrow_udf
from farflung.plans.blocks import apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.pivots import PivotIndex
from farflung.plans.ranking import top_n_per_group
from farflung.settings import validate_positive

_PROBES_PER_PARTNER = 16
_MIN_PROBES = 64
# Relative tolerance for distances. It holds only within the range below, where squared distances remain precise.
_ROUNDING_TOLERANCE = 1e-7
_SMALLEST, _LARGEST = 1e-150, 1e150


def k_farthest_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` farthest neighbors per point as ``id, partner_rank, partner_id, dist``, farthest first.

    Ties go to the smaller id. Duplicates that cannot appear in the result are excluded as candidates, and skewed cells
    are split across tasks. Without outliers or clusters, as on a sphere, the cost approaches an all-pairs comparison.
    """
    validate_positive(k=k)
    materialized = materialize(points.select("id", "vec"))
    if materialized.rows < 2:
        return points.sparkSession.createDataFrame(
            [], "id long, partner_rank int, partner_id long, dist double"
        )
    index = PivotIndex.of(materialized, optimal_cell_count(materialized.rows))

    def search_block(candidates: Points, queries: Points) -> tuple:
        query_rows, candidate_rows, sq_dists = farthest_targets(queries, candidates, k)
        return queries.ids[query_rows], candidates.ids[candidate_rows], sq_dists

    return_type = (
        "struct<id: array<long>, partner_id: array<long>, squared: array<double>>"
    )
    block_pairs = index.visit(find_farthest_candidates(materialized.df, index, k))
    pair_arrays = block_pairs.select(
        apply_block_kernel(search_block, return_type, "members", "others").alias(
            "pairs"
        )
    ).select("pairs.*")
    pairs = pair_arrays.select(F.inline(F.arrays_zip("id", "partner_id", "squared")))
    ranked = top_n_per_group(
        pairs, ["id"], [F.desc("squared"), "partner_id"], k, "partner_rank"
    )
    return ranked.select(
        "id", "partner_rank", "partner_id", F.sqrt("squared").alias("dist")
    )


def find_farthest_candidates(
    points: DataFrame, index: PivotIndex, k: int
) -> Materialized:
    """Return ``id, vec, cells``: each candidate with the cells where it may be among some point's ``k`` farthest."""
    pivots = index.cells.pivots
    thresholds = _compute_distance_thresholds(
        index, k_center(points, max(_PROBES_PER_PARTNER * k, _MIN_PROBES)).points, k
    )

    def route(coords: np.ndarray) -> pa.Array:
        rows, cells = np.nonzero(
            np.sqrt(squared_distance_matrix(coords, pivots.coords)) >= thresholds
        )
        offsets = np.searchsorted(rows, np.arange(len(coords) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pivots.ids[cells])

    def route_batch(vec: pa.Array) -> pa.Array:
        coords = to_matrix(vec)
        return pa.concat_arrays(
            [route(coords[rows]) for rows in row_slices(len(coords), len(pivots))]
        )

    routed = contenders(points, k).df.withColumn(
        "cells", call_arrow_udf(route_batch, "array<int>", "vec")
    )
    return materialize(routed, "size(cells) > 0")


def _compute_distance_thresholds(
    index: PivotIndex, probes: Points, k: int
) -> np.ndarray:
    """Return a lower bound per cell on the distance from its pivot to its points' ``k`` farthest neighbors."""
    pivots = index.cells.pivots
    if len(probes) < k:
        return np.zeros(len(pivots))

    def compute_threshold(queries: Points, cell: int) -> float:
        slices = (
            queries.coords[rows] for rows in row_slices(len(queries), len(probes))
        )
        kth_sq_dists = np.concatenate(
            [
                np.partition(squared_distance_matrix(batch, probes.coords), -k)[:, -k]
                for batch in slices
            ]
        )
        pivot_dists = np.sqrt(
            squared(queries.coords, pivots.coords[np.searchsorted(pivots.ids, cell)])
        )
        return (
            np.minimum(np.sqrt(kth_sq_dists), _LARGEST) * (1 - _ROUNDING_TOLERANCE)
            - pivot_dists * (1 + _ROUNDING_TOLERANCE)
        ).min() - _SMALLEST

    block_thresholds = index.blocks.df.select(
        "cell",
        apply_block_kernel(compute_threshold, "double", "others", "cell").alias("bar"),
    )
    return (
        block_thresholds.groupBy("cell")
        .agg(F.min("bar").alias("bar"))
        .toArrow()
        .sort_by("cell")["bar"]
        .to_numpy()
    )
