"""Diameter (maximum pairwise distance) of a point set, computed exactly or estimated from a sample or k centers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.distances import (
    RELATIVE_TOLERANCE,
    find_best_matches,
    iter_distance_tiles,
    squared,
)
from farflung.kernels.selection import farthest_pairs
from farflung.operators.far_pairs import far_tiles
from farflung.operators.kcenter import k_center, pick_random_start
from farflung.operators.points import PointStats, to_frame
from farflung.operators.pruning import pack_pair_candidates
from farflung.operators.sampling import sample_points
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.blocks import apply_block_kernel
from farflung.settings import DEFAULT_SEED


def farthest_pair(
    points: DataFrame,
    keys: Sequence[str] = (),
    at_most: int | None = None,
    shape: PointStats | None = None,
) -> DataFrame:
    """Return the farthest pair of points in each group as ``keys, id_a, id_b, dist``, with the smaller id first.

    Ties, including at distance 0, are broken by the smallest ``id_a`` and then ``id_b``. A single-point group yields
    null ids and distance 0. Passing ``at_most`` (an upper bound on group size) or ``shape`` (precomputed table
    statistics) saves a pass.
    """
    blocks = pack_pair_candidates(
        points.select(*keys, "id", "vec"), keys, at_most, shape
    )
    tile_best = apply_block_kernel(
        _farthest_pair_in_tile,
        "struct<ids: array<long>, squared: double>",
        "members",
        "others",
    )
    pairs = far_tiles(blocks, 2).withColumn("best", tile_best).select(*keys, "best.*")
    if blocks.width > 1:
        group_best = F.min(F.struct(-F.col("squared"), "ids", "squared")).alias(
            "winner"
        )
        pairs = (
            pairs.groupBy(*keys)
            .agg(group_best)
            .select(*keys, "winner.ids", "winner.squared")
        )
    ids = F.when(F.size("ids") == 2, F.col("ids"))
    dist = F.sqrt(F.greatest("squared", F.lit(0.0)))
    return pairs.select(
        *keys, ids[0].alias("id_a"), ids[1].alias("id_b"), dist.alias("dist")
    )


def _farthest_pair_in_tile(
    members: Points, others: Points | None
) -> tuple[np.ndarray, float]:
    """Return the ids and squared distance of a tile's farthest pair, or the id and -1 for a single-point tile."""
    combined = members
    candidates = np.arange(len(members))
    if others is not None:
        combined = members + others
        row_max = np.zeros(len(members))
        column_max = np.zeros(len(others))
        for rows, columns, sq_dists in iter_distance_tiles(
            members.coords, others.coords
        ):
            row_max[rows] = np.maximum(row_max[rows], sq_dists.max(axis=1))
            column_max[columns] = np.maximum(column_max[columns], sq_dists.max(axis=0))
        candidates = np.flatnonzero(
            np.concatenate([row_max, column_max])
            >= row_max.max() * (1 - 2 * RELATIVE_TOLERANCE)
        )
        candidates = candidates[np.argsort(combined.ids[candidates])]
    indices = candidates[farthest_pairs(combined.coords[candidates], 2)].tolist()
    return combined.ids[indices], (
        float(squared(*combined.coords[indices])) if len(indices) == 2 else -1.0
    )


def exact_diameter(points: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return a single row with the exact ``diameter``, which is 0 for fewer than two points."""
    return farthest_pair(points, at_most=at_most).agg(
        F.coalesce(F.max("dist"), F.lit(0.0)).alias("diameter")
    )


def sampled_diameter(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Estimate the diameter by finding the farthest unsampled point for each of ``k`` sampled points.

    Returns ``sample_id, farthest_id, dist, estimate``, where ``estimate`` is the maximum ``dist`` and is at least half
    the diameter. The result is empty if every point is sampled.
    """
    sample = sample_points(points, k, seed)

    def find_farthest_unsampled(batches: Batches) -> Batches:
        for batch in batches:
            batch_points = Points.of(pa.Table.from_batches([batch]).sort_by("id"))
            unsampled = batch_points[~np.isin(batch_points.ids, sample.ids)]
            if len(unsampled):
                indices, sq_dists = find_best_matches(sample, unsampled, farthest=True)
                yield pa.record_batch(
                    {
                        "sample_id": sample.ids,
                        "id": unsampled.ids[indices],
                        "squared": sq_dists,
                    }
                )

    per_batch = map_batches(
        points.select("id", "vec"),
        find_farthest_unsampled,
        "sample_id long, id long, squared double",
    )
    candidate = F.struct(
        -F.col("squared"),
        F.col("id").alias("farthest_id"),
        F.sqrt("squared").alias("dist"),
        "sample_id",
    )
    per_sample = per_batch.groupBy("sample_id").agg(F.min(candidate).alias("best"))
    overall = per_sample.agg(
        F.collect_list("best").alias("all"), F.max("best.dist").alias("estimate")
    )
    return overall.select(F.inline("all"), "estimate").select(
        "sample_id", "farthest_id", "dist", "estimate"
    )


def k_center_diameter(points: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """Return a single row with the ``diameter`` of ``k`` farthest-first centers, at least half the true one for k >= 2."""
    centers = k_center(
        points, k, None if seed is None else pick_random_start(points, seed)
    )
    return exact_diameter(to_frame(points.sparkSession, centers.points), at_most=k)
