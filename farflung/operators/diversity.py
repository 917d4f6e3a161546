"""Diversity maximization: select k points with a large average pairwise distance."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.distances import mean_distance, squared_distance_matrix
from farflung.kernels.quotas import encode_classes, select_diverse_with_quota
from farflung.kernels.selection import farthest_pairs
from farflung.operators.coresets import Quota, build_coreset, build_delegate_coreset
from farflung.operators.far_pairs import select_farthest_pairs
from farflung.operators.points import describe_points, to_frame
from farflung.operators.pruning import pack_outer_layers
from farflung.plans.blocks import Blocks, elements_at, pack, apply_block_kernel
from farflung.plans.checkpoints import materialize
from farflung.plans.chunks import Chunks
from farflung.settings import Limit, validate_positive

# A group known to fit in this many blocks is cheaper to process in a single task than pair by pair.
_MAX_BLOCKS_PER_TASK = 4


def greedy_diverse(
    points: DataFrame, k: int, keys: Sequence[str] = (), at_most: int | None = None
) -> DataFrame:
    """Greedily select ``k`` points per group, returning ``keys, pick_no``, the other input columns and ``avg_distance``.

    The farthest remaining pair is selected ``k // 2`` times, smaller id first; for odd ``k``, the smallest remaining id
    is added last. A group of at most ``k`` points is returned in full, ordered by id. The average is at least half the
    optimum (Hassin, Rubinstein and Tamir, 1997). ``at_most`` is an optional upper bound on group size.
    """
    validate_positive(k=k)

    def select_subset(members: Points) -> tuple:
        indices = farthest_pairs(members.coords, k)
        return indices, mean_distance(members.coords[indices])

    def select_in_single_task(small_blocks: DataFrame) -> DataFrame:
        results = small_blocks.withColumn(
            "found",
            apply_block_kernel(
                select_subset, "struct<positions: array<int>, score: double>", "members"
            ),
        )
        return results.select(
            *keys,
            elements_at("members", "found.positions").alias("picks"),
            "found.score",
        )

    blocks = _pack_candidates(points, k, keys, at_most)
    if blocks.width == 1:
        selected = select_in_single_task(blocks.df)
    else:
        checkpointed = blocks.checkpointed().df
        large_selected = select_farthest_pairs(
            replace(blocks, df=checkpointed.filter("n_blocks > 1")), k
        )
        score = apply_block_kernel(
            lambda subset: mean_distance(subset.coords), "double", "picks"
        )
        selected = select_in_single_task(
            checkpointed.filter("n_blocks = 1")
        ).unionByName(large_selected.withColumn("score", score))
    exploded = selected.select(
        *keys, "score", F.posexplode("picks").alias("place", "pick")
    )
    return exploded.selectExpr(
        *keys, "place + 1 AS pick_no", "pick.*", "score AS avg_distance"
    )


def select_diverse_subset(
    points: DataFrame,
    k: int,
    buckets: int,
    keys: Sequence[str] = (),
    seed: int | None = None,
) -> DataFrame:
    """Run :func:`greedy_diverse` on a coreset of ``k`` centers per bucket, in time linear in the number of points.

    The 2-approximation is relative to the coreset, not the full table: the coreset drops duplicates of an outlying
    position, while the optimal subset may contain several. A delegate coreset retains them.
    """
    return select_from_coreset(
        build_coreset(points, k, buckets, keys, seed), k, buckets, keys
    )


def select_from_coreset(
    centers: DataFrame, k: int, buckets: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`greedy_diverse` on a coreset, breaking ties by bucket and then by center rank."""
    surrogate_id = F.col("bucket").cast("long") * k + F.col("center_rank")
    rekeyed = centers.withColumns({"_point": F.col("id"), "id": surrogate_id}).drop(
        "bucket", "center_rank"
    )
    if k * buckets > _MAX_BLOCKS_PER_TASK * Limit.BLOCK_ROWS.of(centers):
        rekeyed = materialize(rekeyed).df
    return (
        greedy_diverse(rekeyed, k, keys, at_most=k * buckets)
        .withColumn("id", F.col("_point"))
        .drop("_point")
    )


def diverse_under_quota(
    points: DataFrame, k: int, buckets: int, quota: Quota, centers: int | None = None
) -> DataFrame:
    """Return ``k`` diverse rows, or as many as the per-class ``quota`` allows, with their ``avg_distance``.

    The points are reduced to a delegate coreset under the quota. If that could exceed a few blocks, it is reduced
    again with fewer buckets. Each reduction lowers the optimal average by at most four times its radius. Local search
    on the remaining points reaches at least ``1 - 4 / (k + 2)`` of their optimum (Cevallos, Eisenbrand and Zenklusen,
    2017).
    """

    def select_subset(members: Points, classes: np.ndarray) -> tuple:
        indices = select_diverse_with_quota(
            members.coords, encode_classes(classes), k, quota.limit
        )
        return indices, mean_distance(members.coords[indices])

    def reduce_to_delegates(df: DataFrame, n_buckets: int) -> DataFrame:
        return build_delegate_coreset(
            df, k, n_buckets, centers=centers, quota=quota
        ).select(points.columns)

    delegates = reduce_to_delegates(points, buckets)
    rows_per_bucket = k * (centers or k)
    max_buckets = max(
        _MAX_BLOCKS_PER_TASK * Limit.BLOCK_ROWS.of(points) // rows_per_bucket, 1
    )
    if buckets > max_buckets:
        delegates = reduce_to_delegates(materialize(delegates).df, max_buckets)
    block = pack(
        delegates,
        [],
        size=max_buckets * rows_per_bucket,
        at_most=max_buckets * rows_per_bucket,
    ).df
    return_type = "struct<positions: array<int>, score: double>"
    results = block.withColumn(
        "found",
        apply_block_kernel(
            select_subset, return_type, "members", quota.classes("members")
        ),
    )
    selected = F.inline(elements_at("members", "found.positions"))
    return results.select(selected, F.col("found.score").alias("avg_distance"))


def refine_by_swaps(
    points: DataFrame, k: int, tolerance: float = 0.01, start: Points | None = None
) -> DataFrame:
    """Select ``k`` points by local search and return ``id, vec, avg_distance``.

    No single swap improves the result's average distance by more than the relative ``tolerance``. The search starts
    from ``start``, or from the smallest ids. Each scan scores every point by its best swap and collects a bounded
    shortlist of top candidates, from which multiple swaps are applied before the next scan.
    """
    validate_positive(k=k)
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    chunks = Chunks.of(points)
    subset = start or chunks.best(lambda _, default_scores: default_scores, k)[0]
    while len(subset) > 1:
        candidates = _find_swap_candidates(chunks, subset, tolerance)
        improved = _apply_swaps(subset, candidates, tolerance / 10)
        if set(improved.ids) == set(subset.ids):
            break
        subset = improved
    score = pa.array([mean_distance(subset.coords)] * len(subset), pa.float64())
    return to_frame(points.sparkSession, subset, avg_distance=score)


def _pack_candidates(
    points: DataFrame, k: int, keys: Sequence[str], at_most: int | None
) -> Blocks:
    block_rows = Limit.BLOCK_ROWS.of(points)
    if at_most is not None and at_most <= _MAX_BLOCKS_PER_TASK * block_rows:
        return pack(points, keys, size=at_most, at_most=at_most)
    stats = describe_points(points)
    if stats.rows > block_rows and stats.dim <= 2:
        return pack_outer_layers(points, keys, k, stats.extent)
    return pack(points, keys, at_most=stats.rows)


def _find_swap_candidates(chunks: Chunks, subset: Points, tolerance: float) -> Points:
    return chunks.best(
        lambda chunk, _: _compute_swap_gains(subset, chunk, tolerance).max(axis=1),
        chunks.shortlist_size,
    )[0]


def _apply_swaps(subset: Points, candidates: Points, tolerance: float) -> Points:
    while len(candidates):
        gains = _compute_swap_gains(subset, candidates, tolerance)
        add_index, remove_index = np.unravel_index(gains.argmax(), gains.shape)
        if gains[add_index, remove_index] <= 0:
            break
        subset = (
            subset[np.arange(len(subset)) != remove_index] + candidates[[add_index]]
        )
    return subset


def _compute_swap_gains(
    subset: Points, candidates: Points, tolerance: float
) -> np.ndarray:
    """Return the gain in total distance from swapping each candidate for each member, minus the tolerance threshold."""

    def distances_to_subset(points: Points) -> np.ndarray:
        # Replace overflow with a large finite distance so that the differences below are not NaN.
        return np.nan_to_num(
            np.sqrt(squared_distance_matrix(points.coords, subset.coords)), posinf=1e200
        )

    contribution = distances_to_subset(subset).sum(axis=1)
    candidate_dists = distances_to_subset(candidates)
    gains = (
        candidate_dists.sum(axis=1, keepdims=True)
        - candidate_dists
        - contribution
        - tolerance * contribution.sum() / 2
    )
    return np.where(np.isin(candidates.ids, subset.ids)[:, None], 0.0, gains)
