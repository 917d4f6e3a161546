"""Per-group farthest-first traversal and the coresets built from it.

A group that fits in one block is processed in a single task. A larger group stays distributed across blocks: in each
pass every block emits its farthest points as candidates, the candidates are merged into one bounded shortlist, and the
traversal continues on the shortlist as long as its next center outranks every excluded point. The result matches a
single-machine traversal exactly for any group size, and neither points nor centers are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points, rank_within_runs
from farflung.kernels.distances import find_best_matches
from farflung.kernels.quotas import encode_classes
from farflung.kernels.selection import (
    ShortlistCutoff,
    farthest_first,
    select_centers,
    limit_duplicates,
)
from farflung.operators.kcenter import Centers, k_center
from farflung.operators.partitioning import with_bucket
from farflung.plans.blocks import elements_at, select_members, pack, apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.plans.ranking import top_n_per_group
from farflung.settings import validate_positive, get_shuffle_partitions

# Number of blocks whose candidates are merged into one block of the next tier.
_FAN_IN = 32
# Traversal is linear in block size, so blocks can be larger than for pairwise work, and longer shortlists save passes.
_BLOCK_SCALE = 4
_CUTOFF_SCHEMA = "struct<gap: double, id: long>"
_CLUSTER_STATS_SCHEMA = "struct<sizes: array<long>, radii: array<double>>"
_DELEGATES_SCHEMA = (
    "struct<positions: array<int>, center_id: array<long>, squared: array<double>>"
)


@dataclass(frozen=True)
class Quota:
    """Allow at most ``limit`` selected points per value of ``column``. Null counts as its own value."""

    column: str
    limit: int

    def __post_init__(self) -> None:
        validate_positive(limit=self.limit)

    def classes(self, members: str) -> Column:
        """Return the quota column's values for an array of points, cast to strings."""
        return F.col(members)[self.column].cast("array<string>")


def k_center_by_group(
    points: DataFrame, k: int, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Return the first ``k`` farthest-first centers of each group, starting from its smallest id.

    The output has ``keys, center_rank`` and the remaining input columns. ``at_most`` is an optional upper bound on
    group size, which saves a pass.
    """
    small_blocks, _, large_centers = _traverse_large_groups(points, k, keys, at_most)
    centers = small_blocks.select(
        *keys,
        select_members(lambda members: select_centers(members, k), "members").alias(
            "centers"
        ),
    )
    if large_centers is not None:
        centers = centers.unionByName(large_centers.df.select(*keys, "centers"))
    exploded = centers.select(*keys, F.posexplode("centers").alias("place", "center"))
    return exploded.selectExpr(*keys, "place + 1 AS center_rank", "center.*")


def clusters_by_group(points: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """Return :func:`k_center_by_group` plus the ``n_points`` and ``radius`` of the points nearest to each center."""

    def cluster_block(members: Points) -> tuple:
        indices = select_centers(members, k)
        return indices, _compute_cluster_stats(members, members[indices])

    def explode_clusters(blocks: DataFrame) -> DataFrame:
        exploded = blocks.select(
            *keys, "cover", F.posexplode("centers").alias("place", "center")
        )
        stat_exprs = ["cover.sizes[place] AS n_points", "cover.radii[place] AS radius"]
        return exploded.selectExpr(
            *keys, "place + 1 AS center_rank", "center", *stat_exprs
        )

    small_blocks, large_blocks, large_centers = _traverse_large_groups(points, k, keys)
    clustered = small_blocks.withColumn(
        "found",
        apply_block_kernel(
            cluster_block,
            f"struct<positions: array<int>, cover: {_CLUSTER_STATS_SCHEMA}>",
            "members",
        ),
    )
    clusters = explode_clusters(
        clustered.select(
            *keys,
            "found.cover",
            elements_at("members", "found.positions").alias("centers"),
        )
    )
    if large_centers is not None:
        with_centers = join_lookup(large_blocks, large_centers, keys)
        partial_stats = explode_clusters(
            with_centers.withColumn(
                "cover",
                apply_block_kernel(
                    _compute_cluster_stats, _CLUSTER_STATS_SCHEMA, "members", "centers"
                ),
            )
        )
        agg_exprs = [F.any_value("center"), F.sum("n_points"), F.max("radius")]
        clusters = clusters.union(
            partial_stats.groupBy(*keys, "center_rank").agg(*agg_exprs)
        )
    return clusters.select(*keys, "center_rank", "center.*", "n_points", "radius")


def delegates_by_group(
    points: DataFrame,
    k: int,
    delegates: int,
    keys: Sequence[str],
    quota: Quota | None = None,
) -> DataFrame:
    """Return the ``delegates`` nearest points for each of the ``k`` centers of every group.

    The output has ``keys, center_id`` and the remaining input columns. Each point is assigned to its nearest center,
    with ties going to the earliest center. A center is its own first delegate, and equidistant points are ranked by
    id. With a ``quota``, each center skips points whose class has reached the limit. Each block of a large group emits
    only its local delegates.
    """
    validate_positive(delegates=delegates)

    def select_block_delegates(
        members: Points, classes: np.ndarray, centers: Points | None = None
    ) -> tuple:
        centers = centers or members[select_centers(members, k)]
        nearest, sq_dists = find_best_matches(members, centers)
        order = np.lexsort((sq_dists, nearest))
        if quota:
            order = order[
                limit_duplicates(
                    np.column_stack([nearest, encode_classes(classes)])[order],
                    quota.limit,
                )
            ]
        indices = order[rank_within_runs(nearest[order]) < delegates]
        return (
            indices.astype(np.int32),
            centers.ids[nearest[indices]],
            sq_dists[indices],
        )

    def extract_delegates(blocks: DataFrame, *centers: str) -> DataFrame:
        classes = quota.classes("members") if quota else F.lit(0)
        results = blocks.withColumn(
            "found",
            apply_block_kernel(
                select_block_delegates, _DELEGATES_SCHEMA, "members", classes, *centers
            ),
        )
        delegate_arrays = results.select(
            *keys,
            "found.*",
            elements_at("members", "found.positions").alias("delegate"),
        )
        return delegate_arrays.select(
            *keys, F.inline(F.arrays_zip("center_id", "squared", "delegate"))
        )

    small_blocks, large_blocks, large_centers = _traverse_large_groups(points, k, keys)
    selected = extract_delegates(small_blocks)
    if large_centers is not None:
        candidates = extract_delegates(
            join_lookup(large_blocks, large_centers, keys), "centers"
        )
        cluster_keys = [*keys, "center_id"]
        order_by = ["squared", "delegate.id"]
        if quota:
            candidates = top_n_per_group(
                candidates,
                [*cluster_keys, F.col("delegate")[quota.column]],
                order_by,
                quota.limit,
                "place",
            )
        selected = selected.unionByName(
            top_n_per_group(
                candidates, cluster_keys, order_by, delegates, "place"
            ).drop("place")
        )
    return selected.select(*keys, "center_id", "delegate.*")


def build_coreset(
    points: DataFrame,
    k: int,
    buckets: int,
    keys: Sequence[str] = (),
    seed: int | None = None,
) -> DataFrame:
    """Return up to ``k`` centers per bucket as ``keys, bucket, center_rank, id, vec``.

    Points are bucketed by ``id mod buckets``. If the ids follow a pattern, pass a seed to assign buckets randomly.
    """
    return k_center_by_group(
        with_bucket(points, buckets, "id", seed), k, [*keys, "bucket"]
    )


def build_weighted_coreset(
    points: DataFrame, k: int, buckets: int, seed: int | None = None
) -> DataFrame:
    """Return :func:`build_coreset` plus the ``weight`` and ``radius`` of each center's cluster within its bucket."""
    clusters = clusters_by_group(
        with_bucket(points, buckets, "id", seed), k, ["bucket"]
    )
    return clusters.withColumnRenamed("n_points", "weight")


def build_delegate_coreset(
    points: DataFrame,
    k: int,
    buckets: int,
    keys: Sequence[str] = (),
    centers: int | None = None,
    seed: int | None = None,
    quota: Quota | None = None,
) -> DataFrame:
    """Return up to ``k`` delegates per center of each bucket as ``keys, bucket, center_id, id, vec``.

    Any ``k`` points can be replaced by ``k`` distinct delegates within twice their bucket's radius r, so the optimal
    average distance drops by at most 4 r (Ceccarello et al., 2017). The centers alone achieve an average of r, so the
    coreset always retains a fifth of the optimum. It retains nearly all with more ``centers`` than the default ``k``.

    Points that satisfy a ``quota`` can be replaced by delegates that also satisfy it, so the 4 r bound holds for such
    subsets (Ceccarello, Pietracaprina and Pucci, 2018). The one-fifth guarantee does not, because the centers may
    violate the quota.
    """
    if centers is not None and centers < k:
        raise ValueError(f"centers must be at least k = {k}, got {centers}")
    return delegates_by_group(
        with_bucket(points, buckets, "id", seed),
        centers or k,
        k,
        [*keys, "bucket"],
        quota,
    )


def k_center_of_coreset(points: DataFrame, k: int, buckets: int) -> Centers:
    """Select ``k`` centers from the per-bucket centers. Their radius is at most four times the optimum."""
    return k_center(build_coreset(points.select("id", "vec"), k, buckets), k)


def _traverse_large_groups(
    points: DataFrame, k: int, keys: Sequence[str], at_most: int | None = None
) -> tuple[DataFrame, DataFrame | None, Materialized | None]:
    """Return the blocks of single-block groups, plus the blocks and ``centers`` of multi-block groups, if any."""
    validate_positive(k=k)
    blocks = pack(points, keys, at_most=at_most, scale=_BLOCK_SCALE)
    if blocks.width == 1:
        return blocks.df, None, None
    materialized = materialize(blocks.df, capacity=F.max(F.size("members")))
    large_blocks = materialized.df.filter("n_blocks > 1")
    initial_centers = large_blocks.groupBy(*keys).agg(
        F.array(F.min(F.col("members")[0])).alias("centers")
    )
    state = _materialize_state(initial_centers.withColumn("done", F.lit(k == 1)))
    base_tier = large_blocks.withColumn("fence", F.lit(None).cast(_CUTOFF_SCHEMA))
    state = _advance_traversal(
        base_tier, blocks.keys, blocks.width, materialized.metrics["capacity"], state, k
    )
    return materialized.df.filter("n_blocks = 1"), large_blocks, state


def _advance_traversal(
    tier: DataFrame,
    keys: list[str],
    width: int,
    capacity: int,
    state: Materialized,
    k: int,
) -> Materialized:
    """Add centers to ``state`` until every group is done or has no candidates left within this tier's cutoff."""
    while state.metrics["unfinished"]:
        unfinished = replace(state, df=state.df.filter(~F.col("done")))
        shortlists = _build_next_tier(
            join_lookup(tier, unfinished, keys), keys, capacity
        )
        if width > _FAN_IN:
            next_tier = materialize(shortlists.drop("centers")).df
            next_state = _advance_traversal(
                next_tier, keys, math.ceil(width / _FAN_IN), capacity, state, k
            )
        else:
            new_centers = select_members(
                lambda *row: _select_next_centers(*row, k),
                "members",
                "centers",
                "fence",
            )
            updated = shortlists.withColumn("centers", F.concat("centers", new_centers))
            is_done = ((F.size("centers") >= k) | F.col("fence").isNull()).alias("done")
            finished = state.df.filter("done").coalesce(get_shuffle_partitions(tier))
            next_state = _materialize_state(
                updated.select(*keys, "centers", is_done).unionByName(finished)
            )
        if next_state.metrics == state.metrics:
            break
        state = next_state
    return state


def _materialize_state(state: DataFrame) -> Materialized:
    return materialize(
        state, unfinished=F.count_if(~F.col("done")), total=F.sum(F.size("centers"))
    )


def _build_next_tier(blocks: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Merge the farthest points of up to ``_FAN_IN`` blocks into one block, keeping the strictest cutoff (``fence``)."""
    per_block_limit = F.ceil(capacity / F.least("n_blocks", F.lit(_FAN_IN)))
    return_type = f"struct<positions: array<int>, fence: {_CUTOFF_SCHEMA}>"
    candidates = blocks.withColumn(
        "best",
        apply_block_kernel(
            _select_farthest,
            return_type,
            "members",
            "centers",
            "fence",
            per_block_limit,
        ),
    )
    n_merged = F.ceil(F.col("n_blocks") / _FAN_IN).cast("int")
    cutoff = F.col("best.fence")
    return candidates.groupBy(
        *keys, (F.col("block") % n_merged).alias("block"), n_merged.alias("n_blocks")
    ).agg(
        F.sort_array(
            F.flatten(F.collect_list(elements_at("members", "best.positions")))
        ).alias("members"),
        F.min_by(
            cutoff, F.when(cutoff.isNotNull(), F.struct(-cutoff["gap"], cutoff["id"]))
        ).alias("fence"),
        F.any_value("centers").alias("centers"),
    )


def _select_farthest(
    members: Points, centers: Points, fence: dict | None, quota: int
) -> tuple[np.ndarray, dict | None]:
    sq_dists = find_best_matches(members, centers)[1]
    is_candidate = sq_dists > 0
    if fence is not None:
        is_candidate &= ShortlistCutoff(**fence).admits(sq_dists, members.ids)
    order = np.flatnonzero(is_candidate)[
        np.argsort(-sq_dists[is_candidate], kind="stable")
    ]
    # Duplicate points are adjacent in this order, and only the first can become a center.
    coords = members.coords[order]
    order = np.delete(
        order, 1 + np.flatnonzero((coords[1:] == coords[:-1]).all(axis=1))
    )
    if len(order) > quota:
        order = order[:quota]
        fence = {"gap": sq_dists[order[-1]], "id": members.ids[order[-1]]}
    return np.sort(order).astype(np.int32), fence


def _select_next_centers(
    members: Points, centers: Points, fence: dict | None, k: int
) -> list[int]:
    traversal = farthest_first(
        members,
        find_best_matches(members, centers)[1],
        ShortlistCutoff(**fence) if fence else None,
    )
    return [index for index, _ in islice(traversal, k - len(centers))]


def _compute_cluster_stats(
    members: Points, centers: Points
) -> tuple[np.ndarray, np.ndarray]:
    nearest, sq_dists = find_best_matches(members, centers)
    max_sq_dists = np.zeros(len(centers))
    np.maximum.at(max_sq_dists, nearest, sq_dists)
    return np.bincount(nearest, minlength=len(centers)), np.sqrt(max_sq_dists)
