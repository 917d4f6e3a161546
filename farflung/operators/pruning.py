"""Pruning of points that provably cannot belong to a farthest pair.

Pruning only affects performance, never the result: all remaining points are compared tile by tile.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.vectors import distance, mean_vector
from farflung.kernels.arrays import Points
from farflung.kernels.distances import (
    RELATIVE_TOLERANCE,
    iter_distance_tiles,
    squared,
    squared_distance_matrix,
)
from farflung.kernels.selection import select_centers, limit_duplicates
from farflung.kernels.summaries import convex_layers
from farflung.operators.points import PointStats, describe_points
from farflung.plans.blocks import Blocks, select_members, pack, apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.plans.reduction import tree_reduce, summarize_groups
from farflung.settings import Limit

_NUM_OUTERMOST_POINTS = 512
_NUM_PROBES = 32
_NUM_BISECTIONS = 5


def find_hull_candidates(
    points: DataFrame, keys: Sequence[str], extent: float = 0.0
) -> DataFrame:
    """Return the points in each group that could be the farthest from some location.

    In 2D few points remain, and most pruning happens before any shuffle. Passing the table's ``extent`` also keeps
    points that could tie due to rounding. Distances are exact either way.
    """
    return summarize_groups(
        points, keys, lambda part: convex_layers(part.coords, 2, extent)
    )


def pack_outer_layers(
    points: DataFrame, keys: Sequence[str], n_points: int, extent: float
) -> Blocks:
    """Pack each group's outer convex layers into blocks, keeping enough to select ``n_points`` as farthest pairs."""
    return tree_reduce(
        points, keys, lambda part: convex_layers(part.coords, n_points, extent)
    )


def pack_pair_candidates(
    points: DataFrame,
    keys: Sequence[str],
    at_most: int | None = None,
    stats: PointStats | None = None,
) -> Blocks:
    """Pack each group's farthest-pair candidates into blocks, pruning other points where it is cheap to do so."""
    block_rows = Limit.BLOCK_ROWS.of(points)
    if at_most is None or at_most > block_rows:
        stats = stats or describe_points(points)
        at_most = stats.rows
        if stats.rows > block_rows and stats.dim <= 2:
            return _prune_blocks(pack_outer_layers(points, keys, 2, stats.extent))
        if stats.rows > block_rows and not keys:
            candidates = _filter_far_from_mean(points, stats.dim)
            points, at_most = candidates.df, candidates.rows
    return _prune_blocks(pack(points, keys, at_most=at_most))


def pruning_threshold(lower_bound_sq: float) -> float:
    """Return the minimum distance a pair needs to match a known pair, allowing for rounding error and overflow."""
    return (
        min(float(np.sqrt(lower_bound_sq)), 1e154) * (1 - 4 * RELATIVE_TOLERANCE)
        - 1e-150
    )


def _filter_far_from_mean(points: DataFrame, dim: int) -> Materialized:
    """Keep points far enough from the mean to match the best pair among the outermost points, without a shuffle."""
    mean = np.nan_to_num(points.agg(mean_vector("vec", dim)).first()[0])
    with_radius = points.withColumn("_mean", F.lit(mean)).withColumn(
        "_radius", distance("vec", "_mean", dim)
    )
    outermost = (
        with_radius.drop("_mean")
        .orderBy(F.desc("_radius"))
        .limit(_NUM_OUTERMOST_POINTS)
        .toArrow()
    )
    lower_bound_sq = max(
        tile.max() for _, _, tile in iter_distance_tiles(Points.of(outermost).coords)
    )
    min_radius = pruning_threshold(lower_bound_sq) - float(
        outermost["_radius"].to_numpy().max()
    )
    return materialize(
        with_radius.filter(F.col("_radius") >= min_radius).drop("_mean", "_radius")
    )


def _prune_blocks(blocks: Blocks) -> Blocks:
    """Split large groups into cells and drop points whose distance bound to every cell is below a known pair's.

    The remaining points cluster around the endpoints of the diameter, so each iteration produces smaller cells.
    """
    keys, previous_width = blocks.keys, np.inf
    while blocks.worth_another_pass(previous_width):
        deduped = (
            blocks.keeping(lambda members: limit_duplicates(members.coords, 2))
            .checkpointed()
            .df
        )
        with_cells = join_lookup(
            deduped, _build_cells(deduped.filter("n_blocks > 1"), keys), keys, "left"
        )
        candidates = select_members(
            _filter_by_distance_bound, "members", "scouts", "means", "extents"
        ).alias("members")
        remaining = materialize(
            with_cells.select(*keys, candidates).select(*keys, F.inline("members"))
        )
        previous_width = blocks.width
        blocks = pack(remaining.df, keys, at_most=remaining.rows)
    return blocks


def _build_cells(blocks: DataFrame, keys: list[str]) -> Materialized:
    """Return ``keys, scouts, means, extents``: the cell centers and each cell's extent from each center.

    Centers come from the block with the most extreme outlier. Well-separated probe points (``scouts``) keep outliers
    out of the other cells, while local means cover the dense regions.
    """
    scored = blocks.select(
        *keys,
        "block",
        apply_block_kernel(_max_squared_radius, "double", "members").alias("spread")
    )
    widest = materialize(
        scored.groupBy(*keys).agg(F.max_by("block", "spread").alias("block"))
    )
    seed_blocks = join_lookup(blocks, widest, [*keys, "block"])
    means = apply_block_kernel(
        _compute_local_means, "array<struct<id: long, vec: array<double>>>", "members"
    ).alias("means")
    probes = select_members(
        lambda members: select_centers(members, _NUM_PROBES), "members"
    ).alias("scouts")
    centers = materialize(seed_blocks.select(*keys, probes, means))

    block_extents = apply_block_kernel(
        _compute_cell_extents, "array<double>", "members", "scouts", "means"
    )
    partials = join_lookup(blocks, centers, keys).select(
        *keys, block_extents.alias("extents")
    )
    exploded = partials.select(*keys, F.posexplode("extents").alias("place", "extent"))
    merged = exploded.groupBy(*keys, "place").agg(F.max("extent").alias("extent"))
    extents = F.sort_array(F.collect_list(F.struct("place", "extent")))["extent"].alias(
        "extents"
    )
    return materialize(join_lookup(merged.groupBy(*keys).agg(extents), centers, keys))


def _max_squared_radius(members: Points) -> float:
    return squared(members.coords, np.median(members.coords, axis=0)).max()


def _compute_local_means(members: Points) -> list[tuple[int, np.ndarray]]:
    """Split a block into equal-sized parts and return their means, followed by the overall mean."""
    parts = [members.coords]
    for _ in range(_NUM_BISECTIONS):
        sorted_parts = (
            part[np.argsort(part[:, np.ptp(part / 2, axis=0).argmax()])]
            for part in parts
        )
        parts = [
            half
            for part in sorted_parts
            for half in np.array_split(part, 2)
            if len(half)
        ]
    return [
        (index, (part / len(part)).sum(axis=0))
        for index, part in enumerate([*parts, members.coords])
    ]


def _compute_cell_extents(members: Points, scouts: Points, means: Points) -> np.ndarray:
    """Return a flattened cell-by-center matrix of maximum squared distances, with -1 for empty cells."""
    dist_sq = squared_distance_matrix(members.coords, (scouts + means).coords)
    cell_ids = dist_sq.argmin(axis=1)
    return np.ravel(
        [
            dist_sq[cell_ids == cell].max(axis=0, initial=-1.0)
            for cell in range(dist_sq.shape[1])
        ]
    )


def _filter_by_distance_bound(
    members: Points, scouts: Points | None, means: Points, extents: np.ndarray
) -> np.ndarray:
    if scouts is None:
        return np.arange(len(members))
    centers = (scouts + means).coords
    extents = extents.reshape(len(centers), -1)
    lower_bound_sq = extents[:, : len(scouts)].max()
    radii = np.sqrt(extents.diagonal().clip(0))
    dist_sq = squared_distance_matrix(members.coords, centers)
    bounds = np.sqrt(dist_sq) + radii
    if lower_bound_sq < 1e300:
        # For p near center a and q near center b, |p-q|^2 = |p-b|^2 + |q-a|^2 - |a-b|^2 - 2 (p-a).(q-b). Bounding
        # the last term is much tighter than the triangle inequality when cells are small relative to their separation.
        offsets = (extents.T - squared_distance_matrix(centers, centers))[
            dist_sq.argmin(axis=1)
        ]
        bounds = np.minimum(
            bounds,
            np.sqrt(
                (
                    dist_sq
                    + offsets
                    + 2 * np.outer(np.sqrt(dist_sq.min(axis=1)), radii)
                ).clip(0)
            ),
        )
    bound_via_mean = np.sqrt(dist_sq[:, -1]) + np.sqrt(extents[:, -1].max())
    upper_bound = np.minimum(
        bounds[:, extents.diagonal() >= 0].max(axis=1), bound_via_mean
    )
    return np.flatnonzero(upper_bound >= pruning_threshold(lower_bound_sq))
