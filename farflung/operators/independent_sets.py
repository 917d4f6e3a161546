"""Radius nets in any number of dimensions, computed as maximal independent sets using radius search.

Points are processed in a seeded random order, and each becomes a center unless an earlier center lies within the
radius. This greedy rule is sequential, but its result can be computed in logarithmically many passes (Blelloch,
Fineman and Shun, 2012). Each pass takes a prefix of the remaining points, about as many as there are centers so far.
Those without an earlier neighbor in the prefix become centers, and all points they cover are removed. The prefix is a
uniform sample of the remaining points, so dense regions are removed early, before their points are compared pairwise.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import random_sort_key
from farflung.kernels.arrays import Points
from farflung.kernels.nets import greedy_net, has_earlier_neighbor
from farflung.operators.kcenter import k_center
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.points import deduplicate_positions, to_frame
from farflung.operators.vicinity import (
    build_radius_index,
    validate_radius,
    with_candidate_cells,
)
from farflung.plans.arrow import Batches
from farflung.plans.blocks import pack
from farflung.plans.checkpoints import Materialized, materialize, release_checkpoint
from farflung.plans.ranking import with_running_totals
from farflung.plans.tours import BlockProbe, RoutedQueries
from farflung.settings import DEFAULT_SEED, Limit

# The radius shrinks by at least this factor between consecutive nested nets.
RADIUS_GROWTH_FACTOR = 2 ** (1 / 8)

# Number of initial centers chosen farthest-first. They cover outliers, which would otherwise each need their own net.
_HEAD_START = 64
_FIRST_TURN = -(1 << 63)
_LAST_TURN = (1 << 63) - 1
_MAX_RADIUS = 1e149


def build_radius_net(
    points: DataFrame, radius: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``id, vec`` of centers that are more than ``radius`` apart and cover every point within ``radius``.

    Positions are deduplicated first, keeping the smallest id. The centers depend only on the points and the seed, not
    on partitioning or any size limit. Empty input produces an empty result.
    """
    validate_radius(radius)
    return _find_independent_set(
        deduplicate_positions(points).df.select("id", "vec"), radius, seed
    ).df


def build_nested_nets(
    positions: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select ``k`` centers from the distinct ``positions`` and return their ``id, vec``.

    The cover radius is at most ``2 * RADIUS_GROWTH_FACTOR`` times the optimum. Each round adds a net of the positions
    whose distance to the nearest center is close to the maximum, with at most eight rounds per halving of the radius.
    The first net that would exceed ``k`` proves that no ``k`` centers can cover the positions within half its radius.
    The remaining slots are filled with that net's positions farthest from the existing centers.
    """
    initial_centers = k_center(positions, min(k, _HEAD_START)).points
    center_dfs = [to_frame(positions.sparkSession, initial_centers)]
    n_needed = k - len(initial_centers)
    if not n_needed:
        return center_dfs[0]
    distances = _update_center_distances(
        positions.select("id", "vec", F.lit(math.inf).alias("gap")), initial_centers
    )
    while n_needed and distances.rows:
        radius = min(
            math.sqrt(distances.metrics["worst"]) / RADIUS_GROWTH_FACTOR, _MAX_RADIUS
        )
        net = _find_independent_set(
            distances.df.filter(F.col("gap") >= radius * radius),
            radius,
            seed + len(center_dfs),
        )
        if net.rows >= n_needed:
            ranked, _ = with_running_totals(
                net.df, [F.desc("gap"), "id"], place=F.lit(1)
            )
            center_dfs.append(
                ranked.filter(F.col("place") <= n_needed).select("id", "vec")
            )
            break
        center_dfs.append(net.df.select("id", "vec"))
        previous = distances
        distances = _update_center_distances(distances.df, net.df)
        n_needed = n_needed - net.rows
        release_checkpoint(previous)
    release_checkpoint(distances)
    return reduce(DataFrame.unionByName, center_dfs)


def passes(positions: DataFrame, radius: float, seed: int) -> Iterator[Materialized]:
    """Yield the centers found in each pass, with the random sort key in ``id`` and the original id in ``own_id``."""
    # Hashing a single 64-bit id is injective, so sort keys never collide.
    keyed_df = positions.withColumn("own_id", F.col("id")).withColumn(
        "id", random_sort_key(seed, "id")
    )
    remaining = materialize(keyed_df)
    max_rows_by_bytes = (
        Limit.BLOCK_BYTES.of(positions) * remaining.rows // max(remaining.size, 1)
    )
    block_rows = max(min(Limit.BLOCK_ROWS.of(positions), max_rows_by_bytes), 2)
    cutoff = _FIRST_TURN
    n_after_cutoff = remaining.rows
    n_centers = 0
    while remaining.rows:
        target_rows = max(block_rows // 2, n_centers)
        cutoff = (
            _LAST_TURN
            if n_after_cutoff <= 2 * target_rows
            else cutoff + (_LAST_TURN - cutoff) * target_rows // n_after_cutoff
        )
        candidates = (
            remaining
            if cutoff == _LAST_TURN
            else materialize(remaining.df.filter(F.col("id") <= cutoff))
        )
        if not candidates.rows:
            continue
        new_centers = materialize(
            _solve_single_block(candidates, radius)
            if candidates.rows <= block_rows
            else _unopposed(candidates, radius)
        )
        yield new_centers
        if candidates.rows == remaining.rows <= block_rows:
            break
        uncovered = (F.col("squared") > radius * radius).alias("uncovered")
        flagged_df = assign_to_centers(
            remaining.df.select(keyed_df.columns), new_centers.df
        ).select(*keyed_df.columns, uncovered)
        after_cutoff_metric = F.count_if(F.col("uncovered") & (F.col("id") > cutoff))
        previous = remaining
        remaining = materialize(flagged_df, "uncovered", later=after_cutoff_metric)
        release_checkpoint(previous)
        n_after_cutoff = remaining.metrics["later"]
        n_centers = n_centers + new_centers.rows
    release_checkpoint(remaining)


def _find_independent_set(
    positions: DataFrame, radius: float, seed: int
) -> Materialized:
    results = list(passes(positions, radius, seed))
    center_dfs = (
        result.df.withColumn("id", F.col("own_id")).select(positions.columns)
        for result in results
    )
    centers = reduce(DataFrame.union, center_dfs) if results else positions.limit(0)
    return Materialized(
        centers,
        sum(result.rows for result in results),
        sum(result.size for result in results),
        {},
    )


def _solve_single_block(candidates: Materialized, radius: float) -> DataFrame:
    """Select all centers with the sequential greedy algorithm, for candidates that fit in one block."""
    block = pack(candidates.df, [], size=candidates.rows, at_most=candidates.rows)
    return block.keeping(
        lambda members: greedy_net(members.coords, radius * radius)
    ).rows()


def _unopposed(candidates: Materialized, radius: float) -> DataFrame:
    """Return candidates with no earlier neighbor within the radius, comparing blocks to avoid a row per pair."""

    def find_rejected_ids(queries: pa.Table, probes: Iterable[BlockProbe]) -> Batches:
        query_points = Points.of(queries)
        is_rejected = np.zeros(len(queries), bool)
        for probe in probes:
            rows = probe.rows[~is_rejected[probe.rows]]
            is_rejected[rows] = has_earlier_neighbor(
                query_points[rows], Points.of(probe.residents), radius * radius
            )
        yield pa.record_batch({"id": query_points.ids[is_rejected]})

    index = build_radius_index(candidates)
    rejected_ids = RoutedQueries(
        index,
        with_candidate_cells(candidates.df, index.cells, radius, visit_inside=True),
    ).run(find_rejected_ids, "id long")
    return candidates.df.join(rejected_ids.distinct().hint("merge"), "id", "left_anti")


def _update_center_distances(
    distances: DataFrame, centers: DataFrame | Points
) -> Materialized:
    """Update each squared ``gap`` for new centers; return non-center ``id, vec, gap`` and the max as ``worst``."""
    updated_df = assign_to_centers(distances, centers).select(
        "id", "vec", F.least("gap", "squared").alias("gap")
    )
    return materialize(updated_df, "gap > 0", worst=F.max("gap"))
