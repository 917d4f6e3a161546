"""Diverse subset selection with a certified upper bound on the optimum over the whole table.

Relax the selection to fractional weights. For Euclidean distances, the sum of pairwise distances is then concave in
the weights (Cevallos, Eisenbrand and Zenklusen, 2016), so its tangent plane at any weights is an upper bound for every
subset. The plane is maximized by the k points with the largest gradient (``_pull``, the weighted sum of distances to
the anchors, i.e. the points with nonzero weight), which a single scan finds.

Weights are first fitted on the delegate coreset. Each pass joins them to their group's blocks, selects the candidates
with the largest gradient in each block, and refits the weights on the top candidates. A group converges once its upper
bound is within a tolerance of the relaxed objective. Points are never reshuffled, and nothing is collected to the
driver.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points, rank_within_runs
from farflung.kernels.distances import (
    RELATIVE_TOLERANCE,
    find_best_matches,
    mean_distance,
)
from farflung.kernels.quotas import encode_classes
from farflung.kernels.relaxation import CandidatePool, weighted_distance_sums
from farflung.kernels.selection import select_centers, limit_duplicates
from farflung.operators.coresets import Quota, delegates_by_group
from farflung.plans.blocks import elements_at, pack, apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.plans.ranking import top_n_per_group
from farflung.settings import validate_positive, get_shuffle_partitions

DEFAULT_TOLERANCE = 0.005

# Fit to a tolerance this many times tighter than requested, so that the next scan can confirm convergence.
_FIT_MARGIN = 4
_CANDIDATES_SCHEMA = (
    "struct<positions: array<int>, _region: array<int>, _pull: array<double>>"
)
_FIT_SCHEMA = "struct<positions: array<int>, weights: array<double>, done: boolean, avg_distance: double, upper_bound: double>"


def select_certified_subset(
    points: DataFrame,
    k: int,
    keys: Sequence[str] = (),
    quota: Quota | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Select ``k`` diverse points per group, in id order, as ``keys, pick_no, id, vec, avg_distance, upper_bound``.

    No ``k``-point subset of the group that satisfies ``quota`` has an average distance above ``upper_bound``. The
    selected points reach at least ``(k - 1) / (k + 3) / (1 + tolerance)`` of the bound, and are typically within a few
    percent of it.

    A group with too few points or classes returns as many points as possible, and the bound applies to that subset
    size. Both metrics are null if only one point is selected, and the bound is infinite if distances overflow. The
    result does not depend on partitioning. In addition to its block, a task holds at most ``k * k`` points of a group
    for each pass so far.
    """
    validate_positive(k=k)
    if not tolerance > 0:
        raise ValueError(f"tolerance must be above 0, got {tolerance}")
    class_col = F.col(quota.column).cast("string") if quota else F.lit("")
    rows = points.select(*keys, "id", "vec", class_col.alias("_class"))
    keys = list(keys)
    class_limit = min(quota.limit, k) if quota else k

    delegates = delegates_by_group(
        rows, k, k, keys, quota and Quota("_class", class_limit)
    )
    fits = [
        _fit_anchor_weights(
            delegates.select(*rows.columns, F.lit(0.0).alias("_weight")),
            keys,
            k,
            class_limit,
            tolerance,
        )
    ]
    blocks = pack(rows, keys).checkpointed().df
    while fits[-1].metrics["open"]:
        anchors = replace(
            fits[-1], df=fits[-1].df.filter("NOT done").select(*keys, "anchors")
        )
        new_candidates = _select_candidates(
            join_lookup(blocks, anchors, keys), keys, k, class_limit
        ).withColumn("_weight", F.lit(0.0))
        candidates = new_candidates.unionByName(
            anchors.df.select(*keys, F.inline("anchors"))
        )
        fits.append(_fit_anchor_weights(candidates, keys, k, class_limit, tolerance))

    converged = reduce(DataFrame.union, (fit.df.filter("done") for fit in fits))
    exploded = converged.select("*", F.posexplode("anchors").alias("_place", "pick"))
    return exploded.selectExpr(
        *keys,
        "_place + 1 AS pick_no",
        "pick.id",
        "pick.vec",
        "avg_distance",
        "upper_bound",
    )


def _select_candidates(
    blocks: DataFrame, keys: list[str], k: int, class_limit: int
) -> DataFrame:
    """Select the top ``k`` points by gradient, subject to the quota, in each of up to ``k`` regions per group.

    The result includes the group's overall top ``k``. Those tend to be close together, so using only them would take
    more passes to converge.
    """

    def select_top_by_gradient(
        members: Points, classes: np.ndarray, anchors: Points, weights: np.ndarray
    ) -> tuple:
        gradient = weighted_distance_sums(members.coords, anchors.coords, weights)
        region, _ = find_best_matches(members, anchors[select_centers(anchors, k)])
        order = np.lexsort((-gradient, region))
        order = order[
            limit_duplicates(
                np.column_stack([region, encode_classes(classes)])[order], class_limit
            )
        ]
        top_indices = order[rank_within_runs(region[order]) < k]
        return top_indices.astype(np.int32), region[top_indices], gradient[top_indices]

    kernel_result = apply_block_kernel(
        select_top_by_gradient,
        _CANDIDATES_SCHEMA,
        "members",
        "members._class",
        "anchors",
        "anchors._weight",
    )
    scored_blocks = blocks.withColumn("found", kernel_result)
    block_candidates = scored_blocks.select(
        *keys, "found.*", elements_at("members", "found.positions").alias("_point")
    )
    candidates = block_candidates.select(
        *keys, F.inline(F.arrays_zip("_region", "_pull", "_point"))
    )
    order = [F.desc("_pull"), "_point.id"]
    if class_limit < k:
        candidates = top_n_per_group(
            candidates,
            [*keys, "_region", "_point._class"],
            order,
            class_limit,
            "_place",
        )
    return top_n_per_group(candidates, [*keys, "_region"], order, k, "_place").select(
        *keys, "_point.*"
    )


def _fit_anchor_weights(
    candidates: DataFrame, keys: list[str], k: int, class_limit: int, tolerance: float
) -> Materialized:
    """Fit each group's weighted ``anchors``. Groups that are ``done`` get their final selection and metrics instead."""

    def refit(members: Points, classes: np.ndarray, weights: np.ndarray) -> tuple:
        # Deduplicate by id. An anchor that is also a new candidate appears twice, and the last copy has its weight.
        unique_indices = np.flatnonzero(
            np.append(members.ids[1:] != members.ids[:-1], True)
        ).astype(np.int32)
        pool = CandidatePool(
            np.asfortranarray(members.coords[unique_indices]),
            encode_classes(classes[unique_indices]),
            k,
            class_limit,
        )
        weights, has_prior_fit = weights[unique_indices], weights.any()
        if not has_prior_fit:
            weights[pool.strongest(pool.distances(0))] = 1
        (objective, upper_bound), new_weights = pool.assess(weights), pool.ascend(
            weights, tolerance / _FIT_MARGIN
        )
        if not has_prior_fit or (
            upper_bound > (1 + tolerance) * objective
            and pool.assess(new_weights)[0] > objective
        ):
            return (
                unique_indices[new_weights > 0],
                new_weights[new_weights > 0],
                False,
                None,
                None,
            )
        selected = pool.whole_choice(new_weights)
        padded_bound = (
            upper_bound * (1 + RELATIVE_TOLERANCE)
            if math.isfinite(upper_bound)
            else math.inf
        )
        avg_bound = (
            padded_bound / math.perm(len(selected), 2) if len(selected) > 1 else None
        )
        return (
            unique_indices[selected],
            np.ones(len(selected)),
            True,
            mean_distance(pool.coords[selected]),
            avg_bound,
        )

    partitioned = (
        candidates.repartition(get_shuffle_partitions(candidates), *keys)
        if keys
        else candidates
    )
    members = F.sort_array(
        F.collect_list(F.struct("id", "vec", "_class", "_weight"))
    ).alias("members")
    pools = partitioned.groupBy(*keys).agg(members).filter("size(members) > 0")
    fitted = pools.withColumn(
        "fit",
        apply_block_kernel(
            refit, _FIT_SCHEMA, "members", "members._class", "members._weight"
        ),
    )
    anchor_points = elements_at("members", "fit.positions")
    anchors = F.zip_with(
        anchor_points,
        "fit.weights",
        lambda point, weight: point.withField("_weight", weight),
    )
    state = fitted.select(
        *keys,
        anchors.alias("anchors"),
        "fit.done",
        "fit.avg_distance",
        "fit.upper_bound",
    )
    return materialize(state, open=F.count_if(~F.col("done")))
