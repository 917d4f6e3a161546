"""Incrementally maintained coresets, cluster memberships, diameters and diverse subsets.

Each merge takes raw ``point_id, seen_at, vec`` rows, treats rows with the same ``point_id`` as duplicates, and
excludes rows whose ``vec`` is not a valid ``dim``-dimensional vector.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.times import utc_date, utc_midnight
from farflung.incremental.loads import find_new_rows
from farflung.kernels.arrays import Points
from farflung.kernels.summaries import extreme_points, max_extreme_points, grid_sample
from farflung.operators.coresets import build_delegate_coreset, k_center_by_group
from farflung.operators.diameter import farthest_pair
from farflung.operators.diversity import greedy_diverse
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.points import as_points, get_rejected_rows
from farflung.operators.pruning import find_hull_candidates
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import join_lookup
from farflung.plans.reduction import summarize_groups
from farflung.sources.ingest import QUARANTINE_TABLE
from farflung.sources.store import Store

# In 2D, k balls of the optimal radius r intersect at most 100 * k cells of a grid with cell diameter r / 2.
_CELLS_PER_CENTER = 100


def merge_daily_coresets(store: Store, rows: DataFrame, k: int, dim: int) -> None:
    """Update ``coresets`` with ``seen_on, center_rank, id, vec`` and the ``n_points`` total for each UTC date.

    New points are appended to the ``points`` table. A single late point can change every center for its date, so the
    affected dates are fully recomputed. Other dates are left unchanged.
    """
    points_df = as_points(
        rows.dropna(subset="seen_at"),
        "point_id",
        dim,
        keep=[utc_date("seen_at").alias("seen_on")],
    )
    new_df, affected_dates = find_new_rows(
        store, "points", points_df, ["id"], F.col("seen_on")
    )
    store.append("points", new_df, F.col("seen_on"))
    affected_df = store.read("points", affected_dates)
    daily_counts = materialize(
        affected_df.groupBy("seen_on").agg(F.count("*").alias("n_points")),
        most=F.max("n_points"),
    )
    centers_df = k_center_by_group(
        affected_df, k, ["seen_on"], at_most=daily_counts.metrics["most"] or 0
    )
    store.replace(
        "coresets", join_lookup(centers_df, daily_counts, ["seen_on"]), F.col("seen_on")
    )


def append_memberships(
    store: Store, rows: DataFrame, centers: DataFrame | Points, dim: int
) -> None:
    """Append ``id, seen_at, center_id, dist`` to ``memberships`` once per point. Invalid rows go to ``quarantine``."""
    store.append(QUARANTINE_TABLE, get_rejected_rows(rows, dim))
    partition_date = utc_date("seen_at")
    new_df, _ = find_new_rows(
        store,
        "memberships",
        as_points(rows, "point_id", dim, keep=["seen_at"]),
        ["id"],
        partition_date,
    )
    store.append(
        "memberships",
        assign_to_centers(new_df, centers).select("id", "seen_at", "center_id", "dist"),
        partition_date,
    )


def update_sliding_diameters(
    store: Store, rows: DataFrame, days: int, dim: int
) -> None:
    """Update ``diameters`` with ``window_start, diameter`` for ``days``-day windows starting at each UTC midnight.

    Only each day's convex hull candidates are stored, which is a few dozen points in 2D. Diameters are computed from
    these candidates, so a late point corrects all of its windows and a duplicate has no effect.
    """
    points_df = as_points(
        rows.dropna(subset="seen_at"),
        "point_id",
        dim,
        keep=[utc_date("seen_at").alias("seen_on")],
    )
    candidates_df = find_hull_candidates(
        points_df.unionByName(store.read("outlines", like=points_df)), ["seen_on"]
    )
    daily_hulls_df = store.replace(
        "outlines", candidates_df.dropDuplicates(["seen_on", "id"])
    )
    exploded_df = daily_hulls_df.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows_df = exploded_df.select(
        utc_midnight(F.date_sub("seen_on", F.col("back"))).alias("window_start"),
        "id",
        "vec",
    )
    store.replace(
        "diameters",
        farthest_pair(windows_df, ["window_start"]).selectExpr(
            "window_start", "dist AS diameter"
        ),
    )


def update_k_center(store: Store, rows: DataFrame, k: int, dim: int) -> None:
    """Update ``centers`` (``center_rank, id, vec``) from a ``summary`` of at most ``100 * k`` points.

    The summary holds one point per cell of a progressively coarser grid. In 2D, the centers cover all points seen
    within 2.5 times the optimal radius, regardless of arrival order. The bound weakens as ``dim`` grows.
    """
    capacity = _CELLS_PER_CENTER * k
    summary_df = _merge_summary(
        store, rows, dim, lambda coords: grid_sample(coords, capacity), capacity
    )
    store.replace("centers", k_center_by_group(summary_df, k, [], at_most=capacity))


def update_diverse_subset(store: Store, rows: DataFrame, k: int, dim: int) -> None:
    """Update ``subset`` (``pick_no, id, vec, avg_distance``) from a bounded-size ``summary``.

    The summary holds the ``k`` most extreme points along each of a fixed set of directions. In 2D, each selected pair
    is within 1% of the farthest remaining pair among all points seen, so the score is at least 49% of the optimum,
    regardless of arrival order. The bound weakens as ``dim`` grows.
    """
    capacity = max_extreme_points(dim, k)
    summary_df = _merge_summary(
        store, rows, dim, lambda coords: extreme_points(coords, k), capacity
    )
    store.replace("subset", greedy_diverse(summary_df, k, at_most=capacity))


def merge_delegates(
    store: Store, rows: DataFrame, k: int, buckets: int, dim: int
) -> None:
    """Update ``subset`` (``pick_no, id, vec, avg_distance``) from the ``delegates`` of all points seen.

    Delegate coresets are composable: the union of the batch coresets is a coreset of the whole table, for any dimension
    and arrival order, so each merge only appends its own. Every few coresets are compacted into one, which adds an
    error of at most four times its radius. Both the state size and the number of compactions per point grow
    logarithmically with the number of merges.
    """

    def build_coreset(points_df: DataFrame) -> DataFrame:
        return build_delegate_coreset(
            materialize(points_df.dropDuplicates(["id"])).df, k, buckets
        ).select("id", "vec")

    store.append(
        "delegates",
        build_coreset(as_points(rows, "point_id", dim)),
        combine=build_coreset,
    )
    delegates = materialize(store.read("delegates").dropDuplicates(["id"]))
    store.replace("subset", greedy_diverse(delegates.df, k, at_most=delegates.rows))


def _merge_summary(
    store: Store, rows: DataFrame, dim: int, select_indices: Callable, capacity: int
) -> DataFrame:
    def deduplicate_and_select(batch: Points) -> np.ndarray:
        unique_indices = np.unique(batch.ids, return_index=True)[1]
        return unique_indices[select_indices(batch.coords[unique_indices])]

    points_df = as_points(rows, "point_id", dim)
    summary_df = summarize_groups(
        points_df.unionByName(store.read("summary", like=points_df)),
        [],
        deduplicate_and_select,
        size=4 * capacity,
    )
    return store.replace("summary", summary_df)
