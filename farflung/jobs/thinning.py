"""Downsample a point table by fraction or by minimum spacing, keeping every point covered by a center."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.jobs.report import Report
from farflung.operators.independent_sets import build_radius_net
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.points import as_points
from farflung.operators.thinning import thin
from farflung.plans.checkpoints import materialize, temporary_checkpoints
from farflung.plans.joins import broadcast_if_small
from farflung.settings import DEFAULT_SEED
from farflung.sources.store import Store


def run(rows: DataFrame, target: str, dim: int, share: Fraction) -> Report:
    """Store at most ``share`` of the ``point_id, vec`` rows, rounded up, as ``centers``, along with ``memberships``.

    The centers are unmodified input rows. The report's table is the stored ``point_id, center_id, dist`` of every
    point and its nearest center, with ties broken by the smaller id. Rows with an invalid vector are dropped.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    n_points = as_points(rows, "point_id", dim).count()
    k = max(math.ceil(n_points * share), 1)
    return _store(
        rows, target, dim, lambda points: thin(points, k, dim), f"of at most {k}"
    )


def run_by_radius(
    rows: DataFrame, target: str, dim: int, radius: float, seed: int = DEFAULT_SEED
) -> Report:
    """Like :func:`run`, but select as many centers as needed, over ``radius`` apart, to cover all points within it."""
    return _store(
        rows,
        target,
        dim,
        lambda points: build_radius_net(points, radius, seed),
        f"over {radius} apart",
    )


def _store(
    rows: DataFrame,
    target: str,
    dim: int,
    select_centers: Callable[[DataFrame], DataFrame],
    constraint_text: str,
) -> Report:
    store = Store(rows.sparkSession, target)
    points = as_points(rows, "point_id", dim)
    with temporary_checkpoints():
        center_ids = materialize(select_centers(points).selectExpr("id AS point_id"))
        centers = store.replace(
            "centers",
            rows.join(broadcast_if_small(center_ids), "point_id", "left_semi").select(
                rows.columns
            ),
        )
        assignments = assign_to_centers(points, as_points(centers, "point_id", dim))
        memberships = store.replace(
            "memberships", assignments.selectExpr("id AS point_id", "center_id", "dist")
        )
    store.commit()

    def format_lines() -> Iterator[str]:
        n_points, radius = memberships.agg(F.count("*"), F.max("dist")).first()
        yield f"Points: {n_points}"
        yield f"Centers: {center_ids.rows} {constraint_text}"
        yield f"Radius: {radius}"

    return Report(memberships, format_lines)
