"""Guaranteed bounds on the mean pairwise distance in high dimensions, in two passes without shuffling points.

The first pass aggregates the moments of shells around pivots. These are sent to the tasks, and the second pass bounds
the sum of distances from each point to each shell. In high dimensions the distances to a shell vary little, so shells
need not be small or distant. The number of shells required depends on the data distribution, not the row count.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.vectors import mean_vector
from farflung.kernels.arrays import to_matrix, to_vectors
from farflung.kernels.moments import (
    SHELLS_PER_PIVOT,
    Shells,
    moment_count,
    shell_moments,
)
from farflung.operators.pairs import spread_summary
from farflung.plans.arrow import Batches, call_arrow_udf, map_batches
from farflung.plans.checkpoints import materialize
from farflung.plans.pivots import fit_pivots
from farflung.settings import Limit

_INITIAL_PIVOTS = 128
_PIVOT_GROWTH_FACTOR = 4
_MOMENTS_SCHEMA = "shell long, moments array<double>"


def bounds_from_moments(
    scaled_df: DataFrame, dim: int, tolerance: float
) -> tuple[float, float]:
    """Bound the mean distance of points that span the unit cube to within a factor of ``1 + tolerance``.

    The pivot count grows as long as the moments of all shells fit within the broadcast limit. If the tolerance is
    still not met, this falls back to computing the exact mean over all pairs in tiles.
    """
    points = materialize(scaled_df, centroid=mean_vector("vec", dim))
    centroid = np.array(points.metrics["centroid"])
    centroid_dist = call_arrow_udf(
        lambda vec: pa.array(np.linalg.norm(to_matrix(vec) - centroid, axis=1)),
        "double",
        "vec",
    )
    unit = points.df.select(centroid_dist.alias("dist")).agg(F.avg("dist")).first()[0]
    max_pivots = min(
        Limit.BROADCAST_BYTES.of(scaled_df)
        // (8 * moment_count(dim) * SHELLS_PER_PIVOT),
        points.rows,
    )
    n_pivots = 0
    while n_pivots < max_pivots:
        n_pivots = min(
            max(n_pivots * _PIVOT_GROWTH_FACTOR, _INITIAL_PIVOTS), max_pivots
        )
        totals = _distance_sum_bounds(
            points.df, fit_pivots(points, n_pivots).coords[:max_pivots], centroid, unit
        )
        lower, upper = (total / (points.rows * (points.rows - 1)) for total in totals)
        if upper <= (1 + tolerance) * lower:
            return lower, upper
    exact = spread_summary(points.df).first()["avg_distance"]
    return exact, exact


def _distance_sum_bounds(
    points: DataFrame, pivots: np.ndarray, origin: np.ndarray, unit: float
) -> tuple[float, float]:
    """Bound the sum of distances over all ordered pairs. Centering on the centroid keeps the moments precise."""
    pivots = (pivots - origin) / unit

    def center_and_scale(vec: pa.Array) -> np.ndarray:
        return (to_matrix(vec) - origin) / unit

    def compute_partial_moments(batches: Batches) -> Batches:
        return _sum_moments_by_shell(
            shell_moments(center_and_scale(batch["vec"]), pivots)
            for batch in filter(len, batches)
        )

    def merge_moments(batches: Batches) -> Batches:
        return _sum_moments_by_shell(
            zip(batch["shell"].to_pylist(), to_matrix(batch["moments"]))
            for batch in batches
        )

    partial_moments = map_batches(
        points.select("vec"), compute_partial_moments, _MOMENTS_SCHEMA
    )
    table = (
        map_batches(
            partial_moments.repartition("shell"), merge_moments, _MOMENTS_SCHEMA
        )
        .toArrow()
        .sort_by("shell")
    )
    shells = Shells(
        pivots, table["shell"].to_numpy(), to_matrix(table["moments"].combine_chunks())
    )

    def compute_bounds(vec: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(unit * shells.summed_distances(center_and_scale(vec))),
            ["lower", "upper"],
        )

    bounds_df = points.select(
        call_arrow_udf(
            compute_bounds, "struct<lower: double, upper: double>", "vec"
        ).alias("sums")
    )
    return tuple(bounds_df.agg(F.sum("sums.lower"), F.sum("sums.upper")).first())


def _sum_moments_by_shell(parts: Iterable[Iterable[tuple[int, np.ndarray]]]) -> Batches:
    """Sum the moments into one row per shell, regardless of how many rows the task reads."""
    sums = defaultdict(float)
    for part in parts:
        for shell, moments in part:
            sums[shell] += moments
    if sums:
        yield pa.record_batch(
            {"shell": list(sums), "moments": to_vectors(np.array(list(sums.values())))}
        )
