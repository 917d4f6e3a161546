"""k-center clustering that may leave a given number of points uncovered, so centers are not wasted on outliers.

Points are counted per cell on grids whose cell size is a candidate radius. A box is a non-empty cell plus its
neighbors, so it contains any ball of that radius around a point in the cell. If k balls can cover enough points, then
so can the k boxes chosen by a greedy cover, once tripled in size. The search finds the finest grid where they do.

Cell counts and box weights stay distributed. Selecting a box changes the weight of fewer than 9 ** dim others, so the
greedy cover only needs the top k * 9 ** dim boxes by weight and runs in one task per grid. Only centers are collected.
Tighter ball covers are built heuristically from the same boxes, with no such guarantee, and scored against all cells.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farflung.functions.grids import grid_cell, neighbor_cells, validate_grid_dim
from farflung.functions.keys import random_bucket
from farflung.kernels.arrays import Points, row_values, to_matrix
from farflung.kernels.covering import cover_by_balls, cover_by_boxes
from farflung.kernels.distances import find_best_matches
from farflung.operators.kcenter import Centers
from farflung.operators.sampling import sample_points
from farflung.plans.arrow import Batches, coalesce_batches, map_batches
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.ranking import top_n_per_group, with_running_totals
from farflung.settings import validate_positive

_QUANTILE_ACCURACY = 2000
# The grid at level l has a cell size of 2 ** l.
_LEVELS = range(-1022, 1024)
_LEVELS_PER_PASS = 6
_SCALE_SAMPLE_SIZE = 63
_FAN_IN = 32
_SCORED_BYTES = 8 << 20
# Covers are compared using distance histograms, with each distance rounded up to this many significant bits.
_RADIUS_BITS = 9
_CENTERS_SCHEMA = "array<struct<id: long, vec: array<double>>>"


def k_center_with_outliers(
    points: DataFrame, k: int, outliers: int, breadth: float = 1
) -> DataFrame:
    """Return ``center_rank, id, vec, n_points, radius, cover_radius, n_outliers`` for at most ``k`` centers.

    ``cover_radius`` is the smallest radius at which these centers cover all but ``n_outliers <= outliers`` points.
    ``n_points`` and ``radius`` describe the covered points nearest to each center. These metrics are exact over the
    whole table and independent of its partitioning and row order. Points may have up to three dimensions.

    The radius is at most ``8 sqrt(dim)`` times the optimum for any k input points, up to coordinate precision. It is
    usually much closer to optimal, because tighter covers are also evaluated on the same cells.

    Those covers are built from the densest boxes of each grid, using ``breadth`` times as many as the bound requires.
    With ``math.inf`` every box is used, so all boxes of a grid must fit in a single task.
    """
    validate_positive(k=k, breadth=breadth)
    if outliers < 0:
        raise ValueError(f"outliers must not be negative, got {outliers}")
    points = points.select("id", "vec")
    n_rows = points.count()
    min_covered = max(n_rows - outliers, 1)
    best, fallback, bound = (
        _search_grids(points, k, min_covered, breadth)
        if n_rows
        else (Centers(), Centers(), 0.0)
    )
    for centers in (best, fallback):
        assigned, cover_radius, n_outliers = measure_cover(
            points, centers, n_rows, outliers
        )
        if cover_radius <= bound:
            break
    return describe_cover(centers, assigned, cover_radius, n_outliers)


def describe_cover(
    centers: Centers, assigned: DataFrame, cover_radius: float, n_outliers: int
) -> DataFrame:
    """Build the output of :func:`k_center_with_outliers` from the :func:`measure_cover` results for these centers."""
    covered = assigned.filter(F.col("dist") <= cover_radius).groupBy("center_rank")
    clusters = covered.agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("radius")
    )
    report = (
        centers.to_frame(assigned.sparkSession)
        .drop("gap")
        .join(clusters, "center_rank")
    )
    return report.withColumns(
        {
            "cover_radius": F.lit(cover_radius),
            "n_outliers": F.lit(n_outliers).cast("long"),
        }
    )


def measure_cover(
    points: DataFrame, centers: Centers, n_rows: int, outliers: int
) -> tuple[DataFrame, float, int]:
    """Return ``center_rank, dist`` per point, the smallest radius within the outlier limit, and the outlier count."""
    lower_quantile = max(
        0.0, 1 - (outliers + 1) / max(n_rows, 1) - 2 / _QUANTILE_ACCURACY
    )
    assigned = materialize(
        centers.assign(points).select("center_rank", "dist"),
        floor=F.percentile_approx("dist", lower_quantile, _QUANTILE_ACCURACY),
    )
    # Only distances above a conservative estimate of the cutoff need to be ranked exactly.
    tail = (
        assigned.df.filter(F.col("dist") >= (assigned.metrics["floor"] or 0.0))
        .groupBy("dist")
        .count()
    )
    ranked, _ = with_running_totals(tail, [F.desc("dist")], this_far=F.col("count"))
    cutoffs = ranked.selectExpr("dist", "this_far - count AS beyond").filter(
        F.col("beyond") <= outliers
    )
    return assigned.df, *(cutoffs.orderBy("dist").first() or (0.0, 0))


def _search_grids(
    points: DataFrame, k: int, min_covered: int, breadth: float
) -> tuple[Centers, Centers, float]:
    """Return the best heuristic centers, fallback centers, and a radius at which the fallback covers enough points."""
    # A small sample only sets the starting level; the cell counts drive the rest of the search.
    sample = sample_points(points, _SCALE_SAMPLE_SIZE).coords
    dim = sample.shape[1]
    validate_grid_dim(dim)
    scale = math.frexp(
        np.median(np.abs(sample / 2 - np.median(sample / 2, axis=0))) / k ** (1 / dim)
    )[1]
    lower, upper, trials = _LEVELS[0] - 1, _LEVELS[-1] + 1, {}
    next_levels = {
        min(max(scale + step, _LEVELS[0]), _LEVELS[-1]) for step in range(-1, 4)
    }
    while levels := sorted(
        level for level in next_levels if level in _LEVELS and level not in trials
    ):
        trials |= _evaluate_grids(points, dim, levels, k, min_covered, breadth)
        upper = min(
            (level for level in trials if trials[level]["cleared"] >= min_covered),
            default=upper,
        )
        lower = max((level for level in trials if level < upper), default=lower)
        if upper - lower <= _LEVELS_PER_PASS:
            # Evaluate one extra level, since a finer grid gives better center placement.
            next_levels = range(lower - 1, upper)
        else:
            steps = [
                step
                for step in (3, 6, 9, 12, (upper - lower) // 2)
                if step < upper - lower
            ]
            next_levels = {
                upper - step if upper <= scale else lower + step for step in steps
            }

    best = min(
        trials, key=lambda level: (trials[level]["radius"] + 2.0**level / 2, level)
    )
    return (
        Centers.of(trials[best]["tight"]),
        Centers.of(trials[upper]["safe"]),
        4 * math.sqrt(dim) * 2.0**upper,
    )


def _evaluate_grids(
    points: DataFrame,
    dim: int,
    levels: list[int],
    k: int,
    min_covered: int,
    breadth: float = 1,
) -> dict:
    """Return the box cover and the best ball cover for each grid level."""

    def build_covers(boxes: pa.Table) -> pa.Table:
        boxes, level = (
            boxes.sort_by("place").combine_chunks(),
            boxes["level"][0].as_py(),
        )
        side, near = 2.0**level, boxes["near"].chunk(0)
        corners, members = (
            to_matrix(cells) / side
            for cells in (boxes["box"].chunk(0), near.flatten().field("cell"))
        )
        box_indices = near.value_parent_indices().to_numpy()
        weights = near.flatten().field("n").to_numpy()
        fallback, covered = cover_by_boxes(corners, box_indices, members, weights, k)
        covers = cover_by_balls(Points.of(boxes), boxes["n"].to_numpy(), side, k)
        fallback, *covers = (
            boxes.select(["id", "vec"]).take(indices).to_pylist()
            for indices in (fallback, *covers)
        )
        return pa.Table.from_pylist(
            [dict(level=level, cleared=covered, safe=fallback, tight=c) for c in covers]
        )

    cells = _count_cells(points, dim, levels)
    schema = (
        f"level long, cleared long, safe {_CENTERS_SCHEMA}, tight {_CENTERS_SCHEMA}"
    )
    densest_boxes = _find_densest_boxes(
        cells, dim, levels, math.ceil(min(breadth * k * 9**dim, cells.rows))
    )
    results = (
        densest_boxes.groupBy("level").applyInArrow(build_covers, schema).toArrow()
    )
    trials = [
        dict(zip(results.column_names, row))
        for row in zip(*(row_values(c.combine_chunks()) for c in results))
    ]
    for trial_index, radius in _compute_cover_radii(
        cells.df, trials, min_covered
    ).collect():
        trials[trial_index]["radius"] = radius
    trials.sort(key=lambda trial: (trial["radius"], trial["tight"].ids.tolist()))
    return {trial["level"]: trial for trial in reversed(trials)}


def _compute_cover_radii(
    cells: DataFrame, trials: list[dict], min_covered: int
) -> DataFrame:
    """Return ``trial, radius``: the radius at which each ball cover reaches ``min_covered`` weight on its full grid."""

    def build_histograms(batches: Batches) -> Batches:
        for table in coalesce_batches(batches, _SCORED_BYTES):
            cell_points = Points.of(table)
            levels = table["level"].to_numpy()
            weights = table["n"].to_numpy()
            for trial_index, trial in enumerate(trials):
                level_rows = np.flatnonzero(levels == trial["level"])
                mantissa, exponent = np.frexp(
                    np.sqrt(
                        find_best_matches(cell_points[level_rows], trial["tight"])[1]
                    )
                )
                rounded = np.ldexp(
                    np.ceil(mantissa * 2**_RADIUS_BITS), exponent - _RADIUS_BITS
                )
                radii, bins = np.unique(rounded, return_inverse=True)
                n = np.bincount(bins, weights[level_rows]).astype(np.int64)
                yield pa.record_batch(
                    {
                        "trial": np.full(len(radii), trial_index, np.int64),
                        "reach": radii,
                        "n": n,
                    }
                )

    partials = map_batches(
        cells.select("level", "id", "vec", "n"),
        build_histograms,
        "trial long, reach double, n long",
    )
    histograms = partials.groupBy("trial", "reach").agg(F.sum("n").alias("n"))
    cumulative = histograms.withColumn(
        "within", F.sum("n").over(Window.partitionBy("trial").orderBy("reach"))
    )
    return (
        cumulative.filter(F.col("within") >= min_covered)
        .groupBy("trial")
        .agg(F.min("reach").alias("radius"))
    )


def _count_cells(points: DataFrame, dim: int, levels: list[int]) -> Materialized:
    """Return ``level, cell, n`` and the lowest-id point (``id, vec``) for each non-empty cell."""
    side = F.pow(2.0, "level")
    gridded = points.withColumn("level", F.explode(F.lit(levels))).withColumn(
        "cell", grid_cell("vec", dim, side)
    )
    axes = [F.col("cell")[axis].alias(f"axis{axis}") for axis in range(dim)]
    first_vec = F.array(
        *(F.min_by(F.col("vec")[axis], "id") for axis in range(dim))
    ).alias("vec")
    counts = gridded.groupBy("level", *axes).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), first_vec
    )
    return materialize(
        counts.withColumn("cell", F.array(*(f"axis{axis}" for axis in range(dim))))
    )


def _find_densest_boxes(
    cells: Materialized, dim: int, levels: list[int], limit: int
) -> DataFrame:
    """Return ``level, place, box, near`` and the center cell's ``id, vec, n`` for each level's densest boxes."""
    side = F.pow(2.0, "level")
    exploded = cells.df.withColumn(
        "box", F.explode(neighbor_cells("cell", side, product((-1, 0, 1), repeat=dim)))
    )
    center_cell = F.expr("first(struct(id, vec, n)) FILTER (WHERE cell = box)").alias(
        "middle"
    )
    near = F.collect_list(F.struct("cell", "n")).alias("near")
    boxes = (
        exploded.groupBy("level", "box")
        .agg(F.sum("n").alias("weight"), near, center_cell)
        .dropna(subset="middle")
    )
    boxes = boxes.select("level", "box", "weight", "near", "middle.*")
    order = [F.desc("weight"), "id"]
    n_buckets = cells.rows // limit
    while (n_buckets := n_buckets // _FAN_IN) > 1:
        boxes = top_n_per_group(
            boxes,
            ["level", random_bucket(n_buckets, n_buckets, "id")],
            order,
            limit,
            "place",
        )
    return top_n_per_group(
        boxes.repartition(2 * len(levels), "level"), ["level"], order, limit, "place"
    )
