"""Guaranteed bounds on the mean pairwise distance, using a well-separated pair decomposition of a quadtree.

If the centroids of two cells are D apart and their points have variances u and v, the mean distance between the cells
lies between D and sqrt(D * D + u + v). These bounds are tight when the cells are small relative to their distance.
Each pair of points is therefore counted once, at the level where its cells are well separated but their parents are
not, or otherwise at the leaf level (Callahan and Kosaraju, 1995). Each cell appears in a bounded number of pairs.

Points are only aggregated, using built-in functions, and one row per leaf is shuffled. In more than three dimensions
few cells are well separated, so the bounds come from :mod:`farflung.operators.moment_bounds` instead.
"""

import math
from collections.abc import Callable
from decimal import ROUND_CEILING, ROUND_FLOOR, Context
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.grids import MAX_GRID_DIM
from farflung.operators.moment_bounds import bounds_from_moments
from farflung.plans.checkpoints import materialize
from farflung.settings import validate_positive

_MIN_TOLERANCE = 1e-5
_MAX_ATTEMPTS = 3
# Bounds are widened by more than the worst-case rounding error, both relative and absolute (in units of the data's
# extent). They are then rounded to a few significant digits to mask differences in summation order.
_RELATIVE_ROUNDING_ERROR = 1.3e-7
_ABSOLUTE_ROUNDING_ERROR = 2.0**-51
_SIGNIFICANT_DIGITS = 8
# The widening and rounding above increase the ratio of the two bounds by less than this margin.
_SAFETY_MARGIN = 1e-6


def mean_distance_bounds(
    points: DataFrame, dim: int, tolerance: float = 0.01
) -> DataFrame:
    """Return bounds on the mean pairwise distance as a single row of ``n_points, lower_bound, upper_bound``.

    The bounds hold for any input, and the upper is at most ``1 + tolerance`` times the lower. They are null for fewer
    than two points and 0 if all points coincide. A coarse tree usually meets the tolerance; otherwise finer trees are
    tried, ending with one that provably does. In more than three dimensions the final fallback is the exact mean,
    which takes quadratic time.
    """
    validate_positive(dim=dim)
    if not _MIN_TOLERANCE <= tolerance <= 1:
        raise ValueError(
            f"tolerance must lie between {_MIN_TOLERANCE} and 1, got {tolerance}"
        )
    # Halve the coordinates so that subtracting them cannot overflow.
    half_coords = [F.col("vec")[axis] / 2 for axis in range(dim)]
    n, lows, highs = points.agg(
        F.count("*"),
        F.array(*map(F.min, half_coords)),
        F.array(*map(F.max, half_coords)),
    ).first()
    bounds = [None, None] if n < 2 else [0.0, 0.0]
    if n > 1 and (half_width := max(high - low for low, high in zip(lows, highs))):
        axes = [
            ((half_coords[i] - lows[i]) / half_width).alias(f"x{i}") for i in range(dim)
        ]
        if dim <= MAX_GRID_DIM:
            scaled_bounds = _bounds_in_unit_cube(points.select(*axes), n, tolerance)
        else:
            scaled = points.select("id", F.array(*axes).alias("vec"))
            scaled_bounds = map(
                _round_outward,
                bounds_from_moments(scaled, dim, tolerance - _SAFETY_MARGIN),
                (-1, 1),
            )
        bounds = [2 * bound * half_width for bound in scaled_bounds]
    lower, upper = (pa.array([bound], pa.float64()) for bound in bounds)
    return points.sparkSession.createDataFrame(
        pa.table({"n_points": [n], "lower_bound": lower, "upper_bound": upper})
    )


def find_well_separated_pairs(cells: DataFrame, dim: int, separation: int) -> DataFrame:
    """Return pairs of ``cells``, ``a`` and ``b``, such that every pair of points is covered by exactly one row.

    Two cells are well separated if their indices differ by more than ``separation`` along some axis.
    """

    def chebyshev_distance(shift: int) -> str:
        return f"greatest(0, {_join_dim_terms(dim, lambda i: f'abs((a.c{i} >> {shift}) - (b.c{i} >> {shift}))')})"

    # Join on a coarser grid: cells whose parents are not well separated fall in the same or adjacent coarse cells.
    coarse_cell = F.expr(
        f"array({_join_dim_terms(dim, lambda i: f'c{i} div {2 * separation}')})"
    ).alias("district")
    keyed = cells.select("level", coarse_cell, F.struct("*").alias("a"))
    offsets = F.explode(
        F.lit(
            [
                list(offset)
                for offset in product((-1, 0, 1), repeat=dim)
                if offset >= (0,) * dim
            ]
        )
    )
    shifted = keyed.withColumn("move", offsets).withColumn(
        "district", F.zip_with("district", "move", lambda x, dx: x + dx)
    )
    joined = shifted.join(
        keyed.withColumnRenamed("a", "b").hint("merge"), ["level", "district"]
    )
    dedup_condition = f"array_max(move) > 0 OR array({_join_dim_terms(dim, 'a.c{}'.format)}) <= array({_join_dim_terms(dim, 'b.c{}'.format)})"
    return joined.filter(
        f"{chebyshev_distance(1)} <= {separation} AND (level = 0 OR {chebyshev_distance(0)} > {separation}) AND ({dedup_condition})"
    )


def build_quadtree(scaled: DataFrame, depth: int) -> DataFrame:
    """Return the non-empty quadtree cells for points ``x0, x1, ...`` in the unit cube, with ``2 ** depth`` leaves per side.

    Each cell has a ``level`` (0 for leaves), indices ``c0, ...`` and a point count ``n``. To preserve precision, the
    mean ``m0, ...`` is relative to the cell's corner, and both it and ``variance`` are in units of the cell's side.
    """
    axes = range(len(scaled.columns))
    local_coords = [F.col(f"x{i}") * 2.0**depth % 1 for i in axes]
    leaves = scaled.groupBy(
        *(F.floor(F.col(f"x{i}") * 2.0**depth).alias(f"leaf{i}") for i in axes)
    ).agg(
        F.count("*").alias("n"),
        *(F.avg(local_coords[i]).alias(f"m{i}") for i in axes),
        sum(map(F.var_pop, local_coords)).alias("variance"),
    )
    exploded = leaves.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    offsets = [
        F.expr(f"(leaf{i} % (1L << level) + m{i}) / (1L << level)") for i in axes
    ]
    means = [F.sum(F.col("n") * offset) / F.sum("n") for offset in offsets]
    second_moment = F.col("variance") / F.pow(4.0, "level") + sum(
        offset * offset for offset in offsets
    )
    variance = F.sum(F.col("n") * second_moment) / F.sum("n") - sum(
        mean * mean for mean in means
    )
    return exploded.groupBy(
        "level", *(F.expr(f"leaf{i} >> level AS c{i}") for i in axes)
    ).agg(
        F.sum("n").alias("n"),
        *(means[i].alias(f"m{i}") for i in axes),
        F.abs(variance).alias("variance"),
    )


def _bounds_in_unit_cube(
    scaled: DataFrame, n: int, tolerance: float
) -> tuple[float, float]:
    """Return bounds on the mean pairwise distance of points in the unit cube.

    The mean distance to the centroid is a lower bound on it, so leaves that are small in comparison add little error.
    """
    dim = len(scaled.columns)
    centroid = scaled.agg(*map(F.avg, scaled.columns)).first()
    dist_to_centroid = F.sqrt(
        sum(
            F.pow(F.col(axis) - mean, 2) for axis, mean in zip(scaled.columns, centroid)
        )
    )
    scale = scaled.agg(F.avg(dist_to_centroid)).first()[0]
    # A cell's variance is at most dim / 4. On the final attempt, pairs of nearby leaves therefore account for at
    # most a fifth of the tolerance, and well-separated pairs for at most three quarters.
    leaf_sizes = np.geomspace(
        math.sqrt(tolerance / 2), tolerance / 5 / math.sqrt(dim / 2), _MAX_ATTEMPTS
    )
    separations = np.geomspace(
        math.sqrt(dim / 25 / tolerance), math.sqrt(dim / 3 / tolerance), _MAX_ATTEMPTS
    )
    for leaf_size, separation in zip(leaf_sizes, separations):
        depth = math.ceil(-math.log2(leaf_size * scale))
        pairs = find_well_separated_pairs(
            materialize(build_quadtree(scaled, depth)).df, dim, math.ceil(separation)
        )
        lower, upper = (
            total / 2**depth / math.comb(n, 2)
            for total in _distance_sum_bounds(pairs, dim)
        )
        lower = _round_outward(lower, -1)
        upper = _round_outward(upper, 1)
        if upper <= (1 + tolerance) * lower:
            break
    return lower, upper


def _distance_sum_bounds(pairs: DataFrame, dim: int) -> tuple[float, float]:
    """Return bounds on the sum of all pairwise distances, in units of the leaf side length."""
    sq_dist = _join_dim_terms(
        dim, lambda i: f"pow(a.c{i} - b.c{i} + a.m{i} - b.m{i}, 2)", " + "
    )
    weight = f"if({_join_dim_terms(dim, lambda i: f'a.c{i} = b.c{i}', ' AND ')}, 0.5d, 1d) * a.n * b.n * (1L << level)"
    sum_exprs = (
        f"sum({weight} * sqrt({sq_dist} + {variance}))"
        for variance in ("0", "a.variance + b.variance")
    )
    return tuple(pairs.selectExpr(*sum_exprs).first())


def _round_outward(bound: float, sign: int) -> float:
    widened = bound + sign * (
        bound * _RELATIVE_ROUNDING_ERROR + _ABSOLUTE_ROUNDING_ERROR
    )
    return float(
        Context(
            _SIGNIFICANT_DIGITS, ROUND_CEILING if sign > 0 else ROUND_FLOOR
        ).create_decimal(widened)
    )


def _join_dim_terms(dim: int, term: Callable[[int], str], separator: str = ", ") -> str:
    return separator.join(map(term, range(dim)))
