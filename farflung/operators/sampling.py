"""Uniform samples of an exact size that depend only on the seed and the ids, never on row order or partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import random_sort_key
from farflung.kernels.arrays import Points
from farflung.operators.points import collect_first_points
from farflung.settings import DEFAULT_SEED, validate_positive


def sample_points(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> Points:
    """Collect ``k`` points sampled without replacement, or all points if there are fewer than ``k``."""
    validate_positive(k=k)
    return collect_first_points(
        points.select("id", "vec"), [random_sort_key(seed, "id"), "id"], k
    )


def flag_sampled(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a boolean ``sampled`` column marking the points that :func:`sample_points` selects.

    Each point's random sort key is compared with the largest key in the sample, which avoids a join.
    """
    validate_positive(k=k)
    sort_keys = points.select(random_sort_key(seed, "id").alias("luck"), "id")
    cutoff = sort_keys.orderBy("luck", "id").limit(k).agg(F.max(F.struct("luck", "id")))
    return points.withColumn(
        "sampled",
        F.struct(random_sort_key(seed, "id").alias("luck"), "id") <= cutoff.scalar(),
    )
