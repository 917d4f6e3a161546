"""Streaming geometry jobs over Parquet files of points. Each job returns its stored result when the stream ends."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farflung.incremental.points import (
    append_memberships,
    update_diverse_subset,
    update_k_center,
    update_sliding_diameters,
)
from farflung.operators.points import local_if_small
from farflung.settings import validate_positive
from farflung.streaming.runner import Feed, run_stream

POINT_SCHEMA = "point_id bigint, seen_at timestamp, vec array<double>"


def stream_assign_to_centers(
    spark: SparkSession, config: Feed, centers: DataFrame, dim: int
) -> DataFrame:
    """Assign each point to the nearest of the fixed ``centers`` (``id, vec``).

    Return ``id, seen_at, center_id, dist``, with one row per point.
    """
    merge = partial(append_memberships, centers=local_if_small(centers), dim=dim)
    return run_stream(config.rows(spark, POINT_SCHEMA), config, merge).read(
        "memberships"
    )


def stream_sliding_diameter(
    spark: SparkSession, config: Feed, days: int, dim: int
) -> DataFrame:
    """Compute the exact diameter over sliding windows of ``days`` days, starting at each UTC midnight.

    Return ``window_start, diameter``.
    """
    validate_positive(days=days)
    merge = partial(update_sliding_diameters, days=days, dim=dim)
    return run_stream(config.rows(spark, POINT_SCHEMA), config, merge).read("diameters")


def stream_k_center(spark: SparkSession, config: Feed, k: int, dim: int) -> DataFrame:
    """Select up to ``k`` centers covering all points seen, using bounded state. Return ``center_rank, id, vec``."""
    validate_positive(k=k)
    return run_stream(
        config.rows(spark, POINT_SCHEMA), config, partial(update_k_center, k=k, dim=dim)
    ).read("centers")


def stream_diverse_subset(
    spark: SparkSession, config: Feed, k: int, dim: int
) -> DataFrame:
    """Select ``k`` diverse points from the stream, using bounded state. Return ``pick_no, id, vec, avg_distance``."""
    validate_positive(k=k)
    return run_stream(
        config.rows(spark, POINT_SCHEMA),
        config,
        partial(update_diverse_subset, k=k, dim=dim),
    ).read("subset")
