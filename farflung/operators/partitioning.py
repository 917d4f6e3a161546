"""Repartitioning, bucketing and skew metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import mod_bucket, random_bucket
from farflung.settings import validate_positive

_MAX_COMMON_PERIOD = 1_000_000


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with the column ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def repartition_evenly(
    df: DataFrame, partitions: int, cache: bool = False
) -> DataFrame:
    """Distribute rows round-robin across ``partitions``, and persist the result if ``cache`` is set."""
    validate_positive(partitions=partitions)
    repartitioned = df.repartition(partitions)
    return repartitioned.persist() if cache else repartitioned


def with_bucket(
    df: DataFrame, buckets: int, key: str, seed: int | None = None
) -> DataFrame:
    """Add ``bucket``: ``key mod buckets`` or, with a seed, a random bucket that depends only on seed and key."""
    validate_positive(buckets=buckets)
    return df.withColumn(
        "bucket",
        mod_bucket(key, buckets) if seed is None else random_bucket(seed, buckets, key),
    )


def max_partition_size(df: DataFrame) -> DataFrame:
    """Return one row with ``max_partition_size``: the row count of the largest current partition, or 0 if empty."""
    return _count_rows_by_partition(df).agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("max_partition_size")
    )


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Return ``partition_no, n_rows, max_partition_size, total_rows`` for each partition, including empty ones."""
    zeros = df.sparkSession.range(partitions, numPartitions=1).selectExpr(
        "int(id) AS partition_no", "0L AS n_rows"
    )
    sizes = (
        _count_rows_by_partition(df)
        .unionByName(zeros)
        .groupBy("partition_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    summary = sizes.agg(
        F.collect_list(F.struct("partition_no", "n_rows")).alias("each"),
        F.max("n_rows").alias("max_partition_size"),
        F.sum("n_rows").alias("total_rows"),
    )
    return summary.select(
        F.inline(F.sort_array("each")), "max_partition_size", "total_rows"
    )


def bucket_skew(df: DataFrame, key: str, choices: Sequence[int]) -> DataFrame:
    """Measure the skew of bucketing by ``key mod k`` for each k in ``choices``, in a single scan.

    Return ``k, used_buckets, fullest_bucket, max_bucket_size, skew``, where ``skew`` is the ratio of the largest
    bucket size to the mean over all k buckets.
    """
    validate_positive(choices=min(choices))
    # Every key mod k can be derived from key mod the LCM, so rows can be pre-aggregated on that.
    period = math.lcm(*choices)
    if period <= _MAX_COMMON_PERIOD:
        weighted = df.groupBy(mod_bucket(key, period).alias(key)).agg(
            F.count(F.lit(1)).alias("n")
        )
    else:
        weighted = df.select(key, F.lit(1).alias("n"))
    exploded = weighted.withColumn("k", F.explode(F.lit(sorted(set(choices)))))
    sizes = exploded.groupBy("k", mod_bucket(key, F.col("k")).alias("bucket")).agg(
        F.sum("n").alias("n")
    )
    return sizes.groupBy("k").agg(
        F.count(F.lit(1)).cast("int").alias("used_buckets"),
        F.min(F.struct(-F.col("n"), "bucket"))["bucket"].alias("fullest_bucket"),
        F.max("n").alias("max_bucket_size"),
        (F.max("n") * F.col("k") / F.sum("n")).alias("skew"),
    )


def _count_rows_by_partition(df: DataFrame) -> DataFrame:
    partition_ids = df.select(F.spark_partition_id().alias("partition_no"))
    return partition_ids.groupBy("partition_no").agg(F.count(F.lit(1)).alias("n_rows"))
