"""Experiments for tuning k and the bucket count, and for measuring approximation quality."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import mod_bucket
from farflung.operators.coresets import k_center_by_group
from farflung.operators.diameter import farthest_pair
from farflung.operators.diversity import (
    select_diverse_subset,
    greedy_diverse,
    select_from_coreset,
)
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import null_safe_join
from farflung.settings import validate_positive


def diversity_sweep(
    points: DataFrame, ks: Sequence[int], bucket_counts: Sequence[int]
) -> DataFrame:
    """Evaluate :func:`select_diverse_subset` for every combination of ``ks`` and ``bucket_counts``.

    Returns ``k, n_buckets, coreset_size, avg_distance``. The centers for a smaller k are a prefix of those for the
    largest k, so each bucket is traversed only once.
    """
    ks, bucket_counts = sorted(set(ks)), sorted(set(bucket_counts))
    validate_positive(k=ks[0], buckets=bucket_counts[0])
    replicated = points.select(
        "id", "vec", F.explode(F.lit(bucket_counts)).alias("n_buckets")
    )
    bucketed = replicated.withColumn("bucket", mod_bucket("id", F.col("n_buckets")))
    centers = materialize(
        k_center_by_group(bucketed, ks[-1], ["n_buckets", "bucket"])
    ).df

    settings = [{"k": k, "n_buckets": buckets} for k in ks for buckets in bucket_counts]
    param_grid = pa.Table.from_pylist(
        settings, pa.schema([("k", pa.int32()), ("n_buckets", pa.int32())])
    )
    dfs = [points.sparkSession.createDataFrame(param_grid)]
    for k in ks:
        coreset = centers.filter(F.col("center_rank") <= k).withColumn("k", F.lit(k))
        selected = select_from_coreset(
            coreset, k, bucket_counts[-1], ["k", "n_buckets"]
        )
        dfs += [
            coreset.select("k", "n_buckets", "id"),
            selected.select("k", "n_buckets", "avg_distance"),
        ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.groupBy("k", "n_buckets").agg(
        F.count("id").cast("int").alias("coreset_size"),
        F.max("avg_distance").alias("avg_distance"),
    )


def coreset_quality(
    points: DataFrame, k: int, buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Compare the diversity of ``k`` points selected from each full group and from its coreset.

    Returns ``keys, full_score, coreset_score``.
    """

    def extract_score(selected: DataFrame, output_col: str) -> DataFrame:
        return selected.filter(F.col("pick_no") == 1).select(
            *keys, F.col("avg_distance").alias(output_col)
        )

    full_scores = extract_score(greedy_diverse(points, k, keys), "full_score")
    return null_safe_join(
        full_scores,
        extract_score(select_diverse_subset(points, k, buckets, keys), "coreset_score"),
        keys,
    )


def diameter_ratios(
    points: DataFrame, ks: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Compute the ratio of the diameter of each group's first k centers to its exact diameter.

    Returns ``keys, k, ratio`` for groups with a positive exact diameter.
    """
    validate_positive(k=min(ks))
    centers = k_center_by_group(points, max(ks), keys)
    prefixes = centers.withColumn("k", F.explode(F.lit(sorted(set(ks))))).filter(
        F.col("center_rank") <= F.col("k")
    )
    estimates = farthest_pair(prefixes, [*keys, "k"], at_most=max(ks))
    exact = (
        farthest_pair(points, keys)
        .select(*keys, F.col("dist").alias("diameter"))
        .filter(F.col("diameter") > 0)
    )
    return null_safe_join(estimates, exact, keys).select(
        *keys, "k", (F.col("dist") / F.col("diameter")).alias("ratio")
    )
