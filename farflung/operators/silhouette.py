"""Approximate mean silhouette score per cluster, in time linear in the number of points."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import random_fraction
from farflung.functions.vectors import distance, mean_vector
from farflung.kernels.arrays import Points
from farflung.kernels.distances import RELATIVE_TOLERANCE, iter_distance_tiles, squared
from farflung.plans.blocks import cross_join_blocks, pack, apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.settings import DEFAULT_SEED, validate_positive, get_shuffle_partitions


def approx_silhouette(
    assignments: DataFrame, dim: int, sample_size: int = 4096, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each cluster's mean silhouette from ``dim``-dimensional points with an integer ``center_id``.

    Returns ``center_id, n_points, silhouette``. A point's silhouette is ``(b - a) / max(a, b)``, where a is its mean
    distance to the rest of its cluster and b is its smallest mean distance to another cluster. It is 0 for a
    singleton cluster or when there is only one cluster.

    About ``sample_size`` points are sampled per cluster; smaller clusters are exact. Each sampled mean distance is
    corrected by the difference between the cluster's and the sample's mean distance to the centroid. This accounts
    for outliers missing from the sample and keeps the standard error near ``0.5 / sqrt(sample_size)``.
    """
    validate_positive(sample_size=sample_size)
    cluster_stats = _compute_cluster_stats(
        materialize(assignments.select("center_id", "id", "vec")).df,
        dim,
        sample_size,
        seed,
    )
    centroids = cluster_stats.df.selectExpr(
        "cluster AS id", "centroid AS vec", "spread"
    )
    samples = cluster_stats.df.selectExpr(
        "cluster AS center_id", "n AS n_points", "sample AS members"
    )
    block_pairs = cross_join_blocks(
        samples, "center_id", pack(centroids, [], at_most=cluster_stats.rows)
    )

    return_type = "array<struct<cluster: long, positions: array<int>>>"
    candidates = block_pairs.withColumn(
        "rivals",
        apply_block_kernel(
            _find_candidate_clusters,
            return_type,
            "center_id",
            "members",
            "others",
            "others.spread",
        ),
    )
    cluster_pairs = candidates.select(
        "center_id", "n_points", "members", F.inline("rivals")
    ).selectExpr(
        "center_id",
        "n_points",
        "cluster",
        "transform(positions, i -> members[i]) AS members",
    )
    n_partitions = min(
        get_shuffle_partitions(cluster_pairs), max(cluster_stats.rows, 1)
    )
    cluster_pairs = join_lookup(
        cluster_pairs.repartition(n_partitions), cluster_stats, ["cluster"]
    )
    is_own_cluster = F.col("cluster") == F.col("center_id")
    mean_dists = apply_block_kernel(
        _mean_distances,
        "array<double>",
        "members",
        "sample",
        "centroid",
        "spread",
        "n",
        is_own_cluster,
    )
    pair_dists = cluster_pairs.select(
        "center_id",
        "n_points",
        is_own_cluster.alias("own"),
        "members.id",
        mean_dists.alias("mean"),
    )
    point_dists = pair_dists.select(
        "center_id", "n_points", "own", F.inline(F.arrays_zip("id", "mean"))
    )

    silhouette_terms = point_dists.groupBy("center_id", "n_points", "id").agg(
        F.expr("min(mean) FILTER (WHERE own) AS a"),
        F.expr("min(mean) FILTER (WHERE NOT own) AS b"),
    )
    silhouette = F.expr("coalesce(try_divide(b - a, greatest(a, b)), 0d)")
    return silhouette_terms.groupBy("center_id", "n_points").agg(
        F.avg(silhouette).alias("silhouette")
    )


def _compute_cluster_stats(
    assignments: DataFrame, dim: int, sample_size: int, seed: int
) -> Materialized:
    """Return ``cluster, n, centroid, spread, sample``, where ``spread`` is the exact mean distance to the centroid."""
    members = assignments.withColumnRenamed("center_id", "cluster")
    centroids = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), mean_vector("vec", dim).alias("centroid")
    )
    centroids = materialize(centroids)
    sampled_point = F.when(
        random_fraction(seed, "id") * F.col("n") < sample_size, F.struct("id", "vec")
    )
    stats = (
        join_lookup(members, centroids, ["cluster"])
        .groupBy("cluster")
        .agg(
            F.avg(distance("vec", "centroid", dim)).alias("spread"),
            F.sort_array(F.collect_list(sampled_point)).alias("sample"),
        )
    )
    return materialize(join_lookup(stats, centroids, ["cluster"]))


def _find_candidate_clusters(
    own: int, members: Points, centroids: Points, spreads: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Return the (cluster id, member indices) pairs for which mean distances must be computed.

    A point's mean distance to a cluster is at least its distance to the centroid and at most that plus the cluster's
    spread. These bounds prune most clusters.
    """
    is_own_cluster = centroids.ids == own
    min_upper_bounds = np.full(len(members), np.inf)
    for rows, columns, sq_dists in iter_distance_tiles(
        members.coords, centroids.coords
    ):
        upper_bounds = (
            np.sqrt(sq_dists) + np.where(is_own_cluster, np.inf, spreads)[columns]
        )
        min_upper_bounds[rows] = np.minimum(
            min_upper_bounds[rows], upper_bounds.min(axis=1) * (1 + RELATIVE_TOLERANCE)
        )
    candidate_mask = np.empty((len(members), len(centroids)), dtype=bool)
    for rows, columns, sq_dists in iter_distance_tiles(
        members.coords, centroids.coords
    ):
        candidate_mask[rows, columns] = (
            np.sqrt(sq_dists) <= min_upper_bounds[rows, None]
        ) | is_own_cluster[columns]
    candidate_indices = np.flatnonzero(candidate_mask.any(axis=0))
    return [
        (centroids.ids[idx], np.flatnonzero(candidate_mask[:, idx]).astype(np.int32))
        for idx in candidate_indices
    ]


def _mean_distances(
    members: Points,
    sample: Points,
    centroid: np.ndarray,
    spread: float,
    n: int,
    own: bool,
) -> Sequence:
    if len(sample) <= own:
        return [None] * len(members)
    totals = np.zeros(len(members))
    for rows, _, tile in iter_distance_tiles(members.coords, sample.coords):
        totals[rows] += np.sqrt(tile, out=tile).sum(axis=1)
    correction = (
        spread - np.sqrt(squared(sample.coords, centroid)).mean()
        if len(sample) < n
        else 0.0
    )
    return np.maximum(totals / (len(sample) - own) + correction, 0.0)
