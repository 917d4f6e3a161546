"""Centroid-based operators: k-means refinement and nearest-centroid classification."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.vectors import mean_vector
from farflung.kernels.arrays import Points
from farflung.kernels.distances import find_best_matches
from farflung.operators.kcenter import Centers
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.points import to_frame
from farflung.plans.checkpoints import materialize
from farflung.plans.chunks import Chunks


def k_means(points: DataFrame | Chunks, start: Centers, iterations: int) -> DataFrame:
    """Run up to ``iterations`` k-means updates and return ``center_rank, vec, n_points, total_cost``.

    The center of an empty cluster is left unchanged. ``total_cost`` is the sum of all squared distances to the final
    centers. Each iteration is one scan that shuffles a few partial sums per center and task.
    """
    chunks = Chunks.of(points)
    centers = start.by_rank()
    sizes, cost, sums = _compute_cluster_totals(chunks, centers)
    for _ in range(iterations):
        centroids = np.where(
            sizes[:, None] > 0, sums / sizes.clip(1)[:, None], centers.coords
        )
        if np.array_equal(centroids, centers.coords):
            break
        centers = Points(centers.ids, centroids)
        sizes, cost, sums = _compute_cluster_totals(chunks, centers)
    centers_df = to_frame(
        chunks.df.sparkSession, centers, n_points=pa.array(sizes.astype(np.int64))
    )
    return centers_df.selectExpr(
        "int(id) AS center_rank", "vec", "n_points"
    ).withColumn("total_cost", F.lit(cost))


def compute_class_centers(points: DataFrame, dim: int) -> DataFrame:
    """Return each non-null ``label`` and its centroid as ``id, vec``."""
    classes = points.filter(F.col("label").isNotNull()).groupBy(
        F.col("label").alias("id")
    )
    return materialize(classes.agg(mean_vector("vec", dim).alias("vec"))).df


def classify_by_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and ``dist`` for the nearest center from :func:`compute_class_centers`."""
    return (
        assign_to_centers(points, centers)
        .withColumnRenamed("center_id", "predicted_label")
        .drop("squared")
    )


def _compute_cluster_totals(
    chunks: Chunks, centers: Points
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the cluster sizes, the sum of all squared distances, and the coordinate sums per cluster."""

    def compute_partial_sums(batch: Points) -> np.ndarray:
        nearest, sq_dists = find_best_matches(batch, centers)
        return np.array(
            [
                np.bincount(nearest, values, len(centers))
                for values in (None, sq_dists, *batch.coords.T)
            ]
        )

    totals = chunks.total(
        compute_partial_sums, (2 + centers.coords.shape[1], len(centers))
    )
    return totals[0], float(totals[1].sum()), totals[2:].T
