"""Summary statistics for the clusters of a nearest-center assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.operators.classes import top_class_by_group
from farflung.operators.diameter import farthest_pair
from farflung.operators.kcenter import Centers
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.points import describe_groups


def cluster_sizes(points: DataFrame, centers: Centers) -> DataFrame:
    """Assign points to their nearest center and return ``center_rank, center_id, n_points, radius`` per cluster."""
    clusters = centers.assign(points).groupBy("center_rank", "center_id")
    return clusters.agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("radius")
    )


def cluster_summary(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``center_id, n_points, avg_dist, radius, diameter`` for every center, including empty clusters."""
    assigned = assign_to_centers(points.select("id", "vec"), centers)
    aggregates = F.avg("dist").alias("avg_dist"), F.max("dist").alias("radius")
    cluster_stats, shape = describe_groups(assigned, ["center_id"], *aggregates)
    diameters = farthest_pair(assigned, ["center_id"], shape=shape).select(
        "center_id", F.col("dist").alias("diameter")
    )
    center_ids = centers.select(F.col("id").alias("center_id"))
    summary = center_ids.join(cluster_stats, "center_id", "left").join(
        diameters, "center_id", "left"
    )
    return summary.fillna({"n_points": 0, "diameter": 0.0})


def cluster_purity(points: DataFrame, centers: Centers) -> DataFrame:
    """Return ``center_rank, center_id, n_points, top_label, purity`` for points with a nullable ``label`` column.

    ``purity`` is the fraction of the cluster's labelled points that have ``top_label``. Both are null if the cluster
    has no labelled points.
    """
    keys = ["center_rank", "center_id"]
    counts = (
        centers.assign(points).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    )
    purity = (F.col("top_n") / F.col("n_labelled")).alias("purity")
    return top_class_by_group(counts, keys).select(
        *keys, F.col("n_rows").alias("n_points"), "top_label", purity
    )
