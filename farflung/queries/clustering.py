"""Reports that select centers, assign points to centers and evaluate the clusters."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from farflung.jobs import clustering, density, isolation, thinning
from farflung.operators import (
    clusters,
    coresets,
    kcenter,
    means,
    neighbors,
    outliers,
    silhouette,
)
from farflung.operators.robust_centers import find_robust_centers
from farflung.operators.votes import neighbor_votes
from farflung.plans.checkpoints import new_scratch_path
from farflung.plans.chunks import Chunks
from farflung.queries.inputs import (
    FEATURE_DIM,
    MAP_DIM,
    feature_points,
    read_hubs,
    map_points,
    read_sites,
)
from farflung.sources.tables import read_table

_SITE_COLUMN_RENAMES = {"id": "point_id", "center_id": "site_id"}


def assign_to_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each map point's nearest site and the distance to it."""
    assigned = neighbors.assign_to_centers(
        map_points(spark, folder), read_sites(spark, folder)
    )
    return assigned.select("id", "center_id", "dist").withColumnsRenamed(
        _SITE_COLUMN_RENAMES
    )


def worst_served_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 points farthest from their nearest site. These outliers determine the clustering radius."""
    assigned = neighbors.assign_to_centers(
        map_points(spark, folder), read_sites(spark, folder)
    )
    return neighbors.farthest_from_centers(assigned, 100).withColumnsRenamed(
        _SITE_COLUMN_RENAMES
    )


def site_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, mean distance, radius and exact diameter of each site's cluster."""
    return clusters.cluster_summary(
        map_points(spark, folder), read_sites(spark, folder)
    ).withColumnsRenamed(_SITE_COLUMN_RENAMES)


def approx_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean silhouette score of each hub's cluster."""
    assigned = neighbors.assign_to_centers(
        map_points(spark, folder), read_hubs(spark, folder)
    )
    return silhouette.approx_silhouette(assigned, MAP_DIM).withColumnRenamed(
        "center_id", "hub_id"
    )


def k_center_first_point(spark: SparkSession, folder: str) -> DataFrame:
    """Select 32 farthest-first centers from the map points, starting at the first point."""
    return (
        kcenter.k_center(map_points(spark, folder), 32)
        .to_frame(spark)
        .withColumnRenamed("id", "point_id")
    )


def k_center_random_start(spark: SparkSession, folder: str) -> DataFrame:
    """Select 16 farthest-first centers from the feature vectors, using a seeded random start."""
    points = feature_points(spark, folder)
    centers = kcenter.k_center(points, 16, kcenter.pick_random_start(points))
    return centers.to_frame(spark).selectExpr("center_rank", "id AS point_id", "gap")


def k_center_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the covering radius of the feature vectors and the diameter of the centers for each k up to 40."""
    return kcenter.radius_curve(feature_points(spark, folder), 40)


def k_center_until_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Add centers until the covering radius of the map points is at most a fifth of the single-center radius."""
    return kcenter.k_center_until_shrunk(
        map_points(spark, folder), shrink=5
    ).withColumnRenamed("id", "point_id")


def k_center_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Select five centers per source and return each cluster's size and radius."""
    centers = coresets.clusters_by_group(
        map_points(spark, folder, "source_id"), 5, ["source_id"]
    )
    return centers.drop("vec").withColumnRenamed("id", "point_id")


def k_center_via_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Select 100 centers from a 64-bucket coreset and return each cluster's size and radius over all map points."""
    points = map_points(spark, folder)
    centers = coresets.k_center_of_coreset(points, k=100, buckets=64)
    return clusters.cluster_sizes(points, centers).withColumnRenamed(
        "center_id", "point_id"
    )


def k_center_with_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 32 centers that cover the map points within a small radius, allowing 1% outliers."""
    points = map_points(spark, folder)
    centers = outliers.k_center_with_outliers(
        points, k=32, outliers=points.count() // 100
    )
    return centers.withColumnRenamed("id", "point_id")


def feature_centers_with_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 24 centers for the feature vectors, allowing 1% outliers, with a lower bound on the optimal radius."""
    points = feature_points(spark, folder)
    centers = find_robust_centers(points, k=24, outliers=points.count() // 100)
    return centers.drop("vec").withColumnRenamed("id", "point_id")


def k_center_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the feature vectors around 24 farthest-first centers and return the persisted assignments."""
    input_df = read_table(spark, folder, "feature_points")
    return clustering.run(
        input_df, new_scratch_path(spark, "clustering"), k=24, dim=FEATURE_DIM
    ).table


def k_center_thinning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist each map point's nearest center, using at most 1% of the points as centers."""
    input_df = read_table(spark, folder, "map_points")
    return thinning.run(
        input_df, new_scratch_path(spark, "thinning"), MAP_DIM, share=Fraction(1, 100)
    ).table


def feature_thinning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist each feature vector's nearest center, using at most 5% of the vectors as centers."""
    input_df = read_table(spark, folder, "feature_points")
    return thinning.run(
        input_df,
        new_scratch_path(spark, "thinning"),
        FEATURE_DIM,
        share=Fraction(1, 20),
    ).table


def feature_spacing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist each feature vector's nearest center. Centers are over 5 apart and cover all vectors within radius 5."""
    input_df = read_table(spark, folder, "feature_points")
    return thinning.run_by_radius(
        input_df, new_scratch_path(spark, "spacing"), FEATURE_DIM, radius=5.0
    ).table


def density_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist each map point's DBSCAN cluster with its size and diameter (radius 1 km, minimum 10 neighbours)."""
    input_df = read_table(spark, folder, "map_points")
    return density.run(
        input_df,
        new_scratch_path(spark, "density"),
        MAP_DIM,
        radius=1.0,
        min_neighbors=10,
    ).table


def isolated_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the map points with an outlier flag (under 10 neighbours within 2 km) and the inlier diameter."""
    input_df = read_table(spark, folder, "map_points")
    return isolation.run(
        input_df,
        new_scratch_path(spark, "isolation"),
        MAP_DIM,
        radius=2.0,
        min_neighbors=10,
    ).table


def feature_density_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist each feature vector's DBSCAN cluster with its size and diameter (radius 4, minimum 10 neighbours)."""
    input_df = read_table(spark, folder, "feature_points")
    return density.run(
        input_df,
        new_scratch_path(spark, "density"),
        FEATURE_DIM,
        radius=4.0,
        min_neighbors=10,
    ).table


def isolated_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the feature vectors with an outlier flag (under 10 neighbours in radius 6) and the inlier diameter."""
    input_df = read_table(spark, folder, "feature_points")
    return isolation.run(
        input_df,
        new_scratch_path(spark, "isolation"),
        FEATURE_DIM,
        radius=6.0,
        min_neighbors=10,
    ).table


def labels_from_nearest_neighbor(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a label for each unlabelled feature vector from its nearest labelled neighbour."""
    return neighbors.nearest_labels(
        feature_points(spark, folder, "label")
    ).withColumnRenamed("id", "point_id")


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature vector's label with the vote of 10 nearby labelled neighbours and flag contradictions."""
    return neighbor_votes(
        feature_points(spark, folder, "label"), k=10
    ).withColumnRenamed("id", "point_id")


def cluster_majority_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent class and its share for the clusters around 48 farthest-first centers."""
    points = feature_points(spark, folder, "label")
    return clusters.cluster_purity(points, kcenter.k_center(points, 48))


def kmeans_from_k_center(spark: SparkSession, folder: str) -> DataFrame:
    """Run 10 k-means iterations on the map points, initialized with 12 farthest-first centers."""
    points = Chunks.of(map_points(spark, folder))
    centroids = means.k_means(points, kcenter.k_center(points, 12), iterations=10)
    return centroids.selectExpr(
        "center_rank", "vec[0] AS x", "vec[1] AS y", "n_points", "total_cost"
    )


def nearest_center_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feature vector by its nearest class centroid."""
    points = feature_points(spark, folder, "label")
    predicted = means.classify_by_center(
        points, means.compute_class_centers(points, FEATURE_DIM)
    )
    return predicted.selectExpr("id AS point_id", "label", "predicted_label", "dist")
