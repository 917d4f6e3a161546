"""Reports on distances, diameters and neighbours."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.incremental.index import add_to_index, search_index
from farflung.incremental.loads import apply_loads
from farflung.operators import (
    diameter,
    distance_bounds,
    distance_join,
    far_search,
    neighbors,
    pairs,
    sampling,
    search,
    studies,
    vicinity,
)
from farflung.operators.points import as_points, describe_groups
from farflung.plans.checkpoints import new_scratch_path
from farflung.plans.joins import null_safe_join
from farflung.queries.inputs import (
    FEATURE_DIM,
    MAP_DIM,
    SET_KEYS,
    read_embeddings,
    feature_points,
    read_hubs,
    map_points,
    read_set_points,
)
from farflung.sources.tables import read_table


def pairwise_distances_within_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all pairwise distances within each point set."""
    return pairs.pairwise_distances(read_set_points(spark, folder), SET_KEYS).drop(
        "dim"
    )


def distances_to_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from every map point to every hub."""
    return pairs.distances_across(
        map_points(spark, folder), read_hubs(spark, folder)
    ).toDF("point_id", "hub_id", "dist")


def sample_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return all map points, flagging 100 sampled without replacement."""
    return sampling.flag_sampled(map_points(spark, folder), 100).withColumnRenamed(
        "id", "point_id"
    )


def avg_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean and maximum pairwise distance of the embeddings."""
    return pairs.spread_summary(read_embeddings(spark, folder)).select(
        "n_points", "avg_distance", "diameter"
    )


def set_spread_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each set's point count, distinct position count, exact diameter and exact mean distance."""
    return pairs.spread_summary(read_set_points(spark, folder), SET_KEYS)


def approx_avg_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean pairwise distance of the feature vectors per class, plus an overall row with a null label."""
    points = feature_points(spark, folder, "label")
    per_class = pairs.approx_mean_distance(points.dropna(subset="label"), ["label"])
    return per_class.unionByName(
        pairs.approx_mean_distance(points), allowMissingColumns=True
    )


def avg_pairwise_distance_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute guaranteed bounds, at most 1% apart, on the mean pairwise distance of the map points."""
    return distance_bounds.mean_distance_bounds(
        map_points(spark, folder), MAP_DIM, tolerance=0.01
    )


def feature_distance_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute guaranteed bounds, at most 1% apart, on the mean pairwise distance of the feature vectors."""
    return distance_bounds.mean_distance_bounds(
        feature_points(spark, folder), FEATURE_DIM, tolerance=0.01
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distance percentiles between map points. The upper percentiles give a diameter robust to outliers."""
    return pairs.approx_distance_quantiles(
        map_points(spark, folder), [1, 10, 25, 50, 75, 90, 99]
    )


def farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Find the farthest pair of feature vectors. The result is empty if there are fewer than two."""
    return diameter.farthest_pair(feature_points(spark, folder)).dropna(subset="id_a")


def farthest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the farthest pair of embeddings, which have equal norms. The result is empty if there are fewer than two."""
    return diameter.farthest_pair(read_embeddings(spark, folder)).dropna(subset="id_a")


def diameter_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the farthest neighbour of each of 16 sampled feature vectors, and the resulting diameter estimate."""
    return diameter.sampled_diameter(feature_points(spark, folder), 16)


def diameter_from_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the diameter of the feature vectors as that of their first 16 farthest-first centers."""
    return diameter.k_center_diameter(feature_points(spark, folder), 16)


def diameter_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the point count, exact diameter and farthest pair of each source."""
    points = map_points(spark, folder, "source_id")
    sizes, shape = describe_groups(points, ["source_id"])
    farthest_pairs = diameter.farthest_pair(points, ["source_id"], shape=shape)
    return null_safe_join(
        sizes,
        farthest_pairs.selectExpr("source_id", "dist AS diameter", "id_a", "id_b"),
        ["source_id"],
    )


def diameter_estimate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare diameter estimates from 2, 4 and 8 centers with each set's exact diameter, aggregated by dimension."""
    ratios = studies.diameter_ratios(
        read_set_points(spark, folder), [2, 4, 8], SET_KEYS
    )
    return ratios.groupBy("dim", "k").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.min("ratio").alias("min_ratio"),
        F.avg("ratio").alias("avg_ratio"),
    )


def nearest_other_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find each map point's nearest neighbour, excluding itself."""
    return neighbors.find_nearest_neighbors(map_points(spark, folder)).toDF(
        "point_id", "nearest_id", "dist"
    )


def approx_nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of each feature vector, excluding itself, with recall above 90%."""
    points = feature_points(spark, folder)
    return search.nearest_neighbors(
        points, points, 10, others_only=True
    ).withColumnRenamed("id", "point_id")


def exact_nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact 10 nearest neighbours of each feature vector, excluding itself."""
    points = feature_points(spark, folder)
    return search.nearest_neighbors(
        points, points, 10, recall=1, others_only=True
    ).withColumnRenamed("id", "point_id")


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run a high-recall approximate 10-NN search over all embeddings for those whose id is divisible by 100."""
    points = read_embeddings(spark, folder)
    matches = search.nearest_neighbors(
        points.filter("id % 100 = 0"), points, 10, others_only=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def stored_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Build a persisted index incrementally and run exact 10-NN search for feed points whose id is divisible by 100."""
    feed = read_table(spark, folder, "point_feed")
    index_load = partial(add_to_index, dim=MAP_DIM, max_neighbors=10)
    store = apply_loads(feed, new_scratch_path(spark, "index"), index_load)
    queries = (
        as_points(feed, "point_id", MAP_DIM)
        .filter("id % 100 = 0")
        .dropDuplicates(["id"])
    )
    return search_index(
        store, queries, 10, recall=1, others_only=True
    ).withColumnRenamed("id", "point_id")


def neighbor_counts_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feature vector's neighbours within radius 2.5, excluding itself."""
    return vicinity.count_neighbors(
        feature_points(spark, folder), 2.5
    ).withColumnRenamed("id", "point_id")


def close_feature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of distinct feature vectors within distance 2, and pair each duplicate with its first occurrence."""
    return distance_join.find_close_pairs(feature_points(spark, folder), 2.0)


def feature_range_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the distinct feature vectors, with counts, within radius 3 of each vector whose id is divisible by 100."""
    points = feature_points(spark, folder)
    return distance_join.range_search(
        points.filter("id % 100 = 0"), points, 3.0
    ).withColumnRenamed("id", "point_id")


def farthest_partner_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find each map point's farthest neighbour."""
    return neighbors.find_farthest_neighbors(
        map_points(spark, folder)
    ).withColumnRenamed("id", "point_id")


def farthest_features_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five farthest neighbours of each feature vector."""
    return far_search.k_farthest_neighbors(
        feature_points(spark, folder), 5
    ).withColumnRenamed("id", "point_id")
