"""Reports on coresets and diverse subsets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.incremental.loads import apply_loads
from farflung.incremental.points import merge_daily_coresets, merge_delegates
from farflung.jobs import certificates, delegates
from farflung.operators import coresets, diversity, kcenter, studies, text_points
from farflung.operators.certificates import select_certified_subset
from farflung.plans.checkpoints import new_scratch_path
from farflung.queries.inputs import (
    FEATURE_DIM,
    MAP_DIM,
    SET_KEYS,
    corpus_docs,
    feature_points,
    map_points,
    read_set_points,
)
from farflung.sources.store import Store
from farflung.sources.tables import read_table


def diverse_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Select 16 diverse feature vectors from a 32-bucket coreset and report their average pairwise distance."""
    subset = diversity.select_diverse_subset(
        feature_points(spark, folder), k=16, buckets=32
    )
    return subset.selectExpr("pick_no", "id AS point_id", "avg_distance")


def diverse_subset_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Select six diverse feature vectors per class from an 8-bucket coreset."""
    points = feature_points(spark, folder, "label").dropna(subset="label")
    subset = diversity.select_diverse_subset(points, k=6, buckets=8, keys=["label"])
    return subset.selectExpr("label", "pick_no", "id AS point_id", "avg_distance")


def delegate_coreset_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a coreset of the feature vectors with 16 delegates per center, and select 16 diverse points from it."""
    features = read_table(spark, folder, "feature_points")
    return delegates.run(
        features,
        new_scratch_path(spark, "delegates"),
        k=16,
        buckets=32,
        dim=FEATURE_DIM,
    ).table


def diverse_subset_under_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Select 16 diverse feature vectors from a delegate coreset, at most one per label (null counts as a label)."""
    points = feature_points(spark, folder, "label")
    subset = diversity.diverse_under_quota(
        points, k=16, buckets=32, quota=coresets.Quota("label", 1)
    )
    return subset.selectExpr("id AS point_id", "label", "avg_distance")


def delegate_coreset_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain 12 diverse points of the point feed across incremental loads, using only the stored delegates."""
    merge_fn = partial(merge_delegates, k=12, buckets=8, dim=MAP_DIM)
    store = apply_loads(
        read_table(spark, folder, "point_feed"),
        new_scratch_path(spark, "delegates"),
        merge_fn,
    )
    return store.read("subset").selectExpr("pick_no", "id AS point_id", "avg_distance")


def certified_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store 16 diverse feature vectors with their average distance and an upper bound on the optimum."""
    features = read_table(spark, folder, "feature_points")
    return certificates.run(
        features, new_scratch_path(spark, "certificates"), k=16, dim=FEATURE_DIM
    ).table


def certified_diversity_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Select eight diverse map points per source, with their average distance and an upper bound on the optimum."""
    subset = select_certified_subset(
        map_points(spark, folder, "source_id"), k=8, keys=["source_id"]
    )
    return subset.drop("vec").withColumnRenamed("id", "point_id")


def greedy_diverse(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select 11 diverse points from all map points, without a coreset."""
    subset = diversity.greedy_diverse(map_points(spark, folder), 11)
    return subset.selectExpr("pick_no", "id AS point_id", "avg_distance")


def greedy_diverse_features(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select 16 diverse vectors from the full feature table, as the baseline for evaluating its coresets."""
    subset = diversity.greedy_diverse(feature_points(spark, folder), 16)
    return subset.selectExpr("pick_no", "id AS point_id", "avg_distance")


def diversity_swap_refinement(spark: SparkSession, folder: str) -> DataFrame:
    """Select ten feature vectors such that no single swap improves their average distance by more than 1%."""
    subset = diversity.refine_by_swaps(
        feature_points(spark, folder), k=10, tolerance=0.01
    )
    return subset.selectExpr("id AS point_id", "avg_distance")


def diversity_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report coreset size and diversity of the feature vectors for several values of k and bucket counts."""
    return studies.diversity_sweep(
        feature_points(spark, folder), ks=[4, 10, 20], bucket_counts=[8, 32, 128]
    )


def coreset_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 16 farthest-first centers from each of 32 buckets of the feature vectors."""
    return coresets.build_coreset(
        feature_points(spark, folder), k=16, buckets=32
    ).withColumnRenamed("id", "point_id")


def weighted_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Store a map coreset of 24 centers from each of 32 buckets, weighted by the number of points they represent."""
    coreset = coresets.build_weighted_coreset(
        map_points(spark, folder), k=24, buckets=32
    )
    store = Store(spark, new_scratch_path(spark, "coreset"))
    stored = store.replace("coreset", coreset.withColumnRenamed("id", "point_id"))
    store.commit()
    return stored


def coreset_quality_per_set(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the diversity of four points selected from each full set with four from its two-bucket coreset."""
    return studies.coreset_quality(
        read_set_points(spark, folder), k=4, buckets=2, keys=SET_KEYS
    )


def coreset_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain 12 stored centers and the point count for each date of the point feed across incremental loads."""
    merge_fn = partial(merge_daily_coresets, k=12, dim=MAP_DIM)
    store = apply_loads(
        read_table(spark, folder, "point_feed"),
        new_scratch_path(spark, "daily"),
        merge_fn,
    )
    return store.read("coresets").select(
        "seen_on", "center_rank", F.col("id").alias("point_id"), "n_points"
    )


def diverse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Select 12 diverse documents using binary bag-of-words vectors over the 256 most common words."""
    centers = kcenter.k_center(
        text_points.binary_bag_of_words(corpus_docs(spark, folder), 256), 12
    )
    return centers.to_frame(spark).selectExpr("center_rank", "id AS doc_id", "gap")


def diverse_words_from_learned_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Select 16 diverse words using word vectors learned from their context in the documents."""
    subset = diversity.select_diverse_subset(
        text_points.word_vectors(corpus_docs(spark, folder)), k=16, buckets=8
    )
    return subset.select("pick_no", "word", "avg_distance")
