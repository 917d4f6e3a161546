"""Read the tables of a data folder in the schema the operators expect. Rows with an invalid vector are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.operators.points import as_points
from farflung.sources.tables import read_table, repartition_small_scan

MAP_DIM = 2
FEATURE_DIM = 32
EMBEDDING_DIM = 64
SET_KEYS = ("set_id", "dim")


def corpus_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of all corpora."""
    return repartition_small_scan(read_table(spark, folder, "corpus_docs"), "doc_id")


def map_points(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read the 2D map points."""
    return as_points(
        read_table(spark, folder, "map_points"), "point_id", MAP_DIM, keep=extra_cols
    )


def feature_points(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read the feature vectors."""
    return as_points(
        read_table(spark, folder, "feature_points"),
        "point_id",
        FEATURE_DIM,
        keep=extra_cols,
    )


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings, cast to doubles."""
    return as_points(
        read_table(spark, folder, "embeddings"),
        "vec_id",
        EMBEDDING_DIM,
        vec="embedding",
    )


def read_set_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the independent point sets, each keyed by ``set_id`` and the vector dimension ``dim``."""
    return as_points(
        read_table(spark, folder, "set_points"),
        "point_id",
        keep=["set_id", F.size("vec").alias("dim")],
    )


def read_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hubs, a small set of predefined centers on the map."""
    return as_points(read_table(spark, folder, "hubs"), "hub_id", MAP_DIM)


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sites, a large set of predefined centers on the map."""
    return as_points(read_table(spark, folder, "sites"), "site_id", MAP_DIM)
