"""Read the Parquet tables of a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "record_lines": "line_id bigint, file_name string, line string",
    "point_lines": "line_id bigint, file_name string, line string",
    "corpus_docs": "doc_id bigint, corpus string, written_at timestamp, load_no int, text string",
    "documents": "doc_id bigint, text string",
    "class_records": "record_id bigint, label string, labeled_at timestamp, load_no int",
    "map_points": "point_id bigint, source_id bigint, vec array<double>",
    "point_feed": "point_id bigint, source_id bigint, seen_at timestamp, load_no int, vec array<double>",
    "feature_points": "point_id bigint, label string, vec array<double>",
    "set_points": "point_id bigint, set_id bigint, vec array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "hubs": "hub_id bigint, vec array<double>",
    "sites": "site_id bigint, vec array<double>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique ``key``, before expensive per-row work.

    Parquet splits only at row group boundaries, so a small table may be read by a single task. A scan with more
    partitions than cores is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )
