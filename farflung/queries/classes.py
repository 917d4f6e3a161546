"""Reports on labelled records, their distribution across partitions, and raw input lines."""

from pyspark.sql import DataFrame, SparkSession

from farflung.incremental.classes import upsert_labels, with_current_label
from farflung.incremental.loads import apply_loads
from farflung.operators import audits, classes, partitioning
from farflung.plans.checkpoints import new_scratch_path
from farflung.settings import DEFAULT_SEED
from farflung.sources.tables import read_table

NUM_PARTITIONS = 16


def sorted_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records per class, sorted by label."""
    return classes.sort_by_label(
        classes.class_count(_read_class_records(spark, folder))
    )


def most_frequent_class(spark: SparkSession, folder: str) -> DataFrame:
    """The class with the most records."""
    return classes.most_frequent_class(
        classes.class_count(_read_class_records(spark, folder))
    )


def class_count_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return partial class counts per ``record_id mod 16`` bucket, along with the class totals."""
    return classes.class_count_by_bucket(
        _read_class_records(spark, folder), NUM_PARTITIONS
    )


def class_count_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the count of the class ``maxPartitionSize``, which looks like a statistic but is an ordinary label."""
    return classes.get_class_count(
        classes.class_count(_read_class_records(spark, folder)), "maxPartitionSize"
    )


def class_frequency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the classes by descending count, with their cumulative share of the records."""
    return classes.rank_by_frequency(
        classes.class_count(_read_class_records(spark, folder))
    )


def class_count_relabel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Count records by their latest label, updating the counts incrementally as each load is upserted."""
    return apply_loads(
        _read_class_records(spark, folder),
        new_scratch_path(spark, "labels"),
        upsert_labels,
    ).read("class_counts")


def label_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows by their label and the record's current label, looked up in the bucketed store."""
    records = _read_class_records(spark, folder)
    store = apply_loads(records, new_scratch_path(spark, "labels"), upsert_labels)
    enriched = with_current_label(store, records.select("record_id", "label"))
    return (
        enriched.groupBy("label", "current_label")
        .count()
        .withColumnRenamed("count", "n_rows")
    )


def approx_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate class counts from a 10% sample of the records."""
    return classes.estimate_class_counts(_read_class_records(spark, folder), 10)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all records, including duplicate and unlabelled ones."""
    return partitioning.row_count(_read_class_records(spark, folder))


def spread_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partition sizes after repartitioning the records evenly into 16 partitions."""
    return partitioning.partition_sizes(
        partitioning.repartition_evenly(
            _read_class_records(spark, folder), NUM_PARTITIONS
        ),
        NUM_PARTITIONS,
    )


def random_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each record id to one of 16 seeded random buckets, regardless of any pattern in the ids."""
    ids = _read_class_records(spark, folder).select("record_id").distinct()
    return partitioning.with_bucket(ids, NUM_PARTITIONS, "record_id", DEFAULT_SEED)


def bucket_skew_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew of ``record_id mod k`` bucketing for several values of k."""
    return partitioning.bucket_skew(
        _read_class_records(spark, folder), "record_id", [4, 16, 31, 64, 200, 1000]
    )


def record_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the N record lines contain each id from 0 to N - 1 exactly once."""
    return audits.audit_record_ids(read_table(spark, folder, "record_lines"))


def point_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count malformed and wrong-dimension lines in each point file, and report its first invalid line."""
    return audits.validate_point_lines(read_table(spark, folder, "point_lines"))


def _read_class_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "class_records")
