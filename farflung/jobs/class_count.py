"""Count records per class in text files of ``<id> <class>`` lines."""

from collections.abc import Iterator

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from farflung.functions.keys import mod_bucket
from farflung.jobs.report import Report
from farflung.operators.classes import (
    COUNTING_MODES,
    flag_most_frequent,
    sort_by_label,
    most_frequent_class,
)
from farflung.operators.partitioning import repartition_evenly
from farflung.plans.checkpoints import materialize
from farflung.settings import validate_positive
from farflung.sources.text_files import (
    parse_records,
    read_lines,
    report_malformed,
    with_parsed_record,
)


def run(
    spark: SparkSession,
    path: str,
    partitions: int,
    mode: str = "partitions",
    strict: bool = False,
) -> Report:
    """Report ``label, n, label_order, is_most_frequent, max_partition_size`` for each class, sorted by label.

    Records are distributed evenly across ``partitions``, which is also the bucket count in ``buckets`` mode.
    Malformed lines are reported and skipped, or fail the job if ``strict`` is set. The files are read once.
    """
    validate_positive(partitions=partitions)
    if mode not in COUNTING_MODES:
        raise ValueError(f"mode must be one of {COUNTING_MODES}, got {mode!r}")
    is_malformed = F.col("record").isNull()
    observation = Observation()
    parsed_df = with_parsed_record(read_lines(spark, path)).observe(
        observation,
        F.count_if(is_malformed).alias("count"),
        F.min(F.when(is_malformed, F.struct("line"))).alias("first"),
    )
    records_df = repartition_evenly(
        parsed_df.filter(~is_malformed).select("record.*"), partitions
    )
    records_df = records_df.withColumn("partition_no", F.spark_partition_id())
    bucket_cols = (
        [mod_bucket("record_id", partitions).alias("bucket")]
        if mode == "buckets"
        else []
    )
    partial_counts = materialize(
        records_df.groupBy("partition_no", *bucket_cols, "label").count()
    )
    # If a completed stage produces no rows, Spark prunes it from the plan along with its observed metrics.
    if partial_counts.rows:
        n_malformed = report_malformed(**observation.get, strict=strict)
    else:
        n_malformed = parse_records(read_lines(spark, path)).check(strict)

    counts_df = sort_by_label(
        partial_counts.df.groupBy("label").agg(F.sum("count").alias("n"))
    )
    max_partition_size = (
        partial_counts.df.groupBy("partition_no")
        .agg(F.sum("count").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        or 0
    )
    flagged_df = flag_most_frequent(counts_df, most_frequent_class(counts_df))
    result_df = flagged_df.withColumn(
        "max_partition_size", F.lit(max_partition_size).cast("long")
    )

    def format_report() -> Iterator[str]:
        yield f"Partitions: {partitions}"
        yield f"Malformed lines: {n_malformed}"
        yield "Class counts:"
        most_frequent = "none"
        for row in result_df.toLocalIterator():
            yield f"  {row.label}: {row.n}"
            if row.is_most_frequent:
                most_frequent = f"{row.label} ({row.n})"
        yield f"Most frequent class: {most_frequent}"
        yield f"Largest partition: {max_partition_size}"

    return Report(result_df, format_report)
