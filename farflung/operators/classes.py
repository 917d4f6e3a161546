"""Class counts for labelled records. Labels match exactly, no label value is reserved, and null labels are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farflung.functions.keys import mod_bucket, random_fraction
from farflung.plans.ranking import with_running_totals
from farflung.settings import DEFAULT_SEED, validate_positive, get_shuffle_partitions

COUNTING_MODES = ("partitions", "buckets")

_COPIES_PER_RUN = 1 << 20


def class_count(
    records: DataFrame, mode: str = "partitions", buckets: int = 16
) -> DataFrame:
    """Count records per label, returning ``label, n``. Both modes give the same counts.

    ``partitions`` pre-aggregates within each existing partition and sums the partial counts, with one small shuffle.
    ``buckets`` pre-aggregates by ``record_id mod buckets`` and sums the partial counts.
    """
    if mode not in COUNTING_MODES:
        raise ValueError(f"mode must be one of {COUNTING_MODES}, got {mode!r}")
    if mode == "buckets":
        return (
            _count_by_bucket(records, buckets)
            .groupBy("label")
            .agg(F.sum("partial_n").alias("n"))
        )
    return _filter_labelled(records).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def class_count_by_bucket(records: DataFrame, buckets: int) -> DataFrame:
    """Return ``bucket, label, partial_n, total_n``: counts per ``record_id mod buckets`` with each label's total."""
    return _count_by_bucket(records, buckets).withColumn(
        "total_n", F.sum("partial_n").over(Window.partitionBy("label"))
    )


def get_class_count(counts: DataFrame, label: str) -> DataFrame:
    """Return the row for ``label``, if any. For unmaterialized counts, Spark pushes the filter down to the scan."""
    return counts.filter(F.col("label") == label)


def sort_by_label(counts: DataFrame) -> DataFrame:
    """Sort the counts by label and add each label's 1-based position as ``label_order``."""
    ranked, _ = with_running_totals(counts, ["label"], label_order=F.lit(1))
    return ranked.orderBy("label_order")


def most_frequent_class(counts: DataFrame) -> DataFrame:
    """Return the row with the highest count, or an empty DataFrame if there are no classes."""
    return counts.orderBy(F.desc("n"), "label").limit(1)


def flag_most_frequent(counts: DataFrame, top_class: DataFrame) -> DataFrame:
    """Add an ``is_most_frequent`` column, given the result of :func:`most_frequent_class`."""
    return counts.withColumn(
        "is_most_frequent", F.col("label") == top_class.select("label").scalar()
    )


def top_class_by_group(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, n_rows, n_labelled, top_label, top_n`` from counts grouped by ``keys`` and a nullable label."""
    has_label = F.col("label").isNotNull()
    summary = counts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(has_label, F.col("n"))).alias("n_labelled"),
        F.min(F.when(has_label, F.struct((-F.col("n")).alias("fewer"), "label"))).alias(
            "top"
        ),
    )
    return summary.withColumns(
        {"top_label": F.col("top.label"), "top_n": -F.col("top.fewer")}
    ).drop("top")


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank all classes by descending count, returning ``label, n, freq_rank, cumulative_share``."""
    ranked, totals = with_running_totals(
        counts, [F.desc("n"), "label"], freq_rank=F.lit(1), covered=F.col("n")
    )
    return ranked.select(
        "label",
        "n",
        "freq_rank",
        (F.col("covered") / totals["covered"]).alias("cumulative_share"),
    )


def estimate_class_counts(
    records: DataFrame, one_in: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``label, n_estimate`` from a Bernoulli sample of one in ``one_in`` rows.

    Every row, including duplicates, is sampled independently by hashing its values and its duplicate index, so the
    result does not depend on file layout or file names. Indexing the duplicates shuffles a hash of every distinct row,
    which makes this more expensive than the exact :func:`class_count`.
    """
    validate_positive(one_in=one_in)
    row_counts = (
        _filter_labelled(records)
        .groupBy("label", F.xxhash64(*records.columns).alias("row"))
        .count()
    )
    first_run = row_counts.withColumn("start", F.lit(0))
    # Avoid skew by splitting the remaining copies of heavily duplicated rows into runs distributed across all tasks.
    run_starts = F.explode(
        F.expr(f"sequence({_COPIES_PER_RUN}, count - 1, {_COPIES_PER_RUN})")
    )
    remaining_runs = row_counts.filter(F.col("count") > _COPIES_PER_RUN).withColumn(
        "start", run_starts
    )
    runs = first_run.union(
        remaining_runs.repartition(get_shuffle_partitions(records), "row", "start")
    )
    copies = runs.withColumn(
        "copy",
        F.explode(
            F.expr(f"sequence(start, least(start + {_COPIES_PER_RUN}, count) - 1)")
        ),
    )
    sample_counts = class_count(
        copies.filter(random_fraction(seed, "row", "copy") * one_in < 1)
    )
    return sample_counts.select("label", (F.col("n") * one_in).alias("n_estimate"))


def _filter_labelled(records: DataFrame) -> DataFrame:
    return records.filter(F.col("label").isNotNull())


def _count_by_bucket(records: DataFrame, buckets: int) -> DataFrame:
    validate_positive(buckets=buckets)
    bucket = mod_bucket("record_id", buckets).alias("bucket")
    return (
        _filter_labelled(records)
        .groupBy(bucket, "label")
        .agg(F.count(F.lit(1)).alias("partial_n"))
    )
