"""Data quality checks on raw input lines, to run before a long job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.functions.parsing import parse_point, parse_record
from farflung.plans.checkpoints import materialize
from farflung.sources.text_files import most_common_dimension


def validate_point_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, n_lines, n_malformed, n_wrong_dimension, first_bad_line_id, first_bad_line`` per file.

    Expects ``line_id, file_name, line``. The expected dimension is the most common one across all files. Lines are
    parsed only once; all metrics are derived from an aggregate with one row per file and dimension.
    """
    grouped = lines.groupBy("file_name", F.array_size(parse_point("line")).alias("dim"))
    dim_counts = materialize(
        grouped.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("line_id", "line")).alias("first"),
        )
    ).df
    expected_dim = most_common_dimension(dim_counts, F.col("n"))
    first_bad = F.min(F.when(~F.col("dim").eqNullSafe(expected_dim), F.col("first")))
    return dim_counts.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        _count_lines_where(F.col("dim").isNull()).alias("n_malformed"),
        _count_lines_where(F.col("dim") != expected_dim).alias("n_wrong_dimension"),
        first_bad["line_id"].alias("first_bad_line_id"),
        first_bad["line"].alias("first_bad_line"),
    )


def audit_record_ids(lines: DataFrame) -> DataFrame:
    """Check that N record lines contain each id from 0 to N - 1 exactly once, and return a one-row summary.

    The columns are ``n_lines, n_valid, n_out_of_range, n_missing_ids, n_reused_ids, n_conflicting_ids``. An id is
    reused if it appears on multiple lines, and conflicting if those lines have different labels.
    """
    n_lines = F.lit(lines.count()).cast("long")
    records = lines.select(F.inline(F.array(parse_record("line")))).filter(
        F.col("record_id").isNotNull()
    )
    id_counts = records.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("label") != F.max("label")).alias("conflicting"),
    )
    in_range = (F.col("record_id") >= 0) & (F.col("record_id") < n_lines)
    return id_counts.agg(
        n_lines.alias("n_lines"),
        _count_lines_where(F.lit(True)).alias("n_valid"),
        _count_lines_where(~in_range).alias("n_out_of_range"),
        (n_lines - F.count_if(in_range)).alias("n_missing_ids"),
        F.count_if(F.col("n") > 1).alias("n_reused_ids"),
        F.count_if("conflicting").alias("n_conflicting_ids"),
    )


def _count_lines_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
