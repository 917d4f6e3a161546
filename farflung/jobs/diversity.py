"""Coreset-based selection of k diverse points from text files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farflung.jobs.report import Report, Stopwatch
from farflung.operators.coresets import build_coreset
from farflung.operators.diversity import select_from_coreset
from farflung.plans.checkpoints import materialize, temporary_checkpoints
from farflung.settings import validate_positive
from farflung.sources.text_files import read_points


@temporary_checkpoints()
def run(
    spark: SparkSession,
    path: str,
    k: int,
    buckets: int,
    strict: bool = False,
    stopwatch: Stopwatch | None = None,
) -> Report:
    """Return a report of ``pick_no, line_no, vec, n_points, avg_distance`` for each selected point.

    Selects ``k`` points unless the coreset has fewer. Start-up time is measured with ``stopwatch``, if provided.
    """
    validate_positive(k=k, buckets=buckets)
    stopwatch = stopwatch or Stopwatch()
    parsed = read_points(spark, path)
    n_malformed = parsed.check(strict)
    points = parsed.rows.withColumnRenamed("line_no", "id")
    n_points = points.count()
    startup_ms = stopwatch.lap()

    coreset = materialize(build_coreset(points, k, buckets))
    coreset_ms = stopwatch.lap()
    picks = select_from_coreset(coreset.df, k, buckets).toArrow()
    selection_ms = stopwatch.lap()
    if picks.num_rows != min(k, coreset.rows):
        raise RuntimeError(
            f"picked {picks.num_rows} of {coreset.rows} coreset points where k is {k}"
        )

    n_points_col = F.lit(n_points).cast("long").alias("n_points")
    result_df = spark.createDataFrame(picks).select(
        "pick_no", F.col("id").alias("line_no"), "vec", n_points_col, "avg_distance"
    )
    lines = [
        f"Points: {n_points}",
        f"Malformed lines: {n_malformed}",
        f"k: {k}",
        f"L: {buckets}",
        f"Start-up: {startup_ms} ms",
        f"Coreset of {coreset.rows} points: {coreset_ms} ms",
        f"Selection of {picks.num_rows} points: {selection_ms} ms",
        f"Average distance: {picks['avg_distance'][0] if picks.num_rows else None}",
    ]
    return Report(result_df, lambda: lines)
