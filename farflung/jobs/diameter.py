"""Compare the exact diameter of points in text files with two estimates, timing each method."""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farflung.jobs.report import Report, Stopwatch
from farflung.operators.diameter import (
    exact_diameter,
    k_center_diameter,
    sampled_diameter,
)
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.settings import DEFAULT_SEED, validate_positive
from farflung.sources.text_files import read_points


@temporary_checkpoints()
def run(
    spark: SparkSession,
    path: str,
    k: int,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> Report:
    """Return a single-row report of ``n_points, exact_diameter, sampled_diameter, k_center_diameter``.

    The estimates use ``k`` sampled points and ``k`` centers from a random start. Each method runs on the full input.
    The sampled estimate is null if the sample contains every point.
    """
    validate_positive(k=k)
    parsed = read_points(spark, path)
    n_malformed = parsed.check(strict)
    points = parsed.rows.withColumnRenamed("line_no", "id")
    n_points = points.count()

    methods = {
        "exact": lambda: exact_diameter(points, at_most=n_points),
        "sampled": lambda: sampled_diameter(points, k, seed).agg(F.max("estimate")),
        "k_center": lambda: k_center_diameter(points, k, seed),
    }
    columns = {"n_points": pa.array([n_points], pa.int64())}
    lines = [f"Points: {n_points}", f"Malformed lines: {n_malformed}", f"k: {k}"]
    stopwatch = Stopwatch()
    for name, compute_diameter in methods.items():
        diameter = compute_diameter().first()[0]
        columns[f"{name}_diameter"] = pa.array([diameter], pa.float64())
        lines.append(
            f"Diameter, {name.replace('_', '-')}: {diameter} ({stopwatch.lap()} ms)"
        )
    return Report(spark.createDataFrame(pa.table(columns)), lambda: lines)
