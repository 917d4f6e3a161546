"""Remove isolated points (outliers) that would otherwise dominate diameters, centers and diverse subsets."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.vectors import is_valid_vector
from farflung.jobs.report import Report
from farflung.operators.diameter import exact_diameter
from farflung.operators.isolation import find_isolated_points
from farflung.operators.points import as_points, get_rejected_rows
from farflung.plans.checkpoints import materialize, temporary_checkpoints
from farflung.plans.joins import join_lookup
from farflung.sources.ingest import QUARANTINE_TABLE
from farflung.sources.store import Store


def run(
    rows: DataFrame, target: str, dim: int, radius: float, min_neighbors: int
) -> Report:
    """Split ``point_id, vec`` rows into the ``kept`` and ``quarantine`` tables and commit them together.

    A point with fewer than ``min_neighbors`` neighbors within ``radius`` is quarantined with its neighbor count; the
    rest are kept unchanged. Rows with an invalid vector are excluded from both tables. The report's table is read back
    from both: ``point_id, isolated, n_neighbors``, and the exact ``kept_diameter`` of the kept points.
    """
    store = Store(rows.sparkSession, target)
    with temporary_checkpoints():
        isolated_df = find_isolated_points(
            as_points(rows, "point_id", dim), dim, radius, min_neighbors
        )
        neighbor_counts = materialize(isolated_df.withColumnRenamed("id", "point_id"))
        flagged_df = join_lookup(
            rows.filter(is_valid_vector("vec", dim)),
            neighbor_counts,
            ["point_id"],
            "left",
        )
        inliers_df = store.replace(
            "kept", flagged_df.filter("n_neighbors IS NULL").drop("n_neighbors")
        )
        quarantined_df = store.replace(
            QUARANTINE_TABLE, flagged_df.filter("n_neighbors IS NOT NULL")
        )
        diameter = exact_diameter(as_points(inliers_df, "point_id", dim)).first()[0]
    store.commit(kept_diameter=diameter)

    all_points = inliers_df.unionByName(
        quarantined_df, allowMissingColumns=True
    ).withColumn("kept_diameter", F.lit(diameter))
    result_df = all_points.selectExpr(
        "point_id",
        "n_neighbors IS NOT NULL AS isolated",
        "n_neighbors",
        "kept_diameter",
    )

    def format_lines() -> Iterator[str]:
        yield f"Kept points: {inliers_df.count()}"
        yield f"Isolated points: {quarantined_df.count()}"
        yield f"Rows with a bad vec: {get_rejected_rows(rows, dim).count()}"
        yield f"Diameter of the kept points: {diameter}"

    return Report(result_df, format_lines)
