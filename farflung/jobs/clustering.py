"""Resumable k-center clustering of a point table into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions.vectors import is_valid_vector
from farflung.jobs.report import Report
from farflung.kernels.arrays import Points
from farflung.operators.kcenter import Centers, traverse_until, traverse
from farflung.operators.points import as_points, get_rejected_rows
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.settings import validate_positive
from farflung.sources.ingest import QUARANTINE_TABLE
from farflung.sources.store import Store


def run(rows: DataFrame, target: str, k: int, dim: int) -> Report:
    """Cluster ``point_id, vec`` rows and commit the ``centers``, ``memberships`` and ``quarantine`` tables together.

    The report's table is the stored ``point_id, center_id, center_rank, dist``. The centers found so far are saved
    before every scan, and the full set before the memberships are written. A later run on the same input resumes from
    the saved centers, even with a different ``k``; a run on different input starts from scratch.
    """
    validate_positive(k=k, dim=dim)
    spark, store = rows.sparkSession, Store(rows.sparkSession, target)
    n_rows, n_rejected, checksum = rows.agg(
        F.count(F.lit(1)),
        F.count_if(~is_valid_vector("vec", dim)),
        F.bit_xor(F.xxhash64("point_id", "vec")),
    ).first()
    fingerprint = [dim, n_rows, checksum]
    previous_centers = (
        _load_centers(store) if store.notes.get("input") == fingerprint else Centers()
    )
    n_saved = len(previous_centers)

    def save_progress(centers: Centers) -> None:
        nonlocal n_saved
        if len(centers) > max(n_saved, 1):
            store.replace("progress", centers.to_frame(spark))
            store.commit(input=fingerprint, resume_from="progress")
            n_saved = len(centers)

    points, centers = as_points(rows, "point_id", dim), Centers.of(
        previous_centers.points[:k]
    )
    if len(centers) < k:
        with temporary_checkpoints():
            centers = traverse_until(
                traverse(points, start=centers, before_scan=save_progress),
                lambda selected: len(selected) >= k,
            )
        save_progress(centers)

    store.replace(QUARANTINE_TABLE, get_rejected_rows(rows, dim))
    store.replace("centers", centers.to_frame(spark))
    assignments = centers.assign(points).select(
        F.col("id").alias("point_id"), "center_id", "center_rank", "dist"
    )
    memberships = store.replace("memberships", assignments)
    store.commit(input=fingerprint, resume_from="centers")
    lines = [
        f"Points: {n_rows - n_rejected}",
        f"Rows with a bad vec: {n_rejected}",
        f"Centers: {len(centers)}, of which {min(len(previous_centers), k)} from an earlier run",
    ]
    return Report(memberships, lambda: lines)


def _load_centers(store: Store) -> Centers:
    return Centers.of(
        Points.of(
            store.read(store.notes["resume_from"]).toArrow().sort_by("center_rank")
        )
    )
