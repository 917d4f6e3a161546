"""Diverse subset selection from a stored coreset with multiple delegates per center."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.jobs.report import Report
from farflung.operators.coresets import build_delegate_coreset
from farflung.operators.diversity import greedy_diverse
from farflung.operators.points import as_points
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.settings import validate_positive
from farflung.sources.store import Store


def run(
    rows: DataFrame,
    target: str,
    k: int,
    buckets: int,
    dim: int,
    centers: int | None = None,
) -> Report:
    """Store the ``coreset`` of ``point_id, vec`` rows, including vectors, together with ``k`` diverse ``picks``.

    The report's table has one row per coreset point: ``point_id, center_id``, its ``pick_no`` if it was selected, and
    the ``avg_distance`` of the selected points. Rows with an invalid vector are dropped. Nothing is committed unless
    exactly ``k`` distinct points are selected, or all coreset points if there are fewer than ``k``.
    """
    validate_positive(k=k, dim=dim)
    store = Store(rows.sparkSession, target)
    with temporary_checkpoints():
        delegates = build_delegate_coreset(
            as_points(rows, "point_id", dim), k, buckets, centers=centers
        )
        coreset = store.replace(
            "coreset", delegates.withColumnRenamed("id", "point_id")
        )
        coreset_size = coreset.count()
        selected_df = greedy_diverse(
            as_points(coreset, "point_id"), k, at_most=coreset_size
        )
        picks = store.replace("picks", selected_df.withColumnRenamed("id", "point_id"))
    n_picks, n_distinct, avg_distance = picks.agg(
        F.count("*"), F.count_distinct("point_id"), F.max("avg_distance")
    ).first()
    if not n_picks == n_distinct == min(k, coreset_size):
        raise RuntimeError(
            f"expected {min(k, coreset_size)} different picks, got {n_distinct} in {n_picks} rows"
        )
    store.commit(avg_distance=avg_distance)

    coreset_with_picks = coreset.join(
        F.broadcast(picks.select("point_id", "pick_no")), "point_id", "left"
    )
    result_df = coreset_with_picks.select(
        "point_id",
        "center_id",
        "pick_no",
        F.lit(avg_distance).cast("double").alias("avg_distance"),
    )
    return Report(
        result_df,
        lambda: [
            f"Coreset points: {coreset_size}",
            f"Picks: {n_picks}",
            f"Average distance: {avg_distance}",
        ],
    )
