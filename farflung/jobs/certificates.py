"""Diverse subset selection, per table or per group, with a certified upper bound on the optimal score."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.jobs.report import Report
from farflung.operators.certificates import select_certified_subset
from farflung.operators.coresets import Quota
from farflung.operators.points import as_points
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.sources.store import Store


def run(
    df: DataFrame,
    output_path: str,
    k: int,
    dim: int,
    keys: Sequence[str] = (),
    quota: Quota | None = None,
) -> Report:
    """Select ``k`` diverse ``point_id, vec`` rows per group and write them to the ``picks`` table.

    The report contains the stored ``keys, pick_no, point_id, vec, avg_distance, upper_bound``. Rows with an invalid
    ``vec`` are dropped.
    """
    store = Store(df.sparkSession, output_path)
    points_df = as_points(
        df,
        "point_id",
        dim,
        keep=list(dict.fromkeys([*keys, quota.column] if quota else keys)),
    )
    with temporary_checkpoints():
        selected_df = store.replace(
            "picks",
            select_certified_subset(points_df, k, keys, quota).withColumnRenamed(
                "id", "point_id"
            ),
        )
    store.commit()

    def format_report() -> Iterator[str]:
        min_ratio_expr = F.min(F.try_divide("avg_distance", "upper_bound"))
        n_selected, n_groups, min_ratio = selected_df.agg(
            F.count("*"), F.expr("count_if(pick_no = 1)"), min_ratio_expr
        ).first()
        yield f"Groups: {n_groups}"
        yield f"Picks: {n_selected}"
        yield f"Proven share of the best average distance: {min_ratio}"

    return Report(selected_df, format_report)
