"""Density-based clustering of a point table, with no preset number of clusters."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.jobs.report import Report
from farflung.operators.density import density_clusters
from farflung.operators.diameter import farthest_pair
from farflung.operators.points import as_points, describe_groups
from farflung.plans.checkpoints import materialize, temporary_checkpoints
from farflung.plans.joins import join_lookup
from farflung.sources.store import Store


def run(
    rows: DataFrame, target: str, dim: int, radius: float, min_neighbors: int
) -> Report:
    """Cluster ``point_id, vec`` rows by density and commit the ``clusters`` and ``memberships`` tables together.

    The report's table is the stored ``point_id, is_core, cluster_id, cluster_size, cluster_diameter``. The diameter is
    exact, and the last three columns are null for noise points. Rows with an invalid vector are dropped.
    """
    store = Store(rows.sparkSession, target)
    key_cols = ["cluster_id"]
    with temporary_checkpoints():
        assignments_df = density_clusters(
            as_points(rows, "point_id", dim), dim, radius, min_neighbors
        )
        assignments = materialize(
            assignments_df, core=F.count_if("is_core"), clustered=F.count("cluster_id")
        )
        clustered_df = assignments.df.filter("cluster_id IS NOT NULL")
        noise_df = assignments.df.filter("cluster_id IS NULL")
        sizes, shape = describe_groups(clustered_df, key_cols)
        cluster_stats = sizes.join(
            farthest_pair(clustered_df, key_cols, shape=shape).hint("merge"), key_cols
        )
        clusters = materialize(
            cluster_stats.selectExpr(
                *key_cols, "n_points AS cluster_size", "dist AS cluster_diameter"
            )
        )
        enriched_df = join_lookup(
            clustered_df, clusters, key_cols, weight="cluster_size"
        )
        all_points = enriched_df.unionByName(
            noise_df, allowMissingColumns=True
        ).withColumnRenamed("id", "point_id")
        store.replace("clusters", clusters.df)
        memberships = store.replace(
            "memberships",
            all_points.select("point_id", "is_core", *clusters.df.columns),
        )
    store.commit()

    def format_lines() -> Iterator[str]:
        yield f"Clusters: {clusters.rows}"
        yield f"Core points: {assignments.metrics['core']}"
        yield f"Border points: {assignments.metrics['clustered'] - assignments.metrics['core']}"
        yield f"Noise: {assignments.rows - assignments.metrics['clustered']}"

    return Report(memberships, format_lines)
