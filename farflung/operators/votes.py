"""k-nearest-neighbour classification by plurality vote, for imputing missing labels and detecting wrong ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.operators.search import TARGET_RECALL, nearest_neighbors
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import join_lookup


def neighbor_votes(
    points: DataFrame, k: int, label: str = "label", recall: float = TARGET_RECALL
) -> DataFrame:
    """Return ``id, label, voted_label, n_votes, own_votes, n_voters, suspect`` for every point.

    Each point's ``k`` nearest labelled neighbours vote, or all of them if there are fewer. Neighbours come from an
    inverted file (IVF) index at the given ``recall``, where 1 means exact search. Ties are broken by the nearest
    voter. No point votes for itself, so the fraction of labels matching ``voted_label`` is a leave-one-out accuracy.

    A label is ``suspect`` if it gets no votes while another label gets more than half. Unlabelled points are never
    suspect, and points without labelled neighbours have a null ``voted_label``.
    """
    queries = points.select("id", "vec", F.col(label).alias("label"))
    labeled_points = queries.dropna(subset="label")
    neighbors = materialize(
        nearest_neighbors(queries, labeled_points, k, recall, others_only=True).drop(
            "dist"
        )
    ).df
    neighbor_labels = materialize(
        labeled_points.selectExpr("id AS neighbor_id", "label AS vote")
    )
    # Repartition by id so that both aggregations and the following join share one shuffle.
    grouped_votes = (
        join_lookup(neighbors, neighbor_labels, ["neighbor_id"])
        .repartition("id")
        .groupBy("id", "vote")
    )
    vote_counts = grouped_votes.agg(
        F.count("*").alias("n"), F.min("neighbor_rank").alias("nearest")
    )
    predictions = vote_counts.groupBy("id").agg(
        F.expr("max_by(vote, struct(n, -nearest)) AS voted_label"),
        F.expr("max(n) AS n_votes"),
        F.expr("sum(n) AS n_voters"),
        F.expr("map_from_entries(collect_list(struct(vote, n))) AS votes"),
    )
    classified = queries.join(predictions.hint("merge"), "id", "left").selectExpr(
        "id",
        "label",
        "voted_label",
        "n_votes",
        "try_element_at(votes, label) AS own_votes",
        "n_voters",
    )
    is_suspect = F.expr(
        "label IS NOT NULL AND own_votes = 0 AND 2 * n_votes > n_voters"
    )
    return classified.fillna(0, ["n_votes", "own_votes", "n_voters"]).withColumn(
        "suspect", is_suspect
    )
