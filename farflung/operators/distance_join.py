"""Distance joins in any number of dimensions: all pairs within a radius, in one table or across two.

Points are first deduplicated by position, so duplicates never cause a quadratic blowup. Positions are indexed by
pivot, and each point is shuffled once to every group of cells that its search radius can overlap. When two blocks are
compared, pairs are emitted in batches, so task memory does not grow with the number of matches.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farflung.kernels.arrays import Points
from farflung.kernels.distances import squared
from farflung.kernels.neighbors import pairs_within
from farflung.operators.points import deduplicate_positions
from farflung.operators.vicinity import (
    build_radius_index,
    route_to_forward_cells,
    validate_radius,
    with_candidate_cells,
)
from farflung.plans.arrow import Batches
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import join_lookup
from farflung.plans.tours import BlockProbe, RoutedQueries

_MATCH_SCHEMA = "id long, neighbor_id long, dist double, copies long"


def find_close_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return each pair of distinct positions within ``radius`` once, as ``id_a, id_b, dist, is_copy``.

    A position is identified by the smallest id of its points, and the smaller id of a pair comes first. Each duplicate
    point appears once, as the ``id_b`` of a row with ``is_copy`` set, so all point pairs can be derived.
    """
    validate_radius(radius)
    positions = deduplicate_positions(points)
    duplicated_positions = materialize(
        positions.df.withColumnRenamed("id", "id_a"), where="weight > 1"
    )
    duplicates = join_lookup(
        points.select("id", "vec"), duplicated_positions, ["vec"], weight="weight"
    ).filter("id != id_a")
    duplicate_pairs = duplicates.selectExpr(
        "id_a", "id AS id_b", "0d AS dist", "true AS is_copy"
    )
    if not positions.rows:
        return duplicate_pairs
    matches = _match_within_radius(
        route_to_forward_cells(build_radius_index(positions), radius), radius
    )
    return duplicate_pairs.union(
        matches.selectExpr(
            "least(id, neighbor_id)", "greatest(id, neighbor_id)", "dist", "false"
        )
    )


def range_search(queries: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """Return ``id, neighbor_id, dist, copies`` for every target position within ``radius`` of each query.

    ``neighbor_id`` is the smallest target id at the position, and ``copies`` is the number of targets there. Queries
    without a match are omitted.
    """
    validate_radius(radius)
    positions = deduplicate_positions(targets)
    if not positions.rows:
        return queries.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    index = build_radius_index(positions)
    return _match_within_radius(
        RoutedQueries(
            index,
            with_candidate_cells(queries, index.cells, radius, visit_inside=True).drop(
                "inside"
            ),
        ),
        radius,
    )


def _match_within_radius(routed_queries: RoutedQueries, radius: float) -> DataFrame:
    """Match queries to indexed points within ``radius``. In its ``home`` cell, if any, a query matches only larger ids."""

    def match(queries: pa.Table, probes: Iterable[BlockProbe]) -> Batches:
        query_points = Points.of(queries)
        home_cells = (
            queries["home"].to_numpy() if "home" in queries.column_names else None
        )
        for probe in probes:
            left = query_points[probe.rows]
            right = Points.of(probe.residents)
            weights = probe.residents["weight"].to_numpy()
            for a, b in pairs_within(left.coords, right.coords, radius * radius):
                if home_cells is not None:
                    dedup_mask = (home_cells[probe.rows[a]] != probe.cell) | (
                        left.ids[a] < right.ids[b]
                    )
                    a, b = a[dedup_mask], b[dedup_mask]
                if len(a):
                    dist = np.sqrt(squared(left.coords[a], right.coords[b]))
                    pairs = {
                        "id": left.ids[a],
                        "neighbor_id": right.ids[b],
                        "dist": dist,
                        "copies": weights[b],
                    }
                    yield pa.record_batch(pairs)

    return routed_queries.run(match, _MATCH_SCHEMA)
