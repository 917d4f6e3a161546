"""Fixed-radius neighbour search in any number of dimensions: exact neighbour counts and connected components.

Points are deduplicated into weighted positions before any shuffle, and positions are assigned to pivot cells. The
triangle inequality prunes cells that cannot intersect a position's search ball. The position is replicated once per
district (group of cells) that contains a candidate cell, and compared there block by block, without a row per pair.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points, row_slices, to_matrix
from farflung.kernels.neighbors import pairs_within, sum_neighbor_weights
from farflung.kernels.pivots import Cells
from farflung.operators.points import deduplicate_positions, expand_to_duplicates
from farflung.plans.arrow import Batches, call_arrow_udf
from farflung.plans.blocks import select_members, apply_block_kernel
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.components import (
    find_local_roots,
    merge_classes,
    empty_components,
    with_root,
)
from farflung.plans.pivots import PivotIndex
from farflung.plans.tours import BlockProbe, RoutedQueries
from farflung.settings import Limit

# Below this fraction of a block, routing queries to more cells costs more than the distance computations it saves.
_MIN_CELL_FRACTION = 1 / 8
_INITIAL_MEMBER_COUNT = 16
_FLAGS_PER_DOUBLE = 8


def count_neighbors(
    points: DataFrame, radius: float, below: int | None = None
) -> DataFrame:
    """Return ``id, n_neighbors``: the number of other points within ``radius`` of each point, including duplicates.

    Each cross-cell pair is evaluated once and counted for both points. Two cells entirely within the radius of each
    other are counted without probing. If ``below`` is set, only points with fewer neighbours than that are returned.
    Each position then updates only its own count and stops early at the threshold, usually within its own block.
    """
    positions, index = _build_position_index(points, radius)
    if index is None:
        return positions.df.selectExpr("id", "weight AS n_neighbors")
    if below is None:
        routed = route_to_forward_cells(index, radius, visit_inside=False)
    else:
        routed = RoutedQueries(
            index,
            with_candidate_cells(
                _find_block_local_outliers(index, radius, below), index.cells, radius
            ),
        )
    return expand_to_duplicates(
        _count_routed_neighbors(routed, radius, math.inf if below is None else below),
        positions,
        points,
    )


def connected_components_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return ``id, group_id``: the smallest id reachable from each point through edges no longer than ``radius``.

    Components are first computed locally in each block. Only edges between these local components are emitted, and
    most comparisons between points already known to share a component are skipped.
    """
    positions, index = _build_position_index(points, radius)
    if index is None:
        return positions.df.selectExpr("id", "id AS group_id")

    def find_edges(queries: pa.Table, probes: Iterable[BlockProbe]) -> Batches:
        query_points = _points_keyed_by_root(queries)
        component_ids, inverse = np.unique(query_points.ids, return_inverse=True)
        for probe in probes:
            probe_points = Points(
                component_ids[inverse[probe.rows]], query_points.coords[probe.rows]
            )
            merged_ids, roots = spanning_forest(
                probe_points, _points_keyed_by_root(probe.residents), radius * radius
            )
            component_ids = _remap_ids(component_ids, merged_ids, roots)
            yield pa.record_batch({"a": merged_ids, "b": roots})

    rooted_index = _with_block_roots(index, radius)
    edges = (
        route_to_forward_cells(rooted_index, radius)
        .run(find_edges, "a long, b long")
        .distinct()
    )
    components = merge_classes(empty_components(points.sparkSession), edges)
    labeled = with_root(
        rooted_index.points.select("id", "root"), components, "root", "group_id"
    )
    return expand_to_duplicates(labeled.select("id", "group_id"), positions, points)


def spanning_forest(
    members: Points, others: Points, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root ids and their roots, where a root is the smallest id in a connected component.

    Edges connect ``members`` to ``others`` within the squared distance ``limit``, and points that share an id start
    out connected. Members are processed in batches of increasing size. Those already in the component that holds the
    most ``others`` are compared only with the ``others`` outside it.
    """
    ids, inverse = np.unique(
        np.concatenate([members.ids, others.ids]), return_inverse=True
    )
    roots, (left, right) = np.arange(len(ids)), np.split(inverse, [len(members)])

    def union_neighbors(rows: np.ndarray, columns: np.ndarray) -> None:
        for member_idx, other_idx in pairs_within(
            members.coords[rows], others.coords[columns], limit
        ):
            a = roots[left[rows[member_idx]]]
            b = roots[right[columns[other_idx]]]
            if (disjoint := a != b).any():
                roots[:] = _remap_ids(
                    roots, *find_local_roots(a[disjoint], b[disjoint])
                )

    pending = np.arange(len(members))
    batch_size = _INITIAL_MEMBER_COUNT
    while len(pending) and len(others):
        largest_component = np.bincount(roots[right]).argmax()
        in_largest = roots[left[pending]] == largest_component
        union_neighbors(
            pending[in_largest], np.flatnonzero(roots[right] != largest_component)
        )
        union_neighbors(pending[~in_largest][:batch_size], np.arange(len(others)))
        pending = pending[~in_largest][batch_size:]
        batch_size = 4 * batch_size
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return ids[non_roots], ids[roots[non_roots]]


def route_to_forward_cells(
    index: PivotIndex, radius: float, visit_inside: bool = True
) -> RoutedQueries:
    """Route each indexed point as a query to the candidate ``cells`` ordered at or after its ``home`` cell.

    Cross-cell pairs are found only from the earlier cell, which halves the distance computations. Cells are ordered by
    district, so this also halves the shuffle. If ``visit_inside`` is false, queries keep ``weight`` and ``inside``.
    """
    indexed_points = index.points.withColumnRenamed("cell", "home")
    districts = RoutedQueries(index, indexed_points).districts
    cell_ranks = (
        districts.district.astype(np.int64) * len(districts.cells) + districts.seat
    )
    routed = with_candidate_cells(
        indexed_points,
        index.cells,
        radius,
        visit_inside,
        indexed_points.drop("id", "vec").columns,
        cell_ranks,
    )
    return RoutedQueries(
        index, routed.drop("weight", "inside") if visit_inside else routed
    )


def with_candidate_cells(
    points: DataFrame,
    cells: Cells,
    radius: float,
    visit_inside: bool = False,
    keep: Sequence[str] = (),
    cell_ranks: np.ndarray | None = None,
) -> DataFrame:
    """Return ``id, vec, inside, cells`` for each point, plus the pass-through columns named in ``keep``.

    ``inside`` is the total weight of the cells enclosed by the point's search ball, and ``cells`` lists those that may
    intersect its boundary. If ``visit_inside`` is true, enclosed cells are listed too.

    If the points have a ``home`` cell, ``cell_ranks`` may define an ordering of the cells. Only cells ranked at or
    after the home cell are then listed, and a cell counts as enclosed only if it is for every point of the home cell.
    """

    def to_route_array(
        cell_ids: np.ndarray, probe_mask: np.ndarray, enclosed_weights: np.ndarray
    ) -> pa.Array:
        rows, cell_idx = np.divmod(np.flatnonzero(probe_mask), len(cell_ids))
        offsets = np.searchsorted(rows, np.arange(len(probe_mask) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [enclosed_weights, pa.ListArray.from_arrays(offsets, cell_ids[cell_idx])],
            ["inside", "cells"],
        )

    def route(coords: np.ndarray) -> pa.Array:
        _, lower_bounds, upper_bounds = cells.survey(coords)
        probe_mask = (lower_bounds <= radius) & ((upper_bounds > radius) | visit_inside)
        return to_route_array(
            cells.pivots.ids, probe_mask, (upper_bounds <= radius) @ cells.weights
        )

    def route_from_cell(home_idx: int, coords: np.ndarray) -> Iterator[pa.Array]:
        is_forward = cell_ranks >= cell_ranks[home_idx]
        is_enclosed = cells.enclosed(home_idx, radius)
        forward_cells = cells[is_forward]
        needs_probe = ~is_enclosed[is_forward] | visit_inside
        enclosed_weight = is_enclosed @ cells.weights
        for rows in row_slices(
            len(coords), len(forward_cells.pivots) // _FLAGS_PER_DOUBLE
        ):
            may_intersect = forward_cells.touched(
                coords[rows], cells.pivots.coords[home_idx], radius
            )
            for probe_mask in (
                may_intersect[chunk] & needs_probe
                for chunk in row_slices(*may_intersect.shape)
            ):
                yield to_route_array(
                    forward_cells.pivots.ids,
                    probe_mask,
                    np.full(len(probe_mask), enclosed_weight),
                )

    def route_batch(vec: pa.Array, home: pa.Array | None = None) -> pa.Array:
        coords = to_matrix(vec)
        if home is None:
            return pa.concat_arrays(
                [
                    route(coords[rows])
                    for rows in row_slices(len(coords), len(cells.pivots))
                ]
            )
        home_indices = np.searchsorted(cells.pivots.ids, home.to_numpy())
        run_starts = np.flatnonzero(np.diff(home_indices, prepend=-1))
        runs = zip(home_indices[run_starts], np.split(coords, run_starts[1:]))
        return pa.concat_arrays(
            [chunk for run in runs for chunk in route_from_cell(*run)]
        )

    columns = ["vec"] if cell_ranks is None else ["vec", "home"]
    routes = call_arrow_udf(
        route_batch, "struct<inside: long, cells: array<int>>", *columns, filtered=True
    )
    return points.withColumn("route", routes).select("id", "vec", *keep, "route.*")


def validate_radius(radius: float) -> None:
    """Refuse a radius that squared distances cannot be compared with."""
    if not 0 <= radius < 1e150:
        raise ValueError(
            f"radius must not be negative and must have a finite square, got {radius}"
        )


def build_radius_index(positions: Materialized) -> PivotIndex:
    """Build a pivot index with a cell count suited to radius search. Requires at least one position."""
    max_cells = math.ceil(
        positions.rows / (_MIN_CELL_FRACTION * Limit.BLOCK_ROWS.of(positions.df))
    )
    return PivotIndex.of(positions, min(math.isqrt(positions.rows), max_cells))


def _find_block_local_outliers(
    index: PivotIndex, radius: float, below: int
) -> DataFrame:
    """Return the positions with fewer than ``below`` neighbours in their own block. Requires no shuffle."""

    def find_outlier_indices(block: Points, weights: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            sum_neighbor_weights(
                block.coords, block.coords, weights, radius * radius, below + 1
            )
            <= below
        )

    outliers = index.blocks.df.select(
        select_members(find_outlier_indices, "others", "others.weight").alias("kept")
    )
    return materialize(outliers.select(F.inline("kept"))).df


def _count_routed_neighbors(
    routed: RoutedQueries, radius: float, below: float
) -> DataFrame:
    """Return ``id, n_neighbors`` for the routed index positions that have fewer than ``below`` neighbours.

    When queries have a ``home`` cell, cross-cell pairs are probed in one direction only, so both sides are counted
    in the same probe.
    """

    def compute_partial_counts(
        queries: pa.Table, probes: Iterable[BlockProbe]
    ) -> Batches:
        query_points = Points.of(queries)
        query_counts = np.zeros(len(queries), np.int64)
        home_cells = (
            queries["home"].to_numpy() if "home" in queries.column_names else None
        )
        for probe in probes:
            rows = probe.rows[query_counts[probe.rows] <= below]
            block_points = Points.of(probe.residents)
            block_weights = probe.residents["weight"].to_numpy()
            if home_cells is not None:
                rows, cross_cell_rows = (
                    rows[home_cells[rows] == probe.cell],
                    rows[home_cells[rows] != probe.cell],
                )
                query_weights = queries["weight"].to_numpy()[cross_cell_rows]
                block_counts = np.zeros(len(block_points), np.int64)
                for query_idx, neighbor_idx in pairs_within(
                    query_points.coords[cross_cell_rows],
                    block_points.coords,
                    radius * radius,
                ):
                    np.add.at(
                        query_counts,
                        cross_cell_rows[query_idx],
                        block_weights[neighbor_idx],
                    )
                    np.add.at(block_counts, neighbor_idx, query_weights[query_idx])
                yield pa.record_batch(
                    {
                        "id": block_points.ids[block_counts > 0],
                        "n": block_counts[block_counts > 0],
                    }
                )
            query_counts[rows] += sum_neighbor_weights(
                query_points.coords[rows],
                block_points.coords,
                block_weights,
                radius * radius,
                below + 1,
            )
        yield pa.record_batch(
            {
                "id": query_points.ids[query_counts > 0],
                "n": query_counts[query_counts > 0],
            }
        )

    # Subtract 1 because each position counted itself, either in a probe or in the weight of an enclosed cell.
    partial_counts = routed.run(compute_partial_counts, "id long, n long").union(
        routed.visitors.df.selectExpr("id", "inside - 1")
    )
    return (
        partial_counts.groupBy("id")
        .agg(F.sum("n").alias("n_neighbors"))
        .filter(F.col("n_neighbors") < below)
    )


def _with_block_roots(index: PivotIndex, radius: float) -> PivotIndex:
    """Add a ``root`` to each indexed point: the smallest id in its block-local connected component."""

    def find_roots(block: Points) -> np.ndarray:
        return _remap_ids(block.ids, *spanning_forest(block, block, radius * radius))

    blocks_with_roots = index.blocks.df.withColumn(
        "roots", apply_block_kernel(find_roots, "array<long>", "others")
    )
    rooted_points = F.zip_with(
        "others", "roots", lambda point, root: point.withField("root", root)
    )
    return replace(
        index,
        blocks=materialize(
            blocks_with_roots.withColumn("others", rooted_points).drop("roots")
        ),
    )


def _points_keyed_by_root(points: pa.Table) -> Points:
    return Points(points["root"].to_numpy(), Points.of(points).coords)


def _remap_ids(ids: np.ndarray, old_ids: np.ndarray, new_ids: np.ndarray) -> np.ndarray:
    """Replace each id found in ``old_ids`` with its match in ``new_ids``. ``old_ids`` must be sorted ascending."""
    if not len(old_ids):
        return ids
    indices = np.searchsorted(old_ids, ids).clip(max=len(old_ids) - 1)
    return np.where(old_ids[indices] == ids, new_ids[indices], ids)


def _build_position_index(
    points: DataFrame, radius: float
) -> tuple[Materialized, PivotIndex | None]:
    """Deduplicate points into weighted positions and index them. The index is ``None`` for empty input."""
    validate_radius(radius)
    positions = deduplicate_positions(points)
    return positions, build_radius_index(positions) if positions.rows else None
