"""DBSCAN clustering: clusters of any shape, found as connected dense regions of a point table (Ester et al., 1996).

On a grid, all core points in a cell are neighbors, so clusters are connected components of cells rather than points.
Most edges are found by comparing a few extreme points of two cells. A full comparison is only needed for cells that
are close enough to connect and are not already in the same component. When there are too many dimensions for a grid,
blocks around pivots are linked by spanning forests. Neighbor lists are never materialized, however dense the data is.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.functions.grids import MAX_GRID_DIM
from farflung.functions.vectors import squared_distance
from farflung.kernels.arrays import Points
from farflung.kernels.distances import find_best_matches
from farflung.operators.isolation import NeighborGrid, find_isolated_points
from farflung.operators.neighbors import assign_to_centers
from farflung.operators.vicinity import connected_components_within_radius
from farflung.plans.blocks import pack, apply_block_kernel, tiles
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.components import merge_classes, empty_components, with_root
from farflung.plans.joins import join_lookup, broadcast_if_small


def density_clusters(
    points: DataFrame, dim: int, radius: float, min_neighbors: int
) -> DataFrame:
    """Return ``id, vec, is_core, cluster_id`` for every point; ``cluster_id`` is null for noise.

    A point is core if at least ``min_neighbors`` other points, including duplicates, lie within ``radius``. Core points
    share a cluster if a chain of neighboring core points connects them, and their smallest id is the cluster id. A
    non-core point takes the cluster of its nearest core neighbor (ties go to the smaller id), or is noise without one.
    """
    isolated = materialize(find_isolated_points(points, dim, radius, min_neighbors))
    classified = materialize(
        join_lookup(points.select("id", "vec"), isolated, ["id"], "left")
    ).df
    core = classified.filter("n_neighbors IS NULL").drop("n_neighbors")
    non_core = classified.filter("n_neighbors IS NOT NULL")
    border_candidates = non_core.filter("n_neighbors > 0").drop("n_neighbors")
    if dim > MAX_GRID_DIM:
        labeled_core, border_labels = _cluster_with_pivots(
            core, border_candidates, radius
        )
    else:
        labeled_core, border_labels = _cluster_with_grid(
            core, border_candidates, NeighborGrid(dim, radius)
        )
    labeled_non_core = non_core.join(
        border_labels.hint("merge"), "id", "left"
    ).selectExpr("id", "vec", "false AS is_core", "cluster_id")
    return labeled_core.selectExpr("id", "vec", "true AS is_core", "cluster_id").union(
        labeled_non_core
    )


def _cluster_with_grid(
    core: DataFrame, non_core: DataFrame, grid: NeighborGrid
) -> tuple[DataFrame, DataFrame]:
    """Return the core points with their ``cluster_id``, and ``id, cluster_id`` of the border points."""
    indexed_core = grid.filed(core)
    labeled_core = join_lookup(
        indexed_core,
        _cluster_core_cells(indexed_core, grid),
        ["cell"],
        weight="n_points",
    )
    nearest_cluster = F.min(
        F.struct(squared_distance("origin", "vec", grid.dim), "id", "cluster_id")
    )["cluster_id"]
    core_neighbors = grid.neighbors(labeled_core, grid.filed(non_core))
    return labeled_core, core_neighbors.groupBy(F.col("visitor").alias("id")).agg(
        nearest_cluster.alias("cluster_id")
    )


def _cluster_with_pivots(
    core: DataFrame, non_core: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Return the same result as :func:`_cluster_with_grid`, for any number of dimensions."""
    clusters = materialize(
        connected_components_within_radius(core, radius).toDF("center_id", "cluster_id")
    )
    nearest = assign_to_centers(non_core, core).select("id", "center_id", "squared")
    border_labels = join_lookup(
        materialize(nearest).df.filter(F.col("squared") <= radius * radius),
        clusters,
        ["center_id"],
    )
    labeled_core = core.join(
        broadcast_if_small(clusters), F.col("id") == F.col("center_id")
    )
    return labeled_core, border_labels.select("id", "cluster_id")


def _cluster_core_cells(core: DataFrame, grid: NeighborGrid) -> Materialized:
    """Return ``cell, n_points, cluster_id`` for cells with core points. A cell's ``node`` is its smallest point id."""
    axes = [F.col("vec")[axis] for axis in range(grid.dim)]
    probes = F.array(
        *(
            agg_fn(F.struct(axis, "vec"))["vec"]
            for agg_fn in (F.min, F.max)
            for axis in axes
        )
    )
    agg_exprs = (
        F.min("id"),
        F.count("*"),
        probes,
        F.array(*map(F.min, axes)),
        F.array(*map(F.max, axes)),
    )
    cells = materialize(
        core.groupBy("cell")
        .agg(*agg_exprs)
        .toDF("cell", "node", "n_points", "scouts", "low", "high")
    ).df

    forward_cell = F.explode(
        F.filter(grid.in_reach(), lambda other: other > F.col("cell"))
    )
    left = cells.select(F.struct("*").alias("one"), forward_cell.alias("cell"))
    joined = left.join(
        cells.select(F.struct("*").alias("other"), "cell").hint("merge"), "cell"
    )
    candidates = joined.filter(
        _squared_box_distance("one.low", "one.high", "other", grid.dim)
        <= grid.radius * grid.radius
    )
    boxes = (F.col(side).dropFields("scouts").alias(side) for side in ("one", "other"))
    node_ids = F.col("one.node").alias("a"), F.col("other.node").alias("b")
    pairs = materialize(
        candidates.withColumn("sure", _any_probes_within_radius(grid)).select(
            *node_ids, *boxes, "sure"
        )
    ).df
    components = merge_classes(
        empty_components(core.sparkSession), pairs.filter("sure").select("a", "b")
    )

    with_roots = with_root(
        with_root(pairs.filter("NOT sure"), components, "a", "root_a"),
        components,
        "b",
        "root_b",
    )
    disconnected = with_roots.filter("root_a != root_b")
    unresolved_pairs = materialize(
        disconnected.selectExpr(
            "a", "b", "stack(2, one.cell, other, other.cell, one) AS (cell, box)"
        )
    )
    if unresolved_pairs.rows:
        components = merge_classes(
            components, _find_connected_cells(core, unresolved_pairs, grid)
        )
    return materialize(
        with_root(cells, components, "node", "cluster_id").select(
            "cell", "n_points", "cluster_id"
        )
    )


def _find_connected_cells(
    core: DataFrame, unresolved_pairs: Materialized, grid: NeighborGrid
) -> DataFrame:
    """Return cell pairs ``a, b`` with neighboring points, comparing only positions near the other cell's ``box``."""
    sq_radius = grid.radius * grid.radius

    def has_neighbor_pair(
        members: Points,
        sides: np.ndarray,
        others: Points | None,
        other_sides: np.ndarray | None,
    ) -> bool:
        if others is not None:
            members = members + others
            sides = np.concatenate([sides, other_sides])
        return bool(
            0 < sides.sum() < len(sides)
            and find_best_matches(members[sides], members[~sides])[1].min() <= sq_radius
        )

    candidates = join_lookup(core, unresolved_pairs, ["cell"]).filter(
        _squared_box_distance("vec", "vec", "box", grid.dim) <= sq_radius
    )
    grouped = candidates.groupBy("a", "b", "vec", F.expr("box.node = a AS side"))
    positions = materialize(grouped.agg(F.min("id").alias("id")))
    tiled = tiles(pack(positions.df, ["a", "b"], at_most=positions.rows))
    return tiled.filter(
        apply_block_kernel(
            has_neighbor_pair,
            "boolean",
            "members",
            "members.side",
            "others",
            "others.side",
        )
    ).select("a", "b")


def _squared_box_distance(low: str, high: str, box: str, dim: int) -> Column:
    """Return the squared distance between the bounding box from ``low`` to ``high`` and ``box``."""
    gaps = (
        f"greatest({low}[{i}] - {box}.high[{i}], {box}.low[{i}] - {high}[{i}], 0)"
        for i in range(dim)
    )
    return F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))


def _any_probes_within_radius(grid: NeighborGrid) -> Column:
    def is_within_radius(p: Column, q: Column) -> Column:
        return (
            sum(F.pow(p[axis] - q[axis], 2) for axis in range(grid.dim))
            <= grid.radius * grid.radius
        )

    return F.exists(
        "one.scouts",
        lambda p: F.exists("other.scouts", lambda q: is_within_radius(p, q)),
    )
