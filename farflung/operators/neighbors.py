"""Exact search for each point's nearest center, nearest neighbor or farthest neighbor."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.functions.keys import random_fraction
from farflung.kernels.arrays import Points, to_matrix
from farflung.kernels.boxes import BoxedTargets
from farflung.kernels.cells import (
    cells_within,
    median_splits,
    squared_distance_to_boundary,
)
from farflung.kernels.distances import find_best_matches
from farflung.kernels.neighbors import FiledTargets
from farflung.kernels.pivots import optimal_cell_count
from farflung.kernels.selection import limit_duplicates
from farflung.operators.points import describe_points, local_if_small, to_frame
from farflung.operators.pruning import find_hull_candidates
from farflung.operators.search import contenders, probe_index
from farflung.plans.arrow import call_arrow_udf
from farflung.plans.blocks import (
    elements_at,
    select_members,
    cross_join_blocks,
    pack,
    apply_block_kernel,
)
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.plans.pivots import PivotIndex
from farflung.settings import Limit, get_shuffle_partitions

_SAMPLES_PER_CELL = 48
_LEVELS_PER_PASS = 7
# At 12 bytes per split, this keeps the k-d tree sent to every task within 48 MB.
_MAX_LEVELS = 22
# Above this dimension, axis-aligned splits prune poorly, so pivot-based partitioning is used instead.
_MAX_SPLIT_DIM = 8
# Above this dimension, a query has to visit too many k-d tree nodes.
_MAX_BOX_DIM = 3
# Below this many targets, brute-force search is faster than building an index.
_MIN_TARGETS_TO_INDEX = 2048
_TARGET_SELECT_EXPRS = ("block AS part", "n_blocks = 1 AS whole", "members AS others")


def assign_to_centers(points: DataFrame, centers: DataFrame | Points) -> DataFrame:
    """Add ``center_id, squared, dist`` for the nearest of ``centers`` (``id, vec``). Empty if there are no centers.

    Center ids are integers or strings; collected centers must be sorted by id. Centers within the broadcast limit
    are broadcast to avoid shuffling the points, indexed as a k-d tree or an inverted file if there are many of them.
    Centers that exceed the limit are matched with :func:`nearest_join`.
    """
    if isinstance(centers, DataFrame):
        centers = local_if_small(centers)
    elif centers.coords.nbytes > Limit.BROADCAST_BYTES.of(points):
        centers = to_frame(points.sparkSession, centers)
    if isinstance(centers, Points):
        matched = _match_locally(points, centers)
    else:
        matched = points.join(nearest_join(points, centers), "id")
    return matched.withColumnRenamed("partner_id", "center_id").withColumn(
        "dist", F.sqrt("squared")
    )


def farthest_from_centers(assigned: DataFrame, n: int) -> DataFrame:
    """Return ``far_rank, id, center_id, dist`` for the top ``n`` rows of :func:`assign_to_centers` by distance."""
    top_n = assigned.orderBy(F.desc("squared"), "id").limit(n)
    collected = top_n.selectExpr(
        "sort_array(collect_list(struct(-squared, id, center_id, dist))) AS points"
    )
    ranked = collected.select(F.posexplode("points").alias("place", "point"))
    return ranked.select(
        (F.col("place") + 1).alias("far_rank"),
        "point.id",
        "point.center_id",
        "point.dist",
    )


def nearest_labels(points: DataFrame, label: str = "label") -> DataFrame:
    """Return ``id, neighbor_id, label, dist`` of the nearest labelled point for each point with a null label.

    Every labelled point is treated as a center. The result is empty if no point has a label.
    """
    labelled = points.dropna(subset=label)
    assigned = assign_to_centers(
        points.filter(F.col(label).isNull()).select("id", "vec"), labelled
    )
    matched = materialize(
        assigned.selectExpr("id", "center_id AS neighbor_id", "dist")
    ).df
    labels = materialize(labelled.select(F.col("id").alias("neighbor_id"), label))
    return join_lookup(matched, labels, ["neighbor_id"]).select(
        "id", "neighbor_id", label, "dist"
    )


def find_nearest_neighbors(points: DataFrame) -> DataFrame:
    """Return ``id, partner_id, dist`` of each point's nearest neighbor. Empty if there are fewer than two points."""
    return nearest_join(points, points, others_only=True).select(
        "id", "partner_id", F.sqrt("squared").alias("dist")
    )


def find_farthest_neighbors(points: DataFrame) -> DataFrame:
    """Return ``id, partner_id, dist`` of each point's farthest neighbor. Empty if there are fewer than two points.

    Only convex hull candidates can be a farthest neighbor. In 2D there are few of them, so they are broadcast. If
    they exceed the broadcast limit, point blocks are cross joined with candidate blocks, which requires a shuffle.
    """
    points = points.select("id", "vec")
    hull = materialize(
        find_hull_candidates(points, [], extent=describe_points(points).extent)
    )
    if hull.fits_broadcast:
        matched = _match_locally(
            points,
            Points.of(hull.df.toArrow().sort_by("id")),
            farthest=True,
            others_only=True,
        )
    else:
        block_pairs = cross_join_blocks(
            pack(points, []).df, "block", pack(hull.df, [], at_most=hull.rows)
        )
        matched = _select_best_match(
            _match_blocks(block_pairs, farthest=True, others_only=True), farthest=True
        )
    return matched.select("id", "partner_id", F.sqrt("squared").alias("dist"))


def nearest_join(
    queries: DataFrame, targets: DataFrame, others_only: bool = False
) -> DataFrame:
    """Return ``id, partner_id, squared`` of each query's nearest target. Both tables may be large.

    Median splits partition the space into cells of about half a block of targets, balancing the work across dense
    and sparse regions. Each query searches its own cell first. Only if a closer target could lie across a split does
    it probe the cells within that distance, where it is compared with the targets near the boundary. Duplicates of a
    target beyond the second can never be the best match and are dropped. In high dimensions the cells come from an
    inverted file index, which follows the clusters of the targets.

    In low dimensions, passing the same DataFrame as ``queries`` and ``targets`` requires only one full shuffle.
    """
    is_self_join = queries is targets
    if is_self_join:
        stored = materialize(
            targets.select("id", "vec"), dim=F.expr("coalesce(max(size(vec)), 0)")
        )
    else:
        stored = contenders(targets, 1)
    if stored.metrics["dim"] > _MAX_SPLIT_DIM:
        deduped = contenders(stored.df, 1) if is_self_join else stored
        matches = probe_index(
            PivotIndex.of(deduped, optimal_cell_count(deduped.rows)),
            queries,
            1,
            None,
            others_only,
        )
        return matches.selectExpr("id", "neighbor_id AS partner_id", "squared")
    axes, values = _build_kd_splits(stored)

    def find_cells_in_range(vec: pa.Array, radius_sq: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            *cells_within(axes, values, to_matrix(vec), radius_sq.to_numpy())
        )

    if is_self_join:
        pairs, cells = _self_join_blocks(stored, axes, values)
    else:
        pairs, cells = _join_target_blocks(
            pack(_assign_cells(queries, axes, values), ["cell"]).df,
            stored,
            axes,
            values,
        )
    initial = _match_blocks(pairs, others_only=others_only, keep=["cell", "whole"])
    radius_sq = F.coalesce("squared", F.lit(math.inf))
    cells_in_range = call_arrow_udf(find_cells_in_range, "array<int>", "vec", radius_sq)
    unvisited = F.array_remove(
        cells_in_range, F.when(F.col("whole"), F.col("cell")).otherwise(0)
    ).alias("unseen")
    initial = materialize(
        initial.select("id", "vec", "partner_id", "squared", unvisited),
        visits=F.sum(F.size("unseen")),
    )

    probes = initial.df.select(
        "id", "vec", radius_sq.alias("reach"), F.explode("unseen").alias("cell")
    )
    probe_blocks = materialize(
        pack(probes, ["cell"], at_most=initial.metrics["visits"] or 0).df
    )
    probe_matches = _match_blocks(
        _join_boundary_targets(probe_blocks, cells, axes, values),
        others_only=others_only,
    )
    candidates = probe_matches.filter("squared <= reach").drop("reach")
    unresolved = (
        initial.df.filter(F.size("unseen") > 0).drop("unseen").unionByName(candidates)
    )
    resolved = initial.df.filter(
        (F.size("unseen") == 0) & F.col("partner_id").isNotNull()
    )
    return resolved.select("id", "partner_id", "squared").unionByName(
        _select_best_match(unresolved)
    )


def _join_target_blocks(
    blocks: DataFrame, targets: Materialized, axes: np.ndarray, values: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Return the query blocks joined to their cell's first target block (``others``), and all target blocks."""
    target_blocks = pack(
        _assign_cells(targets.df, axes, values), ["cell"], at_most=targets.rows
    ).df
    cells = materialize(target_blocks.selectExpr("cell", *_TARGET_SELECT_EXPRS))
    # A multi-block cell is only sampled here. It is searched in full during the second pass.
    first_blocks = replace(cells, df=cells.df.filter("part = 0"))
    return join_lookup(blocks, first_blocks, ["cell"], "left"), cells.df


def _self_join_blocks(
    points: Materialized, axes: np.ndarray, values: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Join blocks as in :func:`_join_target_blocks`, using the same points as queries and targets.

    A single-block cell is reused as its own target block. Only the targets of multi-block cells, which mostly contain
    duplicates, are deduplicated and repacked.
    """
    blocks = (
        pack(_assign_cells(points.df, axes, values), ["cell"], at_most=points.rows)
        .checkpointed()
        .df
    )
    single = blocks.filter("n_blocks = 1").selectExpr("*", *_TARGET_SELECT_EXPRS)
    multi = blocks.filter("n_blocks > 1")
    pairs, cells = _join_target_blocks(
        multi, contenders(multi.select(F.inline("members")), 1), axes, values
    )
    return single.unionByName(pairs), single.select(cells.columns).unionByName(cells)


def _join_boundary_targets(
    probes: Materialized, cells: DataFrame, axes: np.ndarray, values: np.ndarray
) -> DataFrame:
    """Join each probe block to the targets (``others``) in its cell that may be within a probe's squared ``reach``.

    Targets farther from the boundary are not shuffled. The rest are replicated per probe block to spread a hot cell
    across many tasks. Each task handles about one full block of probes, regardless of input size.
    """

    def filter_reachable(others: Points, cell: int, radius_sq: float) -> np.ndarray:
        deduped = limit_duplicates(others.coords, 2)
        return deduped[
            squared_distance_to_boundary(axes, values, others.coords[deduped], cell)
            <= radius_sq
        ]

    max_radius_sq = F.max(F.array_max("members.reach")).alias("reach")
    radii = materialize(probes.df.groupBy("cell", "n_blocks").agg(max_radius_sq))
    # A multi-block cell is also probed by its own queries, so its interior targets must be kept.
    radius_sq = F.when(F.col("whole"), F.col("reach")).otherwise(math.inf)
    nearby = join_lookup(cells, radii, ["cell"]).withColumn(
        "others", select_members(filter_reachable, "others", "cell", radius_sq)
    )
    replicas = nearby.filter("size(others) > 0").selectExpr(
        "cell", "explode(sequence(0, n_blocks - 1)) block", "others"
    )
    partitions = max(
        get_shuffle_partitions(cells), probes.size // Limit.BLOCK_BYTES.of(cells)
    )
    return (
        probes.df.repartition(partitions, "cell", "block")
        .hint("shuffle_hash")
        .join(replicas, ["cell", "block"])
    )


def _build_kd_splits(points: Materialized) -> tuple[np.ndarray, np.ndarray]:
    """Return the axis and value of every k-d tree split.

    Each pass subdivides all cells, using a separate sample and task per cell. Excess duplicates are dropped from the
    samples because no split can separate them.
    """
    target_cell_count = 2 * points.rows / Limit.BLOCK_ROWS.of(points.df)
    depth = min(math.ceil(math.log2(max(target_cell_count, 1))), _MAX_LEVELS)
    axes = np.zeros(2**depth, dtype=np.int32)
    values = np.zeros(2**depth)
    sample = contenders(
        points.df.filter(
            random_fraction(0, "id") * points.rows < _SAMPLES_PER_CELL * 2**depth
        ),
        1,
    )
    for level in range(0, depth, _LEVELS_PER_PASS):
        splits = _refine_splits(
            sample,
            axes[: 2**level],
            values[: 2**level],
            min(_LEVELS_PER_PASS, depth - level),
        )
        axes[splits["cell"].to_numpy()], values[splits["cell"].to_numpy()] = (
            splits["axis"],
            splits["value"],
        )
    return axes, values


def _refine_splits(
    points: Materialized, axes: np.ndarray, values: np.ndarray, levels: int
) -> pa.Table:
    def split_cell(sample: Points, cell: int) -> list:
        return list(median_splits(sample.coords, cell, levels))

    sample_size = _SAMPLES_PER_CELL * len(axes) * 2**levels
    sample = points.df.filter(
        random_fraction(len(axes), "id") * points.rows < sample_size
    )
    sample_blocks = pack(
        _assign_cells(sample, axes, values), ["cell"], at_most=sample_size
    ).df
    splits = apply_block_kernel(
        split_cell,
        "array<struct<cell: int, axis: int, value: double>>",
        "members",
        "cell",
    )
    return (
        sample_blocks.filter("block = 0")
        .select(splits.alias("cuts"))
        .select(F.inline("cuts"))
        .toArrow()
    )


def _assign_cells(points: DataFrame, axes: np.ndarray, values: np.ndarray) -> DataFrame:
    def find_cell(vec: pa.Array) -> pa.Array:
        return pa.array(
            cells_within(axes, values, to_matrix(vec), np.full(len(vec), -1.0))[1]
        )

    return points.select(
        "id", "vec", call_arrow_udf(find_cell, "int", "vec").alias("cell")
    )


def _match_locally(
    points: DataFrame,
    targets: Points,
    farthest: bool = False,
    others_only: bool = False,
) -> DataFrame:
    index = (
        None
        if farthest or others_only or len(targets) < _MIN_TARGETS_TO_INDEX
        else _index_targets(targets)
    )

    def match(ids: pa.Array, vec: pa.Array) -> pa.Array:
        queries = Points(ids.to_numpy(), to_matrix(vec))
        rows, squared = (
            index.nearest(queries)
            if index
            else find_best_matches(queries, targets, farthest, others_only)
        )
        return pa.StructArray.from_arrays(
            [targets.ids[rows], squared], ["partner_id", "squared"]
        )

    id_type = "string" if targets.ids.dtype == object else "long"
    best = call_arrow_udf(
        match, f"struct<partner_id: {id_type}, squared: double>", "id", "vec"
    )
    has_match = F.lit(len(targets) > int(others_only))
    return (
        points.filter(has_match)
        .withColumn("_best", best)
        .select(*points.columns, "_best.*")
    )


def _index_targets(targets: Points) -> BoxedTargets | FiledTargets:
    return (
        BoxedTargets if targets.coords.shape[1] <= _MAX_BOX_DIM else FiledTargets
    ).of(targets)


def _match_blocks(
    block_pairs: DataFrame,
    farthest: bool = False,
    others_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Match ``members`` against ``others``. Return ``keep, id, vec, partner_id, squared``, with nulls if unmatched."""

    def match(members: Points, others: Points | None) -> tuple | None:
        if others is None:
            return None
        candidates = (
            np.arange(len(others)) if farthest else limit_duplicates(others.coords, 2)
        )
        rows, squared = find_best_matches(
            members, others[candidates], farthest, others_only
        )
        return np.append(candidates, -1)[rows].astype(np.int32), squared

    best = apply_block_kernel(
        match, "struct<found: array<int>, squared: array<double>>", "members", "others"
    )
    partner_ids = elements_at("others", "best.found")["id"].alias("partner_id")
    matches = block_pairs.withColumn("best", best).select(
        *keep, "members", partner_ids, "best.squared"
    )
    flat = matches.select(
        *keep,
        F.inline(
            F.arrays_zip("members", *map(_coalesce_to_empty, ["partner_id", "squared"]))
        ),
    )
    return flat.selectExpr(
        *keep,
        "members.*",
        "partner_id",
        "if(partner_id IS NULL, NULL, squared) AS squared",
    )


def _coalesce_to_empty(array_column: str) -> Column:
    return F.coalesce(array_column, F.array()).alias(array_column)


def _select_best_match(matches: DataFrame, farthest: bool = False) -> DataFrame:
    cost = -F.col("squared") if farthest else F.col("squared")
    best = F.min(F.struct(cost.alias("cost"), "partner_id", "squared")).alias("best")
    return (
        matches.dropna(subset="partner_id")
        .groupBy("id")
        .agg(best)
        .select("id", "best.partner_id", "best.squared")
    )
