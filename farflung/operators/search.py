"""k-nearest-neighbor search over large, high-dimensional target sets, using an inverted file (IVF) index.

Each query first searches its own cell to get an upper bound on the distance to its k-th neighbor. It then probes the
nearest cells that could contain a target within that bound. Exact search probes all such cells; approximate search
limits the number of probes. In both cases, results are ranked by exact distance.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points, rank_within_runs, row_slices, to_vectors
from farflung.kernels.neighbors import nearest_in_blocks, nearest_pairs
from farflung.kernels.pivots import Cells, optimal_cell_count
from farflung.operators.sampling import sample_points
from farflung.plans.arrow import Batches, coalesce_batches, map_batches
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.pivots import PivotIndex
from farflung.plans.ranking import top_n_per_group
from farflung.plans.tours import BlockProbe, RoutedQueries
from farflung.settings import DEFAULT_SEED, Limit, validate_positive

TARGET_RECALL = 0.96
NUM_CALIBRATION_QUERIES = 512

_NEIGHBORS_SCHEMA = "id long, neighbor_rank int, neighbor_id long, dist double"


def nearest_neighbors(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    others_only: bool = False,
    cells: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the ``k`` nearest targets for each query, or all targets if there are fewer than ``k``.

    Returns ``id, neighbor_rank, neighbor_id, dist``, ranked by distance with ties broken by the smaller id.
    ``others_only`` excludes the target with the same id as the query. A ``recall`` of 1 runs an exact search.
    Otherwise, a brute-force search on ``NUM_CALIBRATION_QUERIES`` sampled queries determines how many probes are
    needed to reach that recall, and that count is used for every query. Unclustered vectors therefore need more
    probes but lose no recall. The result is independent of row order and partitioning.

    The index has about ``cells`` cells, by default half the square root of the target count. Duplicate targets that
    can never be returned are dropped first, and duplicate queries are distributed across tasks.
    """
    validate_positive(k=k)
    return search_with_target_recall(
        build_knn_index(targets, k, cells), queries, k, recall, others_only, seed
    )


def contenders(targets: DataFrame, k: int) -> Materialized:
    """Materialize ``id, vec`` of the candidate targets, with their ``dim`` as a metric.

    Keeps up to ``k + 1`` rows per distinct vector, enough for ``k`` neighbors after excluding a self-match.
    """
    # Sorting by hash first avoids most full-vector comparisons.
    hashed = targets.select("id", "vec", F.xxhash64("vec").alias("hash"))
    candidates = top_n_per_group(hashed, ["hash", "vec"], ["id"], k + 1, "copy").select(
        "id", "vec"
    )
    return materialize(candidates, dim=F.expr("coalesce(max(size(vec)), 0)"))


def build_knn_index(
    targets: DataFrame, k: int, cells: int | None = None
) -> PivotIndex | None:
    """Build an index that supports searches for up to ``k`` neighbors, or return None if there are no targets."""
    candidates = contenders(targets, k)
    return (
        PivotIndex.of(
            candidates, optimal_cell_count(candidates.rows) if cells is None else cells
        )
        if candidates.rows
        else None
    )


def search_with_target_recall(
    index: PivotIndex | None,
    queries: DataFrame,
    k: int,
    recall: float,
    others_only: bool,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the :func:`nearest_neighbors` search against an existing index."""
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    if index is None:
        return queries.sparkSession.createDataFrame([], _NEIGHBORS_SCHEMA)
    queries = queries.select("id", "vec")
    probes = (
        None
        if recall == 1
        else tune_num_probes(
            index,
            sample_points(queries, NUM_CALIBRATION_QUERIES, seed),
            k,
            recall,
            others_only,
        )
    )
    return search(index, queries, k, probes, others_only)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    probes: int | None,
    others_only: bool = False,
) -> DataFrame:
    """Like :func:`nearest_neighbors`, but search each query's ``probes`` nearest cells, or all cells if None.

    Additional cells are probed when the nearest ones contain fewer than ``k`` targets.
    """
    neighbors = probe_index(index, queries, k, probes, others_only)
    return neighbors.select(
        "id", "neighbor_rank", "neighbor_id", F.sqrt("squared").alias("dist")
    )


def probe_index(
    index: PivotIndex, queries: DataFrame, k: int, probes: int | None, others_only: bool
) -> DataFrame:
    """Like :func:`search`, but return ``squared`` distances. String target ids are also supported."""
    cells = index.cells
    id_type = dict(index.points.dtypes)["id"]

    def route_queries(
        query_table: pa.Table, block_probes: Iterable[BlockProbe]
    ) -> Batches:
        query_points = Points.of(query_table)
        for probe in block_probes:
            block_queries = query_points[probe.rows]
            query_indices, _, sq_dists = nearest_pairs(
                block_queries, Points.of(probe.residents), k, others_only
            )
            sq_radii = np.full(len(block_queries), np.inf)
            is_kth = rank_within_runs(query_indices) == k - 1
            sq_radii[query_indices[is_kth]] = sq_dists[is_kth]
            probe_cells = _select_probe_cells(
                cells, block_queries.coords, sq_radii, probes, k + others_only
            )
            columns = {
                "id": block_queries.ids,
                "vec": to_vectors(block_queries.coords),
                "reach": sq_radii,
                "cells": probe_cells,
            }
            yield pa.record_batch(columns)

    def search_blocks(
        query_table: pa.Table, block_probes: Iterable[BlockProbe]
    ) -> Batches:
        query_points = Points.of(query_table)
        blocks = ((probe.rows, Points.of(probe.residents)) for probe in block_probes)
        query_indices, neighbor_ids, sq_dists = nearest_in_blocks(
            query_points, blocks, k, others_only, query_table["reach"].to_numpy()
        )
        if len(query_indices):
            yield pa.record_batch(
                {
                    "id": query_points.ids[query_indices],
                    "neighbor_id": neighbor_ids,
                    "squared": sq_dists,
                }
            )

    first_pass = RoutedQueries(
        index.leading, index.homeward(queries.selectExpr("bigint(id) AS id", "vec"))
    )
    routed = first_pass.look_up(
        route_queries, "id long, vec array<double>, reach double, cells array<int>"
    )
    return _top_k_neighbors(
        RoutedQueries(index, routed).look_up(
            search_blocks, f"id long, neighbor_id {id_type}, squared double"
        ),
        k,
    )


def tune_num_probes(
    index: PivotIndex,
    query_sample: Points,
    k: int,
    recall: float,
    others_only: bool = False,
) -> int:
    """Return the minimum number of probes that achieves the given ``recall`` at ``k`` on a small ``query_sample``."""
    if not query_sample:
        return 1
    targets = index.points
    table_bytes = Limit.BLOCK_BYTES.of(targets)

    def brute_force_search(batches: Batches) -> Batches:
        for table in (
            table.sort_by("id") for table in coalesce_batches(batches, table_bytes)
        ):
            query_indices, target_indices, sq_dists = nearest_pairs(
                query_sample, Points.of(table), k, others_only
            )
            neighbor_columns = {
                "neighbor_id": table["id"].to_numpy()[target_indices],
                "cell": table["cell"].to_numpy()[target_indices],
            }
            yield pa.record_batch(
                {"id": query_indices, "squared": sq_dists, **neighbor_columns}
            )

    candidates = map_batches(
        targets,
        brute_force_search,
        "id long, squared double, neighbor_id long, cell int",
    )
    ground_truth = _top_k_neighbors(candidates, k).toArrow()
    query_indices = ground_truth["id"].to_numpy()
    cell_indices = np.searchsorted(
        index.cells.pivots.ids, ground_truth["cell"].to_numpy()
    )
    required_probes = []
    for query_idx in np.unique(query_indices):
        [cell_scores], _, _ = index.cells.survey(query_sample.coords[[query_idx]])
        required_probes += (
            cell_scores.argsort(kind="stable").argsort()[
                cell_indices[query_indices == query_idx]
            ]
            + 1
        ).tolist()
    return (
        sorted(required_probes)[math.ceil(recall * len(required_probes)) - 1]
        if required_probes
        else 1
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["id"], ["squared", "neighbor_id"], k, "neighbor_rank"
    )


def _select_probe_cells(
    cells: Cells,
    coords: np.ndarray,
    sq_radii: np.ndarray,
    probes: int | None,
    min_points: int,
) -> pa.Array:
    """Return the ids of the cells to probe for each query, given its squared search radius in ``sq_radii``.

    The ``probes`` limit is exceeded only when more cells are needed to reach ``min_points`` points.
    """
    cell_lists = []
    for rows in row_slices(len(coords), len(cells.pivots)):
        cell_scores, lower_bounds, _ = cells.survey(coords[rows])
        probe_mask = lower_bounds <= np.sqrt(sq_radii[rows, None])
        if probes is None:
            cell_indices = np.nonzero(probe_mask)[1]
        else:
            order = np.argsort(cell_scores, axis=1, kind="stable")
            probe_mask = np.take_along_axis(probe_mask, order, axis=1)
            probe_mask[:, probes:] &= (
                cells.weights[order].cumsum(axis=1)[:, probes - 1 : -1] < min_points
            )
            cell_indices = order[probe_mask]
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        cell_lists.append(
            pa.ListArray.from_arrays(
                offsets, cells.pivots.ids[cell_indices].astype(np.int32)
            )
        )
    return pa.concat_arrays(cell_lists)
