"""A persistent inverted file (IVF) index that supports incremental inserts and repeated searches.

The ``cells`` table holds the pivots and ``blocks`` holds the points. New points are assigned to the existing pivots and
appended, reading only the ids of the stored points. Once the index has grown fourfold, the pivots are refitted and all
points are reassigned. This adapts the cells to data drift and keeps the total refit cost below twice the last refit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.pivots import Cells
from farflung.operators.points import as_points, to_frame
from farflung.operators.search import (
    TARGET_RECALL,
    contenders,
    build_knn_index,
    search_with_target_recall,
)
from farflung.plans.checkpoints import Materialized
from farflung.plans.pivots import PivotIndex
from farflung.settings import validate_positive
from farflung.sources.store import Store

_REFIT_GROWTH_FACTOR = 4


def add_to_index(store: Store, rows: DataFrame, dim: int, max_neighbors: int) -> None:
    """Index ``point_id, vec`` rows for searches of up to ``max_neighbors``, which is fixed by the first call.

    Rows are deduplicated by id, and rows with an invalid ``vec`` are dropped.
    """
    validate_positive(max_neighbors=max_neighbors)
    if store.notes.setdefault("max_neighbors", max_neighbors) != max_neighbors:
        raise ValueError(
            f"the index under {store.path} serves {store.notes['max_neighbors']} neighbours"
        )
    incoming_df = as_points(rows, "point_id", dim).dropDuplicates(["id"])
    index = load_index(store)
    if index is None:
        _rebuild_index(store, incoming_df)
        return
    indexed_ids_df = index.blocks.df.select(F.explode("others.id").alias("id"))
    new_points = contenders(
        incoming_df.join(indexed_ids_df.hint("merge"), "id", "left_anti"), max_neighbors
    )
    if (
        index.cells.weights.sum() + new_points.rows
        >= _REFIT_GROWTH_FACTOR * store.notes["fitted_points"]
    ):
        _rebuild_index(store, index.points.select("id", "vec").union(new_points.df))
    elif new_points.rows:
        _append_to_index(store, index, PivotIndex.under(index.cells.pivots, new_points))


def search_index(
    store: Store,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    others_only: bool = False,
) -> DataFrame:
    """Search all indexed points and return ``id, neighbor_rank, neighbor_id, dist``, as in ``nearest_neighbors``."""
    if "max_neighbors" not in store.notes:
        raise LookupError(f"no index has been committed under {store.path}")
    if not 1 <= k <= store.notes["max_neighbors"]:
        raise ValueError(
            f"k must lie between 1 and {store.notes['max_neighbors']}, got {k}"
        )
    return search_with_target_recall(load_index(store), queries, k, recall, others_only)


def load_index(store: Store) -> PivotIndex | None:
    """Load the stored index, or return None if it has no points. Only the cells are collected to the driver."""
    if "cells" not in store:
        return None
    cells_table = store.read("cells").toArrow().sort_by("id")
    cells = Cells(
        Points.of(cells_table),
        cells_table["radius"].to_numpy(),
        cells_table["weight"].to_numpy(),
    )
    return PivotIndex(
        cells,
        Materialized(
            store.read("blocks"), store.notes["blocks"], store.notes["block_bytes"], {}
        ),
    )


def _rebuild_index(store: Store, points_df: DataFrame) -> None:
    if index := build_knn_index(points_df, store.notes["max_neighbors"]):
        store.replace("blocks", index.blocks.df)
        store.notes["fitted_points"] = int(index.cells.weights.sum())
        _save_index_metadata(store, index.cells, index.blocks.rows, index.blocks.size)


def _append_to_index(store: Store, index: PivotIndex, delta_index: PivotIndex) -> None:
    # Offset the part numbers so that each cell's only first block remains the one created with its pivot.
    store.append("blocks", delta_index.blocks.df.withColumn("part", F.col("part") + 1))
    pivots = index.cells.pivots
    radii = index.cells.radii.copy()
    weights = index.cells.weights.copy()
    cell_indices = np.searchsorted(pivots.ids, delta_index.cells.pivots.ids)
    radii[cell_indices] = np.maximum(radii[cell_indices], delta_index.cells.radii)
    weights[cell_indices] += delta_index.cells.weights
    n_blocks = index.blocks.rows + delta_index.blocks.rows
    size_bytes = index.blocks.size + delta_index.blocks.size
    _save_index_metadata(store, Cells(pivots, radii, weights), n_blocks, size_bytes)


def _save_index_metadata(
    store: Store, cells: Cells, n_blocks: int, size_bytes: int
) -> None:
    cell_stats = {"radius": pa.array(cells.radii), "weight": pa.array(cells.weights)}
    store.replace(
        "cells", to_frame(store.spark, cells.pivots, **cell_stats).coalesce(1)
    )
    store.notes.update(blocks=n_blocks, block_bytes=size_bytes)
