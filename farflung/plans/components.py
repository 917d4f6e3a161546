"""Connected components, stored as a table and merged with joins."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import Materialized, checkpointed
from farflung.plans.joins import broadcast_if_small
from farflung.settings import Limit


def empty_components(spark: SparkSession) -> Materialized:
    """Return an empty ``node, root`` table. A node without a row is the root (smallest node) of its component."""
    return Materialized(
        spark.range(0).select(F.col("id").alias("node"), F.col("id").alias("root")),
        0,
        0,
        {},
    )


def with_root(
    df: DataFrame, components: Materialized, node_col: str, root_col: str
) -> DataFrame:
    """Set ``root_col`` to the component root of the node in ``node_col``."""
    if not components.rows:
        return df.withColumn(root_col, F.col(node_col))
    lookup = broadcast_if_small(components).select(
        F.col("node").alias("_node"), F.col("root").alias("_root")
    )
    joined = df.join(lookup, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(root_col, F.coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def merge_classes(components: Materialized, edges: DataFrame) -> Materialized:
    """Merge the components of ``a`` and ``b`` for every edge and return the updated table.

    Each root is hooked to its smallest adjacent root, if smaller than itself, and paths are compressed by pointer
    jumping. Two iterations at least halve the roots that still have an edge, and no adjacency lists are built.
    Once the cross-component edges fit in one block, a single task finishes the merge.
    """
    while (cross_edges := _cross_component_edges(edges, components)).rows:
        edges, fits_block = cross_edges.df, cross_edges.size <= Limit.BLOCK_BYTES.of(
            edges
        )
        if fits_block:
            roots = checkpointed(
                map_batches(
                    edges.coalesce(1), _emit_local_roots, "node long, root long"
                )
            )
        else:
            roots = _compress_paths(
                checkpointed(
                    edges.groupBy(F.col("a").alias("node")).agg(
                        F.min("b").alias("root")
                    )
                )
            )
        relabeled = with_root(components.df, roots, "root", "root")
        components = (
            checkpointed(relabeled.unionByName(roots.df)) if components.rows else roots
        )
        if fits_block:
            break
    return components


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components in memory. Return the non-root nodes and the smallest node of each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(2, len(src))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges[:, roots[edges[0]] != roots[edges[1]]]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _emit_local_roots(batches: Batches) -> Batches:
    edges = pa.Table.from_batches(list(batches))
    yield pa.record_batch(
        list(find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())),
        ["node", "root"],
    )


def _cross_component_edges(edges: DataFrame, components: Materialized) -> Materialized:
    """Return the edges between different components, directed from the larger root to the smaller."""
    root_edges = with_root(with_root(edges, components, "a", "a"), components, "b", "b")
    return checkpointed(
        root_edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ),
        "a > b",
    )


def _compress_paths(forest: Materialized) -> Materialized:
    while True:
        compressed = with_root(
            forest.df.withColumnRenamed("root", "parent"), forest, "parent", "root"
        )
        checkpoint = checkpointed(
            compressed, moved=F.count_if(F.col("root") != F.col("parent"))
        )
        forest = Materialized(
            checkpoint.df.drop("parent"), forest.rows, forest.size, {}
        )
        if not checkpoint.metrics["moved"]:
            return forest
