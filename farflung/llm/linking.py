"""Cluster all similar texts that share a bucket, without an all-pairs comparison in large buckets.

Buckets with the same minimum node are grouped into a cell, so each text is shuffled to a few cells rather than once per
band. Each cell is split into blocks of bounded size. A tile is one block or a pair of blocks; a task verifies it
exactly and returns a spanning forest with at most one edge per text. A cell with few blocks is resolved in a single
pass over all its tiles.

In an oversized cell, only one block of pivots is compared with the other blocks, which clusters any number of
near-duplicates in linear time. The members are then rebucketed by their rarest shingles. This prefix filter provably
keeps every similar pair (Xiao et al., 2008) while separating texts that only share a passage. Buckets that contain a
single connected component are dropped, and the rest are reprocessed without their pivots until no cell is oversized.
Buckets are never truncated.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farflung.llm.bagminhash import Similarity, exact_bags, overlap_matrix, shingle_bags
from farflung.llm.frames import apply_text_udf, sparse_lookup_join
from farflung.plans.checkpoints import Materialized, checkpointed
from farflung.plans.components import (
    find_local_roots,
    merge_classes,
    empty_components,
    with_root,
)
from farflung.plans.joins import broadcast_if_small
from farflung.plans.ranking import top_n_per_group
from farflung.settings import Limit, get_shuffle_partitions

# Each text counts as this many rows toward the block row limit.
_ROWS_PER_TEXT = 32
# Cells with more blocks than this are oversized. Up to this limit, a text is replicated once per block in its cell.
_MAX_BLOCKS = 16
# Pivots are compared with an oversized cell in groups (lanes) of this many blocks, with one copy of the text per lane.
_BLOCKS_PER_LANE = 64


def cluster_similar_texts(
    buckets: DataFrame, nodes_df: DataFrame, texts: DataFrame, similarity: Similarity
) -> Materialized:
    """Return ``node, root`` for the connected components formed by linking all similar nodes that share a bucket.

    ``buckets`` has columns ``bucket, node``; ``nodes_df`` has ``node, digest, bytes``; ``texts`` has ``digest, text``
    and may contain duplicates.
    """
    classes = empty_components(nodes_df.sparkSession)
    entries_df = buckets.withColumns(
        {"size": F.lit(0).cast("long"), "reach": F.lit(0).cast("long")}
    )
    texts_per_block = max(Limit.BLOCK_ROWS.of(nodes_df) // _ROWS_PER_TEXT, 2)
    required_blocks = F.greatest(
        F.count("*") / texts_per_block,
        2 * F.sum("bytes") / Limit.BLOCK_BYTES.of(nodes_df),
    )
    n_blocks = F.least(F.ceil(required_blocks), F.count("*"))
    is_oversized = F.col("blocks") > _MAX_BLOCKS

    for iteration in count():
        assigned_df = _assign_cells(entries_df, classes, iteration)
        members = checkpointed(
            assigned_df.groupBy("cell", "node")
            .agg(F.min("order").alias("order"))
            .join(nodes_df, "node")
        )
        if not members.rows:
            return classes
        cell_sizes_df = members.df.groupBy("cell").agg(
            n_blocks.alias("blocks"), F.ceil(F.count("*") / n_blocks).alias("quota")
        )
        split_cells = checkpointed(
            cell_sizes_df, "blocks > 1", crowded=F.count_if(is_oversized)
        )
        blocked_df = members.df.join(
            broadcast_if_small(split_cells), "cell", "left"
        ).fillna({"blocks": 1})
        blocked_df = blocked_df.withColumn(
            "block", F.pmod(F.xxhash64("node"), "blocks")
        )
        if not split_cells.metrics["crowded"]:
            return merge_classes(
                classes,
                _verify_candidates(
                    _assign_all_pairs_tiles(blocked_df), texts, similarity
                ),
            )

        oversized_df = blocked_df.filter(is_oversized)
        ranked_df = top_n_per_group(
            oversized_df, ["cell"], ["order", "node"], texts_per_block, "place"
        )
        pivots = checkpointed(
            ranked_df.filter("place <= quota").withColumn("block", F.lit(-1))
        )
        edges_df = _verify_candidates(
            _assign_all_pairs_tiles(blocked_df.filter(~is_oversized)), texts, similarity
        )
        if iteration == 0:
            oversized_texts_df = checkpointed(
                _with_texts(oversized_df.select("node", "digest").distinct(), texts)
            ).df
            texts = oversized_texts_df.drop("node")
            entries_df = _prefix_filter_entries(oversized_texts_df, similarity)
        else:
            entries_df = assigned_df.join(
                broadcast_if_small(split_cells).filter(is_oversized),
                "cell",
                "left_semi",
            )
            entries_df = entries_df.join(
                broadcast_if_small(pivots), ["cell", "node"], "left_anti"
            )
        tile_assignments_df = _assign_pivot_tiles(pivots.df).union(
            _assign_tiles(oversized_df, F.lit(-1))
        )
        classes = merge_classes(
            classes,
            edges_df.union(_verify_candidates(tile_assignments_df, texts, similarity)),
        )
        entries_df = checkpointed(
            entries_df.select("bucket", "node", "size", "reach")
        ).df


def _assign_cells(
    entries_df: DataFrame, classes: Materialized, iteration: int
) -> DataFrame:
    """Return the entries that could still merge two components, with their ``cell`` and pivot priority (``order``).

    Two entries in a bucket need to be compared only if the ``size`` of each is at most the ``reach`` of the other.
    """
    with_root_df = with_root(entries_df, classes, "node", "root")
    bucket_stats_df = with_root_df.groupBy("bucket").agg(
        F.min("node").alias("cell"),
        (F.min("root") != F.max("root")).alias("mixed"),
        (
            F.min_by("root", F.hash("node", F.lit(iteration))).alias("typical")
            if iteration
            else F.lit(-1).alias("typical")
        ),
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
    )
    unresolved = checkpointed(bucket_stats_df.filter("mixed AND least <= most"))
    # Alternate between two pivot heuristics: texts with few unique shingles tend to match many others, and removing
    # the texts outside a bucket's typical component resolves that bucket.
    pivot_order = (
        F.col("size") - F.col("reach")
        if iteration % 2
        else F.col("root") == F.col("typical")
    )
    joined_df = with_root_df.join(broadcast_if_small(unresolved), "bucket").filter(
        "reach >= least AND size <= most"
    )
    return joined_df.withColumn("order", pivot_order)


def _assign_all_pairs_tiles(members_df: DataFrame) -> DataFrame:
    """Assign each member to one tile per other block in its cell, or to a single tile if the cell has one block."""
    partners_df = members_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return _assign_tiles(
        partners_df.filter("partner != block OR blocks = 1"), F.col("partner")
    )


def _assign_pivot_tiles(pivots_df: DataFrame) -> DataFrame:
    """Assign each pivot to one tile per block in its cell. A pivot's lanes are exploded in separate tasks."""
    lane_starts = F.explode(F.expr(f"sequence(0, blocks - 1, {_BLOCKS_PER_LANE})"))
    partner_blocks = F.explode(
        F.expr(f"sequence(first, least(first + {_BLOCKS_PER_LANE}, blocks) - 1)")
    )
    lanes_df = pivots_df.withColumn("first", lane_starts).repartition(
        get_shuffle_partitions(pivots_df), "node", "first"
    )
    return _assign_tiles(
        lanes_df.withColumn("partner", partner_blocks), F.col("partner")
    )


def _assign_tiles(members_df: DataFrame, partner: Column) -> DataFrame:
    tile = F.struct(
        "cell",
        F.least("block", partner).alias("low"),
        F.greatest("block", partner).alias("high"),
    )
    return members_df.select("node", "digest", tile.alias("tile"))


def _with_texts(nodes_df: DataFrame, texts: DataFrame, *keys: str) -> DataFrame:
    """Join ``text`` onto rows that are unique by ``node`` and ``keys``, dropping duplicate texts before the shuffle."""
    joined_df, entry_col = sparse_lookup_join(
        texts, checkpointed(nodes_df), "inner", digest=F.col("digest")
    )
    return joined_df.select(f"{entry_col}.*", "text").dropDuplicates(["node", *keys])


def _verify_candidates(
    tile_assignments_df: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges ``a, b`` that connect the similar texts within each tile."""
    by_lane = tile_assignments_df.groupBy(
        "node", "digest", F.expr(f"tile.high div {_BLOCKS_PER_LANE}").alias("lane")
    )
    with_text_df = _with_texts(
        by_lane.agg(F.collect_list("tile").alias("tiles")), texts, "lane"
    )
    by_tile = with_text_df.select(F.inline("tiles"), "node", "text").groupBy(
        "cell", "low", "high"
    )
    return by_tile.applyInArrow(
        lambda tile: _spanning_forest(tile, similarity), "a long, b long"
    )


def _spanning_forest(tile: pa.Table, similarity: Similarity) -> pa.Table:
    nodes = tile["node"].to_numpy()
    bags = exact_bags(tile["text"].combine_chunks(), similarity.shingle_words)
    numerator, denominator = similarity.least_overlap
    is_similar = (
        overlap_matrix(bags) * denominator
        >= np.add.outer(bags.sizes, bags.sizes) * numerator
    )
    a, b = np.nonzero(np.triu(is_similar, 1))
    return pa.table(list(find_local_roots(nodes[a], nodes[b])), ["a", "b"])


def _prefix_filter_entries(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Build prefix filter entries so that any two similar texts both land in the bucket of their rarest common shingle.

    The pair can overlap only in that shingle and more frequent ones, which bounds the size of a similar text
    (``reach``). Texts with too many unique shingles produce no entries.
    """
    shingle_ids = apply_text_udf(
        partial(_numbered_shingles, similarity), "array<long>", "text"
    )
    bags_df = checkpointed(
        texts.select("node", shingle_ids.alias("all")).withColumn(
            "size", F.size("all").cast("long")
        )
    ).df
    shingles_df = bags_df.select("node", "size", F.explode("all").alias("bucket"))
    shared_shingles = checkpointed(
        shingles_df.groupBy("bucket")
        .agg(F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("texts"), "bucket"))
        .cast("long")
    )
    ranked_df = shingles_df.join(
        broadcast_if_small(shared_shingles), "bucket"
    ).withColumn("rest", frequency_rank)
    numerator, denominator = similarity.least_overlap
    prefix_df = ranked_df.filter(
        F.col("rest") * (denominator - numerator) >= F.col("size") * numerator
    )
    return prefix_df.withColumn(
        "reach", F.expr(f"rest * {denominator} div {numerator} - size")
    )


def _numbered_shingles(similarity: Similarity, texts: pa.Array) -> pa.ListArray:
    bags = shingle_bags(texts, similarity.shingle_words)
    return pa.ListArray.from_arrays(bags.bounds, bags.numbered().view(np.int64))
