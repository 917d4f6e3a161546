"""Size-balanced sharding that never splits a group, using the differencing method (Karmarkar and Karp, 1982).

Each group starts as a partial partition in which one subset contains the group and the rest are empty. The two partial
partitions with the largest spread are merged repeatedly, pairing the largest subset of one with the smallest of the
other.

Groups are processed in bounded blocks, scheduled in waves so that the largest go first, as they would on a single
machine. Each block in a wave takes its share of the imbalance from previous waves as an extra partial partition. One
block is processed last to correct the remaining imbalance. Only per-shard totals are collected to the driver.
Incremental loads start from the existing shard sizes in the same way.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.plans.checkpoints import Materialized, checkpointed
from farflung.plans.joins import join_lookup
from farflung.plans.ranking import with_running_totals
from farflung.settings import validate_positive, get_shuffle_partitions

RECORD_OVERHEAD = 16
GROUPS_PER_BLOCK = 1 << 14

# A group is large if it exceeds this fraction of the average bytes per shard in a block.
_LARGE_GROUP_FRACTION = 0.25
# With this many groups per shard in a block, at most about a quarter of all groups are large.
_MIN_GROUPS_PER_SHARD = 16


def build_shard_manifest(
    docs: DataFrame,
    num_shards: int,
    group: Column | str = "text",
    keep: Sequence[Column | str] = ("doc_id",),
    block_groups: int = GROUPS_PER_BLOCK,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus ``size, shard, slot`` per document. Texts are read once and never shuffled.

    The size is the text's UTF-8 byte length plus ``RECORD_OVERHEAD``. Documents with the same ``group`` value share a
    shard, from 0 to ``num_shards - 1``, and get consecutive slots in ID order. Each shard's slots are contiguous from
    0. Groups are never split: one that exceeds an even share gets its own shard, and the other shards are balanced.

    Null and empty texts have zero bytes, and null is a valid group. Duplicate rows each get a slot, null IDs sort
    first, and empty input returns no rows. Columns not in ``keep`` are ignored, and a kept column with the same name
    as an output column is overwritten. The result depends on ``block_groups`` but not on input partitioning.

    For incremental loads, pass the manifest of all previous loads as ``earlier``; it must include :func:`group_key`.
    Existing rows never move. Documents in an existing group go to that group's shard, new groups balance the shards,
    and slots continue after the existing ones. If ``num_shards`` has increased, the new shards are filled first.
    """
    sized_df = docs.select(
        *_group_and_size_columns(group), "doc_id", F.struct(*keep).alias("kept")
    )
    indexed_df = checkpointed(
        sized_df.withColumn("serial", F.monotonically_increasing_id())
    ).df
    assigned_df, existing_counts, new_counts = _assign_shards(
        indexed_df, num_shards, block_groups, earlier
    )
    numbered_df, _ = with_running_totals(
        assigned_df, ["shard", "group", "doc_id", "serial"], place=F.lit(1)
    )
    slot = (
        F.col("place")
        - 1
        - F.get(F.lit(np.cumsum(new_counts) - new_counts - existing_counts), "shard")
    )
    manifest_row = (
        F.col("kept")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
        .withField("slot", slot)
    )
    return numbered_df.select(manifest_row.alias("row")).select("row.*")


def group_key(group: Column | str = "text") -> Column:
    """Return the hash key that a manifest needs for incremental loads. Groups with colliding keys share a shard."""
    return F.xxhash64(group).alias("group_key")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    group: Column | str = "text",
    block_groups: int = GROUPS_PER_BLOCK,
    earlier: DataFrame | None = None,
) -> None:
    """Write documents as Parquet to ``shard=<n>`` under a new directory, as assigned by :func:`build_shard_manifest`.

    A large shard is written by multiple tasks. Reading its files in name order yields the rows in slot order. All
    columns are written unchanged, except that an existing ``shard`` column is overwritten.
    """
    sized_df = docs.select(
        *_group_and_size_columns(group), "doc_id", F.struct("*").alias("row")
    )
    sort_cols = ["shard", "group", "doc_id"]
    assigned_df, _, _ = _assign_shards(sized_df, num_shards, block_groups, earlier)
    sorted_df = assigned_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    columns = (F.col("row")[name].alias(name) for name in docs.drop("shard").columns)
    sorted_df.select(*columns, "shard").write.parquet(path, partitionBy="shard")


def verify_shards(written_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Reconcile written shards with the manifest, returning ``shard, n_docs, bytes, intact`` for each shard in either.

    ``written_df`` is the output of :func:`write_shards`, read back. The manifest must include ``doc_id`` and
    ``text_crc32``, the CRC-32 of the text with null treated as empty. A shard is not ``intact`` if a row is missing,
    duplicated, modified or in the wrong shard. Row order and other columns are ignored. Only sums are shuffled.
    """
    _, size = _group_and_size_columns("text")
    actual_df = written_df.select(
        "shard",
        "doc_id",
        size,
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    combined_df = actual_df.withColumn("sign", F.lit(1)).union(
        manifest_df.select(*actual_df.columns, F.lit(-1))
    )
    signed_hash = F.col("sign") * F.xxhash64("doc_id", "size", "text_crc32").cast(
        "decimal(20, 0)"
    )
    return combined_df.groupBy("shard").agg(
        F.expr("count_if(sign = 1) AS n_docs"),
        F.expr("sum(if(sign = 1, size, 0)) AS bytes"),
        (F.sum(signed_hash) == 0).alias("intact"),
    )


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Assign each item to a shard with the Karmarkar-Karp method, starting from the existing shard ``loads``.

    A partial partition is a heap of its non-empty subsets. Each subset is a ``(load, root)`` pair, where the root is
    its highest member index and shards are indexed after all items. Ties in spread go to the older partition.
    """
    n_items, n_shards = len(sizes), len(loads)
    shard_subsets = sorted((load, n_items + shard) for shard, load in enumerate(loads))
    heap = [
        (-size * (n_shards > 1), item, size, [(size, item)])
        for item, size in enumerate(sizes)
    ]
    heap.append((min(loads) - max(loads), n_items, max(loads), shard_subsets))
    heapq.heapify(heap)
    parents = np.arange(n_items + n_shards)
    for seq_num in range(n_items + 1, 2 * n_items + 1):
        (*_, max_load, subsets), (*_, other_max_load, other_subsets) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        # The largest subsets on each side pair with empty ones, so only the smallest, if any, need merging.
        overlap = range(len(subsets) + len(other_subsets) - n_shards)
        ascending = [heapq.heappop(subsets) for _ in overlap]
        descending = [heapq.heappop(other_subsets) for _ in overlap][::-1]
        for (load, root), (other_load, other_root) in zip(ascending, descending):
            parents[min(root, other_root)] = max(root, other_root)
            other_subsets.append((load + other_load, max(root, other_root)))
        for subset in other_subsets:
            heapq.heappush(subsets, subset)
        max_load = max(max_load, other_max_load, max(other_subsets)[0])
        heapq.heappush(
            heap,
            (
                (subsets[0][0] if len(subsets) == n_shards else 0) - max_load,
                seq_num,
                max_load,
                subsets,
            ),
        )
    while (parents < n_items).any():
        parents = parents[parents]
    return (parents[:n_items] - n_items).astype(np.int32)


def _group_and_size_columns(group: Column | str) -> list[Column]:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD
    return [group_key(group).alias("group"), size.alias("size")]


def _assign_shards(
    df: DataFrame, num_shards: int, block_groups: int, earlier: DataFrame | None
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Add ``shard`` to rows with ``group, size``. Also return the existing and new row counts per shard."""
    validate_positive(shards=num_shards, block_groups=block_groups)
    groups_df = df.groupBy("group").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("members")
    )
    existing_totals = totals = np.zeros((num_shards, 2), np.int64)
    assignments = []
    if earlier is not None:
        existing_totals = _compute_shard_totals(
            earlier.selectExpr("shard", "size AS bytes", "1 AS members"), num_shards
        )
        existing_groups_df = earlier.groupBy(F.col("group_key").alias("group")).agg(
            F.min("shard").alias("shard")
        )
        matched_df = checkpointed(
            groups_df.join(existing_groups_df.hint("merge"), "group", "left")
        ).df
        assignments.append(checkpointed(matched_df, where="shard IS NOT NULL"))
        groups_df = matched_df.filter("shard IS NULL").drop("shard")
        totals = existing_totals + _compute_shard_totals(assignments[-1].df, num_shards)
    for wave_df, num_blocks in _iter_waves(
        groups_df, num_shards, max(block_groups, _MIN_GROUPS_PER_SHARD * num_shards)
    ):
        assignments.append(
            checkpointed(
                _balance_wave(
                    wave_df, num_blocks, (totals[:, 0] // num_blocks).tolist()
                )
            )
        )
        totals = totals + _compute_shard_totals(assignments[-1].df, num_shards)
    assignments_df = reduce(DataFrame.union, (part.df for part in assignments))
    lookup = Materialized(
        assignments_df,
        sum(part.rows for part in assignments),
        sum(part.size for part in assignments),
        {},
    )
    joined_df = join_lookup(df, lookup, ["group"], weight="members").drop(
        "bytes", "members"
    )
    return joined_df, existing_totals[:, 1], (totals - existing_totals)[:, 1]


def _compute_shard_totals(assigned_df: DataFrame, num_shards: int) -> np.ndarray:
    """Sum ``bytes`` and ``members`` per shard."""
    totals = np.zeros((num_shards, 2), np.int64)
    for shard, *sums in assigned_df.groupBy("shard").sum("bytes", "members").collect():
        if shard not in range(num_shards):
            raise ValueError(
                f"an earlier load used the shard {shard}, which is not among these {num_shards}"
            )
        totals[shard] = sums
    return totals


def _iter_waves(
    groups_df: DataFrame, num_shards: int, block_groups: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each wave's groups with a ``block`` column, and the number of blocks sharing the existing imbalance."""
    checkpoint = checkpointed(groups_df, bytes=F.sum("bytes"))
    num_blocks = math.ceil(checkpoint.rows / block_groups)
    bucketed_df = checkpoint.df.withColumn(
        "block", F.pmod("group", F.lit(max(num_blocks, 1)))
    )
    if num_blocks > 1:
        is_large = F.col("bytes") > _LARGE_GROUP_FRACTION * checkpoint.metrics[
            "bytes"
        ] / (num_blocks * num_shards)
        yield from _iter_waves(checkpoint.df.filter(is_large), num_shards, block_groups)
        bucketed_df = bucketed_df.filter(~is_large)
        yield bucketed_df.filter("block > 0"), num_blocks
    yield bucketed_df.filter("block = 0"), 1


def _balance_wave(wave_df: DataFrame, num_blocks: int, loads: list[int]) -> DataFrame:
    def assign_block_shards(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("group").drop_columns("block")
        return sorted_block.append_column(
            "shard",
            pa.array(
                partition_by_differencing(sorted_block["bytes"].to_pylist(), loads)
            ),
        )

    repartitioned_df = wave_df.repartition(
        min(num_blocks, get_shuffle_partitions(wave_df)), "block"
    )
    return repartitioned_df.groupBy("block").applyInArrow(
        assign_block_shards, "group long, bytes long, members long, shard int"
    )
