"""Pack groups of any size into rows of bounded size.

A block is one row whose ``members`` array holds a uniformly random subset of a group, sorted by ``id``. A small group
fits in one block and a large one is split, so no task ever loads an entire large group. A tile is a pair of blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from farflung.functions.keys import mod_bucket, random_bucket
from farflung.kernels.arrays import row_values
from farflung.plans.arrow import call_arrow_udf
from farflung.plans.checkpoints import materialize, estimate_row_bytes
from farflung.plans.joins import join_lookup, null_safe_join
from farflung.settings import Limit, get_shuffle_partitions

_SPLIT_SEED = -1
# Fixed cost per group, as a fraction of the cost of a full block.
_GROUP_OVERHEAD = 0.02
# Spark builds all of a task's arrays on the heap at once, and does not spill until there are over a hundred.
_BLOCKS_PER_TASK = 6
_MAX_TILE_GROUP_SIDE = 16
# A join task buffers both strips of blocks for each of its tile groups, and one strip twice. One tile group with three
# times the side length therefore uses as much memory as the four that ``plan_tile_groups`` plans per task.
_MAX_WIDENING = 3
_TILE_GROUPS_PER_CORE = 2
_MAX_TASKS = 1_000_000

# Takes a block's points, plus any extra columns, and returns the indices of the points to keep.
Selector = Callable[..., Sequence[int]]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of ``keys, block, n_blocks, members``.

    ``width`` is the maximum number of blocks in a group, and ``pairs`` is the total number of within-group block pairs.
    """

    df: DataFrame
    keys: list[str]
    width: int = 1
    pairs: int = 0

    def checkpointed(self) -> "Blocks":
        """Checkpoint the blocks so that they can be reused without recomputation."""
        return replace(self, df=materialize(self.df).df)

    def keeping(self, selector: Selector) -> "Blocks":
        """Filter each block to the members at the ascending indices returned by ``selector``."""
        return replace(
            self, df=self.df.withColumn("members", select_members(selector, "members"))
        )

    def worth_another_pass(self, previous_width: float) -> bool:
        """Return whether the largest group still spans multiple blocks and shrank significantly in the last pass."""
        return 1 < self.width <= 0.75 * previous_width

    def rows(self) -> DataFrame:
        """Explode the blocks back into one row per member."""
        return self.df.select(*self.keys, F.inline("members"))


def pack(
    rows: DataFrame,
    keys: Sequence[str],
    size: int | None = None,
    at_most: int | None = None,
    scale: int = 1,
) -> Blocks:
    """Pack each group's rows into blocks. ``id`` must be unique within a group.

    Blocks hold up to roughly ``size`` rows. By default the session's block limits apply, with the row limit multiplied
    by ``scale``. Groups are counted first so that large ones can be split by a hash of the id. That pass is skipped
    if ``at_most``, a known upper bound on the rows per group, fits in one block.
    """
    keys = list(keys)
    block_rows = size or scale * Limit.BLOCK_ROWS.of(rows)
    member = F.struct(
        "id", *(name for name in rows.columns if name not in (*keys, "id"))
    )
    members = F.sort_array(F.collect_list(member)).alias("members")

    if at_most is not None and at_most <= block_rows:
        return _as_single_blocks(
            rows.repartition(*keys) if keys else rows, keys, members
        )

    group_sizes = rows.groupBy(*keys).agg(
        (F.count(F.lit(1)) / block_rows).alias("_by_rows"),
        (F.sum(estimate_row_bytes(rows.schema)) / Limit.BLOCK_BYTES.of(rows)).alias(
            "_by_bytes"
        ),
    )
    n_blocks_sql = "_by_rows" if size else "greatest(_by_rows, _by_bytes)"
    oversized = materialize(
        group_sizes.withColumn("n_blocks", F.expr(f"int(ceil({n_blocks_sql}))")),
        where="n_blocks > 1",
        width=F.max("n_blocks"),
        pairs=F.expr("sum(n_blocks * (n_blocks - 1L) div 2)"),
        work=F.expr(f"coalesce(sum({n_blocks_sql} + {_GROUP_OVERHEAD}), 1)"),
        volume=F.expr("coalesce(sum(_by_bytes), 0)"),
    )
    # Blocks take far more work per byte than AQE assumes, especially when duplicates compress well.
    n_tasks = _choose_num_tasks(
        rows,
        oversized.metrics["work"],
        at_least=oversized.metrics["volume"] / _BLOCKS_PER_TASK,
    )
    if not oversized.rows:
        return _as_single_blocks(
            rows.repartition(n_tasks, *keys) if keys else rows, keys, members
        )
    with_counts = join_lookup(rows, oversized, keys, "left", weight="n_blocks").fillna(
        {"n_blocks": 1}
    )
    salted = with_counts.withColumn(
        "block", random_bucket(_SPLIT_SEED, F.col("n_blocks"), "id")
    )
    blocks = (
        salted.repartition(n_tasks, *keys, "block")
        .groupBy(*keys, "block", "n_blocks")
        .agg(members)
    )
    return Blocks(blocks, keys, oversized.metrics["width"], oversized.metrics["pairs"])


def _as_single_blocks(rows: DataFrame, keys: list[str], members: Column) -> Blocks:
    grouped = rows.groupBy(*keys).agg(members).where("size(members) > 0")
    return Blocks(grouped.withColumns({"block": F.lit(0), "n_blocks": F.lit(1)}), keys)


def tiles(blocks: Blocks) -> DataFrame:
    """Return ``keys, members, others``: one row per block (null ``others``) and one per within-group block pair.

    Any two members of a group are paired in exactly one tile, and a large group's tiles are spread over all tasks.
    Tiles are shuffled in square tile groups, where 2 * n blocks produce n * n tiles. A group's tile groups each go to
    a different task, so they can be few and large, which keeps block replication low.
    """
    keys = blocks.keys
    df = blocks.checkpointed().df if blocks.pairs else blocks.df
    diagonal_tiles = df.select(
        *keys,
        "members",
        F.lit(None).cast(df.schema["members"].dataType).alias("others"),
    )
    if not blocks.pairs:
        return diagonal_tiles
    side, n_tasks = plan_tile_groups(df, blocks.pairs)
    target_groups = (
        _TILE_GROUPS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    side = max(
        side,
        min(
            math.ceil(math.sqrt(blocks.pairs / target_groups)),
            _MAX_WIDENING * side,
            _MAX_TILE_GROUP_SIDE,
        ),
    )
    n_tasks = min(
        max(n_tasks, math.comb(math.ceil(blocks.width / side) + 1, 2)), _MAX_TASKS
    )
    strips = F.explode(F.expr(f"sequence(0, (n_blocks - 1) div {side})"))
    replicas = df.where("n_blocks > 1").withColumns(
        {"own": F.expr(f"block div {side}"), "strip": strips}
    )
    tile_group_id = F.expr(
        "greatest(own, strip) * (greatest(own, strip) + 1) div 2 + least(own, strip)"
    )
    partition_id = mod_bucket(
        random_bucket(_SPLIT_SEED, n_tasks, *keys) + tile_group_id, n_tasks
    )
    replicas = replicas.withColumns(
        {"square": F.struct(*keys, tile_group_id), "_task": partition_id}
    )
    left = replicas.where(
        f"block < least((strip + 1) * {side}, n_blocks) - 1"
    ).repartitionById(n_tasks, "_task")
    right = replicas.where(f"block > strip * {side}").repartitionById(n_tasks, "_task")
    right = right.selectExpr("_task", "square", "block AS partner", "members AS others")
    joined = left.join(right.hint("merge"), ["_task", "square"])
    return diagonal_tiles.unionByName(
        joined.where("block < partner").select(*keys, "members", "others")
    )


def plan_tile_groups(df: DataFrame, n_tiles: int) -> tuple[int, int]:
    """Return the tile group side length, in blocks, and the number of tasks to use for ``n_tiles`` tiles."""
    side = min(
        max(math.isqrt(n_tiles // (4 * get_shuffle_partitions(df))), 1),
        _MAX_TILE_GROUP_SIDE,
    )
    return side, _choose_num_tasks(
        df, max(n_tiles, 1), at_least=n_tiles / (side * _MAX_TILE_GROUP_SIDE)
    )


def cross_join_blocks(rows: DataFrame, salt_by: str, blocks: Blocks) -> DataFrame:
    """Cross join ``rows`` with ungrouped ``blocks``, adding each block's members as ``others``.

    Rows are salted by a hash of the ``salt_by`` column and the blocks are replicated for each salt value, so that
    no task sees all rows or all blocks.
    """
    n_salts = get_shuffle_partitions(rows)
    salted = rows.withColumn("_lane", random_bucket(_SPLIT_SEED, n_salts, salt_by))
    salted = salted.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(blocks.width - 1)))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("_lane")
    replicas = blocks.df.select(
        F.col("block").alias("_block"), F.col("members").alias("others"), all_salts
    )
    return null_safe_join(salted, replicas.hint("merge"), ["_lane", "_block"]).drop(
        "_lane", "_block"
    )


def apply_block_kernel(
    kernel: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Call a NumPy ``kernel`` once per row, passing member arrays as ``Points``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [kernel(*row) for row in zip(*map(row_values, arrays))], arrow_type
        )

    return call_arrow_udf(apply, spark_type, *columns, filtered=True)


def select_members(
    selector: Selector, members: str, *extra_cols: Column | str
) -> Column:
    """Return the elements of the ``members`` column at the indices given by ``selector(members, *extra_cols)``."""
    indices = apply_block_kernel(
        lambda *row: np.asarray(selector(*row), dtype=np.int32),
        "array<int>",
        members,
        *extra_cols,
    )
    return elements_at(members, indices)


def elements_at(array: Column | str, indices: Column | str) -> Column:
    """Return the array elements at the given 0-based indices, with null for out-of-bounds indices."""
    return F.transform(indices, lambda index: F.get(array, index))


def _choose_num_tasks(df: DataFrame, work_units: float, at_least: float) -> int:
    """Choose one task per work unit, capped at the session's shuffle partition count unless ``at_least`` is higher."""
    return math.ceil(
        min(max(min(work_units, get_shuffle_partitions(df)), at_least), _MAX_TASKS)
    )
