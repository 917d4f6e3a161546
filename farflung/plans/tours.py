"""Route queries to many cells of an inverted file (IVF) index without replicating them per cell.

Neighbouring cells form a cell group that fits in one task. Each query is shuffled once to every group it probes, with
a bitmask of its cells, and is streamed against that group's blocks. The number of groups scales with the core count,
not the table size, until the groups reach their size limit. Hot groups are replicated across several tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType
from pyspark.sql.pandas.types import to_arrow_type

from farflung.functions.keys import random_bucket
from farflung.kernels.arrays import row_slices
from farflung.kernels.pivots import partition_by_proximity
from farflung.plans.arrow import Batches, call_arrow_udf, coalesce_batches, map_batches
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.pivots import PivotIndex
from farflung.settings import Limit

_MIN_CELL_GROUPS = 12
_TASKS_PER_CORE = 2
# Minimum work that justifies a task, as a fraction of the pairs between two full blocks.
_MIN_TASK_TILES = 1 / 16
# Batch size of a task's streamed side, in blocks.
_BLOCKS_PER_BATCH = 2
_SALT_SEED = -2
_ROUTES_TYPE = "array<struct<district: int, seats: binary, work: double>>"


@dataclass(frozen=True)
class BlockProbe:
    """One block of ``cell``: its points (``residents``) and the sorted indices (``rows``) of the queries probing it."""

    cell: int
    residents: pa.Table
    rows: np.ndarray


# Takes a batch of queries and their block probes. A query is paired with each block of its cells in exactly one call.
ProbeHandler = Callable[[pa.Table, Iterable[BlockProbe]], Batches]


@dataclass(frozen=True)
class CellGroups:
    """Maps each of the sorted ``cells`` to its group (``district``), slot in it (``seat``) and row count (``rows``).

    ``capacity`` is the approximate row limit per task. Only a single-cell group may exceed it.
    """

    cells: np.ndarray
    district: np.ndarray
    seat: np.ndarray
    rows: np.ndarray
    capacity: float

    def __len__(self) -> int:
        return int(self.district.max()) + 1

    def stops(self, cell_lists: pa.ListArray) -> pa.Array:
        """Encode each cell list as one route per group, with a slot bitmask and the probed cells' total row count."""
        return pa.concat_arrays(
            [
                self._stops(cell_lists[rows])
                for rows in row_slices(len(cell_lists), len(self.cells))
            ]
        )

    def routes(self, group_routes: pa.ListArray) -> pa.Array:
        """Decode the output of :meth:`stops` back into cell lists."""
        query_idx, group_ids, bitmasks = self._unpacked(group_routes)
        cell_ids = np.zeros((len(self), 8 * self._width), np.int32)
        cell_ids[self.district, self.seat] = self.cells
        route_idx, slots = np.nonzero(np.unpackbits(bitmasks, axis=1))
        return _build_list_array(
            query_idx[route_idx],
            len(group_routes),
            cell_ids[group_ids[route_idx], slots],
        )

    def meetings(
        self, group_routes: pa.ListArray, blocks: list[tuple[int, pa.Table]]
    ) -> Iterator[BlockProbe]:
        """Yield a probe for each block of one cell group that at least one query is routed to."""
        query_idx, _, bitmasks = self._unpacked(group_routes)
        for cell, block in blocks:
            byte, bit = divmod(int(self.seat[np.searchsorted(self.cells, cell)]), 8)
            if len(rows := query_idx[(bitmasks[:, byte] & (128 >> bit)) > 0]):
                yield BlockProbe(cell, block, rows)

    @property
    def _width(self) -> int:
        return int(self.seat.max()) // 8 + 1

    def _stops(self, cell_lists: pa.ListArray) -> pa.Array:
        cell_idx = np.searchsorted(self.cells, cell_lists.flatten().to_numpy())
        keys, route_idx = np.unique(
            _list_parent_indices(cell_lists) * len(self) + self.district[cell_idx],
            return_inverse=True,
        )
        query_idx, group_ids = np.divmod(keys, len(self))
        is_probed = np.zeros((len(keys), 8 * self._width), bool)
        is_probed[route_idx, self.seat[cell_idx]] = True
        bitmasks = pa.Array.from_buffers(
            pa.binary(self._width),
            len(keys),
            [None, pa.py_buffer(np.packbits(is_probed))],
        )
        work = np.bincount(route_idx, self.rows[cell_idx]).astype(float)
        fields = [group_ids.astype(np.int32), bitmasks.cast(pa.binary()), work]
        return _build_list_array(
            query_idx,
            len(cell_lists),
            pa.StructArray.from_arrays(fields, ["district", "seats", "work"]),
        )

    def _unpacked(
        self, group_routes: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = group_routes.flatten()
        bitmasks = np.frombuffer(
            b"".join(flat.field("seats").to_numpy(zero_copy_only=False)), np.uint8
        )
        return (
            _list_parent_indices(group_routes),
            flat.field("district").to_numpy(),
            bitmasks.reshape(len(flat), self._width),
        )


@dataclass(frozen=True)
class RoutedQueries:
    """Queries against an ``index``. ``df`` holds their ``id, vec``, the ``cells`` to probe, and any extra columns."""

    index: PivotIndex
    df: DataFrame

    @cached_property
    def districts(self) -> CellGroups:
        """The index's cells, grouped by proximity."""
        blocks = self.index.blocks.df
        pivots = self.index.cells.pivots
        row_counts = (
            blocks.groupBy("cell")
            .agg(F.sum(F.size("others")))
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
        )
        capacity = max(
            Limit.DISTRICT_BYTES.of(blocks)
            * int(row_counts.sum())
            / self.index.blocks.size,
            1,
        )
        target_rows = row_counts.sum() / max(
            _MIN_CELL_GROUPS, blocks.sparkSession.sparkContext.defaultParallelism
        )
        groups = partition_by_proximity(
            pivots.coords,
            row_counts,
            min(max(target_rows, Limit.BLOCK_ROWS.of(blocks)), capacity),
        )
        group_ids, slots = np.empty((2, len(pivots)), np.int32)
        for group_id, members in enumerate(groups):
            group_ids[members], slots[members] = group_id, np.arange(len(members))
        return CellGroups(pivots.ids, group_ids, slots, row_counts, capacity)

    @cached_property
    def visitors(self) -> Materialized:
        """The materialized queries, with ``cells`` encoded as ``stops``. The ``visits`` metric counts cell probes."""
        route_cols = {
            "stops": call_arrow_udf(self.districts.stops, _ROUTES_TYPE, "cells"),
            "_visits": F.size("cells"),
        }
        materialized = materialize(
            self.df.withColumns(route_cols).drop("cells"),
            visits=F.expr("coalesce(sum(_visits), 0)"),
        )
        return replace(materialized, df=materialized.df.drop("_visits"))

    def look_up(self, handler: ProbeHandler, schema: str) -> DataFrame:
        """Like :meth:`run`, but optimized for a ``handler`` that yields few rows per query.

        If the queries fit the broadcast limit when replicated per probed cell, the index is not shuffled.
        """
        queries = self.visitors
        return_type = ArrayType(DataType.fromDDL(schema))
        if queries.metrics[
            "visits"
        ] * queries.size > queries.rows * Limit.BROADCAST_BYTES.of(self.df):
            return self.run(handler, schema)
        row_type = to_arrow_type(return_type.elementType)

        def probe_tiles(
            members: pa.Array, cells: pa.Array, others: pa.Array
        ) -> pa.Array:
            results = [pa.array([], row_type)]
            parent_indices = [np.empty(0, int)]
            for tile, (query_batch, cell, block) in enumerate(
                zip(_tables(members), cells.to_pylist(), _tables(others))
            ):
                for batch in handler(
                    query_batch, [BlockProbe(cell, block, np.arange(len(query_batch)))]
                ):
                    results.append(batch.to_struct_array().cast(row_type))
                    parent_indices.append(np.full(len(batch), tile))
            return _build_list_array(
                np.concatenate(parent_indices), len(cells), pa.concat_arrays(results)
            )

        routed = queries.df.withColumn(
            "cells", call_arrow_udf(self.districts.routes, "array<int>", "stops")
        ).drop("stops")
        tiles = self.index.visit(
            materialize(routed), *routed.drop("id", "vec", "cells").columns
        )
        results_col = call_arrow_udf(
            probe_tiles, return_type, "members", "cell", "others", filtered=True
        )
        return tiles.select(results_col.alias("answers")).select(F.inline("answers"))

    def run(self, handler: ProbeHandler, schema: str) -> DataFrame:
        """Apply ``handler`` to all block probes and return the rows it yields."""
        cell_groups = self.districts
        batch_bytes = _BLOCKS_PER_BATCH * Limit.BLOCK_BYTES.of(self.df)

        def probe_partition(batches: Batches) -> Batches:
            blocks = []

            def split_off_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
                n_blocks = len(batch) - batch["cell"].null_count
                blocks.extend(
                    zip(
                        batch["cell"][:n_blocks].to_pylist(),
                        _tables(batch["others"][:n_blocks]),
                    )
                )
                return _structs_to_batch(batch["visitor"][n_blocks:])

            for queries in coalesce_batches(
                map(split_off_blocks, batches), batch_bytes
            ):
                yield from handler(
                    queries,
                    cell_groups.meetings(queries["stops"].combine_chunks(), blocks),
                )

        shuffle_input, n_tasks = self.travellers()
        partitioned = shuffle_input.repartitionById(
            n_tasks, "task"
        ).sortWithinPartitions(F.col("cell").asc_nulls_last())
        return map_batches(partitioned.drop("task"), probe_partition, schema)

    def travellers(self) -> tuple[DataFrame, int]:
        """Return the rows to shuffle (``task`` plus either ``cell, others`` or ``visitor``) and the task count.

        A hot group's queries are salted into ``lanes`` buckets, with its blocks replicated to each. The blocks of a
        cell too large for one task are salted into ``layers`` buckets, with its queries replicated to each.
        """
        spark = self.df.sparkSession
        cell_groups = self.districts
        queries = self.visitors.df
        work_by_group = (
            queries.select(F.inline("stops"))
            .groupBy("district")
            .sum("work")
            .toArrow()
            .sort_by("district")
        )
        probed_groups, work = (column.to_numpy() for column in work_by_group.columns)
        target_tasks = max(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism, len(probed_groups)
        )
        work_per_task = max(
            work.sum() / target_tasks,
            _MIN_TASK_TILES * Limit.BLOCK_ROWS.of(queries) ** 2,
        )
        query_buckets = np.ceil(work / work_per_task).astype(np.int64)
        block_buckets = np.ceil(
            np.bincount(cell_groups.district, cell_groups.rows)[probed_groups]
            / cell_groups.capacity
        ).astype(np.int64)
        tasks = query_buckets * block_buckets
        plan = pa.table(
            {
                "district": probed_groups,
                "first": tasks.cumsum() - tasks,
                "lanes": query_buckets,
                "layers": block_buckets,
            }
        )
        cells = pa.table({"cell": cell_groups.cells, "district": cell_groups.district})
        plan_by_cell = plan.join(cells, "district", join_type="inner")

        def explode_salts(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        task = F.expr("int(first + layer * lanes + lane) AS task")
        blocks = self.index.blocks.df.join(
            F.broadcast(spark.createDataFrame(plan_by_cell)), "cell"
        )
        blocks = blocks.withColumn(
            "layer", random_bucket(_SALT_SEED, F.col("layers"), F.expr("others[0].id"))
        )
        blocks = blocks.withColumn("lane", explode_salts("lanes")).select(
            task, "cell", "others"
        )
        query_struct = F.struct(
            *queries.drop("stops").columns, F.array("stop").alias("stops")
        ).alias("visitor")
        routed = queries.withColumn("stop", F.explode("stops")).select(
            "stop.district", query_struct
        )
        routed = routed.join(F.broadcast(spark.createDataFrame(plan)), "district")
        routed = routed.withColumn(
            "lane", random_bucket(_SALT_SEED, F.col("lanes"), "visitor.id")
        )
        # Use an empty array instead of null: Spark's Arrow writer rescans a batch's trailing null arrays after each row.
        empty_block = F.array().cast(blocks.schema["others"].dataType).alias("others")
        routed = routed.withColumn("layer", explode_salts("layers")).select(
            task, empty_block, "visitor"
        )
        return blocks.unionByName(routed, allowMissingColumns=True), max(
            int(tasks.sum()), 1
        )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _build_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def _tables(blocks: pa.ListArray) -> Iterator[pa.Table]:
    return (
        pa.Table.from_batches([_structs_to_batch(block.values)]) for block in blocks
    )


def _structs_to_batch(structs: pa.StructArray) -> pa.RecordBatch:
    return pa.record_batch(structs.flatten(), [field.name for field in structs.type])
