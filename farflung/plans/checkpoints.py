"""Reliable checkpoints with observed metrics, and size checks for collecting to the driver."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from farflung.settings import Limit
from farflung.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_TASK_BYTES = 8 << 20

# The checkpoints written so far in this thread's innermost ``temporary_checkpoints`` context.
_temp_checkpoints: ContextVar[list[DataFrame]] = ContextVar("temporary")


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame with its row count, estimated size in bytes and any additional metrics."""

    df: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @staticmethod
    def of(spark: SparkSession, table: pa.Table) -> "Materialized":
        """Wrap a collected Arrow table, which needs no checkpoint."""
        return Materialized(
            spark.createDataFrame(table), table.num_rows, table.nbytes, {}
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within the broadcast limit."""
        return self.size <= Limit.BROADCAST_BYTES.of(self.df)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="farflung-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, where: str = "true", **metrics: Column) -> Materialized:
    """Write ``df`` to a checkpoint that survives executor loss, aggregating ``metrics`` in the same job.

    The metrics cover all input rows, but only rows matching ``where`` are written.
    """
    get_checkpoint_dir(df.sparkSession)
    observation = Observation()
    size_bytes = F.sum(F.when(F.expr(where), estimate_row_bytes(df.schema)))
    aggs = {"_rows": F.expr(f"count_if({where})"), "_size": size_bytes, **metrics}
    checkpoint = (
        df.observe(observation, *(expr.alias(name) for name, expr in aggs.items()))
        .filter(where)
        .checkpoint()
    )
    _temp_checkpoints.get([]).append(checkpoint)
    observed = dict(observation.get)
    return Materialized(
        checkpoint, observed.pop("_rows"), observed.pop("_size") or 0, observed
    )


def checkpointed(df: DataFrame, where: str = "true", **metrics: Column) -> Materialized:
    """Materialize ``df`` and coalesce it by size, since a small output from a large job has tiny partitions."""
    materialized = materialize(df, where, **metrics)
    n_partitions = max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        materialized.size // _TASK_BYTES,
    )
    return replace(materialized, df=materialized.df.coalesce(n_partitions))


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that :func:`materialize` wrote within this context.

    Any results needed afterwards must be collected or written to a table before exiting.
    """
    checkpoints: list[DataFrame] = []
    token = _temp_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _temp_checkpoints.reset(token)
        for checkpoint in checkpoints:
            _remove_checkpoint(checkpoint)


def release_checkpoint(table: Materialized) -> None:
    """Delete a checkpoint returned by :func:`materialize`. It must not be read afterwards."""
    _remove_checkpoint(table.df)


def _remove_checkpoint(df: DataFrame) -> None:
    files.delete_owned_path(
        df.sparkSession,
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` if its estimated size is within the broadcast limit, otherwise return None."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    return df.toArrow() if size_bytes <= Limit.BROADCAST_BYTES.of(df) else None


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size of a row as eight bytes per value, plus the contents of strings and arrays."""
    size_exprs = [
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in schema
    ]
    return F.expr(" + ".join(["0L", *size_exprs]))


def _value_bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        size_sql = " + ".join(
            _value_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size_sql = f"8L * array_size({expr})"
    elif isinstance(dtype, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_value_bytes_sql('item', dtype.elementType)})"
    elif isinstance(dtype, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    else:
        return "8"
    return f"8 + coalesce({size_sql}, 0)"
