"""Helpers for running Python on Arrow batches, either as a column UDF or over whole partitions.

Results are buffered, up to a limit, until the task's input has been consumed. Otherwise the socket between the JVM and
the Python worker fills up in both directions at once, a state from which loopback TCP does not always recover. Only
the first few megabytes are buffered in memory; the rest spill to an anonymous temporary file that is deleted on close.
"""

import tempfile
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

_MAX_BUFFER_BYTES = 256 << 20
_MAX_MEMORY_BUFFER_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def call_arrow_udf(
    function: Callable[..., pa.Array],
    return_type: DataType | str,
    *columns: Column | str,
    filtered: bool = False,
) -> Column:
    """Apply a deterministic function of Arrow arrays to ``columns`` as a vectorized UDF.

    Predicate pushdown moves downstream filters past the UDF, and a filter on its result evaluates the UDF again.
    Set ``filtered`` if the result will be filtered: the UDF is then marked nondeterministic, which blocks all
    predicate pushdown past it so that it is evaluated only once.
    """

    def call(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _buffer_results(
            function(*batch) if isinstance(batch, tuple) else function(batch)
            for batch in batches
        )

    udf = F.arrow_udf(call, return_type)
    return (udf.asNondeterministic() if filtered else udf)(*columns)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches with ``mapInArrow``, buffering the output."""
    return df.mapInArrow(lambda batches: _buffer_results(function(batches)), schema)


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about ``target_bytes`` each."""
    return map(
        pa.Table.from_batches, _group_by_size(filter(len, batches), target_bytes)
    )


def _buffer_results(results: Iterator) -> Iterator:
    results = iter(results)
    while memory_buffer := list(_take_up_to_bytes(results, _MAX_MEMORY_BUFFER_BYTES)):
        overflow = _take_up_to_bytes(
            results, _MAX_BUFFER_BYTES - _MAX_MEMORY_BUFFER_BYTES
        )
        if (first_overflow := next(overflow, None)) is None:
            yield from memory_buffer
            continue
        with tempfile.TemporaryFile() as spill_file:
            spill_entries = [
                (spill_file.write(_serialize_arrow(chunk)), type(chunk))
                for chunk in chain([first_overflow], overflow)
            ]
            spill_file.seek(0)
            yield from memory_buffer
            for n_bytes, chunk_type in spill_entries:
                batch = pa.ipc.open_stream(spill_file.read(n_bytes)).read_next_batch()
                yield batch if chunk_type is pa.RecordBatch else batch[0]


def _serialize_arrow(chunk: pa.Array | pa.RecordBatch) -> pa.Buffer:
    if isinstance(chunk, pa.ChunkedArray):
        chunk = chunk.combine_chunks()
    batch = (
        chunk
        if isinstance(chunk, pa.RecordBatch)
        else pa.record_batch([chunk], ["result"])
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue()


def _take_up_to_bytes(chunks: Iterator, byte_budget: int) -> Iterator:
    """Yield chunks until their total size reaches or exceeds ``byte_budget``."""
    for chunk in chunks:
        yield chunk
        if (byte_budget := byte_budget - chunk.nbytes) <= 0:
            return


def _group_by_size(chunks: Iterator, target_bytes: int) -> Iterator[list]:
    group, group_bytes = [], 0
    for chunk in chunks:
        group.append(chunk)
        group_bytes += chunk.nbytes
        if group_bytes >= target_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group
