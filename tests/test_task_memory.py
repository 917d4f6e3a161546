"""Tests that Python worker memory usage does not grow with task size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farflung.kernels.arrays import row_values, to_vectors
from farflung.plans import arrow
from farflung.plans.chunks import Chunks
from tests.helpers import make_points_df


@pytest.mark.parametrize(
    ("value", "width"), [(1.0, 1), (-0.0, 4), (300.5, 4), (0.1, 8), (1e300, 8)]
)
def test_chunks_use_smallest_lossless_dtype(spark, value, width):
    coords = np.where(np.eye(20), value, 0.0)
    chunks = Chunks.of(make_points_df(spark, dict(enumerate(coords.tolist()))))
    assert (
        chunks.df.agg(F.sum(F.octet_length("coords"))).first()[0] == width * coords.size
    )
    points, _ = chunks.best(lambda chunk, stored: np.ones(len(chunk)), 20)
    assert points.coords.tobytes() == coords.tobytes()


@pytest.mark.parametrize("as_batches", [False, True])
def test_results_spill_to_disk_until_input_is_exhausted(as_batches):
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def make_1mb_result(fill_value: int) -> pa.Array | pa.RecordBatch:
        values = pa.repeat(fill_value, 1 << 17)
        return pa.record_batch([values], ["n"]) if as_batches else values

    def generate_results():
        for i in range(100):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield make_1mb_result(i)

    for i, result in zip(
        range(100), arrow._buffer_results(generate_results()), strict=True
    ):
        assert len(memory_samples) == 100 and result.equals(make_1mb_result(i))
    assert max(memory_samples) < 20 << 20


def test_float32_blocks_are_upcast_one_at_a_time():
    coords = np.ones((20_000, 64), np.float32)
    points = pa.StructArray.from_arrays(
        [np.arange(20_000), to_vectors(coords)], ["id", "vec"]
    )
    blocks = pa.ListArray.from_arrays(
        np.arange(0, 20_001, 1000, dtype=np.int32), points
    )
    tracemalloc.start()
    try:
        dtypes = {block.coords.dtype.name for block in row_values(blocks)}
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert dtypes == {"float64"} and peak_bytes < coords.nbytes / 2
