"""Test that vectorized hashing matches the xxhash package."""

import random

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm.hashing import xxhash64


def reference_hashes(strings: list[bytes]) -> list[int]:
    return [xxhash.xxh64_intdigest(string) for string in strings]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_hashes_match_reference_across_lengths_batched_and_individually(kind):
    rng = random.Random(0)
    strings = [rng.randbytes(length) for length in [*range(70), 100_000] * 2]
    rng.shuffle(strings)
    assert xxhash64(pa.array(strings, kind)).tolist() == reference_hashes(strings)
    assert [
        xxhash64(pa.array([string], kind)).item() for string in strings
    ] == reference_hashes(strings)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(max_size=40), max_size=12), st.integers(0, 3))
def test_handles_sliced_and_empty_arrays(strings, offset):
    assert xxhash64(
        pa.array(strings, pa.binary())[offset:]
    ).tolist() == reference_hashes(strings[offset:])
