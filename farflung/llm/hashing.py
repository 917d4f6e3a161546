"""Vectorized xxhash64 for short byte strings that avoids creating a Python object per string."""

import numpy as np
import pyarrow as pa
import xxhash

# The five primes from the XXH64 specification, and the minimum input length that is processed in stripes.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def xxhash64(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash (seed 0) of each string. The input must not contain nulls.

    Strings of equal length go through the same steps, so each length is hashed as one vectorized batch. The few strings
    that are at least one stripe long are hashed individually.
    """
    hashes = np.empty(len(strings), np.uint64)
    if not len(strings):
        return hashes
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    lengths = np.minimum(np.diff(offsets), _STRIPE_BYTES).astype(np.uint8)
    group_ends = np.bincount(lengths, minlength=_STRIPE_BYTES + 1).cumsum()
    *rows_by_length, long_rows = np.split(
        lengths.argsort(kind="stable"), group_ends[:-1]
    )
    for length, rows in enumerate(rows_by_length):
        if len(rows):
            hashes[rows] = _hash_fixed_length(data, offsets[rows], length)
    hashes[long_rows] = np.fromiter(
        map(xxhash.xxh64_intdigest, binary.take(long_rows).to_pylist()),
        np.uint64,
        len(long_rows),
    )
    return hashes


def _hash_fixed_length(data: pa.Buffer, starts: np.ndarray, length: int) -> np.ndarray:
    def read_lane(offset: int, width: int) -> np.ndarray:
        unaligned = np.ndarray(
            data.size - offset - width + 1, f"<u{width}", data, offset, strides=1
        )
        return unaligned[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), _PRIME_5 + np.uint64(length))
    for offset in range(0, length & ~7, 8):
        state ^= _rotate_left(read_lane(offset, 8) * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    if length & 4:
        state = (
            _rotate_left(state ^ read_lane(length & ~7, 4) * _PRIME_1, 23) * _PRIME_2
            + _PRIME_3
        )
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ read_lane(offset, 1) * _PRIME_5, 11) * _PRIME_1
    state = (state ^ state >> np.uint64(33)) * _PRIME_2
    state = (state ^ state >> np.uint64(29)) * _PRIME_3
    return state ^ state >> np.uint64(32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)
