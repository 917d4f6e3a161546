"""A NumPy-backed open-addressing hash table that maps equal byte strings in a batch to the same slot."""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farflung.llm.hashing import xxhash64

_EMPTY_SLOT = -1


class Interned(NamedTuple):
    """The slot of each input string, plus the bucket and count of each slot. Empty slots have a count of 0."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(ngrams: pa.Array, n_buckets: int) -> Interned:
    """Intern byte strings by xxhash64. The CRC-32 bucket is computed only once per distinct string."""
    slots, table = linear_probe(ngrams, xxhash64(ngrams))
    occupied = np.flatnonzero(table != _EMPTY_SLOT)
    buckets = np.zeros(len(table), np.int64)
    distinct_ngrams = ngrams.take(table[occupied]).to_numpy(zero_copy_only=False)
    buckets[occupied] = (
        np.fromiter(map(zlib.crc32, distinct_ngrams), np.int64, len(occupied))
        % n_buckets
    )
    return Interned(slots, buckets, np.bincount(slots, minlength=len(table)))


def linear_probe(ngrams: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert strings by vectorized linear probing. Return each string's slot and the string index stored in each slot.

    When several strings probe the same empty slot, one of them claims it. A string stops probing once the occupant
    matches both its hash and its bytes, so a hash collision costs an extra probe but never merges distinct strings.
    Equal strings follow the same probe sequence, and the load factor is at most 0.5.
    """
    mask = (2 << len(hashes).bit_length()) - 1
    table = np.full(mask + 1, _EMPTY_SLOT, np.int32)
    slots = hashes.view(np.int64) & mask
    pending = np.arange(len(hashes), dtype=np.int32)
    while len(pending):
        probed_slots = slots[pending]
        is_empty = table[probed_slots] == _EMPTY_SLOT
        table[probed_slots[is_empty]] = pending[is_empty]
        occupants = table[probed_slots]
        is_match = hashes[occupants] == hashes[pending]
        is_match[is_match] = np.asarray(
            pc.equal(ngrams.take(occupants[is_match]), ngrams.take(pending[is_match]))
        )
        pending = pending[~is_match]
        slots[pending] = (slots[pending] + 1) & mask
    return slots, table
