"""Vectorized tokenization of text batches into NumPy byte offsets, with hashing of words and word sequences."""

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches a word delimited by ASCII whitespace. Behaves identically in Java, Python and RE2.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_byte_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


NOT_SPACE = build_byte_table(WORD_PATTERN)
ALPHANUMERIC = build_byte_table(r"[0-9A-Za-z\x80-\xFF]")

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_WORDS_PER_CHUNK = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise with other hashes or non-negative integers. The result is order-sensitive."""
    return mix64(
        first * GOLDEN_GAMMA + np.asarray(second).astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, from 0 to their sum."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length ``keys`` changes value, including index 0."""
    changed = np.arange(len(keys[0])) == 0
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def intervals_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """Group values into ``n_rows`` lists. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's row index and the flattened elements. Null lists are treated as empty."""
    return (
        np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
        ),
        lists.flatten(),
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """A tokenized batch of texts, with words indexed across the whole batch."""

    data: (
        np.ndarray
    )  # UTF-8 bytes with a newline after each text, padded at the end with eight zero bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i contains the words in [bounds[i], bounds[i + 1])

    @property
    def size(self) -> int:
        """The total number of words in the batch."""
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-text counts, start indices and lengths of shingles of ``width`` words.

        A non-empty text shorter than ``width`` yields a single shingle of all its words.
        """
        widths = np.minimum(self.counts, width)
        shingle_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return (
            shingle_counts,
            concat_ranges(self.bounds[:-1], shingle_counts),
            np.repeat(widths, shingle_counts),
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        if self.size > _WORDS_PER_CHUNK:
            chunks = (
                slice(start, start + _WORDS_PER_CHUNK)
                for start in range(0, self.size, _WORDS_PER_CHUNK)
            )
            return np.concatenate(
                [
                    self._replace(
                        starts=self.starts[chunk], ends=self.ends[chunk]
                    ).hashes()
                    for chunk in chunks
                ]
            )
        lengths = self.ends - self.starts
        hashes = mix64(self.packed(self.starts, lengths)) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            tail_counts = (lengths[long_indices] - 1) // 8
            tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
            word_indices = np.repeat(long_indices, tail_counts)
            tail_hashes = combine(
                mix64(
                    self.packed(
                        self.starts[word_indices] + tail_offsets,
                        lengths[word_indices] - tail_offsets,
                    )
                ),
                tail_offsets,
            )
            hashes[long_indices] = combine(
                hashes[long_indices],
                np.add.reduceat(tail_hashes, counts_to_offsets(tail_counts)[:-1]),
            )
        return hashes

    def digests(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first 128 bits of the SHA-256 of each space-joined word sequence, as two 64-bit halves."""
        buffer = self.data.copy()
        deltas = np.zeros(len(self.data), np.int8)
        buffer[self.ends], deltas[self.starts] = ord(" "), 1
        deltas[self.ends + 1] -= 1
        normalized = buffer[deltas.cumsum(dtype=np.int8).view(bool)].data
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        spans = map(
            slice,
            offsets[start_indices].tolist(),
            (offsets[start_indices + lengths] - 1).tolist(),
        )
        digest_parts = np.frombuffer(
            b"".join([hashlib.sha256(normalized[span]).digest() for span in spans]),
            np.int64,
        )
        return digest_parts[::4].copy(), digest_parts[1::4].copy()

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return self._pieces(offsets).take(np.arange(1, 2 * self.size, 2))

    def code_points(self, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the texts indexed by ``rows``."""
        continuation_offsets = (
            np.flatnonzero(self.data & 0xC0 == 0x80) if len(offsets) else offsets
        )
        text_starts = self.text_offsets[rows]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )

    def excise(self, mask: np.ndarray) -> tuple[pa.ListArray, pa.StringArray]:
        """Remove runs of masked words. Return their code point spans and each remaining text (null if unchanged)."""
        word_indices = np.flatnonzero(mask)
        word_rows = self.rows(word_indices)
        run_starts = find_run_starts(
            word_indices - np.arange(len(word_indices)), word_rows
        )
        rows = word_rows[run_starts]
        n_texts = len(self.bounds) - 1
        starts = self.starts[word_indices[run_starts]]
        ends = self.ends[word_indices[np.append(run_starts, len(word_indices))[1:] - 1]]
        spans = build_struct_array(
            start=self.code_points(starts, rows), end=self.code_points(ends, rows)
        )

        # Slices alternate between retained text and either a removed span or the newline that ends a text.
        offsets = np.sort(
            np.concatenate([starts, ends, self.text_offsets, self.text_offsets[1:] - 1])
        )
        retained_slices = self._pieces(offsets).take(np.arange(0, len(offsets) - 1, 2))
        n_spans = np.bincount(rows, minlength=n_texts)
        slices_by_text = pa.ListArray.from_arrays(
            counts_to_offsets(n_spans + 1), retained_slices, mask=pa.array(n_spans == 0)
        )
        texts = pc.binary_join(slices_by_text, pa.scalar(b"", pa.large_binary()))
        return build_list_array(rows, n_texts, spans), texts.cast(pa.binary()).view(
            pa.string()
        )

    def _pieces(self, offsets: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, byte_table: bytes) -> Words:
    """Tokenize texts into maximal runs of the bytes that ``byte_table`` maps to 1. Null texts have no words."""
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b"\n".join([*contents, b""])
    text_offsets = counts_to_offsets(
        np.array([len(content) + 1 for content in contents], np.int64)
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(joined.translate(byte_table), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    data = np.frombuffer(joined + bytes(8), np.uint8)
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def lower_ascii(words: Words) -> Words:
    """Lowercase ASCII letters only, which preserves all offsets."""
    return words._replace(data=np.frombuffer(words.data.tobytes().lower(), np.uint8))


class SequenceHasher:
    """Computes the polynomial rolling hash of any contiguous range of word hashes in constant time."""

    def __init__(self, hashes: np.ndarray, seed: int = 0):
        base = int(mix64(np.array([seed], np.uint64))[0]) & ~7 | 5
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the non-empty ranges that begin at ``starts``. Hashes depend only on content, not position."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )
