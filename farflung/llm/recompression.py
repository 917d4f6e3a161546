"""Recompression of a word sequence (Jez, 2015), used to select an anchor symbol for every window.

Each round first replaces every run of a repeated symbol with a run symbol. It then partitions the symbols into left
and right classes, and replaces every adjacent left-right pair with a pair symbol. A symbol's name and class are
derived by hashing its components and the round, so all tasks agree on them without a shared dictionary. Identical
passages therefore produce identical symbols, except near their boundaries.

To bound this effect, every symbol tracks its context: the range of words sufficient to determine it. A symbol whose
context lies within a window is interior to it, and appears at the same offset in every occurrence of that window.
"""

from typing import NamedTuple

import numpy as np

from farflung.llm.tokens import combine, mix64, find_run_starts

# Symbols of at least this many words are selective enough. Among them, prefer a smaller context, which fits more windows.
_SELECTIVE_WORDS = 6
_NUM_ROUNDS = 8
_WINDOWS_PER_CHUNK = 1 << 16
_INDEX_BITS = 33
_HASH_BITS = 16
_SLACK_BITS = 10


class Symbols(NamedTuple):
    """Symbol occurrences as parallel arrays. Each covers words ``[start, end)`` and has context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the occurrences at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(word_hashes: np.ndarray) -> Symbols:
    """Return the input word hashes and all symbols created from them, ordered by round and then by position."""
    # A symbol that depends on the padding has a context extending beyond the text, so it is never interior to a window.
    padded = np.pad(word_hashes, 1)
    positions = np.arange(-1, len(word_hashes) + 1, dtype=np.int32)
    sequence = Symbols(padded, positions, positions + 1, positions, positions + 1)
    all_symbols = [sequence]
    for salt in mix64(np.arange(_NUM_ROUNDS, dtype=np.uint64)):
        sequence, run_indices = _compress_runs(sequence, padded)
        all_symbols.append(sequence.take(run_indices))
        sequence, pair_indices = _compress_pairs(sequence, salt)
        all_symbols.append(sequence.take(pair_indices))
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def select_anchors(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """Return, for each sliding window, the index in ``symbols`` of its highest-priority interior symbol.

    The choice depends only on the window's words. An anchor always exists, since each word is itself an interior symbol.
    """
    first_window = np.maximum(symbols.high - window, 0)
    last_window = np.minimum(symbols.low, n_words - window)
    candidate_indices = np.flatnonzero(first_window <= last_window)
    interior = symbols.take(candidate_indices)
    first_window = first_window[candidate_indices]
    last_window = last_window[candidate_indices]

    priority = np.minimum(interior.end - interior.start, _SELECTIVE_WORDS).astype(
        np.int64
    )
    priority = priority << _SLACK_BITS | np.minimum(
        window - (interior.high - interior.low), (1 << _SLACK_BITS) - 1
    )
    priority = priority << _HASH_BITS | (
        interior.name >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    best = _interval_maxima(
        max(n_words - window + 1, 0),
        first_window,
        last_window,
        priority << _INDEX_BITS | candidate_indices,
    )
    return best & ((1 << _INDEX_BITS) - 1)


def compute_window_anchors(
    word_hashes: np.ndarray, window: int, piece: int = _WINDOWS_PER_CHUNK
) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and start of each sliding window's anchor, computed in overlapping chunks of ``piece`` windows."""
    n_windows = max(len(word_hashes) - window + 1, 0)
    names = np.empty(n_windows, np.uint64)
    starts = np.empty(n_windows, np.int32)
    for offset in range(0, n_windows, piece):
        chunk = word_hashes[offset : offset + piece + window - 1]
        symbols = recompress(chunk)
        anchor_indices = select_anchors(symbols, len(chunk), window)
        names[offset : offset + piece] = symbols.name[anchor_indices]
        starts[offset : offset + piece] = offset + symbols.start[anchor_indices]
    return names, starts


def _compress_runs(sequence: Symbols, padded: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol. Return the compressed sequence and the indices of the new symbols."""
    heads = find_run_starts(sequence.name)
    tails = np.append(heads[1:], len(sequence.name)) - 1
    name = sequence.name[heads]
    start = sequence.start[heads]
    end = sequence.end[tails]
    run_indices = np.flatnonzero(tails > heads)
    name[run_indices] = combine(
        name[run_indices], tails[run_indices] - heads[run_indices]
    )

    # The adjacent word fixes a run's boundary unless it could extend the run. In that case, include the neighbour's full context.
    low = np.minimum(sequence.low[heads], start - 1)
    high = np.maximum(sequence.high[tails], end + 1)
    prev_word, first_word, last_word, next_word = (
        padded.take(pos, mode="clip") for pos in (start, start + 1, end, end + 1)
    )
    for could_extend, boundary, step in (
        (prev_word == last_word, heads, -1),
        (next_word == first_word, tails, 1),
    ):
        ambiguous = np.flatnonzero(could_extend)
        neighbour = np.clip(boundary[ambiguous] + step, 0, len(sequence.name) - 1)
        low[ambiguous] = np.minimum(low[ambiguous], sequence.low[neighbour])
        high[ambiguous] = np.maximum(high[ambiguous], sequence.high[neighbour])
    return Symbols(name, start, end, low, high), run_indices


def _compress_pairs(sequence: Symbols, salt: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair into one symbol. Return the compressed sequence and the indices of the new symbols."""
    is_left = (sequence.name * (salt | np.uint64(1))).view(np.int64) < 0
    starts_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    heads = np.flatnonzero(~np.roll(starts_pair, 1))
    is_paired = starts_pair[heads]
    pair_indices = np.flatnonzero(is_paired)
    name = sequence.name[heads]
    name[pair_indices] = combine(
        name[pair_indices], sequence.name[heads[pair_indices] + 1]
    )

    # Whether a left symbol merges depends only on the next symbol; for a right symbol, only on the previous one.
    neighbour = np.clip(heads + 2 * is_left[heads] - 1, 0, len(is_left) - 1)
    low = np.minimum(sequence.low[heads], sequence.low[neighbour])
    high = np.maximum(sequence.high[heads], sequence.high[neighbour])
    return (
        Symbols(
            name, sequence.start[heads], sequence.end[heads + is_paired], low, high
        ),
        pair_indices,
    )


def _interval_maxima(
    size: int, first: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each of ``size`` positions, the maximum value among the closed intervals that contain it.

    Uses a reverse sparse table: each interval is covered by two overlapping blocks of power-of-two length, and each
    block's value is then pushed down to its two halves.
    """
    level = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    blocks = np.zeros((level.max(initial=0) + 1, size), np.int64)
    for block_start in (first, last + 1 - (1 << level)):
        np.maximum.at(blocks.ravel(), level * size + block_start, values)
    for parent_level in range(len(blocks) - 1, 0, -1):
        children = blocks[parent_level - 1]
        half = 1 << parent_level - 1
        np.maximum(children, blocks[parent_level], out=children)
        np.maximum(children[half:], blocks[parent_level, :-half], out=children[half:])
    return blocks[0]
