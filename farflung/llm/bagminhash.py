"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of word shingle multisets.

Weights are counts, so discretising them into levels 1, 2, 3, ... is exact. Each level of each shingle has a rate-1
Poisson process whose points are assigned to random signature components. A text uses the levels up to its count of the
shingle, and each component stores its minimum arrival time. Two texts match on a component if and only if the earliest
point of their union lies in their intersection, so the estimate is unbiased.

There are two optimizations. First, the processes are hierarchical: the levels in (2 ** (k - 1), 2 ** k] share one
process with their combined rate, whose points are assigned to a random level, so a count w needs log w processes.
Second, points are sampled in time order, only up to a horizon by which all components are filled; most shingles need
just one sample.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farflung.llm import tokens
from farflung.llm.tokens import NOT_SPACE, SequenceHasher, combine, mix64
from farflung.settings import DEFAULT_SEED, validate_positive

# Maximum number of cells in a text-by-shingle matrix. Sums of this many ones are exact in float32.
_CELLS = 1 << 21


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with a probability of about 1 in 20 million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        validate_positive(
            shingle_words=self.shingle_words, bands=self.bands, band_size=self.band_size
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    @staticmethod
    def at(
        threshold: float, n_components: int = 128, max_miss_rate: float = 1e-6
    ) -> "Similarity":
        """Choose the largest band size whose false negative rate at the threshold is at most ``max_miss_rate``."""
        for band_size in range(n_components, 0, -1):
            similarity = Similarity(
                threshold, bands=n_components // band_size, band_size=band_size
            )
            if (1 - threshold**band_size) ** similarity.bands <= max_miss_rate:
                return similarity
        raise ValueError(
            f"{n_components} components are too few for the threshold {threshold}"
        )

    @property
    def least_overlap(self) -> tuple[int, int]:
        """The minimum ratio of overlap to combined size for near duplicates, as an exact (numerator, denominator)."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (threshold / (1 + threshold)).as_integer_ratio()


class Bags(NamedTuple):
    """Concatenated shingle hashes for a batch of texts, sorted within each text and including duplicates."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The shingle count of each text, which is also its total weight."""
        return np.diff(self.bounds)

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, hash and count of each distinct shingle in each text."""
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        run_starts = tokens.find_run_starts(self.shingles, rows)
        return (
            rows[run_starts],
            self.shingles[run_starts],
            np.diff(run_starts, append=len(rows)),
        )

    def numbered(self) -> np.ndarray:
        """Hash each shingle with its occurrence index, so that set intersection equals multiset intersection."""
        _, _, counts = self.weighted()
        return combine(
            self.shingles, tokens.concat_ranges(np.zeros_like(counts), counts)
        )


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Hash all word n-grams of length ``shingle_words``. A shorter text yields one shingle, or none without words."""
    words = tokens.split_words(texts, NOT_SPACE)
    sizes, starts, lengths = words.shingles(shingle_words)
    return _sorted_bags(SequenceHasher(words.hashes()).of(starts, lengths), sizes)


def exact_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Like :func:`shingle_bags`, but with collision-free shingle ids that are only comparable within this batch."""
    words = tokens.split_words(texts, NOT_SPACE)
    sizes, starts, lengths = words.shingles(shingle_words)
    word_ids = _dictionary_encode(words.strings()) + np.uint64(1)
    shingle_ids = np.zeros(len(starts), np.uint64)
    radix = int(word_ids.max(initial=0)) + 1
    for offset in range(shingle_words):
        if (int(shingle_ids.max(initial=0)) + 1) * radix >= 1 << 64:
            shingle_ids = _dictionary_encode(shingle_ids)
        shingle_ids = shingle_ids * np.uint64(radix) + word_ids.take(
            starts + offset, mode="clip"
        ) * (offset < lengths)
    return _sorted_bags(_dictionary_encode(shingle_ids), sizes)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.uint64)


def _sorted_bags(shingles: np.ndarray, sizes: np.ndarray) -> Bags:
    bags = Bags(shingles, tokens.counts_to_offsets(sizes))
    for bag in np.split(bags.shingles, bags.bounds[1:-1]):
        bag.sort()
    return bags


def compute_signatures(bags: Bags, n_components: int, seed: int) -> np.ndarray:
    """Return one row of ``n_components`` minimum arrival times per text. An empty bag gets infinite values."""
    rows, shingles, weights = bags.weighted()
    n_tiers = np.frexp((weights - 1).astype(float))[1] + 1
    tier = tokens.concat_ranges(np.zeros_like(weights), n_tiers)
    rows = rows.repeat(n_tiers)
    weights = weights.repeat(n_tiers)
    levels_below = (1 << tier) >> 1
    rates = (1 << tier) - levels_below
    streams = combine(
        shingles.repeat(n_tiers) ^ mix64(np.array([seed]).view(np.uint64)), tier
    )
    processes = _Processes(rows, streams, rates, weights - levels_below)

    signatures = np.full((len(bags.sizes), n_components), np.inf)
    horizon = n_components * (math.log(n_components) + 2) / np.maximum(bags.sizes, 1)
    while len(processes.row):
        _sample_arrivals(processes, horizon, signatures)
        processes = processes.take(np.isinf(signatures).any(axis=1)[processes.row])
        horizon = 2 * horizon
    return signatures


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band."""
    bands = signatures.view(np.uint64).reshape(
        len(signatures), n_bands, signatures.shape[1] // n_bands
    )
    return combine(mix64(bands).sum(axis=2), np.arange(n_bands)).view(np.int64)


def overlap_matrix(bags: Bags) -> np.ndarray:
    """Compute pairwise multiset intersection sizes for a small batch of texts. Only off-diagonal entries are valid."""
    n_texts, hashes = len(bags.sizes), bags.numbered()
    order = np.argsort(hashes)
    doc_freqs = np.diff(tokens.find_run_starts(hashes[order]), append=len(order))
    rows = np.repeat(np.arange(n_texts), bags.sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = tokens.counts_to_offsets(doc_freqs)
    overlaps = np.zeros((n_texts, n_texts), np.int64)
    step = _CELLS // n_texts
    for start in range(0, len(doc_freqs), step):
        chunk = doc_freqs[start : start + step]
        incidence = np.zeros((n_texts, len(chunk)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


class _Processes(NamedTuple):
    """Poisson processes, each covering ``rate`` levels of one shingle. The text uses the lowest ``used`` levels."""

    row: np.ndarray
    stream: np.ndarray
    rate: np.ndarray
    used: np.ndarray

    def take(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def _sample_arrivals(
    processes: _Processes, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the minima in ``signatures`` in place with every point that arrives before its text's horizon.

    Each iteration samples more points for each active process. The schedule is the same for all texts, so
    floating-point rounding is too.
    """
    n_components = signatures.shape[1]
    elapsed, n_drawn = np.zeros(len(processes.row)), 0
    while len(elapsed):
        counters = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2)
        bits = combine(processes.stream, counters[:, None])
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 0.5) / (1 << 53)
        wait_times = np.log(uniform) / -processes.rate
        times = elapsed + (
            wait_times.cumsum(axis=0) if len(counters) > 1 else wait_times
        )
        in_horizon = times < horizon[processes.row]

        points = np.flatnonzero(in_horizon)
        process_idx = points % len(elapsed)
        point_hashes = mix64(bits.ravel()[points])
        level = point_hashes.view(np.int64) & (processes.rate[process_idx] - 1)
        component = (point_hashes >> np.uint64(32)).view(np.int64) * n_components >> 32
        arrivals = np.where(
            level < processes.used[process_idx], times.ravel()[points], np.inf
        )
        np.minimum.at(
            signatures.ravel(),
            processes.row[process_idx] * n_components + component,
            arrivals,
        )
        processes = processes.take(in_horizon[-1])
        elapsed = times[-1][in_horizon[-1]]
        n_drawn = n_drawn + len(counters)
