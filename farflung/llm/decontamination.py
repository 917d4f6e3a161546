"""Benchmark decontamination: find word windows (n-grams) of test items in training texts and remove spans or documents.

The hashes of the normalised windows are broadcast, so the corpus is scanned once without a shuffle; each hash match
is then verified against the window's words. If the window table is too large to broadcast, only a fixed-size bitset
of its hashes is broadcast, and candidate matches are verified with a join. Both strategies give the same result.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.llm import tokens
from farflung.llm.bitset import build_bitset, may_contain
from farflung.llm.frames import (
    apply_text_udf,
    look_up,
    unique_column_name,
    text_slices,
    expand_struct,
)
from farflung.llm.tokens import ALPHANUMERIC, SequenceHasher, Words
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import broadcast_if_small
from farflung.settings import validate_positive

WINDOW = 13
CONTAMINATED_PERCENT = 5

_OVERLAP_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>, cut_text string"
_BITS_PER_WINDOW = 256

# The start word index, length in words and hash of each window.
_Windows = tuple[np.ndarray, np.ndarray, np.ndarray]


class _HashBitset(NamedTuple):
    """A Bloom filter of window hashes, with false positives. The low bits of a hash index one bit of ``cells``."""

    cells: np.ndarray
    lengths: list[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans``, ``clean_text`` and ``contaminated`` to every document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. Each item contributes all its sequences of ``window`` words, or a single
    sequence of all its words if it is shorter. A document word covered by any occurrence is a hit. A document is
    contaminated if it has a hit and at least ``threshold_percent`` percent of its words are hits. ``items`` holds the
    distinct ids of the matched items, sorted as strings; ``spans`` holds the runs of hit words as code point
    offsets, and ``clean_text`` is the text with those spans removed.

    Null and empty texts have no words and are clean; with an empty benchmark, all documents are clean. An item with
    a null id produces hits but is not listed. Duplicate rows get identical results, and texts are never truncated.
    The added columns overwrite existing columns with the same names.
    """
    joined_df, overlap, temp_cols = _compute_overlap(docs, benchmark, window)
    overlap_col = unique_column_name(joined_df, "overlap")
    fields = F.struct(
        *(
            F.col(overlap_col)[name].alias(name)
            for name in ("n_words", "n_hit", "items", "spans")
        ),
        F.coalesce(F.col(overlap_col)["cut_text"], "text").alias("clean_text"),
        _is_contaminated(F.col(overlap_col), threshold_percent).alias("contaminated"),
    )
    return expand_struct(joined_df.withColumn(overlap_col, overlap), fields).drop(
        overlap_col, *temp_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    joined_df, overlap, temp_cols = _compute_overlap(docs, benchmark, window)
    overlap_col = unique_column_name(joined_df, "overlap")
    return (
        joined_df.withColumn(overlap_col, overlap)
        .filter(~_is_contaminated(F.col(overlap_col), threshold_percent))
        .drop(overlap_col, *temp_cols)
    )


def _is_contaminated(overlap: Column, threshold_percent: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= threshold_percent * overlap["n_words"]
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents, a column expression for their benchmark overlap, and any temporary column names."""
    validate_positive(window=window)
    windows = _build_benchmark_windows(benchmark, window)
    broadcast = docs.sparkSession.sparkContext.broadcast
    bitset_bc = broadcast(
        (
            build_bitset(windows, F.col("hash"), _BITS_PER_WINDOW),
            sorted(windows.metrics["lengths"]) or [WINDOW],
        )
    )
    if windows.fits_broadcast:
        windows_bc = broadcast(windows.df.toArrow().sort_by("hash").combine_chunks())
        scan = apply_text_udf(
            lambda texts: _scan(texts, _HashBitset(*bitset_bc.value), windows_bc.value),
            _OVERLAP_SCHEMA,
            "text",
        )
        return docs, scan, []

    digest = F.unhex(F.sha2("text", 256))
    keyed_df = docs.select(digest.alias("key"), "text")
    candidates_df = _explode_windows(
        keyed_df, lambda words: _candidate_windows(words, _HashBitset(*bitset_bc.value))
    ).distinct()
    verified_df = candidates_df.join(
        broadcast_if_small(windows).drop("length"), ["hash", "words"]
    )
    hits_df = verified_df.groupBy("key").agg(
        F.collect_list(F.struct("first", "length")).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )
    joined_df, match_col = look_up(
        docs, broadcast_if_small(materialize(hits_df)), "left", key=digest
    )
    overlap = apply_text_udf(
        _overlap_from_matches,
        _OVERLAP_SCHEMA,
        "text",
        F.col(match_col)["places"],
        F.col(match_col)["items"],
    )
    return joined_df, overlap, [match_col]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> Materialized:
    """Materialize the distinct benchmark windows, with columns ``hash``, ``words``, ``length`` and ``items``."""

    def hash_all_windows(words: Words) -> _Windows:
        _, starts, lengths = words.shingles(window)
        return starts, lengths, SequenceHasher(words.hashes()).of(starts, lengths)

    windows_df = _explode_windows(
        benchmark.select(F.col("item_id").cast("string").alias("key"), "text"),
        hash_all_windows,
    )
    distinct_df = windows_df.groupBy("hash", "words", "length").agg(
        F.collect_set("key").alias("items")
    )
    return materialize(distinct_df, lengths=F.collect_set("length"))


def _explode_windows(
    keyed_df: DataFrame, select_windows: Callable[[Words], _Windows]
) -> DataFrame:
    """Explode ``key, text`` rows into one row per window that ``select_windows`` returns for the normalised words."""

    def explode_batches(batches: Batches) -> Batches:
        for chunk in (
            batch.slice(*row_range)
            for batch in batches
            for row_range in text_slices(batch["text"])
        ):
            words = tokens.lower_ascii(tokens.split_words(chunk["text"], ALPHANUMERIC))
            starts, lengths, hashes = select_windows(words)
            rows = words.rows(starts)
            places = {
                "key": chunk["key"].take(rows),
                "first": starts - words.bounds[rows],
                "length": lengths,
            }
            yield pa.record_batch(
                places
                | {
                    "hash": hashes.view(np.int64),
                    "words": _join_window_words(words, starts, lengths),
                }
            )

    key_type = keyed_df.schema["key"].dataType.simpleString()
    return map_batches(
        keyed_df,
        explode_batches,
        f"key {key_type}, first long, length long, hash long, words binary",
    )


def _candidate_windows(words: Words, bitset: _HashBitset) -> _Windows:
    """Return the windows whose hash matches the bitset, including false positives."""
    hasher = SequenceHasher(words.hashes())
    candidates = []
    for length in bitset.lengths:
        starts = words.windows(length)
        hashes = hasher.of(starts, length)
        matches = np.flatnonzero(may_contain(bitset.cells, hashes))
        candidates.append(
            (starts[matches], np.full(len(matches), length), hashes[matches])
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _join_window_words(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Join the words of each window with spaces."""
    word_lists = pa.ListArray.from_arrays(
        tokens.counts_to_offsets(lengths),
        words.strings().take(tokens.concat_ranges(starts, lengths)),
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )


def _scan(texts: pa.Array, bitset: _HashBitset, windows: pa.Table) -> pa.StructArray:
    """Compute each text's overlap with the ``windows`` table, which must be sorted by hash."""
    original_words = tokens.split_words(texts, ALPHANUMERIC)
    words = tokens.lower_ascii(original_words)
    starts, lengths, hashes = _candidate_windows(words, bitset)
    low, high = (
        np.searchsorted(windows["hash"].to_numpy(), hashes.view(np.int64), side)
        for side in ("left", "right")
    )
    window_idx = tokens.concat_ranges(low, high - low)
    starts = starts.repeat(high - low)
    lengths = lengths.repeat(high - low)
    is_match = np.asarray(
        pc.equal(
            _join_window_words(words, starts, lengths),
            windows["words"].take(window_idx),
        ),
        bool,
    )

    rows, window_idx = np.unique(
        [words.rows(starts[is_match]), window_idx[is_match]], axis=1
    )
    match_idx, items = tokens.flatten_lists(
        windows["items"].take(window_idx).combine_chunks()
    )
    pairs = (
        pa.table({"row": rows[match_idx], "item": items})
        .group_by(["row", "item"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by([("row", "ascending"), ("item", "ascending")])
    item_lists = tokens.build_list_array(
        pairs["row"].to_numpy(), len(texts), pairs["item"].combine_chunks()
    )
    return _summarize_overlap(
        original_words, starts[is_match], lengths[is_match], item_lists
    )


def _overlap_from_matches(
    texts: pa.Array, places: pa.ListArray, items: pa.ListArray
) -> pa.StructArray:
    """Compute each text's overlap from window matches that are already verified."""
    words = tokens.split_words(texts, ALPHANUMERIC)
    rows, hits = tokens.flatten_lists(places)
    item_rows, item_ids = tokens.flatten_lists(items)
    item_lists = tokens.build_list_array(item_rows, len(texts), item_ids)
    return _summarize_overlap(
        words,
        words.bounds[rows] + hits.field("first").to_numpy(),
        hits.field("length").to_numpy(),
        item_lists,
    )


def _summarize_overlap(
    words: Words, starts: np.ndarray, lengths: np.ndarray, items: pa.ListArray
) -> pa.StructArray:
    hit_mask = tokens.intervals_to_mask(words.size, starts, starts + lengths)
    spans, cut_text = words.excise(hit_mask)
    return tokens.build_struct_array(
        n_words=words.counts,
        n_hit=words.count_marked(hit_mask),
        items=items,
        spans=spans,
        cut_text=cut_text,
    )
