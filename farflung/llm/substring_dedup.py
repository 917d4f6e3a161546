"""Substring deduplication: remove every long word sequence that occurs more than once in a corpus.

1. Recompression assigns each window an anchor symbol. Identical windows have the same anchor, and adjacent windows
   usually share one, so each text reduces to a short list of segments: runs of windows with the same anchor.
2. Anchors are counted across the corpus. If an anchor occurs once, its windows are unique. If it occurs more often and
   all its segments have the same words, its windows are duplicates. This resolves nearly all windows.
3. For the remaining anchors, one representative of each distinct segment is verified window by window.

Every step is a count with partial aggregation, so even a passage in a third of all documents shuffles one row per task.
Segments and windows are compared by their SHA-256 digests, truncated to 128 bits; anchors only generate candidates.
All tables grow with the corpus, so none is broadcast and the query plan is the same at any scale.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.llm import tokens
from farflung.llm.frames import (
    apply_text_udf,
    freeing_shuffles,
    look_up,
    unique_column_name,
    text_slices,
    expand_struct,
)
from farflung.llm.recompression import compute_window_anchors
from farflung.llm.tokens import NOT_SPACE, Words
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import checkpointed
from farflung.settings import validate_positive

DEFAULT_WINDOW = 35

_SLICE_BYTES = 1 << 18
_SEGMENTS_SCHEMA = "array<struct<anchor:long,high:long,low:long,first:int,count:int>>"
# IDs may not be unique, so texts are keyed by ID and hash. Rows with the same composite key get the same result.
_TEXT_KEY_COLS = ("doc_id", "text_hash")
_DIGEST_COLS = ("high", "low")
_REPRESENTATIVE_COLS = ("first", "count", "copies")
_REMOVAL_SCHEMA = "n_words long, n_removed long, spans array<struct<start:long,end:long>>, cut_text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``spans`` and ``kept_text`` to every document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of a
    sequence of ``window`` words that also occurs elsewhere, in the same text or another. All occurrences are removed.
    ``spans`` holds the code point ranges of the removed runs, and ``kept_text`` is the text without them.

    Null and empty texts have no words, and texts shorter than the window are unchanged. Identical rows count as
    duplicates of each other. IDs may be null or duplicated, texts are never truncated, and empty input returns no
    rows. Existing columns with the same names as the output columns are overwritten.
    """
    validate_positive(window=window)
    join_keys = dict(zip(_TEXT_KEY_COLS, (F.col("doc_id"), F.xxhash64("text"))))
    segments = apply_text_udf(
        partial(_split_into_segments, window=window),
        _SEGMENTS_SCHEMA,
        "text",
        size=_SLICE_BYTES,
    )
    segmented_df = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        segments.alias("stretches"),
    )
    with freeing_shuffles(docs.sparkSession):
        candidates_df = _filter_shared_anchors(
            checkpointed(segmented_df).df.select(*_TEXT_KEY_COLS, F.inline("stretches"))
        )
        representatives_df, lookup_col = look_up(
            docs.select("doc_id", "text"),
            _select_representatives(candidates_df),
            "inner",
            **join_keys,
        )
        unique_windows_df = _find_unique_windows(
            representatives_df.select("text", f"{lookup_col}.*"), window
        )
        flagged_df = candidates_df.select(
            *_TEXT_KEY_COLS, "first", "count", F.lit(True).alias("suspect")
        ).unionByName(unique_windows_df)
        range_aggs = _merge_ranges(F.col("suspect")).alias("suspect"), _merge_ranges(
            ~F.col("suspect")
        ).alias("unique")
        ranges_df = checkpointed(
            flagged_df.groupBy(*_TEXT_KEY_COLS).agg(*range_aggs)
        ).df

    joined_df, lookup_col = look_up(docs, ranges_df.hint("merge"), "left", **join_keys)
    removal_col = unique_column_name(joined_df, "removal")
    range_cols = (F.col(lookup_col)[name] for name in ("suspect", "unique"))
    deduplicated_df = joined_df.withColumn(
        removal_col,
        apply_text_udf(
            partial(_remove_duplicate_words, window=window),
            _REMOVAL_SCHEMA,
            "text",
            *range_cols,
        ),
    )
    kept_text = F.coalesce(F.col(removal_col)["cut_text"], "text")
    fields = F.col(removal_col).withField("kept_text", kept_text).dropFields("cut_text")
    return expand_struct(deduplicated_df, fields).drop(lookup_col, removal_col)


def _split_into_segments(texts: pa.Array, window: int) -> pa.ListArray:
    """Group each text's windows into runs that share an anchor, each with its anchor, digest and window range."""
    words = tokens.split_words(texts, NOT_SPACE)
    anchors, anchor_positions = compute_window_anchors(words.hashes(), window)
    window_starts = words.windows(window)
    run_starts = tokens.find_run_starts(
        anchors[window_starts], anchor_positions[window_starts]
    )
    segment_starts = window_starts[run_starts]
    counts = np.diff(run_starts, append=len(window_starts))
    rows = words.rows(segment_starts)
    segments = tokens.build_struct_array(
        anchor=anchors[segment_starts].view(np.int64),
        **dict(zip(_DIGEST_COLS, words.digests(segment_starts, counts + window - 1))),
        first=(segment_starts - words.bounds[rows]).astype(np.int32),
        count=counts.astype(np.int32),
    )
    return tokens.build_list_array(rows, len(texts), segments)


def _filter_shared_anchors(segments_df: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once, flagged as ``contested`` if it has multiple digests."""
    has_multiple_digests = F.expr("min(high) != max(high) OR min(low) != max(low)")
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.count("*").alias("uses"), has_multiple_digests.alias("contested")
    )
    shared_anchors_df = checkpointed(
        anchor_counts_df.filter("uses > 1").drop("uses")
    ).df
    return checkpointed(segments_df.join(shared_anchors_df.hint("merge"), "anchor")).df


def _select_representatives(candidates_df: DataFrame) -> DataFrame:
    """Select one ``contested`` segment per digest, with its number of ``copies``, and group the results by text."""
    # The selection determines downstream partitioning, so it must be deterministic across task retries.
    representative_aggs = (
        F.min_by(column, F.xxhash64(*_TEXT_KEY_COLS, "first")).alias(column)
        for column in (*_TEXT_KEY_COLS, "first", "count")
    )
    distinct_segments_df = (
        candidates_df.filter("contested")
        .groupBy(*_DIGEST_COLS)
        .agg(F.count("*").alias("copies"), *representative_aggs)
    )
    return (
        distinct_segments_df.groupBy(*_TEXT_KEY_COLS)
        .agg(F.collect_list(F.struct(*_REPRESENTATIVE_COLS)).alias("stretches"))
        .hint("merge")
    )


def _find_unique_windows(representatives_df: DataFrame, window: int) -> DataFrame:
    """Return the windows of the representative segments that occur exactly once."""

    def hash_windows(batches: Batches) -> Batches:
        for chunk in (
            batch.slice(*row_range)
            for batch in batches
            for row_range in text_slices(batch["text"])
        ):
            words = tokens.split_words(chunk["text"], NOT_SPACE)
            segment_rows, segments = tokens.flatten_lists(chunk["stretches"])
            first, count, copies = (
                segments.field(name).to_numpy() for name in _REPRESENTATIVE_COLS
            )
            rows = segment_rows.repeat(count)
            window_starts = tokens.concat_ranges(first, count).astype(np.int32)
            columns = [
                *chunk.select(_TEXT_KEY_COLS).take(rows).columns,
                *words.digests(words.bounds[rows] + window_starts, window),
            ]
            yield pa.record_batch(
                [*columns, window_starts, copies.repeat(count)], schema.names
            )

    schema = representatives_df.selectExpr(
        *_TEXT_KEY_COLS, "0L AS high", "0L AS low", "0 AS first", "0L AS copies"
    ).schema
    location_aggs = (
        F.first(column).alias(column) for column in (*_TEXT_KEY_COLS, "first")
    )
    windows_df = map_batches(representatives_df, hash_windows, schema)
    unique_df = (
        windows_df.groupBy(*_DIGEST_COLS)
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )
    return unique_df.select(
        *_TEXT_KEY_COLS, "first", F.lit(1).alias("count"), F.lit(False).alias("suspect")
    )


def _merge_ranges(condition: Column) -> Column:
    """Aggregate the disjoint ranges that match a condition into ``first, end`` pairs, merging adjacent ranges."""
    starts = F.collect_set(F.when(condition, F.col("first")))
    ends = F.collect_set(F.when(condition, F.col("first") + F.col("count")))
    merged_starts = F.sort_array(F.array_except(starts, ends))
    merged_ends = F.sort_array(F.array_except(ends, starts))
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("end")),
    )


def _remove_duplicate_words(
    texts: pa.Array, suspect: pa.ListArray, unique: pa.ListArray, window: int
) -> pa.StructArray:
    words = tokens.split_words(texts, NOT_SPACE)
    duplicate_starts = np.flatnonzero(
        _ranges_to_mask(words, suspect) & ~_ranges_to_mask(words, unique)
    )
    removal_mask = tokens.intervals_to_mask(
        words.size, duplicate_starts, duplicate_starts + window
    )
    spans, remaining_texts = words.excise(removal_mask)
    return tokens.build_struct_array(
        n_words=words.counts,
        n_removed=words.count_marked(removal_mask),
        spans=spans,
        cut_text=remaining_texts,
    )


def _ranges_to_mask(words: Words, ranges: pa.ListArray) -> np.ndarray:
    rows, flat_ranges = tokens.flatten_lists(ranges)
    starts, ends = (
        words.bounds[rows] + flat_ranges.field(name).to_numpy()
        for name in ("first", "end")
    )
    return tokens.intervals_to_mask(words.size, starts, ends)
