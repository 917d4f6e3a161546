"""Approximate vocabulary statistics from bounded-size sketches, in one pass and without shuffling the vocabulary."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.operators.words import explode_words, split_nonempty_lines
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import materialize

_WORDS_PER_PRUNE = 200_000


def build_vocabulary_sketches(
    docs: DataFrame, key: str, precision: int = 14
) -> DataFrame:
    """Return ``key, n_docs, sketch`` with a HyperLogLog sketch of each group's words, or null if it has none.

    A sketch has ``2 ** precision`` registers; the default takes about 8 KB and has a standard error of 0.8%.
    """
    # The sketch skips empty strings, so words are hashed first.
    sketch = F.hll_sketch_agg(F.xxhash64("word"), precision).alias("sketch")
    sketches = explode_words(docs, [key]).groupBy(key).agg(sketch)
    doc_counts = docs.groupBy(key).agg(F.count(F.lit(1)).alias("n_docs"))
    return merge_sketches(
        sketches.unionByName(doc_counts, allowMissingColumns=True), key
    )


def merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    """Merge rows from :func:`build_vocabulary_sketches` by key, for example across incremental loads."""
    return sketches.groupBy(key).agg(
        F.sum("n_docs").alias("n_docs"), F.hll_union_agg("sketch", True).alias("sketch")
    )


def estimate_vocabulary(sketches: DataFrame, key: str) -> DataFrame:
    """Return ``key, n_docs, distinct_words`` for each non-null key, plus a grand total row with a null key."""
    aggregates = [
        F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n_docs"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("distinct_words"),
    ]
    per_key = sketches.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)
    return per_key.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def frequent_words(docs: DataFrame, support: float, error: float) -> DataFrame:
    """Return ``word, n_estimate, n_words`` for heavy hitters: words occurring at least ``support * n_words`` times.

    No word with a relative frequency below ``support - error`` is reported, and estimates undercount by at most
    ``error * n_words``. Each task keeps a Misra-Gries summary of ``1 / error`` counters, and the summaries are merged
    by summing (Agarwal et al., 2012).
    """
    if not 0 < error < support <= 1:
        raise ValueError(
            f"need 0 < error < support <= 1, got error {error} and support {support}"
        )
    capacity = math.ceil(1 / error)

    def summarize_partition(batches: Batches) -> Batches:
        counters = _make_counter_table([], [])
        pending = []
        total = 0
        last_pruned_at = 0
        for batch in batches:
            pending.append(pc.split_pattern(batch["line"], " ").flatten())
            total += len(pending[-1])
            if total - last_pruned_at >= _WORDS_PER_PRUNE:
                counters = _update_misra_gries(counters, pending, capacity)
                pending = []
                last_pruned_at = total
        # Real words are never null, so a sentinel row with a null word holds the task's exact total.
        yield from pa.concat_tables(
            [
                _update_misra_gries(counters, pending, capacity),
                _make_counter_table([None], [total]),
            ]
        ).to_batches()

    partial_counts = map_batches(
        split_nonempty_lines(docs), summarize_partition, "word string, n long"
    )
    merged = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n_estimate")),
        n_words=F.sum(F.when(F.col("word").isNull(), F.col("n_estimate"))),
    )
    n_words = merged.metrics["n_words"] or 0
    heavy_hitters = merged.df.filter(
        F.col("word").isNotNull() & (F.col("n_estimate") >= (support - error) * n_words)
    )
    return heavy_hitters.withColumn("n_words", F.lit(n_words).cast("long"))


def _make_counter_table(words: Sequence, counts: Sequence) -> pa.Table:
    return pa.table(
        {"word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64())}
    )


def _update_misra_gries(
    counters: pa.Table, words: list[pa.Array], capacity: int
) -> pa.Table:
    """Add ``words`` to the counters, then decrement all counters so that at most ``capacity`` remain positive."""
    if not words:
        return counters
    new_counters = _make_counter_table(
        *pc.value_counts(pa.chunked_array(words)).flatten()
    )
    merged = (
        pa.concat_tables([counters, new_counters])
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    counts = merged["n_sum"].to_numpy()
    decrement = (
        np.partition(counts, -capacity - 1)[-capacity - 1]
        if len(counts) > capacity
        else 0
    )
    return _make_counter_table(
        merged["word"].combine_chunks(), counts - decrement
    ).filter(counts > decrement)
