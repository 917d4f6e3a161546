"""Document and word vectorization, so that the geometric operators can be applied to text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.functions import text
from farflung.functions.keys import random_bucket
from farflung.kernels.arrays import to_vectors
from farflung.operators.words import most_frequent_words
from farflung.plans.arrow import Batches, call_arrow_udf, map_batches
from farflung.plans.checkpoints import materialize
from farflung.settings import validate_positive


def binary_bag_of_words(docs: DataFrame, n_words: int) -> DataFrame:
    """Encode documents as binary vectors over the ``n_words`` most frequent words.

    Returns ``id, vec`` for each document that contains at least one word.
    """
    validate_positive(n_words=n_words)
    vocabulary = pa.array(most_frequent_words(docs, n_words), pa.string())

    def vectorize(normalized_text: pa.Array) -> pa.Array:
        words = pc.split_pattern(normalized_text, " ")
        vocab_indices = pc.index_in(words.flatten(), vocabulary)
        multi_hot = np.zeros((len(words), len(vocabulary)), dtype=np.int8)
        multi_hot[
            words.value_parent_indices().filter(vocab_indices.is_valid()),
            vocab_indices.drop_null(),
        ] = 1
        return to_vectors(multi_hot)

    normalized_docs = docs.select(
        F.col("doc_id").alias("id"), text.normalize_spaces("text").alias("spaced")
    ).dropna()
    return normalized_docs.select(
        "id", call_arrow_udf(vectorize, "array<tinyint>", "spaced").alias("vec")
    )


def word_vectors(
    docs: DataFrame,
    dim: int = 32,
    contexts: int = 128,
    window: int = 2,
    prior_pairs: int = 40,
) -> DataFrame:
    """Compute word embeddings in which words with similar contexts have similar vectors.

    Returns ``id, vec, word`` for every word with at least one co-occurrence, where ``id`` is a hash of the word.

    Context words within ``window`` positions are hashed into ``contexts`` buckets and counted. The counts are
    converted to positive pointwise mutual information (PPMI) and reduced to ``dim`` dimensions by truncated SVD (Levy
    and Goldberg, 2014). A word with n co-occurrences gets a vector of norm ``n / (n + prior_pairs)``, which shrinks
    rare words toward the origin so that noise does not make them outliers.
    """
    validate_positive(dim=dim, window=window)
    if dim > contexts or prior_pairs < 0:
        raise ValueError(
            f"need dim <= contexts and prior_pairs >= 0, got {dim}, {contexts} and {prior_pairs}"
        )
    context_counts_col = F.collect_list(F.struct("context", "n")).alias("seen")
    word_contexts = materialize(
        _count_cooccurrences(docs, contexts, window)
        .groupBy("word")
        .agg(context_counts_col)
    ).df
    totals = (
        word_contexts.select(F.inline("seen"))
        .groupBy("context")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    context_probs = np.bincount(
        totals["context"].to_numpy(), totals["n"].to_numpy(), contexts
    ).clip(1)
    context_probs = context_probs / context_probs.sum()

    def compute_ppmi_and_norms(
        context_counts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros((len(context_counts), contexts))
        counts[
            context_counts.value_parent_indices(),
            context_counts.flatten().field("context"),
        ] = context_counts.flatten().field("n")
        n_pairs = counts.sum(axis=1, keepdims=True)
        return np.log(np.maximum(counts / n_pairs / context_probs, 1.0)), n_pairs / (
            n_pairs + prior_pairs
        )

    components = _top_singular_vectors(
        word_contexts.select("seen"),
        lambda counts: _scale_to_norm(*compute_ppmi_and_norms(counts)),
        contexts,
        dim,
    )

    def project(context_counts: pa.Array) -> pa.Array:
        ppmi, target_norms = compute_ppmi_and_norms(context_counts)
        return to_vectors(_scale_to_norm(ppmi @ components, target_norms))

    vec = call_arrow_udf(project, "array<double>", "seen").alias("vec")
    return word_contexts.select(F.xxhash64("word").alias("id"), vec, "word")


def _top_singular_vectors(
    df: DataFrame, to_rows: Callable[[pa.Array], np.ndarray], n_features: int, dim: int
) -> np.ndarray:
    """Return the top ``dim`` right singular vectors of the matrix that ``to_rows`` builds from the first column."""

    def compute_partial_gram(batches: Batches) -> Batches:
        partial_gram = sum(
            (rows.T @ rows for rows in (to_rows(batch[0]) for batch in batches)),
            np.zeros((n_features, n_features)),
        )
        yield pa.record_batch(
            {"place": np.arange(partial_gram.size), "amount": partial_gram.ravel()}
        )

    gram_entries = (
        map_batches(df, compute_partial_gram, "place long, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    gram = np.bincount(
        gram_entries["place"].to_numpy(),
        gram_entries["sum(amount)"].to_numpy(),
        n_features * n_features,
    )
    return np.linalg.eigh(gram.reshape(n_features, n_features)).eigenvectors[
        :, : -dim - 1 : -1
    ]


def _scale_to_norm(rows: np.ndarray, target_norms: np.ndarray) -> np.ndarray:
    return rows * (
        target_norms / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-300)
    )


def _count_cooccurrences(docs: DataFrame, contexts: int, window: int) -> DataFrame:
    """Count co-occurrences of each non-empty word with each context hash bucket, returning ``word, context, n``."""
    tokenized = docs.select(
        F.explode(F.array(F.array_remove(text.words("text"), ""))).alias("words")
    )
    context_buckets = F.transform(
        "words", lambda word: random_bucket(0, contexts, word)
    )
    padding = F.array_repeat(F.lit(None).cast("int"), window)
    padded = tokenized.select(
        "words", F.concat(padding, context_buckets, padding).alias("counters")
    )
    shifts = [shift for shift in range(2 * window + 1) if shift != window]
    shifted = [
        F.slice("counters", shift + 1, F.size("words")).alias(f"near{shift}")
        for shift in shifts
    ]
    context_windows = padded.select(
        F.inline(F.arrays_zip(F.col("words").alias("word"), *shifted))
    )
    pairs = context_windows.select(
        "word",
        F.explode(F.array(*(f"near{shift}" for shift in shifts))).alias("context"),
    ).dropna()
    return pairs.groupBy("word", "context").agg(F.count(F.lit(1)).alias("n"))
