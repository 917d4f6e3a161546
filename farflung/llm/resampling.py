"""Importance resampling towards a target distribution (based on Xie et al., 2023).

The corpus and the target are each modelled as a smoothed distribution over buckets of hashed n-grams. A document's
weight is the log-likelihood ratio of its n-grams under the target versus the corpus. Adding Gumbel noise and taking
the top scores samples documents without replacement, in proportion to the likelihood ratio. Logarithms are stored as
fixed-point integers (thousandths), so sums do not depend on the order of addition.

The corpus is scanned twice, once to count features and once to compute weights, and no text is shuffled. Both passes
intern each batch's n-grams in a hash table, whose slots are used to aggregate counts and to look up gains (the
per-bucket log ratios).
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.llm import tokens
from farflung.llm.frames import apply_text_udf, eval_once, text_slices, expand_struct
from farflung.llm.interning import Interned, intern
from farflung.llm.tokens import ALPHANUMERIC, Words
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import checkpointed
from farflung.plans.ranking import with_running_totals
from farflung.settings import DEFAULT_SEED, validate_positive
from farflung.sources import files

# Fixed-point scale: gains, weights and scores are logarithms multiplied by this factor.
WEIGHT_SCALE = 1000

# Maximum number of n-grams per hash table, regardless of text length.
_NGRAMS_PER_BATCH = (1 << 16) - 1


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: space-joined n-grams of 1 to ``max_words`` words are hashed into ``buckets`` buckets.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        validate_positive(max_words=self.max_words, buckets=self.buckets)


@dataclass(frozen=True)
class ImportanceModel:
    """A fitted model. ``gains`` holds the log ratio that each feature bucket adds to a document's weight."""

    features: FeatureConfig
    gains: np.ndarray


@dataclass(frozen=True)
class SampleConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must lie between 0 and 100, got {self.percent}")


def fit_importance(
    docs: DataFrame, target: DataFrame, features: FeatureConfig = FeatureConfig()
) -> ImportanceModel:
    """Fit per-bucket log ratios between the ``text`` feature distributions of ``target`` and ``docs``.

    Counts use add-one smoothing, so empty input gives a uniform distribution. Duplicate rows are counted each time.
    """
    target_counts, corpus_counts = (
        count_features(df, features) + 1.0 for df in (target, docs)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(WEIGHT_SCALE * np.log(ratios)).astype(np.int64)
    )


def kl_divergence(
    docs: DataFrame, target: DataFrame, features: FeatureConfig = FeatureConfig()
) -> float:
    """Return the Kullback-Leibler divergence KL(``target`` || ``docs``) of the feature distributions, in nats.

    The reduction from a corpus to its sample measures how far resampling has moved towards the target. Features are
    counted and smoothed as in :func:`fit_importance`, so the result is always finite.
    """
    target_counts, corpus_counts = (
        count_features(df, features) + 1.0 for df in (target, docs)
    )
    return float(
        np.average(
            np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            ),
            weights=target_counts,
        )
    )


def write_importance(spark: SparkSession, model: ImportanceModel, path: str) -> None:
    """Save the model to a new JSON file, so that later loads are weighted consistently without a counting pass."""
    content = {"features": asdict(model.features), "gains": model.gains.tolist()}
    files.write_text_atomic(spark, path, json.dumps(content))


def read_importance(spark: SparkSession, path: str) -> ImportanceModel:
    """Load a model saved by :func:`write_importance`."""
    content = json.loads(files.read_text(spark, path))
    return ImportanceModel(
        FeatureConfig(**content["features"]), np.array(content["gains"], np.int64)
    )


def count_features(docs: DataFrame, features: FeatureConfig) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(features.buckets, np.int64)
        for texts in (
            batch["text"].slice(*row_range)
            for batch in batches
            for row_range in text_slices(batch["text"])
        ):
            for _, interned in _iter_ngram_batches(_tokenize(texts), features):
                totals += np.bincount(
                    interned.buckets, interned.counts, features.buckets
                ).astype(np.int64)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    bucket_totals = (
        map_batches(docs.select("text"), count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["sum(n)"].to_numpy()
    return counts


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the sum of the gains), overwriting columns with those names.

    Texts are not truncated. A text that is null, empty or has no words gets no features and a weight of 0.
    """
    return expand_struct(docs, _weight_column(model))


def rank_sample(
    docs: DataFrame, model: ImportanceModel, config: SampleConfig = SampleConfig()
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` for every document. Only sampled ones get a rank, from 1.

    The score is the weight plus Gumbel noise that depends only on the seed and the id; a null id is hashed as the
    empty string. Rows are ranked by score descending, then by id ascending with nulls first. Duplicate rows get
    consecutive ranks. Other columns are ignored, and empty input returns no rows. Ranking uses a range-partitioned
    sort, so the sample is never gathered in a single task.
    """
    weighted = add_importance_weights(docs.select("doc_id", "text"), model)
    score = _gumbel_score(F.col("weight"), config.seed)
    is_eligible = F.col("n_words") >= config.min_words
    projected = weighted.select(
        "doc_id",
        "n_features",
        "weight",
        score.alias("score"),
        is_eligible.alias("eligible"),
    )
    scored = checkpointed(
        projected.withColumn("serial", F.monotonically_increasing_id()),
        n=F.count_if("eligible"),
    )
    sort_keys = [F.desc("score"), "doc_id", "serial"]
    ranked, _ = with_running_totals(
        scored.df, sort_keys, place=F.col("eligible").cast("int")
    )
    is_sampled = F.col("eligible") & (
        F.col("place") <= config.percent * scored.metrics["n"] // 100
    )
    return ranked.select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        F.when(is_sampled, F.col("place")).alias("rank"),
    )


def resample(
    docs: DataFrame, model: ImportanceModel, config: SampleConfig = SampleConfig()
) -> DataFrame:
    """Return the rows sampled by :func:`rank_sample`, unchanged, plus any that tie with the last one on id and score.

    Each row's weight is recomputed and its score compared with the sample cutoff, which avoids joining the text.
    """
    ranked = rank_sample(docs, model, config).dropna(subset="rank")
    cutoff = ranked.agg(F.max(F.struct(-F.col("score"), "doc_id"))).first()[0]
    if cutoff is None:
        return docs.limit(0)

    def is_sampled(stats: Column) -> Column:
        sort_key = F.array(-_gumbel_score(stats["weight"], config.seed), "doc_id")
        return (stats["n_words"] >= config.min_words) & (
            sort_key <= F.lit(list(cutoff)).cast("array<long>")
        )

    return docs.filter(eval_once(_weight_column(model), is_sampled))


def _gumbel_score(weight: Column, seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return weight + F.floor(-WEIGHT_SCALE * F.ln(-F.ln(uniform)))


def _weight_column(model: ImportanceModel) -> Column:
    return apply_text_udf(
        partial(_compute_batch_weights, model),
        "n_words long, n_features long, weight long",
        "text",
    )


def _compute_batch_weights(model: ImportanceModel, texts: pa.Array) -> pa.StructArray:
    words = _tokenize(texts)
    n_features, weights = np.zeros((2, len(texts)), np.int64)
    for starts, interned in _iter_ngram_batches(words, model.features):
        doc_offsets = np.searchsorted(starts, words.bounds)
        n_features += np.diff(doc_offsets)
        weights += np.diff(
            tokens.counts_to_offsets(model.gains[interned.buckets[interned.slots]])[
                doc_offsets
            ]
        )
    return tokens.build_struct_array(
        n_words=words.counts, n_features=n_features, weight=weights
    )


def _tokenize(texts: pa.Array) -> Words:
    return tokens.lower_ascii(tokens.split_words(texts, ALPHANUMERIC))


def _iter_ngram_batches(
    words: Words, features: FeatureConfig
) -> Iterator[tuple[np.ndarray, Interned]]:
    """Yield bounded batches of n-grams as (ascending start positions, interned n-grams)."""
    strings = words.strings()
    space = pa.scalar(b" ", pa.large_binary())
    for ngram_size in range(1, features.max_words + 1):
        windows = words.windows(ngram_size)
        for starts in (
            windows[i : i + _NGRAMS_PER_BATCH]
            for i in range(0, len(windows), _NGRAMS_PER_BATCH)
        ):
            parts = [strings.take(starts + offset) for offset in range(ngram_size)]
            ngrams = (
                pc.binary_join_element_wise(*parts, space)
                if ngram_size > 1
                else parts[0]
            )
            yield starts, intern(ngrams, features.buckets)
