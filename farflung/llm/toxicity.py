"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has its own logistic regression. Its features are a text's words, stems and punctuation, plus the
probabilities predicted by earlier models in the chain. During training those probabilities are out-of-fold predictions
from models that have not seen the row, so later models learn how reliable they are on unseen texts.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.llm import tokens
from farflung.llm.descent import minimise
from farflung.llm.frames import bounded_sample, apply_text_udf, text_slices
from farflung.llm.tokens import ALPHANUMERIC
from farflung.settings import DEFAULT_SEED

MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 24 << 20
NUM_FOLDS = 3

_STEM_BYTES = (4, 6)
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.5
_L2_PENALTY = 1.0
_TYPICAL_WORDS = 200
_LENGTH_NORM_EXPONENT = 0.5
_MIN_DOC_FREQ = 3
_PRIOR_DOC_COUNT = 10
_MIN_EVIDENCE = 3
_MIN_LOGIT = -30.0


class Terms(NamedTuple):
    """A sparse document-term matrix in COO format, with one entry per distinct term in each text."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def within(self, vocabulary: np.ndarray) -> "Terms":
        """Filter to in-vocabulary entries, replacing each term with its vocabulary index."""
        vocab_indices = (
            pc.index_in(self.terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        return Terms(
            self.n_rows,
            self.rows[in_vocab].astype(np.int64),
            vocab_indices[in_vocab].astype(np.int64),
            self.values[in_vocab],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of term weights."""
        return np.bincount(self.rows, self.values * weights[self.terms], self.n_rows)


class LogisticModel(NamedTuple):
    """A logistic regression over terms and chain features (an intercept, then the earlier models' probabilities)."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, terms: Terms, chain_features: np.ndarray) -> np.ndarray:
        """Predict the probability of the category for each text."""
        return _sigmoid(
            terms.within(self.vocabulary).times(self.term_weights)
            + chain_features @ self.chain_weights
        )


ClassifierChain = dict[str, LogisticModel]


def train_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = DEFAULT_SEED,
) -> ClassifierChain:
    """Fit one model per 0/1 label column in ``categories``, in order, on a bounded sample of ``labelled_df``.

    The sample has at most ``max_rows`` rows and about ``max_bytes`` bytes of untruncated text; duplicate rows count
    once. A null label excludes the row from that model only. A category with no positive examples is never predicted.
    """
    labels = [
        F.col(category).cast("int").cast("double").alias(category)
        for category in categories
    ]
    sample = bounded_sample(
        labelled_df.select("text", *labels), max_rows, max_bytes, seed
    ).toArrow()
    return fit_chain(
        sample["text"].combine_chunks(),
        {name: sample[name].to_numpy() for name in categories},
    )


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``toxicity``, a struct with the probability of each category for the whole text.

    Null and empty texts have no terms and get the chain's baseline probabilities. Duplicate rows get identical results,
    empty input returns no rows, and an existing ``toxicity`` column is overwritten. No shuffle is required.
    """
    return_schema = ", ".join(f"`{category}` double" for category in chain)
    return docs.withColumn(
        "toxicity", apply_text_udf(partial(predict_chain, chain), return_schema, "text")
    )


def is_flagged(category: str, threshold: float = 0.5) -> Column:
    """Check whether a category's probability from :func:`score_toxicity` is at or above ``threshold``."""
    return F.col("toxicity")[category] >= threshold


def fit_chain(
    texts: pa.Array, labels: dict[str, np.ndarray], num_folds: int = NUM_FOLDS
) -> ClassifierChain:
    """Fit the chain's models in the order of ``labels``, whose values are 0, 1 or NaN for missing."""
    terms = _extract_common_terms(texts)
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold predictions.
    fold_ids = pc.dictionary_encode(texts.fill_null("")).indices.to_numpy() % num_folds
    chain = {}
    chain_features = np.ones((len(texts), 1))
    for category, target in labels.items():
        has_label = ~np.isnan(target)
        chain[category] = _fit_logistic_model(
            terms, chain_features, target == 1, has_label
        )
        if len(chain) < len(labels):
            oof_predictions = np.zeros(len(texts))
            for holdout_mask in (fold_ids == fold for fold in range(num_folds)):
                model = _fit_logistic_model(
                    terms, chain_features, target == 1, has_label & ~holdout_mask
                )
                oof_predictions[holdout_mask] = model.predict(terms, chain_features)[
                    holdout_mask
                ]
            chain_features = np.column_stack([chain_features, oof_predictions])
    return chain


def predict_chain(chain: ClassifierChain, texts: pa.Array) -> pa.StructArray:
    """Predict the probability of each category for each text."""
    vocabulary = np.unique(
        np.concatenate([model.vocabulary for model in chain.values()])
    )
    terms = _extract_terms(texts, vocabulary)
    chain_features = np.ones((len(texts), 1))
    for model in chain.values():
        chain_features = np.column_stack(
            [chain_features, model.predict(terms, chain_features)]
        )
    return tokens.build_struct_array(**dict(zip(chain, chain_features.T[1:].copy())))


def _extract_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> Terms:
    """Extract 32-bit hashes of lowercase words, stems and punctuation runs, weighted by length-normalized frequency."""
    words = tokens.split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    lengths = words.ends - words.starts
    features = [(rows, words.hashes())]
    for stem_length in _STEM_BYTES:
        long_indices = np.flatnonzero(lengths > stem_length)
        features.append(
            (
                rows[long_indices],
                tokens.combine(
                    words.packed(words.starts[long_indices], stem_length), stem_length
                ),
            )
        )
    gaps = (
        np.minimum(
            np.append(words.starts, len(words.data))[1:],
            words.text_offsets[rows + 1] - 1,
        )
        - words.ends
    )
    punct_indices = np.flatnonzero(gaps > 2)
    features.append(
        (
            rows[punct_indices],
            tokens.combine(words.packed(words.ends[punct_indices], 3), 0),
        )
    )
    rows, hashes = map(np.concatenate, zip(*features))
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    in_vocab = (
        slice(None)
        if vocabulary is None
        else np.asarray(pc.is_in(hashes, pa.array(vocabulary)))
    )
    entries, counts = np.unique(
        rows[in_vocab] << 32 | hashes[in_vocab], return_counts=True
    )
    values = (
        np.sqrt(counts)
        * (_TYPICAL_WORDS / (_TYPICAL_WORDS + words.counts[entries >> 32]))
        ** _LENGTH_NORM_EXPONENT
    )
    return Terms(
        len(texts),
        (entries >> 32).astype(np.int32),
        entries.astype(np.uint32),
        values.astype(np.float32),
    )


def _extract_common_terms(texts: pa.Array) -> Terms:
    """Extract the entries of terms that meet the minimum document frequency, sorted by term."""
    chunks = (
        (offset, _extract_terms(texts.slice(offset, count)))
        for offset, count in list(text_slices(texts)) or [(0, 0)]
    )
    entries = (
        (chunk.rows + offset, chunk.terms, chunk.values) for offset, chunk in chunks
    )
    rows, terms, values = map(np.concatenate, zip(*entries))
    order = np.argsort(terms, kind="stable")
    doc_freqs = np.diff(tokens.find_run_starts(terms[order]), append=len(terms))
    order = order[np.repeat(doc_freqs >= _MIN_DOC_FREQ, doc_freqs)]
    return Terms(len(texts), rows[order], terms[order], values[order])


def _fit_logistic_model(
    terms: Terms,
    chain_features: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> LogisticModel:
    """Fit a logistic regression on the ``train_mask`` rows, using terms strongly associated with the positive class.

    Each term is scaled by its log-count ratio (Wang and Manning, 2012), so the L2 penalty mainly shrinks weak terms.
    """
    n_pos = np.sum(train_mask & is_positive)
    n_neg = np.sum(train_mask & ~is_positive)
    if not n_pos:
        return LogisticModel(
            np.zeros(0, np.uint32),
            np.zeros(0),
            _MIN_LOGIT * np.eye(chain_features.shape[1])[0],
        )
    run_starts = tokens.find_run_starts(terms.terms)
    pos_counts, neg_counts = (
        np.add.reduceat(
            (train_mask & class_mask)[terms.rows], run_starts, dtype=np.int32
        )
        for class_mask in (is_positive, ~is_positive)
    )
    prior = n_pos / (n_pos + n_neg + 1)
    log_ratios = np.log(
        (pos_counts + prior * _PRIOR_DOC_COUNT)
        / (neg_counts + (1 - prior) * _PRIOR_DOC_COUNT)
        * (1 - prior)
        / prior
    )
    z_scores = (pos_counts - prior * (pos_counts + neg_counts)) / np.sqrt(
        (pos_counts + neg_counts + _PRIOR_DOC_COUNT) * prior * (1 - prior)
    )
    selected = np.flatnonzero(z_scores > _MIN_EVIDENCE)
    vocabulary = terms.terms[run_starts[selected]]
    scales = log_ratios[selected]
    matrix = terms.within(vocabulary)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        term_weights, chain_weights = np.split(weights, [len(selected)])
        errors = (
            _sigmoid(
                matrix.times(term_weights * scales) + chain_features @ chain_weights
            )
            - is_positive
        ) * train_mask
        term_gradient = (
            scales
            * np.bincount(
                matrix.terms, matrix.values * errors[matrix.rows], len(selected)
            )
            + _L2_PENALTY * term_weights
        )
        return np.concatenate(
            [
                term_gradient,
                errors @ chain_features + _L2_PENALTY * np.append(0, chain_weights[1:]),
            ]
        )

    initial_weights = np.concatenate(
        [
            np.zeros(len(selected)),
            np.log(prior / (1 - prior)) * np.eye(chain_features.shape[1])[0],
        ]
    )
    term_weights, chain_weights = np.split(
        minimise(compute_gradient, initial_weights, _TRAINING_STEPS, _LEARNING_RATE),
        [len(selected)],
    )
    return LogisticModel(vocabulary, term_weights * scales, chain_weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
