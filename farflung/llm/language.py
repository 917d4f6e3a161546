"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language is modeled as a distribution over hashed byte n-grams, estimated from all training texts. A text is a
mixture in which each word comes from one language, with a likelihood given by its n-grams. Expectation-maximization
(EM) estimates the proportions, and a language is added only if it improves the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.llm import tokens
from farflung.llm.frames import SLICE_BYTES, apply_text_udf, text_slices, expand_struct
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import materialize

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_LETTERS = tokens.build_byte_table(r"[A-Za-z\x80-\xFF]")
_NGRAM_ORDERS = (2, 3, 5)
_HASH_BITS = 17
_SMOOTHING = 0.01
# EM has converged once the log-likelihood is within this tolerance of the maximum.
_CONVERGENCE_TOLERANCE = 0.01
_MIN_SHARE = 1e-14
# Penalty per additional language, in units of log(word count). The BIC value of 0.5 assumes independent observations,
# but n-grams overlap and words repeat.
_PENALTY = 8.0
_HELD_LANGUAGES = 64

_MIXTURE_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse n-gram model over sorted ``languages``. ``bounds`` holds each language's offsets into ``buckets``.

    ``log_probabilities`` are relative to the log-probability of an unseen bucket, which is the same for all languages.
    """

    languages: list[str]
    bounds: np.ndarray
    buckets: np.ndarray
    log_probabilities: np.ndarray

    def rows(self) -> Iterator[np.ndarray]:
        """Yield a dense array of bucket log-probabilities for each language."""
        for span in map(slice, self.bounds, self.bounds[1:]):
            row = np.zeros(1 << _HASH_BITS, np.float32)
            row[self.buckets[span]] = self.log_probabilities[span]
            yield row


def train_language_model(
    labelled_df: DataFrame, max_cells: int = MAX_MODEL_CELLS
) -> LanguageModel:
    """Train a model from the n-gram counts of every ``text`` with a non-null ``lang``. Duplicate rows all count.

    The hash buckets do not depend on the number of languages. Raises ``ValueError`` before collecting the model to the
    driver if it has more than ``max_cells`` (language, bucket) entries.
    """
    partial_counts_df = map_batches(
        labelled_df.select("lang", "text").dropna(),
        _count_ngrams,
        "lang string, bucket long, n long",
    )
    counts = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    if counts.rows > max_cells:
        raise ValueError(
            f"the languages use {counts.rows} buckets, but max_cells is {max_cells}"
        )
    cells_agg = F.expr("collect_list(struct(int(bucket) AS bucket, n)) AS cells")
    lang_table = (
        counts.df.groupBy("lang")
        .agg(cells_agg, F.sum("n").alias("total"))
        .toArrow()
        .sort_by("lang")
    )

    rows, cells = tokens.flatten_lists(lang_table["cells"].combine_chunks())
    frequencies = cells.field("n").to_numpy() / lang_table["total"].to_numpy()[rows]
    log_probs = np.log1p(
        (1 - _SMOOTHING) * frequencies / (_SMOOTHING / (1 << _HASH_BITS))
    ).astype(np.float32)
    bounds = np.searchsorted(rows, np.arange(len(lang_table) + 1))
    return LanguageModel(
        lang_table["lang"].to_pylist(),
        bounds,
        cells.field("bucket").to_numpy(),
        log_probs,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages`` (each ``lang`` and its ``share`` of the words, largest first), ``lang_pred`` and ``score``.

    Predictions use only the text, without truncation. ``lang_pred`` is the language with the largest share, with ties
    broken by sort order. ``score`` is its proportion in the mixture over all languages, so it is close to 1 for clearly
    monolingual text. Null texts, texts without letters, and all texts under an empty model get ``und``, a score of 0
    and no languages. Duplicate rows get identical results, empty input returns no rows, and existing columns with the
    same names are replaced.
    """
    slice_bytes = 16 * SLICE_BYTES // max(len(model.languages), 8)
    return expand_struct(
        docs_df,
        apply_text_udf(
            partial(_identify_batch, model), _MIXTURE_SCHEMA, "text", size=slice_bytes
        ),
    )


def _build_vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the word count of each text, the vocabulary index of each word, and the lowercase vocabulary."""
    words = tokens.split_words(pc.utf8_lower(texts), _LETTERS)
    encoded = pc.dictionary_encode(words.strings())
    return words.counts, encoded.indices.to_numpy(), encoded.dictionary


def _hash_ngrams(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte position for each n-gram order, and the number of positions per word.

    Words are padded with a space on both sides, and n-grams are truncated at the padding.
    """
    space = pa.scalar(b" ", vocabulary.type)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), space
    )
    words = tokens.split_words(pa.array([b" %b " % joined[0].as_py()]), _LETTERS)
    sizes = words.ends - words.starts + 1
    positions = np.arange(sizes.sum())
    longest_ngrams = words.packed(
        positions,
        np.minimum(np.repeat(words.ends + 1, sizes) - positions, max(_NGRAM_ORDERS)),
    )
    ngrams = (
        longest_ngrams << np.uint64(64 - 8 * order) | np.uint64(order)
        for order in _NGRAM_ORDERS
    )
    return [
        (tokens.mix64(ngram) >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        for ngram in ngrams
    ], sizes


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams per language and bucket, pre-aggregating within the partition before the shuffle."""
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Batches:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang.setdefault(
                lang, np.zeros(1 << _HASH_BITS, np.int64)
            )
            for span in text_slices(texts, size=2 * SLICE_BYTES):
                _, indices, vocabulary = _build_vocabulary(texts.slice(*span))
                buckets_by_order, sizes = _hash_ngrams(vocabulary)
                weights = np.bincount(indices).astype(float).repeat(sizes)
                counts += sum(
                    np.bincount(buckets, weights, len(counts))
                    for buckets in buckets_by_order
                ).astype(np.int64)
            if len(counts_by_lang) >= _HELD_LANGUAGES:
                yield from flush()
    yield from flush()


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    valid_rows = np.flatnonzero(has_letter & bool(model.languages))
    shares = np.zeros((len(texts), len(model.languages) + 1))
    scores = np.zeros(len(texts))
    if len(valid_rows):
        word_counts, indices, vocabulary = _build_vocabulary(texts.take(valid_rows))
        selected, full_mixture = select_mixtures(
            _word_log_likelihoods(model, vocabulary).take(indices, axis=1), word_counts
        )
        shares[valid_rows, 1:], scores[valid_rows] = (
            selected.T,
            full_mixture[selected.argmax(axis=0), np.arange(len(valid_rows))],
        )

    names = pa.array([UNDETERMINED, *model.languages])
    rows, lang_ids = np.nonzero(shares)
    order = np.lexsort((-shares[rows, lang_ids], rows))
    entries = tokens.build_struct_array(
        lang=names.take(lang_ids[order]), share=shares[rows, lang_ids][order]
    )
    mixtures = tokens.build_list_array(rows, len(texts), entries)
    return tokens.build_struct_array(
        lang_pred=names.take(shares.argmax(axis=1)), score=scores, languages=mixtures
    )


def _word_log_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return a (languages, words) matrix of log-likelihoods, averaged over the n-gram orders.

    Values are relative to each word's most likely language and are clipped to avoid underflow.
    """
    buckets_by_order, sizes = _hash_ngrams(vocabulary)
    starts = tokens.counts_to_offsets(sizes)[:-1]
    sums = np.array(
        [
            np.add.reduceat(sum(map(row.take, buckets_by_order)), starts)
            for row in model.rows()
        ]
    )
    return np.maximum((sums - sums.max(axis=0)) / len(buckets_by_order), -30)


def select_mixtures(
    log_likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (languages, texts) matrices of proportions: over each text's selected languages, and over all of them.

    ``log_likelihoods`` has shape (languages, words), and text i spans the next ``word_counts[i]`` words (at least one).
    Greedy forward selection starts from the best single language and adds others, in descending order of their
    proportion in the full mixture, while the log-likelihood gain exceeds the penalty.
    """
    likelihoods = np.exp(log_likelihoods, dtype=float)
    penalty = _PENALTY * np.log1p(word_counts)
    full_mixture, full_loglik = _run_em(
        likelihoods, word_counts, np.ones((len(likelihoods), len(word_counts)), bool)
    )
    monolingual_loglik = np.add.reduceat(
        log_likelihoods, tokens.counts_to_offsets(word_counts)[:-1], axis=1, dtype=float
    )
    selected = np.zeros_like(full_mixture)
    loglik = monolingual_loglik.max(axis=0)
    selected[monolingual_loglik.argmax(axis=0), np.arange(len(word_counts))] = 1
    # The full mixture is an upper bound on the log-likelihood of any subset, so most texts need no second EM run.
    is_active = full_loglik + _CONVERGENCE_TOLERANCE - loglik > penalty
    while is_active.any():
        text_ids = np.flatnonzero(is_active)
        allowed = selected[:, is_active] > 0
        allowed[
            np.where(allowed, -1, full_mixture[:, text_ids]).argmax(axis=0),
            np.arange(len(text_ids)),
        ] = True
        proportions, new_loglik = _run_em(
            likelihoods.compress(is_active.repeat(word_counts), 1),
            word_counts[text_ids],
            allowed,
        )
        is_active[text_ids] = accepted = (
            new_loglik - loglik[text_ids] > penalty[text_ids]
        )
        selected[:, is_active], loglik[is_active] = (
            proportions[:, accepted],
            new_loglik[accepted],
        )
    return selected, full_mixture


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the allowed languages until every text converges. Return the proportions and log-likelihoods.

    The log-likelihood is concave, so its largest gradient component bounds the remaining improvement. The step size
    grows while the fit improves (adaptive overrelaxation; Salakhutdinov and Roweis, 2003), which speeds up convergence
    for closely related languages.
    """
    proportions = allowed / allowed.sum(axis=0)
    loglik = np.full(len(word_counts), -np.inf)
    text_ids = np.arange(len(word_counts))
    multipliers = allowed.astype(float)
    step_size = np.full(len(word_counts), 0.5)
    while len(text_ids):
        trial = (
            proportions[:, text_ids]
            * (multipliers / multipliers.max(axis=0)) ** step_size
        )
        trial = np.maximum(trial / trial.sum(axis=0), _MIN_SHARE * allowed[:, text_ids])
        starts = tokens.counts_to_offsets(word_counts)[:-1]
        evidence = np.einsum("lw,lw->w", trial.repeat(word_counts, 1), likelihoods)
        trial_loglik = np.add.reduceat(np.log(evidence), starts)
        gradients = (
            np.add.reduceat(likelihoods / evidence, starts, axis=1)
            * allowed[:, text_ids]
        )

        accepted = (trial_loglik > loglik[text_ids]) | (step_size == 1)
        proportions[:, text_ids[accepted]], loglik[text_ids[accepted]] = (
            trial[:, accepted],
            trial_loglik[accepted],
        )
        multipliers = np.where(accepted, gradients / word_counts, multipliers)
        step_size = np.where(accepted, 2 * step_size, 1)
        is_active = (multipliers.max(axis=0) - 1) * word_counts > _CONVERGENCE_TOLERANCE
        likelihoods = (
            likelihoods
            if is_active.all()
            else likelihoods.compress(is_active.repeat(word_counts), axis=1)
        )
        text_ids = text_ids[is_active]
        word_counts = word_counts[is_active]
        multipliers = multipliers[:, is_active]
        step_size = step_size[is_active]
    return proportions, loglik
