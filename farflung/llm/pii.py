"""PII detection using regexes for fixed formats and a skip-chain conditional random field (CRF) for the rest.

The CRF labels the words selected by ``pii_candidates``; other words provide context. Chain edges connect adjacent
tokens. Skip edges connect all mentions of a token in a document, ignoring case and punctuation within numbers, so the
label of "Dr. Okafor" propagates to every bare "OKAFOR" and "okafor". Pattern matches are treated as observed labels.

Texts are processed in overlapping chunks, in two passes. The first finds tokens that may be PII in at least one of
their chains. The second collects every chain containing those tokens from the whole text, and inference runs on these.
"""

import random
import re
from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.llm import crf
from farflung.llm.excerpts import CHUNK_CHARS, TextChunks, chunk_texts
from farflung.llm.frames import bounded_sample, apply_text_udf
from farflung.llm.pii_candidates import Lexicon, select_candidates, learn_lexicon
from farflung.llm.pii_examples import cue_pattern, generate_synthetic_examples
from farflung.llm.pii_features import LINK_KINDS, NO_LINK, chain_links, features, read
from farflung.llm.pii_patterns import (
    PREFILTER_PATTERN,
    PATTERN_KINDS,
    Span,
    find_pattern_spans,
)
from farflung.llm.tokens import Words, combine, concat_ranges, find_run_starts
from farflung.settings import DEFAULT_SEED

LABELS = ("outside", *PATTERN_KINDS, "name", "address", "id")
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 8 << 20

_SPANS_SCHEMA = "array<struct<start:long,end:long,kind:string,inferred:boolean>>"
# Matches up to 300 characters, ending at a word boundary where possible.
_PASSAGE_PATTERN = r"(?s).{1,300}(?!\S)|.{300}"
_BATCH_TEXTS = 50
_MIN_FEATURE_TEXTS = 4
_CANDIDATE_THRESHOLD = 0.02
_CONFIDENCE_THRESHOLD = 0.8
_ROW_SHIFT = 32


class Tagger(NamedTuple):
    """A PII tagger: the lexicon that selects candidate words and the CRF that labels them."""

    lexicon: Lexicon
    field: crf.CrfModel


class _Tokens(NamedTuple):
    """Tokens to label. ``starts`` and ``ends`` are code point offsets with the row index packed into the high bits."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    observed: np.ndarray
    links: np.ndarray
    keys: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return self.starts >> _ROW_SHIFT

    @property
    def graph(self) -> crf.TokenGraph:
        targets_by_kind = (
            np.flatnonzero(self.links == kind) for kind in range(LINK_KINDS)
        )
        return crf.TokenGraph(
            self.features,
            self.observed,
            tuple((targets - 1, targets) for targets in targets_by_kind),
            self.keys,
        )

    def only(self, mask: np.ndarray) -> "_Tokens":
        links = np.where(np.roll(mask, 1), self.links, NO_LINK)
        return _Tokens(
            *(column.compress(mask, axis=-1) for column in self._replace(links=links))
        )

    def chains_with(self, keys: np.ndarray) -> "_Tokens":
        chain_ids = np.cumsum(self.links == NO_LINK)
        return self.only(np.isin(chain_ids, chain_ids[np.isin(self.keys, keys)]))


def train_tagger(
    annotated: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    seed: int = DEFAULT_SEED,
) -> Tagger:
    """Train a tagger on a bounded sample of rows with ``text`` and ``spans`` (``start``, ``end``, ``kind``)."""
    rows = (
        bounded_sample(annotated.select("text", "spans"), max_rows, max_bytes, seed)
        .toArrow()
        .to_pylist()
    )
    spans = [
        [Span(span["start"], span["end"], span["kind"]) for span in row["spans"] or []]
        for row in rows
    ]
    return fit_tagger([row["text"] for row in rows], spans)


def bootstrap_tagger(
    docs: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    seed: int = DEFAULT_SEED,
) -> Tagger:
    """Train a tagger without annotations by injecting synthetic PII into ``max_rows`` passages of a bounded sample."""
    texts = bounded_sample(
        docs.select("text").dropna(), max_rows, max_bytes, seed
    ).toArrow()["text"]
    cue_free_texts = texts.filter(
        pc.invert(pc.match_substring_regex(texts, cue_pattern()))
    ).to_pylist()
    passages = [
        passage
        for text in cue_free_texts
        for passage in re.findall(_PASSAGE_PATTERN, text)
    ]
    random.Random(seed).shuffle(passages)
    return fit_tagger(*generate_synthetic_examples(passages, max_rows, seed))


def fit_tagger(texts: Sequence[str | None], spans: Sequence[Sequence[Span]]) -> Tagger:
    """Fit a tagger on a small set of texts and their spans. Features seen in fewer than four texts are dropped."""
    if unknown_kinds := {
        span.kind for text_spans in spans for span in text_spans
    } - set(LABELS):
        raise ValueError(
            f"unknown kinds {sorted(map(str, unknown_kinds))}; choose from {', '.join(LABELS[1:])}"
        )
    text_array = pa.array(texts, pa.string())
    rows = np.arange(len(texts))
    annotated_spans = _spans_to_array(spans)
    pattern_spans = _spans_to_array(_match_patterns(text_array))
    lexicon = _fit_lexicon(TextChunks(text_array, rows), annotated_spans, pattern_spans)
    batches = []
    seen_features = []
    for batch in (
        slice(start, start + _BATCH_TEXTS)
        for start in range(0, max(len(texts), 1), _BATCH_TEXTS)
    ):
        tokens = _tokenize(
            lexicon, TextChunks(text_array[batch], rows[batch]), pattern_spans
        )
        batches.append(
            (
                tokens.graph,
                np.maximum(_labels_at(annotated_spans, tokens.starts, tokens.ends), 0),
            )
        )
        seen_features.append(
            tokens.features.ravel()[
                np.unique(combine(tokens.features, tokens.rows), return_index=True)[1]
            ]
        )
    feature_ids, doc_freqs = np.unique(
        np.concatenate(seen_features), return_counts=True
    )
    return Tagger(
        lexicon,
        crf.fit(batches, len(LABELS), feature_ids[doc_freqs >= _MIN_FEATURE_TEXTS]),
    )


def _fit_lexicon(
    texts: TextChunks, annotated_spans: np.ndarray, pattern_spans: np.ndarray
) -> Lexicon:
    """Learn the lexicon from the words in annotated spans, excluding those the patterns already match."""
    words, _, folded = read(texts.texts, texts.rows)
    positions = _encode_positions(texts, words, np.arange(words.size))
    is_labelled = (_labels_at(annotated_spans, *positions) > 0) & (
        _labels_at(pattern_spans, *positions) == crf.UNLABELED
    )
    return learn_lexicon(folded, is_labelled, _MIN_FEATURE_TEXTS)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pii``, an array of spans with ``start``, ``end`` (code points, exclusive), ``kind`` and ``inferred``.

    All pattern matches are included, even if they overlap. The CRF adds ``inferred`` spans, which never overlap another
    span. Spans are sorted by start, then by kind in ``LABELS`` order. Null and empty texts have no spans, duplicate
    rows get identical results, empty input yields no rows, and an existing ``pii`` column is replaced. Requires no
    shuffle.
    """
    return docs.withColumn(
        "pii", apply_text_udf(partial(_find_spans_batch, tagger), _SPANS_SCHEMA, "text")
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and use the placeholder of the first.
    """
    return docs.withColumn(
        "text",
        F.coalesce(
            apply_text_udf(partial(_redact_batch, tagger), "string", "text"), "text"
        ),
    )


def replace_with_placeholders(
    texts: pa.Array, *span_sources: Sequence[list[Span]]
) -> pa.StringArray:
    """Replace the spans from all ``span_sources`` with placeholders. Texts with no spans map to null."""

    def redact(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for start, end, kind in sorted(spans, key=lambda span: span.start):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    texts_with_spans = (
        (text, list(chain(*spans))) for text, *spans in zip(texts, *span_sources)
    )
    return pa.array(
        [
            redact(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def tag_texts(
    tagger: Tagger, texts: pa.Array, piece: int = CHUNK_CHARS
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the pattern matches and the CRF-inferred spans, each as one list per text.

    An inferred span is a maximal run of linked tokens that are more likely PII than not and share a predicted label.
    It is kept only if at least one of its tokens exceeds the confidence threshold.
    """
    pattern_spans = _match_patterns(texts)
    candidates = _select_candidate_chains(
        tagger, texts, _spans_to_array(pattern_spans), piece
    )
    marginals = crf.marginals(tagger.field, candidates.graph)
    is_pii = (marginals[:, 0] < 0.5) & (candidates.observed == crf.UNLABELED)
    pii_tokens = candidates.only(is_pii)
    labels = marginals[is_pii, 1:].argmax(axis=1) + 1
    run_starts = find_run_starts(labels, np.cumsum(pii_tokens.links == NO_LINK))
    is_confident = (
        np.minimum.reduceat(marginals[is_pii, 0], run_starts)
        < 1 - _CONFIDENCE_THRESHOLD
    )
    spans = np.column_stack(
        [
            pii_tokens.starts[run_starts],
            np.maximum.reduceat(pii_tokens.ends, run_starts),
            labels[run_starts],
        ]
    )
    inferred_spans = [[] for _ in pattern_spans]
    for start, end, label in spans[is_confident].tolist():
        row, start_in_text = divmod(start, 1 << _ROW_SHIFT)
        inferred_spans[row].append(
            Span(start_in_text, start_in_text + end - start, LABELS[label])
        )
    return pattern_spans, inferred_spans


def _select_candidate_chains(
    tagger: Tagger, texts: pa.Array, pattern_spans: np.ndarray, chunk_chars: int
) -> _Tokens:
    """Return all chains containing a token that exceeds the candidate threshold in at least one chain of its text."""
    chunk_candidates = []
    for chunk in chunk_texts(texts, np.arange(len(texts)), chunk_chars):
        tokens = _tokenize(tagger.lexicon, chunk, pattern_spans, np.empty(0, np.uint64))
        pii_probs = (
            1 - crf.marginals(tagger.field, tokens.graph._replace(shared=None))[:, 0]
        )
        chunk_candidates.append(
            tokens.only(
                (pii_probs > _CANDIDATE_THRESHOLD) & (tokens.observed == crf.UNLABELED)
            )
        )
    candidates = _concat_tokens(chunk_candidates)
    rows = np.unique(candidates.rows)
    keys = np.unique(candidates.keys)
    batches = (
        _tokenize(tagger.lexicon, chunk, pattern_spans, keys)
        for chunk in chunk_texts(texts, rows, chunk_chars)
    )
    return _concat_tokens([batch.chains_with(keys) for batch in batches])


def _concat_tokens(batches: Sequence[_Tokens]) -> _Tokens:
    return _Tokens(*(np.concatenate(columns, axis=-1) for columns in zip(*batches)))


def _find_spans_batch(tagger: Tagger, texts: pa.Array) -> pa.ListArray:
    def merge_spans(
        pattern_spans: list[Span], inferred_spans: list[Span]
    ) -> list[tuple]:
        flagged_spans = [(*span, False) for span in pattern_spans] + [
            (*span, True) for span in inferred_spans
        ]
        return sorted(flagged_spans, key=lambda span: span[0])

    span_type = pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "inferred": pa.bool_(),
        }
    )
    return pa.array(map(merge_spans, *tag_texts(tagger, texts)), pa.list_(span_type))


def _redact_batch(tagger: Tagger, texts: pa.Array) -> pa.StringArray:
    return replace_with_placeholders(texts, *tag_texts(tagger, texts))


def _match_patterns(texts: pa.Array) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_pattern_spans(text.as_py()) if may_match else []
        for text, may_match in zip(texts, prefilter_mask)
    ]


def _spans_to_array(spans: Sequence[Sequence[Span]]) -> np.ndarray:
    """Flatten per-text spans into an array of starts, ends and labels, using the position encoding of ``_Tokens``."""
    encoded_spans = (
        (row << _ROW_SHIFT | start, row << _ROW_SHIFT | end, LABELS.index(kind))
        for row, text_spans in enumerate(spans)
        for start, end, kind in text_spans
    )
    return np.array(list(encoded_spans), np.int64).reshape(-1, 3).T


def _labels_at(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the label of the span each token overlaps, or ``crf.UNLABELED``. Tokens must be sorted by position."""
    labels = np.full(len(starts), crf.UNLABELED)
    first_tokens = np.searchsorted(ends, spans[0], "right")
    counts = np.maximum(np.searchsorted(starts, spans[1]) - first_tokens, 0)
    labels[concat_ranges(first_tokens, counts)] = spans[2].repeat(counts)
    return labels


def _encode_positions(
    chunk: TextChunks, words: Words, indices: np.ndarray
) -> np.ndarray:
    local_rows = words.rows(indices)
    code_points = words.code_points(
        np.array([words.starts[indices], words.ends[indices]]), local_rows
    )
    return (chunk.rows[local_rows] << _ROW_SHIFT) + chunk.origin + code_points


def _tokenize(
    lexicon: Lexicon,
    chunk: TextChunks,
    pattern_spans: np.ndarray,
    repeat_keys: np.ndarray | None = None,
) -> _Tokens:
    words, _, folded = tokenized = read(chunk.texts, chunk.rows)
    candidates = select_candidates(lexicon, folded, repeat_keys)
    positions = _encode_positions(chunk, words, candidates.places)
    links = chain_links(tokenized, candidates.places)
    tokens = _Tokens(
        *positions,
        features(tokenized, candidates, links),
        _labels_at(pattern_spans, *positions),
        links,
        folded.keys[candidates.places],
    )
    starts = tokens.starts % (1 << _ROW_SHIFT)
    return tokens.only((chunk.low <= starts) & (starts < chunk.high))
