"""Candidate selection for the PII tagger. Words that are not selected serve only as context.

A word starting with a capital or a digit is always a candidate. All other words are "plain": lowercase, or in a
caseless script. A plain word is a candidate if it was labelled in training, or if it follows a cue (a word that
preceded labelled plain words in training). The plain words after it are candidates too, up to the first common word.
Finally, any word that matches another candidate in the same text after case folding is a candidate. Plain function
words are candidates only if they were labelled in training.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farflung.llm.pii_examples import FUNCTION_WORDS
from farflung.llm.tokens import ALPHANUMERIC, combine, split_words


class Lexicon(NamedTuple):
    """Hashes of case-folded words, grouped by their role in the training data."""

    cues: np.ndarray  # words that precede a labelled plain word
    personal: np.ndarray  # plain words labelled as PII
    common: np.ndarray  # plain words not labelled as PII


class FoldedWords(NamedTuple):
    """Per-word arrays for a batch of texts: the text's row index, the case-folded hash, and a plain-word flag."""

    rows: np.ndarray
    names: np.ndarray
    plain: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """Composite hashes of word and row, shared by all occurrences of a word within a text."""
        return combine(self.names, self.rows)

    def after(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words that directly follow a word in ``mask`` within the same text."""
        return np.roll(mask, 1) & (np.diff(self.rows, prepend=-1) == 0)


class Candidates(NamedTuple):
    """The selected words, identified by their indices among all words."""

    places: np.ndarray
    heads: (
        np.ndarray
    )  # start index of the candidate's run of plain words, or its own index if it is not in a run
    roles: (
        np.ndarray
    )  # 0 outside a run, 1 inside a run, 2 for the common word that ends a run


def folded_hashes(texts: Iterable[str | None]) -> np.ndarray:
    """Return a case-insensitive hash of each word. Case folding can change word lengths, but not the word count."""
    folded = pa.array([text and text.casefold() for text in texts], pa.large_string())
    return split_words(folded, ALPHANUMERIC).hashes()


_FUNCTION_WORDS = folded_hashes(FUNCTION_WORDS)


def learn_lexicon(
    words: FoldedWords, is_labelled: np.ndarray, min_texts: int
) -> Lexicon:
    """Build a lexicon from the words that appear in each role in at least ``min_texts`` texts."""

    def find_frequent_words(indices: np.ndarray) -> np.ndarray:
        first_occurrences = indices[
            np.unique(words.keys[indices], return_index=True)[1]
        ]
        hashes, doc_freqs = np.unique(
            words.names[first_occurrences], return_counts=True
        )
        return hashes[doc_freqs >= min_texts]

    cues = find_frequent_words(
        np.flatnonzero(
            words.plain & is_labelled & words.after(np.ones_like(is_labelled))
        )
        - 1
    )
    personal, common = (
        find_frequent_words(np.flatnonzero(words.plain & mask))
        for mask in (is_labelled, ~is_labelled)
    )
    return Lexicon(cues, personal, np.setdiff1d(common, personal))


def select_candidates(
    lexicon: Lexicon, words: FoldedWords, repeat_keys: np.ndarray | None = None
) -> Candidates:
    """Select the words to label. If given, ``repeat_keys`` lists the only ``keys`` whose plain repeats are included."""
    is_content = words.plain & ~_is_in(words.names, _FUNCTION_WORDS)
    follows_cue = is_content & words.after(_is_in(words.names, lexicon.cues))
    is_selected = follows_cue | words.plain & _is_in(words.names, lexicon.personal)
    is_common = _is_in(words.names, lexicon.common)
    continues_run = (
        is_content & ~is_selected & words.after(is_selected | is_content & ~is_common)
    )
    run_starts = np.maximum.accumulate(
        np.where(continues_run, 0, np.arange(len(is_selected)))
    )
    in_run = is_selected[run_starts]
    is_selected = in_run | ~words.plain
    roles = in_run.astype(np.uint8) + (in_run & continues_run & is_common)
    keys = words.keys
    indices = np.flatnonzero(
        is_selected
        | is_content
        & _is_in(keys, keys[is_selected] if repeat_keys is None else repeat_keys)
    )
    return Candidates(
        indices, np.where(in_run[indices], run_starts[indices], indices), roles[indices]
    )


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)
