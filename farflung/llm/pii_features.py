"""Tokenization, chain edges and feature extraction for the PII tagger. A number's digit groups form one token."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farflung.llm import tokens
from farflung.llm.pii_candidates import Candidates, FoldedWords, folded_hashes
from farflung.llm.tokens import ALPHANUMERIC, Words, combine

NO_LINK = -1
LINK_KINDS = 3

_PLAIN = 1
_CAPITAL = 2
_DIGIT = 3
_LONG_NUMBER = 4
_LONG_NUMBER_DIGITS = 7
_NUMBER_CUE_WORDS = 4
_LONG_CHAIN = 7

# Separators allowed between the digit groups of a number, between the words of a name, and after an initial.
_NUMBER_SEPARATORS = (b" ", b"-", b".", b"/", b")", b") ", b" (")
_NAME_SEPARATORS = (b" ", b"-", b"'")
_INITIAL_SEPARATORS = (b".", b". ")


def _character_class(first_byte: int, second_byte: int) -> int:
    character = bytes([first_byte, second_byte]).decode(errors="replace")[0]
    return (
        _CAPITAL if character.isupper() else _DIGIT if character.isdecimal() else _PLAIN
    )


# Character class lookup table indexed by the first two UTF-8 bytes, which covers Latin, Greek and Cyrillic capitals.
_CHARACTER_CLASSES = np.array(
    [_character_class(first, second) for second in range(256) for first in range(256)],
    np.uint8,
)


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, the class of each word's first character, and their case-folded hashes."""

    words: Words
    initials: np.ndarray
    folded: FoldedWords


def read(texts: pa.Array, rows: np.ndarray) -> TokenizedTexts:
    """Tokenize ``texts``, whose row indices are ``rows``. A number hashes the same whichever separators it uses."""
    words, hashes = tokens.split_words(texts, ALPHANUMERIC), folded_hashes(
        texts.to_pylist()
    )
    first_char_classes = _CHARACTER_CLASSES[
        words.packed(words.starts, np.minimum(words.ends - words.starts, 2)).view(
            np.int64
        )
    ]
    digit_groups = np.flatnonzero(first_char_classes == _DIGIT)
    digit_groups = digit_groups[
        _CHARACTER_CLASSES[words.data[words.ends[digit_groups] - 1]] == _DIGIT
    ]
    continuations = digit_groups[1:][np.diff(digit_groups) == 1]
    continuations = continuations[
        _has_separator(words, continuations, _NUMBER_SEPARATORS)
    ]

    run_starts = tokens.find_run_starts(continuations - np.arange(len(continuations)))
    first_groups = continuations[run_starts] - 1
    run_lengths = np.diff(run_starts, append=len(continuations))
    hashes[first_groups] += np.add.reduceat(
        combine(
            hashes[continuations], continuations - first_groups.repeat(run_lengths)
        ),
        run_starts,
    )
    in_parens = (words.data[words.starts[first_groups] - 1] == ord("(")) & (
        words.data[words.ends[first_groups]] == ord(")")
    )
    words.starts[first_groups], words.ends[first_groups] = (
        words.starts[first_groups] - in_parens,
        words.ends[first_groups + run_lengths],
    )
    starts, ends, first_char_classes, hashes = (
        np.delete(column, continuations)
        for column in (words.starts, words.ends, first_char_classes, hashes)
    )
    words = words._replace(
        starts=starts, ends=ends, bounds=np.searchsorted(starts, words.text_offsets)
    )
    return TokenizedTexts(
        words,
        first_char_classes,
        FoldedWords(rows.repeat(words.counts), hashes, first_char_classes == _PLAIN),
    )


def chain_links(tokenized: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    """Return each candidate's link kind to the previous one: the number of plain words in the pair, or ``NO_LINK``."""
    words = tokenized.words
    is_plain = tokenized.folded.plain
    left, right = indices[:-1], indices[1:]
    is_initial = (words.ends[left] - words.starts[left] == 1) & (
        tokenized.initials[left] == _CAPITAL
    )
    is_linkable = _has_separator(
        words, right, _NAME_SEPARATORS
    ) | is_initial & _has_separator(words, right, _INITIAL_SEPARATORS)
    links = np.full(len(indices), NO_LINK)
    links[1:] = np.where(
        is_linkable & (right == left + 1),
        is_plain[left].astype(int) + is_plain[right],
        NO_LINK,
    )
    return links


def features(
    tokenized: TokenizedTexts, candidates: Candidates, links: np.ndarray
) -> np.ndarray:
    """Return a (templates, tokens) matrix of hashed conjunctions of words, shapes and separators at offsets -2 to 2.

    Every word in a run of plain words or linked capitalised words also gets the three words before the run as a
    feature. Capitalised words also get the run length, which distinguishes headings from names. A long number gets the
    four preceding words as a bag of words, so that its cue can be phrased freely.
    """
    (words, first_char_classes, (_, hashes, _)), (indices, run_starts, roles) = (
        tokenized,
        candidates,
    )
    word = {}
    shape = {}
    separator = {}
    rows = words.rows(indices)
    first_word = words.bounds[rows]
    last_word = words.bounds[rows + 1] - 1
    for offset in range(-2, 3):
        neighbours = np.clip(indices + offset, first_word, last_word)
        in_bounds = neighbours == indices + offset
        length = words.ends[neighbours] - words.starts[neighbours]
        last_char_width = 1 + (
            (words.data[words.ends[neighbours] - 1] >= 0x80) & (length > 1)
        )
        last_char_class = _CHARACTER_CLASSES[
            words.packed(
                words.ends[neighbours] - last_char_width, last_char_width
            ).view(np.int64)
        ]
        shape_length = np.minimum(length, 20) * (
            (last_char_class == _DIGIT) | (length == 1)
        )
        word[offset] = hashes[neighbours] * in_bounds
        shape[offset] = (
            (shape_length << 4 | last_char_class << 2 | first_char_classes[neighbours])
            * in_bounds
        ).view(np.uint64)
        separator[offset] = _encode_separators(words, neighbours) * (
            in_bounds & (neighbours > first_word)
        )

    token_class = np.where(
        shape[0] >> 4 >= _LONG_NUMBER_DIGITS, _LONG_NUMBER, first_char_classes[indices]
    ).astype(np.uint64)
    chain_ids = np.cumsum(links == NO_LINK)
    run_starts = np.minimum(run_starts, indices[np.searchsorted(chain_ids, chain_ids)])

    def get_preceding_words(anchors: np.ndarray, n_words: int) -> np.ndarray:
        preceding = anchors - np.arange(1, n_words + 1)[:, None]
        return hashes[np.maximum(preceding, first_word)] * (preceding >= first_word)

    templates = (
        (token_class, roles),
        (np.minimum(np.bincount(chain_ids), _LONG_CHAIN)[chain_ids],),
        (word[0] == word[-1], word[0] == word[1]),
        (shape[0],),
        (word[0],),
        (separator[0], token_class),
        (word[-1], token_class),
        (word[-1], separator[0], token_class),
        (word[-2], word[-1], token_class),
        (*get_preceding_words(run_starts, 3), token_class, roles),
        (word[-2], shape[-1], separator[0], token_class),
        (shape[-1], separator[0], shape[0]),
        (shape[-2], separator[-1], shape[-1], separator[0], token_class),
        (token_class, separator[1], word[1]),
        (token_class, shape[1], word[2]),
        (token_class, separator[1], shape[1]),
    )
    template_ids = np.arange(len(templates) + 1, dtype=np.uint64)[:, None]
    positional_features = [
        reduce(combine, parts, template_id)
        for parts, template_id in zip(templates, template_ids)
    ]
    bag_of_words = get_preceding_words(indices, _NUMBER_CUE_WORDS) * (
        token_class == _LONG_NUMBER
    )
    return np.vstack(
        [
            *positional_features,
            combine(combine(template_ids[-1], token_class), bag_of_words),
        ]
    )


def _encode_separators(words: Words, indices: np.ndarray) -> np.ndarray:
    """Pack up to three separator bytes preceding each word at ``indices`` into an integer."""
    separator_lengths = np.clip(words.starts[indices] - words.ends[indices - 1], 0, 3)
    return words.packed(words.starts[indices] - separator_lengths, separator_lengths)


def _has_separator(
    words: Words, indices: np.ndarray, separators: tuple[bytes, ...]
) -> np.ndarray:
    return np.isin(
        _encode_separators(words, indices),
        [int.from_bytes(separator, "little") for separator in separators],
    )
