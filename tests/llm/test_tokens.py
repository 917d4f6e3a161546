"""Tests for tokenization, hashing and span removal on byte arrays."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm import tokens
from farflung.llm.frames import text_slices
from tests.llm.corpora import split_on_whitespace

text_batches = st.lists(
    st.none() | st.text("ab \n\x00é\U0001f600", max_size=30), max_size=6
)


def split(texts: list) -> tokens.Words:
    return tokens.split_words(
        pa.array(["skipped", *texts], pa.string()).slice(1), tokens.NOT_SPACE
    )


@settings(deadline=None)
@given(text_batches)
def test_tokenization_and_word_hashes(texts):
    words = split(texts)
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(text_batches, st.randoms())
def test_excise_removes_exactly_the_masked_words(texts, rng):
    words = split(texts)
    mask = np.array([rng.random() < 0.5 for _ in range(words.size)], bool)
    spans, remaining_texts = (column.to_pylist() for column in words.excise(mask))
    for text, row_mask, row_spans, remaining_text in zip(
        texts, np.split(mask, words.bounds[1:-1]), spans, remaining_texts
    ):
        removed_positions = {
            position
            for span in row_spans
            for position in range(span["start"], span["end"])
        }
        assert [
            match.start() in removed_positions
            for match in re.finditer(tokens.WORD_PATTERN, text or "")
        ] == row_mask.tolist()
        assert remaining_text == (
            "".join(
                char
                for position, char in enumerate(text)
                if position not in removed_positions
            )
            if removed_positions
            else None
        )


def test_sequence_hashes_depend_on_order_but_not_position():
    hashes = tokens.SequenceHasher(split(["a b c x a b c b a"]).hashes()).of(
        np.array([0, 4, 6]), 3
    )
    assert hashes[0] == hashes[1] != hashes[2]


def test_slices_cover_all_rows_in_order():
    slices = list(
        text_slices(pa.array(["x" * 3000, None, "", "y" * 700, "z" * 700]), size=1000)
    )
    assert len(slices) > 2 and [
        row for start, n in slices for row in range(start, start + n)
    ] == [0, 1, 2, 3, 4]
