"""Tests for recompression and substring deduplication."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farflung.llm import queries, queries_sql
from farflung.llm.recompression import (
    select_anchors,
    recompress,
    compute_window_anchors,
)
from farflung.llm.substring_dedup import remove_duplicate_substrings
from farflung.llm.tokens import NOT_SPACE, mix64, split_words
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def generate_repetitive_sequence(alphabet: int, length: int, seed: int) -> list[int]:
    """Generate a mix of random symbols, runs, periodic repeats and copies of earlier substrings."""
    rng, sequence = random.Random(seed), [0]
    while len(sequence) < length:
        new_symbols = rng.choices(range(alphabet), k=rng.randint(1, 5))
        start = rng.randrange(len(sequence))
        sequence += rng.choice(
            [
                new_symbols,
                new_symbols,
                new_symbols * rng.randint(2, 12),
                sequence[start : start + rng.randint(5, 70)],
            ]
        )
    return sequence


@pytest.mark.parametrize("window", [1, 4, 35])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 6, 1000])
def test_identical_windows_have_same_anchor_and_offset(alphabet, window):
    for seed in range(3):
        sequence = generate_repetitive_sequence(alphabet, 5000, seed)
        symbols = recompress(
            mix64(np.array(sequence, np.uint64) + np.uint64(1000 * seed))
        )
        anchors = symbols.take(select_anchors(symbols, len(sequence), window))
        seen = {}
        for window_start, (symbol_id, start, end) in enumerate(
            zip(*(column.tolist() for column in anchors[:3]))
        ):
            assert window_start <= start < end <= window_start + window
            assert seen.setdefault(
                tuple(sequence[window_start : window_start + window]),
                (symbol_id, start - window_start),
            ) == (symbol_id, start - window_start)


def test_anchors_are_long_and_sparse():
    symbols = recompress(mix64(np.arange(20_000, dtype=np.uint64)))
    anchor_indices = select_anchors(symbols, 20_000, 35)
    assert (
        len(set(anchor_indices)) < 20_000 / 8
        and np.mean((symbols.end - symbols.start)[anchor_indices] >= 5) > 0.95
    )


@pytest.mark.parametrize("alphabet", [1, 3, 1000])
def test_chunked_anchors_match_unchunked(alphabet):
    word_hashes = mix64(
        np.array(generate_repetitive_sequence(alphabet, 3000, 0), np.uint64)
    )
    assert all(
        map(
            np.array_equal,
            compute_window_anchors(word_hashes, 35, piece=97),
            compute_window_anchors(word_hashes, 35),
        )
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    colliding_words = ["rqyjcfr", "PX>w`^R&"]
    assert len(set(split_words(pa.array(colliding_words), NOT_SPACE).hashes())) == 1
    texts = [
        f"{generate_text(17, 'before')} {word} {generate_text(17, 'after')}"
        for word in colliding_words
    ]
    assert [
        row["n_removed"]
        for row in collect_dicts(
            remove_duplicate_substrings(make_documents_df(spark, enumerate(texts)))
        )
    ] == [0, 0]


def test_deduplication_matches_brute_force(spark):
    passage = generate_text(90, "passage").split()
    base = generate_text(300, "base")
    texts = [
        *(
            f"{generate_text(n, n)}\n{' '.join(passage[n : 2 * n + 30])}\t é {generate_text(9, -n)}"
            for n in range(25)
        ),
        *(replace_random_words(base, n + 1, n) for n in range(6)),
        *(
            " ".join(map(str, generate_repetitive_sequence(alphabet, 400, alphabet)))
            for alphabet in range(1, 12)
        ),
        *(
            f"{n} {generate_text(34, 'short')} {n} {generate_text(35, 'enough')} {n}"
            for n in range(2)
        ),
        "run " * 35,
        "walk " * 36,
    ]
    input_rows = [*enumerate(texts), *edge_case_rows()]
    rows = collect_dicts(
        remove_duplicate_substrings(
            with_conflicting_columns(
                make_documents_df(spark, input_rows), "spans", "text_hash"
            )
        )
    )

    def sliding_windows(text: str | None) -> list[tuple]:
        return list(zip(*(split_on_whitespace(text)[offset:] for offset in range(35))))

    window_counts = Counter(
        window for _, text in input_rows for window in sliding_windows(text)
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        words = split_on_whitespace(row["text"])
        duplicate_starts = [
            n
            for n, window in enumerate(sliding_windows(row["text"]))
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(35)
        }
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_on_whitespace(row["kept_text"]) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert sum(
            len(split_on_whitespace(row["text"][span["start"] : span["end"]]))
            for span in row["spans"]
        ) == len(removed_positions)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("given", [[], [(1, None), (2, generate_text(80, 2))]])
def test_input_without_duplicates_is_unchanged(spark, given):
    assert [
        (row["doc_id"], row["kept_text"])
        for row in collect_dicts(
            remove_duplicate_substrings(make_documents_df(spark, given))
        )
    ] == given


def test_report_matches_sql(spark, sample_folder):
    report = queries.repeated_passages(spark, sample_folder)
    assert_matches_corpus_sql(report, queries_sql.REPEATED_PASSAGES, sample_folder)
