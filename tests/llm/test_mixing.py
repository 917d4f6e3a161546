"""Tests for temperature-based source mixing."""

import math
import struct
from collections import Counter, defaultdict
from itertools import count

import pyarrow.parquet as pq
import pytest
import xxhash

from farflung.llm import queries
from farflung.llm.mixing import MixTarget, mix_sources
from farflung.settings import DEFAULT_SEED
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    count_rows_by,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)

SOURCES = ["web"] * 600 + ["books"] * 150 + [None] * 60 + ["rare"] * 10
ROWS = [
    (n, generate_text(5 + n % 30, n), None, source) for n, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = Counter(
    source for _, text, _, source in ROWS for _ in split_on_whitespace(text)
)


def weights_by_source(rows: list[dict]) -> dict:
    return {row["source"]: row["weight"] for row in rows}


def seeded_hash(*keys: bytes | str | None) -> int:
    """Return the signed xxhash64 of the default seed and the keys, using each hash to seed the next."""
    state = 42
    for key in (struct.pack("<q", DEFAULT_SEED), *keys):
        state = (
            state
            if key is None
            else xxhash.xxh64_intdigest(
                key.encode() if isinstance(key, str) else key, state
            )
        )
    return (state ^ 1 << 63) - (1 << 63)


def reference_weights(token_counts: dict, target: MixTarget) -> tuple[float, dict]:
    def compute_weights(exponent: float) -> dict:
        return {
            source: n**exponent / sum(m**exponent for m in token_counts.values())
            for source, n in token_counts.items()
        }

    low = 0.0
    high = 1.0
    token_budget = target.budget * sum(token_counts.values())
    for _ in range(24):
        weights = compute_weights(mid := (low + high) / 2)
        entropy = -sum(
            weight * math.log(weight) for weight in weights.values()
        ) / math.log(len(token_counts))
        is_feasible = entropy <= target.entropy and all(
            weights[s] * token_budget <= target.max_epochs * token_counts[s]
            for s in token_counts
        )
        low, high = (low, mid) if is_feasible else (mid, high)
    return high, compute_weights(high)


def reference_schedule(
    source: str | None, rows: list[dict], budget: int, n_blocks: int
):
    """Yield ``(doc_id, tokens, epoch, block, position)`` up to the token budget, reshuffling blocks each epoch."""
    blocks, tokens_used = defaultdict(list), 0
    for row in rows:
        doc_hash = seeded_hash(struct.pack("<q", row["doc_id"]), row["text"])
        blocks[doc_hash % n_blocks].append((doc_hash, row["doc_id"], row["tokens"]))
    for epoch in count():
        for block in sorted(
            blocks,
            key=lambda n: seeded_hash(
                source, struct.pack("<i", epoch), struct.pack("<q", n)
            ),
        ):
            position = (
                tokens_used
                + min(sum(row[2] for row in blocks[block]), budget - tokens_used) / 2
            ) / budget
            for _, doc_id, tokens in sorted(blocks[block]):
                if tokens_used + tokens / 2 > budget:
                    return
                yield doc_id, tokens, epoch, block, position
                tokens_used += tokens


def reference_mixture(rows: list[dict], target: MixTarget) -> list[tuple]:
    rows_by_source = defaultdict(list)
    for row in rows:
        if tokens := len(split_on_whitespace(row["text"])):
            rows_by_source[row["source"]].append(row | {"tokens": tokens})
    token_counts = {
        source: sum(row["tokens"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    exponent, weights = reference_weights(token_counts, target)
    sampled_rows = []
    for source, weight in weights.items():
        budget = math.floor(weight * (target.budget * sum(token_counts.values())) + 0.5)
        schedule = reference_schedule(
            source,
            rows_by_source[source],
            budget,
            math.ceil(token_counts[source] / target.block_tokens),
        )
        sampled_rows += [
            (doc_id, source, tokens, exponent, weight, *schedule_fields)
            for doc_id, tokens, *schedule_fields in schedule
        ]
    return sampled_rows


def test_report_matches_reference_schedule(spark, sample_folder):
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    assert_rows(
        queries.source_mixture(spark, sample_folder),
        reference_mixture(rows, MixTarget()),
    )


def test_multi_block_mixture_matches_reference_schedule(spark):
    docs = make_documents_df(spark, ROWS)
    target = MixTarget(budget=2, block_tokens=150)
    columns = "doc_id source n_tokens exponent weight epoch block position".split()
    assert_rows(
        mix_sources(docs, target).select(columns),
        reference_mixture(collect_dicts(docs), target),
    )


def test_weights_match_target_entropy_and_sampled_rows_match_weights(
    spark, both_limits
):
    target = MixTarget(entropy=0.9, max_epochs=100, budget=1.5, block_tokens=200)
    mixture_df = mix_sources(
        with_conflicting_columns(make_documents_df(spark, ROWS), "weight", "block"),
        target,
    )
    rows = collect_dicts(mixture_df)
    weights = weights_by_source(rows)
    raw_weights = {
        source: n_tokens ** rows[0]["exponent"]
        for source, n_tokens in TOKENS_BY_SOURCE.items()
    }
    assert weights == pytest.approx(
        {
            source: raw_weight / sum(raw_weights.values())
            for source, raw_weight in raw_weights.items()
        }
    )
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * math.log(4), abs=1e-5)

    sample_counts = Counter(row["doc_id"] for row in rows)
    for source, weight in weights.items():
        budget = weight * 1.5 * TOKENS_BY_SOURCE.total()
        assert sum(
            row["n_tokens"] for row in rows if row["source"] == source
        ) == pytest.approx(budget, abs=18)
        epochs = budget // TOKENS_BY_SOURCE[source]
        assert {sample_counts[row[0]] for row in ROWS if row[3] == source} <= {
            epochs,
            epochs + 1,
        }
        first_half_tokens = sum(
            row["n_tokens"]
            for row in rows
            if row["source"] == source and row["position"] < 0.5
        )
        assert first_half_tokens == pytest.approx(budget / 2, abs=300)
    assert max(count_rows_by(rows, "doc_id", "epoch").values()) == 1
    assert "Python" not in get_physical_plan(mixture_df)
    assert set(count_rows_by(rows, "_input_weight", "_input_block")) == {
        ("weight", "block")
    }
    assert_conflicting_columns_preserved(rows)


def test_max_epochs_overrides_entropy_and_output_is_independent_of_partitioning(spark):
    target = MixTarget(entropy=1, max_epochs=3, budget=1, block_tokens=200)
    docs = make_documents_df(spark, ROWS)
    rows, repartitioned_rows = (
        collect_dicts(mix_sources(df, target)) for df in (docs, docs.repartition(7))
    )
    assert weights_by_source(rows)[
        "rare"
    ] * TOKENS_BY_SOURCE.total() / TOKENS_BY_SOURCE["rare"] == pytest.approx(
        3, abs=1e-4
    )
    assert max(count_rows_by(rows, "doc_id").values()) == 3
    assert count_rows_by(rows, "doc_id", "epoch", "position") == count_rows_by(
        repartitioned_rows, "doc_id", "epoch", "position"
    )


@pytest.mark.parametrize(
    "given", [edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_single_source_is_repeated_for_full_epochs(spark, given):
    rows = collect_dicts(
        mix_sources(make_documents_df(spark, given), MixTarget(budget=2))
    )
    assert count_rows_by(rows, "doc_id", "text") == Counter(
        2 * [row for row in given if split_on_whitespace(row[1])]
    )


@pytest.mark.parametrize(
    "wrong", [{"entropy": 1.1}, {"budget": 0}, {"budget": 5}, {"block_tokens": 0}]
)
def test_invalid_target_raises_value_error(wrong):
    with pytest.raises(ValueError):
        MixTarget(**wrong)
