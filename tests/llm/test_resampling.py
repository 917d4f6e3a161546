"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farflung.llm import queries, queries_sql
from farflung.llm.interning import intern, linear_probe
from farflung.llm.resampling import (
    SampleConfig,
    FeatureConfig,
    ImportanceModel,
    kl_divergence,
    fit_importance,
    rank_sample,
    read_importance,
    resample,
    add_importance_weights,
    write_importance,
)
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text: str | None, features: FeatureConfig) -> list[int]:
    words = reference_words(text)
    lengths = range(1, features.max_words + 1)
    ngrams = (
        b" ".join(words[start : start + n])
        for n in lengths
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram) % features.buckets for ngram in ngrams]


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    hash_value = int(
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()[:8],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_ranking(
    rows: list[tuple],
    target: list[str | None],
    features: FeatureConfig,
    sample_config: SampleConfig,
) -> Counter:
    doc_buckets = [reference_buckets(text, features) for _, text in rows]
    corpus_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text, features)
    )
    corpus_total, target_total = (
        counts.total() + features.buckets for counts in (corpus_counts, target_counts)
    )
    ratios = {
        bucket: (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
        for bucket, n in corpus_counts.items()
    }
    scored = []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(math.floor(1000 * math.log(ratios[bucket])) for bucket in buckets)
        too_short = len(reference_words(text)) < sample_config.min_words
        scored.append(
            (
                too_short,
                doc_id,
                len(buckets),
                weight,
                weight + gumbel_noise(doc_id, sample_config.seed),
            )
        )
    scored.sort(
        key=lambda row: (row[0], -row[4], -math.inf if row[1] is None else row[1])
    )
    sample_size = sample_config.percent * sum(not row[0] for row in scored) // 100
    return Counter(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


@pytest.mark.parametrize("distinct_keys", [1, 3, 1 << 62])
def test_linear_probe_resolves_hash_collisions(distinct_keys):
    ngrams = [str(n).encode() for n in random.Random(0).choices(range(90), k=500)]
    keys = np.array(
        [2**64 - 1 - zlib.crc32(ngram) % distinct_keys for ngram in ngrams], np.uint64
    )
    slots, slot_to_index = linear_probe(pa.array(ngrams), keys)
    assert [ngrams[index] for index in slot_to_index[slots]] == ngrams
    assert len(set(slots)) == len(set(ngrams))


def test_intern_stores_bucket_and_count_per_slot():
    ngrams = [b"a", b"", b"a b", b"a", "é".encode() * 99, b"a"]
    table = intern(pa.array(ngrams), 7)
    assert table.buckets[table.slots].tolist() == [
        zlib.crc32(ngram) % 7 for ngram in ngrams
    ]
    assert (
        table.counts[table.slots].tolist() == [3, 1, 1, 3, 1, 3]
        and table.counts.sum() == 6
    )


@pytest.mark.parametrize(
    ("features", "draw"),
    [
        (FeatureConfig(1), SampleConfig(10)),
        (FeatureConfig(3, 257), SampleConfig(97, 0, seed=5)),
    ],
)
def test_ranking_and_sampling_handle_edge_cases(spark, features, draw):
    rows = (
        [(n, generate_text(n % 45, n).title()) for n in range(150)]
        + [(150, generate_text(70_000, 0))]
        + edge_case_rows()
    )
    target = [generate_text(300, n, "ka lo mi ren") for n in range(9)] + [
        None,
        "",
        "ÉTÉ_x-Y",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "weight",
        "score",
        "rank",
        "n_words",
        "eligible",
        "serial",
    )
    model = fit_importance(docs, make_documents_df(spark, enumerate(target)), features)
    expected = reference_ranking(rows, target, features, draw)
    ranked_df = rank_sample(docs, model, draw)
    assert Counter(collect_rows(ranked_df)) == expected
    assert "SinglePartition" not in get_physical_plan(ranked_df)

    sampled_rows = collect_dicts(resample(docs, model, draw))
    assert Counter(row["doc_id"] for row in sampled_rows) == Counter(
        row[0] for row in expected.elements() if row[-1]
    )
    assert {row["weight"] for row in sampled_rows} == {"weight"}
    assert_conflicting_columns_preserved(
        sampled_rows + collect_dicts(add_importance_weights(docs, model))
    )


def test_score_ties_break_by_ascending_doc_id(spark):
    docs = make_documents_df(spark, [(n, "a") for n in range(999, -1, -1)])
    uniform_model = ImportanceModel(FeatureConfig(1, 1), np.zeros(1, int))
    ranked = sorted(
        collect_rows(rank_sample(docs, uniform_model, SampleConfig(100, 1, seed=1))),
        key=lambda row: row[-1],
    )
    assert [row[0] for row in ranked] == sorted(
        range(1000), key=lambda doc_id: (-gumbel_noise(doc_id, 1), doc_id)
    )
    assert len({row[3] for row in ranked}) < 950


def test_resample_prefers_texts_similar_to_target(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(40, n, "zo qui xa" if n % 10 == 0 else "ka lo mi"))
            for n in range(300)
        ],
    )
    target = make_documents_df(spark, [(0, generate_text(5000, "target", "zo qui xa"))])
    assert {
        row["doc_id"]
        for row in collect_dicts(resample(docs, fit_importance(docs, target)))
    } == set(range(0, 300, 10))


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    rows = [(1, "a b"), (2, None)]
    docs = make_documents_df(spark, rows)
    model = fit_importance(docs, empty_df)
    assert Counter(collect_rows(rank_sample(docs, model))) == reference_ranking(
        rows, [], FeatureConfig(), SampleConfig()
    )
    assert (
        collect_dicts(rank_sample(empty_df, fit_importance(empty_df, empty_df)))
        == collect_dicts(resample(empty_df, model))
        == []
    )
    with pytest.raises(ValueError, match="percent"):
        SampleConfig(101)


def test_report_matches_reference(spark, sample_folder):
    rows = collect_rows(
        pq.read_table(f"{sample_folder}/documents.parquet", columns=["doc_id", "text"])
    )
    target = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    expected = reference_ranking(
        rows, target, FeatureConfig(1, 10_000), SampleConfig(10, 20, seed=2024)
    )
    report = queries.importance_sample(spark, sample_folder)
    assert Counter(collect_rows(report)) == expected
    assert_matches_corpus_sql(report, queries_sql.IMPORTANCE_SAMPLE, sample_folder)


def test_reloaded_model_gives_same_weights_on_new_batch(spark, tmp_path):
    corpus = make_documents_df(spark, [(1, "the cat sat"), (2, "a dog ran")])
    target = make_documents_df(spark, [(1, "the cat")])
    fitted = fit_importance(corpus, target, FeatureConfig(max_words=3, buckets=97))
    path = f"{tmp_path}/gains.json"
    write_importance(spark, fitted, path)
    loaded = read_importance(spark, path)
    new_docs = make_documents_df(spark, [(3, "the cat ran far"), (4, None)])
    assert loaded.features == fitted.features and collect_rows(
        add_importance_weights(new_docs, loaded)
    ) == collect_rows(add_importance_weights(new_docs, fitted))
    with pytest.raises(FileExistsError):
        write_importance(spark, fitted, path)


def test_resampling_reduces_kl_divergence_from_target(spark):
    features = FeatureConfig(max_words=1, buckets=200)
    target_texts = [generate_text(80, seed, "zu qua fi") for seed in range(10)]
    texts = [
        (
            generate_text(80, -seed, "zu qua fi")
            if seed % 5 == 0
            else generate_text(80, seed)
        )
        for seed in range(50)
    ] + [None, ""]
    docs = make_documents_df(spark, enumerate(texts))
    target = make_documents_df(spark, enumerate(target_texts))

    def compute_bucket_probs(corpus: list) -> list[float]:
        counts = Counter(
            bucket for text in corpus for bucket in reference_buckets(text, features)
        )
        return [(counts[bucket] + 1) / (counts.total() + 200) for bucket in range(200)]

    baseline_kl = kl_divergence(docs, target, features)
    assert baseline_kl == pytest.approx(
        sum(
            t * math.log(t / s)
            for t, s in zip(
                compute_bucket_probs(target_texts), compute_bucket_probs(texts)
            )
        )
    )
    sampled_df = resample(
        docs, fit_importance(docs, target, features), SampleConfig(percent=20)
    )
    assert kl_divergence(sampled_df, target, features) < baseline_kl / 5
    assert kl_divergence(docs.limit(0), target.limit(0), features) == 0
