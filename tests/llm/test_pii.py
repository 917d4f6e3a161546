"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import hashlib
import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farflung.llm import crf, pii, queries
from farflung.llm.excerpts import TextChunks
from farflung.llm.pii_examples import generate_synthetic_examples
from farflung.llm.pii_patterns import Span, find_pattern_spans
from tests.llm import sentences
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def plain_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        checksum = sum(extract_digits(value)[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        )
        return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (*m.span(), kind)
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.bootstrap_tagger(make_documents_df(spark, []))


def predict_entities(tagger: pii.Tagger, text: str) -> list[tuple]:
    return [
        (text[start:end], kind)
        for start, end, kind in pii.tag_texts(tagger, pa.array([text]))[1][0]
    ]


def test_pattern_spans_match_reference_implementation(tagger):
    rng = random.Random(5)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "-",
        " ",
        "+",
        "_",
        "(",
        "1",
        "0",
        "25",
        "256",
        "1.2.",
        "4111",
        "0000",
        "é",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(6000)]
    pattern_spans, _ = pii.tag_texts(tagger, pa.array(texts))
    assert pattern_spans == list(map(plain_spans, texts))
    assert {span.kind for spans in pattern_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1", "1 "])
def test_patterns_run_in_linear_time_on_adversarial_input(unit):
    assert {span.kind for span in find_pattern_spans(unit * 200_000 + "@")} <= {"ip"}


def test_message_passing_matches_exact_enumeration():
    rng = np.random.default_rng(0)
    edges = (
        (np.array([0, 1, 2]), np.array([1, 2, 3])),
        (np.array([0, 3]), np.array([3, 4])),
    )
    unary = rng.normal(size=(6, 3)).astype(np.float32)
    pairwise = rng.normal(0, 0.5, (2, 3, 3)).astype(np.float32)
    feature_ids = np.arange(5, dtype=np.uint64)
    exact = np.zeros((5, 3))
    for labels in (
        np.array([*free_labels, 2]) for free_labels in product(range(3), repeat=4)
    ):
        pairwise_score = sum(
            weights[labels[src], labels[dst]].sum()
            for weights, (src, dst) in zip(pairwise, edges)
        )
        exact[range(5), labels] += np.exp(
            unary[range(5), labels].sum() + pairwise_score
        )
    graph = crf.TokenGraph(
        feature_ids[None], np.array([crf.UNLABELED] * 4 + [2]), edges
    )
    assert crf.marginals(
        crf.CrfModel(feature_ids, unary, pairwise), graph
    ) == pytest.approx(exact / exact[0].sum(), abs=0.01)


def test_marginals_on_repeated_name_cycle_match_exact_enumeration(tagger):
    chunks = TextChunks(
        pa.array(["so Dr Ada Obi said that ADA OBI said it"]), np.arange(1)
    )
    graph = pii._tokenize(tagger.lexicon, chunks, pii._spans_to_array([])).graph
    rng, (feature_ids, feature_indices) = np.random.default_rng(1), np.unique(
        graph.features, return_inverse=True
    )
    unary = rng.normal(0, 0.3, (len(feature_ids) + 1, 3))
    pairwise = rng.normal(0, 0.5, (4, 3, 3))
    chain = pairwise[0]
    skip = pairwise[3] + pairwise[3].T + np.eye(3)
    exact = np.zeros((5, 3))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = (
            chain[labels[[0, 1, 3]], labels[[1, 2, 4]]].sum()
            + skip[labels[[1, 2]], labels[[3, 4]]].sum()
        )
        exact[range(5), labels] += np.exp(
            unary[feature_indices.reshape(-1, 5), labels].sum() + pairwise_score
        )
    model = crf.CrfModel(
        feature_ids,
        *(weights.astype(np.float32) for weights in (unary, pairwise[:3], skip)),
    )
    assert crf.marginals(model, graph) == pytest.approx(
        exact / exact[0].sum(), abs=0.01
    )
    assert crf.marginals(model, graph._replace(shared=None)) != pytest.approx(
        exact / exact[0].sum(), abs=0.1
    )


def test_message_passing_converges_on_frustrated_cycle():
    nodes = np.arange(3)
    feature_ids = np.zeros(3, np.uint64)
    model = crf.CrfModel(
        feature_ids[:1],
        np.array([[0, 0.5], [0, 0]], np.float32),
        -9 * np.eye(2, dtype=np.float32)[None],
    )
    marginals = crf.marginals(
        model,
        crf.TokenGraph(
            feature_ids[None], np.full(3, crf.UNLABELED), ((nodes, (nodes + 1) % 3),)
        ),
    )
    assert marginals.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("seed", [None, 1, 2, 3, 4])
def test_accuracy_on_handwritten_sentences_across_training_seeds(tagger, seed):
    tagger = (
        tagger
        if seed is None
        else pii.fit_tagger(*generate_synthetic_examples([], pii.SAMPLE_ROWS, seed))
    )
    for text, expected in map(
        sentences.parse, sentences.EXPLICIT_CUE_SENTENCES + sentences.NON_PII_SENTENCES
    ):
        assert predict_entities(tagger, text) == expected
    results = [
        (predict_entities(tagger, text), expected)
        for text, expected in map(sentences.parse, sentences.CONTEXT_CUE_SENTENCES)
    ]
    assert (
        np.mean(
            [span in predicted for predicted, expected in results for span in expected]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [span in expected for predicted, expected in results for span in predicted]
        )
        >= 0.95
    )
    test_short_names_are_joined_anywhere_and_small_numbers_only_beside_their_neighbours(
        tagger
    )
    test_a_cue_reaches_distant_mentions_through_skip_edges(tagger)


def test_a_cue_reaches_distant_mentions_through_skip_edges(tagger):
    suffix = f" at noon {generate_text(500, 1)} and OKAFOR agreed {generate_text(500, 2)} with Okafor's plan for Lagos today"
    assert predict_entities(tagger, "we met Dr. Okafor" + suffix) == [
        ("Okafor", "name"),
        ("OKAFOR", "name"),
        ("Okafor", "name"),
    ]
    assert predict_entities(tagger, "we met in Okafor" + suffix) == []
    spans_per_text = pii.tag_texts(
        tagger, pa.array(["we met Dr. Okafor there", "we met in Okafor there"])
    )[1]
    assert list(map(len, spans_per_text)) == [1, 0]


def test_chunked_tagging_matches_unchunked_result(tagger):
    sentence_texts = [
        sentences.parse(sentence)[0]
        for sentence in sentences.CONTEXT_CUE_SENTENCES + sentences.NON_PII_SENTENCES
    ]
    text = " ".join(
        f"{sentence} é {generate_text(60, n)}, a@b.example and hale agreed."
        for n, sentence in enumerate(sentence_texts)
    )
    texts = pa.array(["Dr. Li left", text, None, text.upper()])
    assert (
        pii.tag_texts(tagger, texts, piece=700) == pii.tag_texts(tagger, texts)
        and len(predict_entities(tagger, text)) > 60
    )


def test_peak_memory_is_bounded_relative_to_text_size(tagger):
    text = f"Okafor left. {f'{generate_text(2000, 0).capitalize()}. ' * 600} So did Dr. Okafor."
    tracemalloc.start()
    try:
        assert predict_entities(tagger, text) == [("Okafor", "name")] * 2
        assert tracemalloc.get_traced_memory()[1] < 5 * len(text)
    finally:
        tracemalloc.stop()


def test_messages_propagate_across_entire_chain():
    src_nodes = np.arange(199)
    feature_ids = np.zeros(200, np.uint64)
    model = crf.CrfModel(
        feature_ids[:1],
        np.zeros((2, 2), np.float32),
        12 * np.eye(2, dtype=np.float32)[None],
    )
    graph = crf.TokenGraph(
        feature_ids[None],
        np.array([1] + [crf.UNLABELED] * 199),
        ((src_nodes, src_nodes + 1),),
    )
    assert crf.marginals(model, graph)[:, 1].min() > 0.99


@pytest.mark.parametrize("repeats", [1, 50, 2000])
@pytest.mark.parametrize(
    ("cue", "value", "kind"),
    [
        ("Dr.", "Okafor", "name"),
        ("tax id", "123456789", "id"),
        ("call me at", "5550100142", "phone"),
    ],
)
def test_single_cue_labels_all_repeated_mentions(tagger, cue, value, kind, repeats):
    uncued_text = "".join(
        f" {generate_text(8, n % 20)} {('and', 'to', 'by', 'of')[n % 4]} {value} then"
        for n in range(repeats)
    )
    assert predict_entities(tagger, f"so {cue} {value} today{uncued_text}") == [
        (value, kind)
    ] * (repeats + 1)
    assert predict_entities(tagger, f"{uncued_text} so {cue} {value} today") == [
        (value, kind)
    ] * (repeats + 1)
    assert predict_entities(tagger, uncued_text) == []


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("we met Dr. Okafor at noon and okafor agreed", ["Okafor", "okafor"]),
        (
            "we met Herr Özdemir at noon and özdemir agreed with ÖZDEMIR",
            ["Özdemir", "özdemir", "ÖZDEMIR"],
        ),
        ("my name is john smith", ["john smith"]),
        ("so dr. okafor said that Okafor agreed", ["okafor", "Okafor"]),
        ("we met Dr. 田中 at noon and 田中 agreed", ["田中", "田中"]),
        ("my name is محمد and this is nothing new", ["محمد"]),
        ("my name is not on the list, and the file name is config", []),
        ("we met Dr. Will Okafor and he will come", ["Will Okafor"]),
        (
            "Plans differ, but Dr. Okafor plans little and okafor plans well",
            ["Okafor", "okafor"],
        ),
    ],
)
def test_detects_uncapitalized_names(tagger, text, names):
    assert predict_entities(tagger, text) == [(name, "name") for name in names]


def test_short_names_are_joined_anywhere_and_small_numbers_only_beside_their_neighbours(
    tagger,
):
    assert (
        predict_entities(tagger, "we met Dr. Li at noon and Li agreed")
        == [("Li", "name")] * 2
    )
    text = "so Tel. 06 12 34 56 78 today, and then 06 12 34 56 78 again with 12 others"
    assert predict_entities(tagger, text) == [("06 12 34 56 78", "phone")] * 2


def test_learns_custom_cues_for_uncapitalized_names_from_annotations():
    texts, spans = [], []
    for n in range(200):
        prefix = f"{generate_text(9, n)} ping "
        name = " ".join(
            generate_text(1, (n, part), "zo qui xa wy ju pe") for part in range(3)
        )
        texts.append(f"{prefix}{name} about {generate_text(9, -n)}")
        spans.append([Span(len(prefix), len(prefix + name), "name")])
    assert predict_entities(
        pii.fit_tagger(texts, spans), "just ping ada nneka obi about it"
    ) == [("ada nneka obi", "name")]


def test_bootstrap_does_not_learn_uncapitalized_corpus_names_as_non_pii(spark):
    text = f"hello, my name is john smith and {generate_text(200, 1)} and smith agreed"
    docs = make_documents_df(
        spark,
        enumerate([text, *(f"{generate_text(50, n).capitalize()}." for n in range(3))]),
    )
    assert predict_entities(pii.bootstrap_tagger(docs), text) == [
        ("john smith", "name"),
        ("smith", "name"),
    ]


def test_bootstrap_does_not_learn_corpus_names_as_non_pii(spark):
    text = f"we met Dr. Okafor at noon {generate_text(200, 1)} and Okafor agreed"
    docs = make_documents_df(
        spark,
        enumerate([text, *(f"{generate_text(50, n).capitalize()}." for n in range(3))]),
    )
    assert (
        predict_entities(pii.bootstrap_tagger(docs), text) == [("Okafor", "name")] * 2
    )


def test_held_out_accuracy_when_trained_on_annotations(spark):
    texts, spans = generate_synthetic_examples(
        [generate_text(40, n).capitalize() + "." for n in range(99)], 1800, seed=7
    )
    schema = "text string, spans array<struct<start:long,end:long,kind:string>>"
    annotated_df = spark.createDataFrame(
        [*zip(texts[:1500], spans), (None, None)], schema
    )
    pattern_spans, model_spans = pii.tag_texts(
        pii.train_tagger(annotated_df), pa.array(texts[1500:])
    )
    expected = {
        (row, span)
        for row, row_spans in enumerate(spans[1500:])
        for span in row_spans
        if span not in pattern_spans[row]
    }
    predicted = {
        (row, span) for row, row_spans in enumerate(model_spans) for span in row_spans
    }
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.95 * len(predicted)


def test_detection_and_redaction_handle_edge_case_rows(spark, tagger):
    text = "\U0001f600 Herr Özdemir lives at 12 Quay Street and uses a@b.example, 10.0.0.1 or +4111 1111 1117 now"
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, text), *edge_case_rows()]), "pii"
    )
    rows = collect_dicts(pii.find_pii(docs, tagger))
    redacted = collect_dicts(pii.redact_pii(docs, tagger))
    assert [span["kind"] for span in rows[0]["pii"]] == [
        "name",
        "address",
        "email",
        "ip",
        "phone",
        "card",
    ]
    assert (
        redacted[0]["text"]
        == "\U0001f600 Herr [NAME] lives at [ADDRESS] and uses [EMAIL], [IP] or [PHONE] now"
    )
    assert [row["pii"] for row in rows[1:]] == [[]] * len(edge_case_rows())
    assert [(row["doc_id"], row["text"]) for row in redacted[1:]] == edge_case_rows()
    assert_conflicting_columns_preserved(rows + redacted)
    assert collect_dicts(pii.find_pii(make_documents_df(spark, []), tagger)) == []


def test_report_includes_all_pattern_matches_with_few_false_positives(
    spark, sample_folder
):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
    rows = collect_dicts(queries.personal_data(spark, sample_folder))
    num_docs_with_extra_spans = 0
    for row in rows:
        spans = plain_spans(texts_by_id[row["doc_id"]])
        serialized_spans = ",".join("{2}:{0}:{1}".format(*span) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        num_docs_with_extra_spans += row["spans"] != serialized_spans
    assert len(rows) == len(texts_by_id) and num_docs_with_extra_spans <= 0.005 * len(
        rows
    )
