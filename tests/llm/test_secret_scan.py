"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter
from operator import itemgetter

from farflung.llm import queries
from farflung.llm.redaction import redact_secrets
from farflung.llm.secret_scan import scan_secrets
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    count_rows_by,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def high_confidence_spans(text: str | None) -> list[tuple]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def fake_secret(seed: str) -> str:
    return hashlib.sha1(seed.encode()).hexdigest()


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        ": ",
        "abc",
        "0f" * 6,
        "AKIA",
        "Z7" * 4,
        *'= "\U0001f600',
    ]
    input_rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(300)),
        *edge_case_rows(),
    ]
    input_rows += [
        (None, "token: token: abcdefg"),
        *[(7, f"é {fake_secret('many')} " * 3000)] * 2,
    ]
    with_conflicting_columns(
        make_documents_df(spark, input_rows), "matches", "owner"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.secret_findings(spark, str(tmp_path))

    def summarize_findings(doc_id: int | None, text: str | None) -> tuple:
        spans = high_confidence_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    rows = collect_dicts(report)
    expected = Counter(summarize_findings(*row) for row in input_rows)
    assert (
        count_rows_by(rows, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
    for row in rows:
        base_spans = ",".join(
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_RULES
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row["base_sha256"]
    assert "Python" not in get_physical_plan(report)


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    private_token = "zz_Q3vT8mK1xB7nR4wL9cH2jD6fS0pY5g"
    example_token = "zz_M5tG2qW8eN1rV7yU3iC9oX4aJ6sK0d"
    input_rows = [
        *(
            (
                n,
                f"key {fake_secret('manual')} and {example_token}",
                None,
                f"owner{n % 5}",
            )
            for n in range(10)
        ),
        *(
            (n, f"key {fake_secret('own')} and {private_token}", None, "owner0")
            for n in (10, 11, 12, 12)
        ),
        *(
            (n, f"key {fake_secret('pair')}", None, owner)
            for n, owner in ((20, "owner1"), (21, None), (None, None))
        ),
        (30, "password = changeme", None, "owner2"),
        (31, f"token={private_token[::-1]} db://admin:x7Kp2mQ9zT@host", None, "owner2"),
    ]
    rows = collect_dicts(scan_secrets(make_documents_df(spark, input_rows)))
    get_summary = itemgetter("kind", "n_repositories", "n_owners", "verdict")
    findings = {row["doc_id"]: list(map(get_summary, row["findings"])) for row in rows}
    assert findings[0] == [("hex", 10, 5, "example")]
    assert findings[12] == [("hex", 3, 1, "live"), ("opaque", 3, 1, "live")]
    assert findings[None] == [("hex", 3, 2, "shared")]
    assert findings[30] == [("assign", 1, 1, "weak")]
    assert findings[31] == [("assign", 1, 1, "live"), ("url_password", 1, 1, "live")]


def test_redaction_can_skip_example_secrets(spark, both_limits):
    examples = [
        (n, f"see {fake_secret('manual')}", None, f"owner{n}") for n in range(3)
    ]
    leak = (
        None,
        f"\U0001f600 token={fake_secret('own')}, password: hunter22 and {fake_secret('manual')}",
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [*examples, leak, leak, *edge_case_rows()]),
        "repository",
        "findings",
    )
    rows = collect_dicts(redact_secrets(docs, spared=["example"]))
    redacted = (None, f"\U0001f600 [SECRET], [SECRET] and {fake_secret('manual')}")
    assert count_rows_by(rows, "doc_id", "text") == Counter(
        [*(row[:2] for row in examples), redacted, redacted, *edge_case_rows()]
    )
    assert_conflicting_columns_preserved(rows)


def test_tables_without_secrets(spark):
    assert collect_dicts(scan_secrets(make_documents_df(spark, []))) == []
    assert collect_dicts(scan_secrets(make_documents_df(spark, [(1, None)]))) == [
        {"doc_id": 1, "findings": []}
    ]
