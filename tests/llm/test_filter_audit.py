"""Test the filter audit against a brute-force reference that applies every filter order to every document."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from farflung.llm import queries, queries_sql
from farflung.llm.filter_audit import (
    audit_filter_orders,
    cheapest_orders,
    pair_overlaps,
    flag_documents,
    shapley_coefficients,
    text_filters,
)
from tests.helpers import assert_rows, make_df, get_physical_plan
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    split_on_whitespace,
    with_conflicting_columns,
)

FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "marked_up",
    "E": "copy",
}
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def failed_filters(doc_id: int | None, text: str | None, rows: list[tuple]) -> set[str]:
    text, words = text or "", split_on_whitespace(text)
    failure_flags = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    )
    return {name for name, failed in zip(FILTERS, failure_flags) if failed}


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[dict]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    flagged_docs = [
        (lang or "", doc_id, failed_filters(doc_id, text, rows))
        for doc_id, text, lang in rows
    ]
    steps, shapley_totals = [], Counter()
    for group, order in (
        (group, order)
        for group in {row[0] for row in flagged_docs}
        for order in permutations(FILTERS)
    ):
        remaining = group_docs = [
            (doc_id, failures)
            for lang, doc_id, failures in flagged_docs
            if lang == group
        ]
        for step, name in enumerate(order, 1):
            removed_ids = [doc_id for doc_id, failures in remaining if name in failures]
            remaining = [
                (doc_id, failures)
                for doc_id, failures in remaining
                if name not in failures
            ]
            shapley_totals[group, name] += len(removed_ids)
            steps.append(
                {
                    "part": group,
                    "filter_order": list(order),
                    "step": step,
                    "filter": name,
                }
                | {"kept": len(remaining), "removed": len(removed_ids)}
                | {
                    "redundant": sum(name in failures for _, failures in group_docs)
                    - len(removed_ids)
                }
                | {
                    "unique_fails": sum(
                        failures == {name} for _, failures in group_docs
                    )
                }
                | {
                    "good_lost": sum(doc_id in good_ids for doc_id in removed_ids),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed_ids),
                }
            )
    return [
        step | {"shapley": shapley_totals[step["part"], step["filter"]]}
        for step in steps
    ]


def sort_steps(steps: list[dict]) -> list[dict]:
    return sorted(
        steps, key=lambda step: (step["part"], step["filter_order"], step["step"])
    )


def borderline_text(rng: random.Random) -> str:
    n_words = rng.choice([99, 100])
    n_distinct = rng.choice([79, 80, 100])
    text = " ".join(f"w{i % n_distinct:03}" for i in range(n_words)) + rng.choice(
        "\n\U0001f600|"
    )
    return text.replace("w", "W", rng.choice([0, 50, 51, 100]))


@pytest.mark.parametrize("n", range(1, 8))
def test_least_squares_solution_equals_mean_marginal_contribution(n):
    coefficients = shapley_coefficients(n)
    for player in range(n):
        for coalition in range(1, 1 << n):
            is_member = coalition >> player & 1
            size = coalition.bit_count()
            assert coefficients[player, coalition] == Fraction(
                1 if is_member else -1, n * math.comb(n - 1, size - is_member)
            )


def test_audit_matches_sequential_filtering_for_every_order(spark, both_limits):
    rng = random.Random(3)
    rows = [
        (i, borderline_text(rng), rng.choice(["en", "EN", "", None]))
        for i in range(160)
    ]
    rows += [(500 - i, rows[7][1], "de") for i in range(80)] + [
        (*row, "odd") for row in edge_case_rows()
    ]
    labels = [
        (rng.choice(rows)[0], rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(200)
    ]
    labels += [(None, 1, 1), (777, 1, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "part",
        "copy",
        "good",
        "toxic",
        "fails",
        "short",
    )
    flags_df = flag_documents(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "good"),
        text_filters(),
    )
    assert sort_steps(
        collect_dicts(audit_filter_orders(flags_df, FILTERS, ["good", "toxic"]))
    ) == sort_steps(reference_audit(rows, labels))


def test_handles_custom_filters_and_null_flags(spark):
    flags_df = spark.createDataFrame(
        [("p", True, None), ("p", True, True), ("p", None, None)], ["part", "x", "y"]
    )
    steps = sort_steps(
        collect_dicts(audit_filter_orders(flags_df, {"first": "x", "second": "y"}))
    )
    assert [
        (step["filter"], step["kept"], step["removed"], step["shapley"])
        for step in steps
    ] == [
        ("first", 1, 2, 3),
        ("second", 1, 0, 1),
        ("second", 2, 1, 1),
        ("first", 1, 1, 3),
    ]
    assert not re.search(
        "Join|Cartesian|Python",
        get_physical_plan(audit_filter_orders(flags_df, {"first": "x"})),
    )
    with pytest.raises(ValueError, match="between 1 and 7 filters"):
        audit_filter_orders(flags_df, {})


def test_empty_corpus_returns_no_audit_rows(spark):
    assert (
        collect_dicts(
            audit_filter_orders(
                flag_documents(
                    make_documents_df(spark, []),
                    make_df(spark, [], LABELS_SCHEMA),
                    text_filters(),
                ),
                FILTERS,
            )
        )
        == []
    )


def test_report_matches_sql(spark, sample_folder):
    report = queries.filter_interactions(spark, sample_folder)
    assert_matches_corpus_sql(report, queries_sql.FILTER_INTERACTIONS, sample_folder)


@pytest.mark.parametrize("costs", [{"a": 1, "b": 9, "c": 3, "d": 2}, {"c": 5}, {}])
def test_cheapest_order_matches_brute_force(spark, costs):
    rng, names = random.Random(3), "abcd"
    rows = [
        (rng.choice("xy"), *(rng.random() < rate for rate in (0.1, 0.6, 0.3, 0.3)))
        for _ in range(200)
    ]
    flags_df = spark.createDataFrame(
        rows, "part string, a boolean, b boolean, c boolean, d boolean"
    )
    steps_df = audit_filter_orders(flags_df, dict(zip(names, names)))
    expected = []

    def compute_cost(group: str, order: tuple) -> int:
        remaining, total = [
            dict(zip(names, failure_flags))
            for row_group, *failure_flags in rows
            if row_group == group
        ], 0
        for name in order:
            remaining, total = [
                doc for doc in remaining if not doc[name]
            ], total + costs.get(name, 0) * len(remaining)
        return total

    for group in "xy":
        (cost, order), *_, (worst_cost, _) = sorted(
            (compute_cost(group, order), list(order)) for order in permutations(names)
        )
        expected.append(
            {
                "part": group,
                "filter_order": order,
                "cost": cost,
                "worst_cost": worst_cost,
            }
        )
    assert (
        sorted(
            collect_dicts(cheapest_orders(steps_df, costs)), key=lambda row: row["part"]
        )
        == expected
    )
    assert collect_dicts(cheapest_orders(steps_df.limit(0), costs)) == []


def test_pair_overlaps_match_brute_force(spark):
    rng, expected = random.Random(3), []
    rows = [
        (rng.choice(["de", ""]), "".join(name for name in "ABCD" if rng.random() < 0.4))
        for _ in range(300)
    ]
    flags_df = make_df(spark, rows, "part string, fails string")
    flags_df = flags_df.selectExpr(
        "part",
        *(f"nullif(contains(fails, '{name}'), false) AS {name}" for name in "ABCD"),
    )
    for group in ("de", ""):
        failure_sets = [
            set(failures) for row_group, failures in rows if row_group == group
        ]
        for pair in combinations("ABCD", 2):
            overlap_flags = [
                (
                    failures >= set(pair),
                    failures == set(pair),
                    not failures.isdisjoint(pair),
                )
                for failures in failure_sets
            ]
            expected.append((group, *pair, *map(sum, zip(*overlap_flags))))
    assert_rows(pair_overlaps(flags_df, {name: name for name in "ABCD"}), expected)
    assert_rows(pair_overlaps(flags_df.limit(0), {"A": "A", "B": "B"}), [])
    with pytest.raises(ValueError, match="can be paired"):
        pair_overlaps(flags_df, {"A": "A"})


def test_weighted_rows_match_repeated_rows(spark):
    rng = random.Random(5)
    filters = {"A": "a", "B": "b", "C": "c"}
    rows = [
        (rng.choice("xy"), rng.randrange(16), rng.choice([None, 0, 1, 2, 17]))
        for _ in range(80)
    ]
    flag_exprs = [
        f"pattern & {1 << bit} != 0 AS {name}"
        for bit, name in enumerate(["a", "b", "c", "good"])
    ]

    def make_flags_df(input_rows: list[tuple]):
        return make_df(
            spark, input_rows, "part string, pattern int, removals int"
        ).selectExpr("part", "removals", *flag_exprs)

    weighted_df = make_flags_df(rows)
    repeated_df = make_flags_df([row for row in rows for _ in range(row[2] or 0)])
    steps_df = audit_filter_orders(weighted_df, filters, ["good"], weight="removals")
    assert sort_steps(collect_dicts(steps_df)) == sort_steps(
        collect_dicts(audit_filter_orders(repeated_df, filters, ["good"]))
    )
    assert_rows(
        pair_overlaps(weighted_df, filters, "removals"),
        map(tuple, pair_overlaps(repeated_df, filters).collect()),
    )
    null_weight_steps = collect_dicts(
        audit_filter_orders(make_flags_df([("z", 7, None)]), filters, weight="removals")
    )
    assert len(null_weight_steps) == 18 and {
        (row["kept"], row["removed"], row["shapley"]) for row in null_weight_steps
    } == {(0, 0, 0)}
