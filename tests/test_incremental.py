"""Incremental loads produce the same tables regardless of load order, replays or crashes."""

from functools import partial

import pytest

from farflung.incremental.classes import (
    current_labels,
    update_hourly_top,
    upsert_labels,
)
from farflung.incremental.loads import apply_loads
from farflung.incremental.points import merge_daily_coresets
from farflung.incremental.words import (
    add_corpus_counts,
    corpus_counts,
    merge_word_counts,
)
from farflung.sources.store import Store
from tests.helpers import assert_rows, make_df, instant

MONDAY = instant("2025-03-03T23:59:59")
TUESDAY = instant("2025-03-04T00:00:00")


class SimulatedCrash(Exception):
    """Simulates a run that crashes after writing its tables but before committing them."""


def apply_out_of_order_with_crash(loads_df, path: str, merge) -> Store:
    """Apply load 2, crash before committing load 1, then retry with all loads."""

    def merge_and_crash(store, df):
        merge(store, df)
        raise SimulatedCrash

    apply_loads(loads_df.filter("load_no = 2"), path, merge)
    with pytest.raises(SimulatedCrash):
        apply_loads(loads_df, path, merge_and_crash)
    assert Store(loads_df.sparkSession, path).notes["loads"] == [2]
    apply_loads(loads_df, path, merge)
    return Store(loads_df.sparkSession, path)


def test_word_counts(spark, tmp_path):
    docs = make_df(
        spark,
        [(1, "a a b"), (2, "a c"), (2, "a c"), (2, None)],
        "load_no int, text string",
    )
    store = apply_out_of_order_with_crash(docs, str(tmp_path), merge_word_counts)
    assert_rows(
        store.read("word_counts"), [("a", 4, 3, 1), ("b", 1, 1, 1), ("c", 2, 2, 2)]
    )


def test_appended_counts_are_compacted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    docs = make_df(spark, [(None, "a a")], "corpus string, text string")
    for _ in range(18):
        add_corpus_counts(store, docs)
    assert sorted(row.n for row in store.read("corpus_counts").collect()) == [2, 2, 32]
    assert_rows(corpus_counts(store), [(None, "a", 36)])


def test_upsert_keeps_latest_label(spark, tmp_path, both_limits):
    rows = [
        *[(1, "new", TUESDAY, 1), (1, "old", MONDAY, 2)],
        *[(2, "new", TUESDAY, 2), (2, "late", MONDAY, 1), (2, "new", TUESDAY, 1)],
        *[(3, "tie b", MONDAY, 2), (3, "tie a", MONDAY, 1), (3, None, TUESDAY, 1)],
        *[(4, "aaa", None, 2), (4, "dated", instant("1960-01-01"), 1)],
        *[(5, "z", None, 2), (5, "y", None, 1), (6, None, MONDAY, 1)],
    ]
    records = make_df(
        spark, rows, "record_id bigint, label string, labeled_at timestamp, load_no int"
    )
    store = apply_out_of_order_with_crash(records, str(tmp_path), upsert_labels)
    assert_rows(
        current_labels(store).drop("labeled_at"),
        enumerate(["new", "new", "tie a", "dated", "y"], 1),
    )
    assert_rows(
        store.read("class_counts"), [("new", 2), ("tie a", 1), ("dated", 1), ("y", 1)]
    )


def test_upsert_deduplicates_records_and_touches_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    schema = "record_id bigint, label string, labeled_at timestamp"
    upsert_labels(
        store,
        make_df(spark, [(i % 100, "old", MONDAY) for i in range(150)], schema),
        buckets=6,
    )
    assert store.read("labels").count() == 100
    before = set(store.folders("labels"))
    scanned = set()
    folders = store.folders
    with monkeypatch.context() as patch:
        patch.setattr(
            store,
            "folders",
            lambda *args: scanned.update(folders(*args)) or folders(*args),
        )
        upsert_labels(store, make_df(spark, [(7, "new", TUESDAY)], schema))
    assert (
        len(before) == 6
        and len(before & scanned) == 1
        and before - set(store.folders("labels")) == before & scanned
    )
    assert_rows(
        store.read("labels").drop("labeled_at"),
        [(n, "new" if n == 7 else "old") for n in range(100)],
    )
    assert_rows(store.read("class_counts"), [("old", 99), ("new", 1)])


def test_late_record_rewrites_only_its_date_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    schema = "record_id bigint, label string, labeled_at timestamp"
    update_hourly_top(
        store, make_df(spark, [(1, "pear", MONDAY), (2, "pear", TUESDAY)], schema)
    )
    unaffected_folders = store.folders("hours", ["2025-03-04"])
    update_hourly_top(store, make_df(spark, [(3, "fig", MONDAY)], schema))
    assert store.folders("hours", ["2025-03-04"]) == unaffected_folders != []
    assert_rows(
        store.read("hours"),
        [(instant("2025-03-03T23:00"), 2, "fig", 1), (TUESDAY, 1, "pear", 1)],
    )


def test_late_point_recomputes_only_its_date_partition(spark, tmp_path):
    schema = "point_id bigint, seen_at timestamp, load_no int, vec array<double>"
    merge = partial(merge_daily_coresets, k=2, dim=1)
    initial_rows = [
        (5, MONDAY, 2, [0.0]),
        (6, MONDAY, 1, [9.0]),
        (7, TUESDAY, 2, [1.0]),
        (8, None, 1, [1.0]),
        (9, MONDAY, 1, []),
    ]
    before = apply_out_of_order_with_crash(
        make_df(spark, initial_rows, schema), str(tmp_path), merge
    )
    after = apply_loads(
        make_df(spark, [(1, MONDAY, 3, [8.0]), (5, MONDAY, 3, [0.0])] * 2, schema),
        str(tmp_path),
        merge,
    )
    expected = [
        (MONDAY.date(), 1, 1, 3),
        (MONDAY.date(), 2, 5, 3),
        (TUESDAY.date(), 1, 7, 1),
    ]
    assert_rows(
        after.read("coresets").select("seen_on", "center_rank", "id", "n_points"),
        expected,
    )
    assert (
        after.folders("coresets", ["2025-03-04"])
        == before.folders("coresets", ["2025-03-04"])
        != []
    )
