"""Tests for stream restarts and late, duplicate and malformed rows. The malformed rows are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farflung.incremental.words import add_corpus_counts, corpus_counts
from farflung.plans.checkpoints import get_checkpoint_dir
from farflung.sources.files import list_visible_names
from farflung.sources.store import Store
from farflung.streaming import counts, points
from farflung.streaming.runner import Feed, start
from tests import brute_force as plain
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    instant,
    make_points_df,
    collect_rows,
    generate_points,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def feed(inbox, tmp_path) -> Feed:
    return Feed(str(inbox), str(tmp_path / "results"), files_per_batch=1)


@pytest.fixture
def deliver(inbox):
    def write_batch(rows: list[tuple], schema: str = points.POINT_SCHEMA) -> None:
        pq.write_table(
            make_arrow_table(rows, schema),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )

    return write_batch


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before-the-commit", "after-the-commit"]
)
def test_batch_is_applied_exactly_once_after_failure(
    spark, feed, deliver, monkeypatch, committed
):
    deliver([("x", "a a b")], counts.DOCUMENT_SCHEMA)
    deliver([("x", "a"), (None, "a")], counts.DOCUMENT_SCHEMA)
    original_commit = Store.commit

    def failing_commit(store, **metadata):
        if committed:
            original_commit(store, **metadata)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Store, "commit", failing_commit)
        counts.stream_word_count(spark, feed)
    assert_rows(
        counts.stream_word_count(spark, feed),
        [("x", "a", 3), ("x", "b", 1), (None, "a", 1)],
    )


def test_empty_source_returns_empty_result(spark, feed):
    assert_rows(
        counts.stream_word_count(spark, feed),
        [],
        "corpus string, word string, n bigint",
    )


def test_running_stream_processes_new_files(spark, feed, deliver):
    config = Feed(feed.source, feed.target, interval="100 milliseconds")
    deliver([("x", "a")], counts.DOCUMENT_SCHEMA)
    query = start(config.rows(spark, counts.DOCUMENT_SCHEMA), config, add_corpus_counts)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_rows(corpus_counts(Store(spark, feed.target)), [("x", "a", 1)])
    finally:
        query.stop()


def test_class_counts_accumulate_and_malformed_lines_are_quarantined(
    spark, feed, inbox
):
    (inbox / "first.txt").write_bytes(b"1 pear\r\noops\r2 pear\n3 fig")
    assert_rows(
        counts.stream_class_count(spark, feed), [("pear", 2, True), ("fig", 1, False)]
    )
    (inbox / "second.txt").write_bytes(b"3 fig\n\n")
    assert_rows(
        counts.stream_class_count(spark, feed), [("pear", 2, False), ("fig", 2, True)]
    )
    assert_rows(
        Store(spark, feed.target).read("quarantine"),
        [("first.txt", "oops"), ("second.txt", "")],
    )


def test_late_records_update_hourly_window(spark, feed, deliver):
    early_ts = instant("1969-12-31T23:59:59")
    later_ts = instant("2025-03-20T10:00")
    deliver(
        [
            (1, "pear", early_ts),
            (1, "pear", early_ts),
            (2, "fig", later_ts),
            (3, None, later_ts),
            (4, "fig", None),
        ],
        counts.RECORD_SCHEMA,
    )
    hour = instant("1969-12-31T23:00")
    assert_rows(
        counts.stream_hourly_top_class(spark, feed),
        [(hour, 1, "pear", 1), (later_ts, 1, "fig", 1)],
    )
    deliver([(1, "pear", early_ts), (1, "fig", early_ts)], counts.RECORD_SCHEMA)
    deliver([(9, None, None)], counts.RECORD_SCHEMA)
    assert_rows(
        counts.stream_hourly_top_class(spark, feed),
        [(hour, 2, "fig", 1), (later_ts, 1, "fig", 1)],
    )


def test_center_assignment_deduplicates_points(spark, feed, deliver):
    centers = make_points_df(spark, {20: [2.0], 10: [0.0]})
    event_ts = instant("2025-03-03T12:00")
    deliver(
        [
            (1, event_ts, [1.0]),
            (1, event_ts, [1.0]),
            (2, None, [5.0]),
            (3, event_ts, [None]),
        ]
    )
    points.stream_assign_to_centers(spark, feed, centers, dim=1)
    deliver([(1, event_ts, [1.0]), (2, None, [5.0]), (4, event_ts, [-1.0])])
    result_df = points.stream_assign_to_centers(spark, feed, centers, dim=1)
    assert_rows(
        result_df, [(1, event_ts, 10, 1.0), (2, None, 20, 3.0), (4, event_ts, 10, 1.0)]
    )
    assert_rows(Store(spark, feed.target).read("quarantine"), [(3, event_ts, [None])])


def test_late_points_update_sliding_windows(spark, feed, deliver):
    day = {i: instant(f"2025-03-0{i}") for i in range(2, 6)}
    deliver([(1, day[3], [0.0, 0.0]), (2, day[5], [3.0, 5.0]), (3, None, [99.0, 0.0])])
    assert_rows(
        points.stream_sliding_diameter(spark, feed, days=2, dim=2),
        [(start, 0.0) for start in day.values()],
    )
    deliver([(4, instant("2025-03-04T23:59:59"), [3.0, 4.0]), (1, day[3], [0.0, 0.0])])
    assert_rows(
        points.stream_sliding_diameter(spark, feed, days=2, dim=2),
        zip(day.values(), [0.0, 5.0, 1.0, 0.0]),
    )


def deliver_drifting_batches(write_batch):
    """Write a point cloud in batches of increasing x, each point twice, and yield the points written so far."""
    sorted_points = sorted(
        generate_points("cloud", 4500, 2).items(), key=lambda point: point[1]
    )
    for end in (1500, 3000, 4500):
        write_batch(
            [(point_id, None, vec) for point_id, vec in sorted_points[end - 1500 : end]]
            * 2
        )
        yield dict(sorted_points[:end])


def test_k_center_adapts_to_drift_with_bounded_state(spark, feed, deliver):
    for seen in deliver_drifting_batches(deliver):
        centers = {
            point_id: vec
            for _, point_id, vec in collect_rows(
                points.stream_k_center(spark, feed, k=4, dim=2)
            )
        }
        radius, offline_radius = (
            max(row[3] for row in plain.cluster_summaries(seen, list(center_ids)))
            for center_ids in (centers, plain.k_center(seen, 4))
        )
        assert len(centers) == 4 and all(
            seen[point_id] == vec for point_id, vec in centers.items()
        )
        assert radius <= 2.5 * offline_radius
        assert Store(spark, feed.target).read("summary").count() <= 400


def test_diverse_subset_adapts_to_drift_with_bounded_state(spark, feed, deliver):
    for seen in deliver_drifting_batches(deliver):
        _, selected_ids, _, scores = zip(
            *collect_rows(points.stream_diverse_subset(spark, feed, k=4, dim=2))
        )
        assert len(set(selected_ids)) == 4
        assert scores[0] == pytest.approx(plain.diversity_score(seen, selected_ids))
        assert scores[0] >= 0.9 * plain.diversity_score(
            seen, plain.greedy_diverse_subset(seen, 4)
        )
        assert Store(spark, feed.target).read("summary").count() <= 128


@pytest.mark.parametrize(
    "stream", [points.stream_k_center, points.stream_diverse_subset]
)
def test_stored_state_does_not_grow_with_batch_count(
    spark, inbox, tmp_path, deliver, stream
):
    def run_and_count_dirs(num_batches: int, target: str) -> int:
        for i in range(len(list(inbox.iterdir())), num_batches):
            deliver([(i, None, [float(i), 0.0])])
        result_df = stream(
            spark,
            Feed(str(inbox), f"{tmp_path}/{target}", files_per_batch=1),
            k=2,
            dim=2,
        )
        assert_rows(result_df.select("id"), [(0,), (num_batches - 1,)])
        return sum(
            path.parent.name != "progress" for path in tmp_path.glob(f"{target}/*/*")
        )

    checkpoints = list_visible_names(spark, get_checkpoint_dir(spark))
    assert run_and_count_dirs(5, "short") == run_and_count_dirs(20, "long")
    assert list_visible_names(spark, get_checkpoint_dir(spark)) == checkpoints
    run_and_count_dirs(21, "long")
