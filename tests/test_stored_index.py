"""Tests that an incrementally built index returns the same results as a full build."""

import pytest

from farflung.incremental.index import add_to_index, search_index, load_index
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.settings import Limit
from farflung.sources.store import Store
from tests import brute_force as plain
from tests.helpers import (
    assert_rows,
    get_physical_plan,
    make_points_df,
    collect_rows,
    generate_points,
)


def add(spark, path, points: dict, max_neighbors: int = 3) -> Store:
    """Add points to the index in a separate run, commit, and return the reopened store."""
    store = Store(spark, str(path))
    with temporary_checkpoints():
        add_to_index(
            store,
            make_points_df(spark, points).toDF("point_id", "vec"),
            5,
            max_neighbors,
        )
    store.commit()
    return Store(spark, str(path))


def numbered(points: dict, start_id: int) -> dict:
    return dict(enumerate(points.values(), start_id))


def test_index_appends_until_fourfold_growth_triggers_rebuild(spark, tmp_path):
    initial = numbered(generate_points("clusters", 120, 5), 1000)
    distant = numbered(generate_points("far", 40, 5), 2000)
    lower_id_duplicates = dict.fromkeys(range(6), initial[1000])
    initial_dirs = add(spark, tmp_path, initial).folders("blocks")
    store = add(spark, tmp_path, initial | distant | lower_id_duplicates | {7: [1.0]})
    assert (
        store.folders("blocks")[:1] == initial_dirs
        and len(store.folders("blocks")) == 2
    )
    points = initial | distant | lower_id_duplicates
    result_df = search_index(
        store, make_points_df(spark, points), 3, recall=1, others_only=True
    )
    assert_rows(result_df, plain.k_nearest(points, points, 3, others_only=True))

    points |= (large_batch := numbered(generate_points("grid", 400, 5), 3000))
    store = add(spark, tmp_path, large_batch)
    queries = generate_points("cloud", 30, 5)
    assert len(store.folders("blocks")) == 1 and store.folders("blocks") != initial_dirs
    assert_rows(
        search_index(store, make_points_df(spark, queries), 2, 1),
        plain.k_nearest(queries, points, 2, False),
    )


def test_small_query_set_is_broadcast_without_shuffling_large_index(
    spark, tmp_path, set_limits
):
    points = generate_points("cloud", 3000, 5)
    queries = generate_points("cloud", 3, 5, seed=1)
    store = add(spark, tmp_path, points)
    set_limits({Limit.BROADCAST_BYTES: 50_000})
    assert not load_index(store).blocks.fits_broadcast
    result_df = search_index(store, make_points_df(spark, queries), 3, recall=1)
    between_scan_and_kernel = (
        get_physical_plan(result_df).split("ArrowEvalPython")[1].split("FileScan")[0]
    )
    assert (
        "BroadcastHashJoin" in between_scan_and_kernel
        and "Exchange" not in between_scan_and_kernel
    )
    assert_rows(result_df, plain.k_nearest(queries, points, 3, others_only=False))


def test_empty_index_and_invalid_requests(spark, tmp_path):
    queries = make_points_df(spark, {1: [0.0] * 5})
    with pytest.raises(LookupError, match="no index"):
        search_index(Store(spark, str(tmp_path)), queries, 1)
    store = add(spark, tmp_path, {1: None})
    assert collect_rows(search_index(store, queries, 3)) == []
    with pytest.raises(ValueError, match="between 1 and 3"):
        search_index(store, queries, 4)
    with pytest.raises(ValueError, match="serves 3 neighbours"):
        add(spark, tmp_path, {}, max_neighbors=4)
