"""Tests for the size bounds of the plan utilities and the physical plans of lightweight operators."""

import re
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from farflung.operators import words as word_operators
from farflung.operators.points import PointStats, describe_points, describe_groups
from farflung.plans.blocks import cross_join_blocks, pack, tiles
from farflung.plans.checkpoints import (
    collect_if_small,
    materialize,
    get_checkpoint_dir,
    temporary_checkpoints,
)
from farflung.plans.chunks import Chunks
from farflung.plans.joins import join_lookup
from farflung.plans.ranking import with_running_totals
from farflung.queries import classes, clustering, distances, words
from farflung.settings import Limit
from farflung.sources.files import list_visible_names
from farflung.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    make_df,
    get_physical_plan,
    make_points_df,
    generate_points,
)

SKEWED_ROWS = [(None if row % 3 == 0 else f"key{row % 20}", row) for row in range(600)]


@pytest.fixture
def skewed(spark):
    return make_df(spark, SKEWED_ROWS, "key string, id bigint")


def mock_session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_checkpoint_dir_is_read_from_session_config():
    session = mock_session_without_checkpoints("yarn", "hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoints("yarn", None))


def test_checkpoint_survives_loss_of_shuffle_output_and_cache(spark, skewed):
    materialized = materialize(skewed.repartition(3))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(materialized.df, SKEWED_ROWS)


def test_size_estimate_includes_string_and_array_contents(spark, set_limits):
    wide_df = make_df(
        spark,
        [("x" * 5000, [0.0] * 1000), (None, None)],
        "text string, vec array<double>",
    )
    materialized = materialize(
        wide_df.select(F.array(F.struct("text", "vec")).alias("nested")),
        one=F.max(F.lit(1)),
    )
    assert (materialized.rows, materialized.metrics) == (2, {"one": 1})
    assert 13_000 <= materialized.size <= 13_200
    assert collect_if_small(wide_df).num_rows == 2
    set_limits({Limit.BROADCAST_BYTES: 10_000})
    assert not materialized.fits_broadcast
    assert collect_if_small(wide_df) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_null_keys_with_and_without_broadcast(
    spark, both_limits, skewed, how
):
    values = {None: -1, **{f"key{i}": i for i in range(15)}}
    lookup = materialize(make_df(spark, values.items(), "key string, value int"))
    expected = [
        (key, row_id, values.get(key))
        for key, row_id in SKEWED_ROWS
        if how == "left" or key in values
    ]
    assert_rows(join_lookup(skewed, lookup, ["key"], how), expected)


def test_lookup_over_row_limit_broadcasts_only_hot_keys(
    spark, set_limits, skewed, monkeypatch
):
    values = {None: -1, **{f"key{i}": i for i in range(20)}}
    lookup = materialize(make_df(spark, values.items(), "key string, value int"))
    broadcast_dfs = []
    broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    set_limits({Limit.BROADCAST_ROWS: 10})
    assert_rows(
        join_lookup(skewed, lookup, ["key"]),
        [(key, row_id, values[key]) for key, row_id in SKEWED_ROWS],
    )
    assert lookup.fits_broadcast and {
        row.key for df in broadcast_dfs for row in df.collect()
    } == {None}


def test_running_totals_accumulate_across_range_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df, totals = with_running_totals(
            skewed.select("id"), [F.desc("id")], rank=F.lit(1), so_far=F.col("id")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    descending_ids = range(599, -1, -1)
    assert totals == {"rank": 600, "so_far": sum(descending_ids)}
    assert_rows(
        result_df, zip(descending_ids, range(1, 601), accumulate(descending_ids))
    )
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_hot_key_is_split_into_bounded_sorted_blocks(skewed):
    blocks = pack(skewed, ["key"], size=40)
    block_members = [
        (row.key, [member.id for member in row.members]) for row in blocks.df.collect()
    ]
    assert blocks.width == Counter(key for key, _ in block_members)[None] == 5
    assert all(
        members == sorted(members) and len(members) <= 60
        for _, members in block_members
    )
    assert_rows(blocks.rows(), SKEWED_ROWS)


def test_wide_rows_produce_smaller_blocks(spark, set_limits):
    set_limits({Limit.BLOCK_BYTES: 10_000})
    assert (
        pack(make_points_df(spark, generate_points("cloud", 100, 100)), []).width == 9
    )


@pytest.mark.parametrize("size", [40, 7])
def test_each_pair_within_group_appears_in_exactly_one_tile(skewed, size):
    pair_counts = Counter()
    for members, others in (
        tiles(pack(skewed, ["key"], size)).select("members.id", "others.id").collect()
    ):
        pair_counts.update(
            combinations(members, 2)
            if others is None
            else ((min(a, b), max(a, b)) for a in members for b in others)
        )
    assert pair_counts == Counter(
        (a, b)
        for (key_a, a), (key_b, b) in combinations(SKEWED_ROWS, 2)
        if key_a == key_b
    )


def test_tiles_reuse_shuffled_blocks(spark):
    blocks = pack(spark.range(3000), [], size=30)
    tiles_df = tiles(blocks).select(F.size("members") + F.size("others"))
    assert len(tiles_df.collect()) == blocks.pairs + blocks.width == 5050
    plan = spark._jvm.PythonSQLUtils.explainString(
        tiles_df._jdf.queryExecution(), "formatted"
    )
    assert (
        0
        < sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)))
        < blocks.pairs / 5
    )


def test_tile_groups_get_one_task_each_with_bounded_block_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    tiles_df = tiles(pack(spark.range(1200), [], size=100))
    tiles_df = tiles_df.select(
        F.spark_partition_id(), F.expr("members[0].id"), F.expr("others[0].id")
    )
    pairs = [row for row in tiles_df.collect() if row[2] is not None]
    blocks_per_task = Counter(
        task
        for task, _ in {
            (task, block) for task, *block_ids in pairs for block in block_ids
        }
    )
    assert len(pairs) == 66 and sorted(blocks_per_task.values()) == [3] * 4 + [6] * 6
    plan = spark._jvm.PythonSQLUtils.explainString(
        tiles_df._jdf.queryExecution(), "formatted"
    )
    assert (
        0
        < sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)))
        < 5 * 12
    )


def test_cleanup_removes_only_temporary_checkpoints(spark, skewed):
    existing = materialize(skewed)
    names_before = list_visible_names(spark, get_checkpoint_dir(spark))
    with temporary_checkpoints():
        materialize(existing.df)
        assert (
            len(list_visible_names(spark, get_checkpoint_dir(spark)))
            == len(names_before) + 1
        )
    assert list_visible_names(spark, get_checkpoint_dir(spark)) == names_before
    assert_rows(existing.df, SKEWED_ROWS)


def test_word_count_by_partition_scales_with_input_splits(spark, sample_folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 512)
    try:
        n_splits = read_table(
            spark, sample_folder, "corpus_docs"
        ).rdd.getNumPartitions()
        assert f"RoundRobinPartitioning({n_splits})" in get_physical_plan(
            words.word_count_by_partition(spark, sample_folder)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_cross_join_pairs_each_row_with_each_block_once(spark, skewed):
    joined_df = cross_join_blocks(
        spark.range(5), "id", pack(skewed.select("id"), [], size=100)
    )
    assert_rows(
        joined_df.select("id", F.explode("others.id")),
        [(i, j) for i in range(5) for j in range(600)],
    )


def test_chunk_size_stays_bounded_after_numeric_upcast(spark):
    points_df = spark.range(3000, numPartitions=1).selectExpr(
        "-id AS id", "array_repeat(tinyint(id % 7), 256) AS vec"
    )
    chunks = Chunks.of(points_df)
    top_points, scores = chunks.best(lambda chunk, _: chunk.coords[:, 0], 2)
    assert chunks.df.agg(F.max(F.octet_length("coords"))).first()[0] <= 1 << 20
    assert (chunks.rows, chunks.first.ids.tolist(), chunks.shortlist_size) == (
        3000,
        [-2999],
        2048,
    )
    assert (top_points.ids.tolist(), scores.tolist()) == ([-2995, -2988], [6.0, 6.0])


def test_class_lookup_is_pushed_down_to_scan(spark, sample_folder):
    plan = get_physical_plan(classes.class_count_lookup(spark, sample_folder))
    assert "EqualTo(label,maxPartitionSize)" in plan
    assert "ReadSchema: struct<label:string>" in plan


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (word_operators.tokenize, 0),
        (word_operators.term_frequencies, 0),
        (word_operators.document_stats, 0),
        (word_operators.word_count, 1),
    ],
)
def test_word_operators_avoid_python_udfs_and_extra_shuffles(
    spark, sample_folder, operator, shuffles
):
    plan = get_physical_plan(operator(read_table(spark, sample_folder, "corpus_docs")))
    assert plan.count("Exchange") == shuffles
    assert plan.count("sort_array") <= 1
    assert "Python" not in plan


def test_top_words_applies_partial_limit_before_shuffle(spark, sample_folder):
    assert "20, Partial" in get_physical_plan(
        words.top_words_per_corpus(spark, sample_folder)
    )


@pytest.mark.parametrize(
    "report",
    [clustering.assign_to_centers, distances.distances_to_hubs, distances.sample_split],
)
def test_matching_against_small_point_set_avoids_join_and_shuffle(
    spark, sample_folder, report
):
    plan = get_physical_plan(report(spark, sample_folder))
    assert not any(
        node in plan
        for node in ("Join", "CartesianProduct", "hashpartitioning", "BatchEvalPython")
    )
    assert plan.count("ArrowEvalPython") <= 1


def test_filter_on_assigned_points_is_pushed_down_to_scan(spark, sample_folder):
    plan = get_physical_plan(
        clustering.assign_to_centers(spark, sample_folder).filter("point_id = 77")
    )
    above_udf, below_udf = plan.split("ArrowEvalPython")
    assert "= 77)" in below_udf and "= 77)" not in above_udf


def test_describe_groups_also_returns_table_stats(spark):
    rows = [("a", 1, [0.0, -2.0]), ("a", 2, [1.0, 3.0, 9.0]), (None, 3, [-7.0])]
    points_df = make_df(spark, rows, "key string, id bigint, vec array<double>")
    groups_df, stats = describe_groups(points_df, ["key"], F.max("id"))
    assert_rows(groups_df, [("a", 2, 2), (None, 1, 3)])
    assert stats == describe_points(points_df) == PointStats(rows=3, dim=3, extent=8.0)
    assert describe_groups(points_df.filter("id < 0"), ["key"])[1] == PointStats(
        rows=0, dim=0, extent=0.0
    )
