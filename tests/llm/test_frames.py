"""Tests for the DataFrame utilities shared by the corpus operators."""

import re
import time
from pathlib import Path

from pyspark.sql import functions as F

from farflung.llm.frames import freeing_shuffles, sparse_lookup_join
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import broadcast_if_small
from farflung.settings import Limit
from tests.helpers import get_physical_plan


def test_shuffle_files_are_deleted_after_checkpoint(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with freeing_shuffles(spark):
        checkpointed_df = materialize(spark.range(1000).repartition(3)).df
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files and checkpointed_df.count() == 1000


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set(Limit.BROADCAST_BYTES.value[0], 1000)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    skewed_df = session.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skewed_df.join(
        broadcast_if_small(materialize(session.range(5000).toDF("key"))), "key"
    )
    assert len(
        joined_df.collect()
    ) > 10_000 and "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_sparse_lookup_join_skips_shuffle_for_unmatched_rows(spark, set_limits):
    set_limits({Limit.BROADCAST_BYTES: 4000})
    input_df = spark.range(5000).selectExpr(
        "nullif(id, 0) AS id", "repeat('x', 99) AS text"
    )
    lookup = materialize(
        spark.range(0, 5000, 50).selectExpr("nullif(id, 0) AS key", "-id AS value")
    )
    joined_df, lookup_col = sparse_lookup_join(
        input_df, lookup, "left", key=F.col("id")
    )
    actual = [
        (row["id"] or 0, row[lookup_col] and row[lookup_col]["value"])
        for row in joined_df.collect()
    ]
    assert sorted(actual) == [(n, None if n % 50 else -n) for n in range(5000)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    assert (
        200
        <= sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)))
        < 500
    )
