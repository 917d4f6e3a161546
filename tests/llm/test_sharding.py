"""Tests for size-balanced sharding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farflung.llm import queries
from farflung.llm.sharding import (
    partition_by_differencing,
    group_key,
    build_shard_manifest,
    verify_shards,
    write_shards,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    count_rows_by,
    collect_dicts,
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


def reference_karmarkar_karp(sizes: list[int], shards: int) -> list[int]:
    """Return sorted Karmarkar-Karp shard loads, materializing every partial partition in full."""
    partitions = [[0] * (shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[0] - loads[-1])
        first, second, *partitions = partitions
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


def largest_first_loads(sizes: list[int], shards: int) -> list[int]:
    loads = [0] * shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def validate_shard_loads(rows: list[dict], shards: int) -> list[int]:
    """Assert that slots are contiguous and no group spans shards, then return sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[row["text"]].add(row["shard"])
        assert row["size"] == len((row["text"] or "").encode()) + 16
    assert set(slots_by_shard) <= set(range(shards)) and all(
        len(shard_ids) == 1 for shard_ids in shards_by_text.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(
        sum(row["size"] for row in rows if row["shard"] == shard)
        for shard in range(shards)
    )


def generate_skewed_texts(n: int) -> list[str]:
    rng = random.Random(n)
    return [f"{i}" + "é" * int(rng.lognormvariate(3, 1.5)) for i in range(n)]


@pytest.mark.parametrize("shards", [1, 2, 3, 7, 40])
@pytest.mark.parametrize("largest", [5, 10**9])
def test_differencing_matches_reference(shards, largest):
    rng = random.Random(shards)
    for n in (1, 2, 5, 39, 41, 200):
        sizes = [rng.randint(1, largest) for _ in range(n)]
        assert sorted(
            np.bincount(partition_by_differencing(sizes, [0] * shards), sizes, shards)
        ) == reference_karmarkar_karp(sizes, shards)


def test_differencing_balances_better_than_greedy_largest_first():
    sizes = random.Random(0).choices(range(1000, 100_000), k=2000)
    assert 10 * np.ptp(
        np.bincount(partition_by_differencing(sizes, [0] * 8), sizes)
    ) < np.ptp(largest_first_loads(sizes, 8))


def test_differencing_accounts_for_initial_loads():
    assert partition_by_differencing([5, 3, 2], [0, 5, 0]).tolist() == [0, 2, 2]


def test_single_block_loads_match_reference(spark):
    texts = ["x" * size for size in random.Random(1).sample(range(50_000), 30)]
    rows = collect_dicts(
        build_shard_manifest(
            make_documents_df(spark, enumerate(texts + texts[:4])), 4, keep=["text"]
        )
    )
    sizes = [
        (len(text) + 16) * copies for text, copies in Counter(texts + texts[:4]).items()
    ]
    assert validate_shard_loads(rows, 4) == reference_karmarkar_karp(sizes, 4)


def test_multiple_blocks_balance_skewed_groups_regardless_of_partitioning(
    spark, both_limits
):
    docs = make_documents_df(
        spark,
        enumerate(
            generate_skewed_texts(3000)
            + ["a copy of thirty bytes or so"] * 1500
            + ["y" * 50_000]
        ),
    )
    first, second = (
        collect_dicts(
            build_shard_manifest(
                docs.repartition(n), 5, keep=["doc_id", "text"], block_groups=200
            )
        )
        for n in (1, 7)
    )
    loads = validate_shard_loads(first, 5)
    assert loads[-1] - loads[0] <= 20
    assert count_rows_by(first, "doc_id", "shard", "slot") == count_rows_by(
        second, "doc_id", "shard", "slot"
    )


def test_oversized_group_gets_dedicated_shard(spark):
    docs = make_documents_df(
        spark, enumerate(generate_skewed_texts(1000) + ["z" * 184] * 500)
    )
    *other_loads, oversized_load = validate_shard_loads(
        collect_dicts(build_shard_manifest(docs, 6, keep=["text"], block_groups=200)), 6
    )
    assert oversized_load == 500 * 200 and other_loads[-1] - other_loads[0] <= 25


def test_edge_cases_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows()),
        "group",
        "shard",
        "slot",
        "serial",
        "kept",
    )
    rows = collect_dicts(
        build_shard_manifest(docs, 40, keep=["doc_id", "text", "slot", "place"])
    )
    assert validate_shard_loads(rows, 40).count(0) == 40 - len(
        {text for _, text in edge_case_rows()}
    )
    assert count_rows_by(rows, "doc_id", "text") == Counter(edge_case_rows()) and {
        row["place"] for row in rows
    } == {"place"}
    assert collect_dicts(build_shard_manifest(make_documents_df(spark, []), 3)) == []
    with pytest.raises(ValueError, match="shards must be at least 1"):
        build_shard_manifest(docs, 0)


def test_writes_rows_in_slot_order(spark, tmp_path):
    rows = [
        (doc_id, text, None, f"site{doc_id % 11}")
        for doc_id, text in enumerate(generate_skewed_texts(300))
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "shard")
    write_shards(docs, str(tmp_path / "shards"), 3, group="source")
    manifest = sorted(
        collect_dicts(build_shard_manifest(docs, 3, group="source")),
        key=lambda row: row["slot"],
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["doc_id"] for row in written_rows] == [
            row["doc_id"] for row in manifest if row["shard"] == shard
        ]
        assert_conflicting_columns_preserved(written_rows)


def test_report_assigns_every_document_to_a_shard(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
    rows = [
        row | {"text": texts[row["doc_id"]]}
        for row in collect_dicts(queries.document_shards(spark, sample_folder))
    ]
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert all(
        row["text_crc32"] == zlib.crc32((row["text"] or "").encode()) for row in rows
    )
    assert set(count_rows_by(rows, "law", "grown_shard")) == {("bytes", None)}
    sizes = [
        (len((text or "").encode()) + 16) * copies
        for text, copies in Counter(texts.values()).items()
    ]
    assert validate_shard_loads(rows, 40) == reference_karmarkar_karp(sizes, 40)


def test_verifies_written_shards_against_manifest(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [
            *enumerate([*generate_skewed_texts(30), None, ""]),
            (None, "twice"),
            (None, "twice"),
        ],
    )
    manifest = build_shard_manifest(
        docs, 5, keep=["doc_id", F.expr("crc32(coalesce(text, '')) AS text_crc32")]
    )
    write_shards(docs, f"{tmp_path}/shards", 5)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    manifest_rows = collect_dicts(manifest)
    shard_by_doc_id = {row["doc_id"]: row["shard"] for row in manifest_rows}

    def find_corrupt_shards(df) -> set[int]:
        return {
            row["shard"]
            for row in collect_dicts(verify_shards(df, manifest))
            if not row["intact"]
        }

    for row in collect_dicts(
        verify_shards(written_df.selectExpr("*", "0 AS size", "0 AS sign"), manifest)
    ):
        sizes = [doc["size"] for doc in manifest_rows if doc["shard"] == row["shard"]]
        assert (row["n_docs"], row["bytes"], row["intact"]) == (
            len(sizes),
            sum(sizes),
            True,
        )
    assert find_corrupt_shards(written_df.dropna(subset="doc_id")) == {
        shard_by_doc_id[None]
    }
    assert find_corrupt_shards(written_df.union(written_df.filter("doc_id = 3"))) == {
        shard_by_doc_id[3]
    }
    assert find_corrupt_shards(
        written_df.withColumn("text", F.expr("if(doc_id = 12, reverse(text), text)"))
    ) == {shard_by_doc_id[12]}
    assert find_corrupt_shards(
        written_df.withColumn("shard", F.expr("if(doc_id = 4, 9, shard)"))
    ) == {shard_by_doc_id[4], 9}
    assert find_corrupt_shards(written_df.limit(0)) == set(range(5))
    assert collect_dicts(verify_shards(written_df.limit(0), manifest.limit(0))) == []


def test_incremental_load_colocates_existing_groups_and_fills_new_shards(
    spark, tmp_path
):
    texts = generate_skewed_texts(1500)
    keep = ["doc_id", "text", group_key()]
    initial_manifest = build_shard_manifest(
        make_documents_df(spark, enumerate([*texts[:400], None])), 3, keep=keep
    )
    new_docs = make_documents_df(
        spark, enumerate([*texts[300:], *[texts[0]] * 100, None, ""], 1000)
    )
    incremental_rows = collect_dicts(
        build_shard_manifest(
            new_docs, 5, keep=keep, block_groups=400, earlier=initial_manifest
        )
    )
    loads = validate_shard_loads(collect_dicts(initial_manifest) + incremental_rows, 5)
    assert len(incremental_rows) == 1302 and loads[-1] - loads[0] <= 25

    write_shards(
        new_docs, f"{tmp_path}/second", 5, block_groups=400, earlier=initial_manifest
    )
    assert count_rows_by(
        collect_dicts(spark.read.parquet(f"{tmp_path}/second")), "doc_id", "shard"
    ) == count_rows_by(incremental_rows, "doc_id", "shard")
    with pytest.raises(ValueError, match="an earlier load used the shard 2"):
        build_shard_manifest(new_docs, 2, earlier=initial_manifest)


def test_incremental_load_handles_empty_batch_no_new_groups_and_empty_manifest(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "bb"), (None, None)])
    keep = ["doc_id", "text", group_key()]
    initial_manifest = build_shard_manifest(docs, 2, keep=keep)
    rows = collect_dicts(initial_manifest)
    incremental_rows = collect_dicts(
        build_shard_manifest(docs, 2, keep=keep, earlier=initial_manifest)
    )
    assert validate_shard_loads(rows + incremental_rows, 2) == [
        2 * load for load in validate_shard_loads(rows, 2)
    ]
    assert (
        collect_dicts(
            build_shard_manifest(
                make_documents_df(spark, []), 2, earlier=initial_manifest
            )
        )
        == []
    )
    assert validate_shard_loads(
        collect_dicts(
            build_shard_manifest(docs, 2, keep=keep, earlier=initial_manifest.limit(0))
        ),
        2,
    ) == validate_shard_loads(rows, 2)
