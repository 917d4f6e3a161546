"""Tests for text file parsing, ingestion and the table store. All malformed lines are synthetic."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from farflung.functions.parsing import parse_point, parse_record
from farflung.sources import ingest
from farflung.sources.store import Store
from farflung.sources.text_files import MalformedLineError, read_documents, read_points
from tests.helpers import assert_rows, make_df, collect_rows

EXPECTED_RECORDS = {
    "7 fig": (7, "fig"),
    "+007 fig extra  fields ": (7, "fig"),
    "-7  fig": (-7, ""),
    "7 fig\t": (7, "fig\t"),
    "-9223372036854775808 null": (-(2**63), "null"),
    **dict.fromkeys(
        [
            "",
            "  ",
            "7",
            "7  ",
            " 7 fig",
            "7\tfig",
            "7\t fig",
            "7.0 fig",
            "x fig",
            "+ fig",
            "7L fig",
        ]
    ),
    **dict.fromkeys(["9223372036854775808 fig", "\u0667 fig"]),
}
EXPECTED_POINTS = {
    "1.5, 2": [1.5, 2.0],
    " +1.5 ,-2E+1,,,": [1.5, -20.0],
    ".5,5.,1e-999": [0.5, 5.0, 0.0],
    "0.1": [0.1],
    ",".join(["1"] * 20_000): [1.0] * 20_000,
    **dict.fromkeys(
        [
            "",
            ",,",
            "1,,2",
            ",1",
            "1, ",
            "1,x",
            "NaN,1",
            "-Infinity",
            "1e999",
            "1;2",
            "1 2",
            "1\t,2",
        ]
    ),
    **dict.fromkeys(["1d", "0x1p3", "1e", ".", "--1", "1.2.3", "1\u2028"]),
}


def test_parse_record(spark):
    parsed = make_df(spark, zip(EXPECTED_RECORDS), "line string").select(
        "line", parse_record("line")
    )
    assert dict(parsed.collect()) == EXPECTED_RECORDS


def test_parse_point(spark):
    assert (
        dict(
            make_df(spark, zip(EXPECTED_POINTS), "line string")
            .select("line", parse_point("line"))
            .collect()
        )
        == EXPECTED_POINTS
    )


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_line_numbers_follow_file_name_order_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    long_file_lines = [f"line {i}" for i in range(100)]
    (tmp_path / "a b.txt").write_bytes("one\r\ntwo \rthree\u2028\n\n".encode())
    (tmp_path / "a!.txt").write_bytes("\r\n".join(long_file_lines).encode())
    (tmp_path / "b.txt").write_bytes(b"")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"one\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        documents = read_documents(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        documents,
        enumerate(["one", "two ", "three\u2028", "", *long_file_lines, "one"]),
    )


def test_ingest_accepts_file_or_glob_and_overwrites_on_rerun(spark, tmp_path):
    for name in ("a.txt", "b.txt", "c.log"):
        (tmp_path / name).write_text(name)
    target = str(tmp_path / "out")
    assert_rows(
        ingest.ingest_documents(spark, str(tmp_path / "c.log"), target), [(0, "c.log")]
    )
    for _ in range(2):
        ingest.ingest_documents(spark, str(tmp_path / "*.txt"), target)
        assert_rows(
            Store(spark, target).read("documents"), [(0, "a.txt"), (1, "b.txt")]
        )


def test_dimension_inference_prefers_lower_dimension_on_tie(spark, tmp_path):
    (tmp_path / "points.txt").write_text("x,y\n1,2,3\n1,2\n")
    parsed = read_points(spark, str(tmp_path))
    assert_rows(parsed.rows, [(2, [1.0, 2.0])])
    assert_rows(parsed.malformed, [(0, "x,y"), (1, "1,2,3")])


@pytest.mark.parametrize(
    ("load", "table", "content", "rows"),
    [
        (
            ingest.ingest_records,
            "records",
            "1 fig\noops\n1 fig\n",
            [(0, 1, "fig"), (2, 1, "fig")],
        ),
        (
            ingest.ingest_points,
            "points",
            "1,2\noops\n1,2\n",
            [(0, [1.0, 2.0]), (2, [1.0, 2.0])],
        ),
    ],
)
def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, load, table, content, rows
):
    source = tmp_path / "lines.txt"
    target = str(tmp_path / "out")
    source.write_text(content)
    with pytest.raises(MalformedLineError, match="'oops' at line_no 1"):
        load(spark, str(source), target, strict=True)
    assert table not in Store(spark, target)
    assert_rows(load(spark, str(source), target), rows)
    assert_rows(Store(spark, target).read(ingest.QUARANTINE_TABLE), [(1, "oops")])


def test_writes_are_invisible_until_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("numbers", spark.range(2))
    store.commit(step=1)
    store.replace("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    store.append("numbers", spark.range(1))
    assert_rows(Store(spark, str(tmp_path)).read("numbers"), [(0,), (1,)])
    store.commit()
    assert_rows(Store(spark, str(tmp_path)).read("numbers"), [(0,), (10,), (11,)])
    assert Store(spark, str(tmp_path)).notes == {"step": 1}


def test_replace_overwrites_only_written_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    schema = "day int, value string"
    store.append(
        "days", make_df(spark, [(1, "a"), (-2, "b"), (None, "c")], schema), F.col("day")
    )
    store.replace("days", make_df(spark, [(-2, "new")], schema), F.col("day"))
    assert_rows(store.read("days"), [(1, "a"), (-2, "new"), (None, "c")], schema)
    assert_rows(store.read("days", ["none", "5"]), [(None, "c")])
    assert collect_rows(store.read("days", [])) == []


def test_frequent_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("farflung.sources.store._FOLDERS_PER_LEVEL", 2)
    store = Store(spark, str(tmp_path))
    batches = [[(1, i), (2 + i % 2, i)] for i in range(5)]
    for rows in batches:
        assert_rows(
            store.append(
                "days", make_df(spark, rows, "day int, value int"), F.col("day")
            ),
            rows,
        )
    assert [len(store.folders("days", [day])) for day in "123"] == [2, 2, 1]
    assert_rows(store.read("days"), [row for rows in batches for row in rows])


def test_store_loads_latest_commit(spark, tmp_path):
    for version in range(1, 12):
        Store(spark, str(tmp_path)).commit(number=version)
        assert Store(spark, str(tmp_path)).notes == {"number": version}


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    def commit_days(store: Store, *days: int) -> list[str]:
        store.replace(
            "days",
            make_df(
                spark, [(day, store.version) for day in days], "day int, value int"
            ),
            F.col("day"),
        )
        store.commit()
        return store.folders("days", ["1"])

    previous_run_dirs = commit_days(Store(spark, str(tmp_path)), 1)
    store = Store(spark, str(tmp_path), kept_versions=2)
    stale_store = Store(spark, str(tmp_path))
    own_dirs = [
        *commit_days(store, 1, 2),
        *commit_days(store, 1),
        *commit_days(store, 1),
        *commit_days(store, 1),
    ]
    assert list(map(os.path.exists, previous_run_dirs + own_dirs)) == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert_rows(Store(spark, str(tmp_path)).read("days"), [(1, 4), (2, 1)])
    with pytest.raises(FileExistsError):
        stale_store.commit()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="'absent'"):
        Store(spark, str(tmp_path)).read("absent")
