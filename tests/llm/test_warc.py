"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from farflung.llm import queries, queries_sql
from farflung.llm.warc import read_warc, write_warc
from farflung.llm.warc_records import WarcError, encode_record, read_records
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    collect_dicts,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"content")


def corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_round_trip_with_revisits(spark, tmp_path):
    duplicate_body = "é" * 50
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (5, "http://example.org/5", duplicate_body),
        (2, "http://example.org/a b\r\nPage-ID: 7", duplicate_body),
        (2, "http://example.org/2", duplicate_body),
        (None, None, duplicate_body),
        (6, "", "x" * 99),
        (7, "http://example.org/ü", "x" * 99),
        (8, None, None),
        (9, None, ""),
        (10, None, warc_like_body),
        (10, None, warc_like_body),
        (11, None, "long " * 3_500_000),
    ]
    folder = tmp_path / "with space"
    write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA), "payload"),
        str(folder),
    )
    expected = Counter(
        (
            page_id and str(page_id),
            *(
                ("revisit", "2", b"")
                if page_id in (5, None)
                else ("response", None, body)
            ),
        )
        for page_id, body in (
            (page_id, (html or "").encode()) for page_id, _, html in pages
        )
    )
    for whole_file_bytes in (1 << 30, 0):
        records = collect_dicts(
            read_warc(spark, str(folder), whole_file_bytes=whole_file_bytes)
        )
        headers = [dict(record["headers"]) for record in records]
        header_values = (
            map(fields.get, ("page-id", "warc-type", "refers-to-page-id"))
            for fields in headers
        )
        assert (
            Counter(
                (*fields, record["payload"])
                for fields, record in zip(header_values, records)
            )
            == expected
        )
        record_ids = {fields["warc-record-id"] for fields in headers}
        assert {fields.get("warc-refers-to") for fields in headers} - record_ids == {
            None
        }
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(pages)


def test_size_limited_archives_on_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri()
    )
    bodies = [random.Random(n % 70).randbytes(300).hex() for n in range(100)] + [
        random.Random(0).randbytes(9000).hex()
    ]
    pages_df = make_df(
        spark, [(n, None, body) for n, body in enumerate(bodies)], PAGES_SCHEMA
    )
    write_warc(
        pages_df, "viewfs://archives/mounted/crawl", archive_bytes=5000, rename=False
    )
    *sizes, largest_size = sorted(
        file.stat().st_size for file in (tmp_path / "crawl").glob("part-*")
    )
    assert len(sizes) > 10 and sizes[-1] <= 5000 < largest_size

    records = collect_dicts(
        read_warc(spark, "viewfs://archives/mounted/crawl", whole_file_bytes=None)
    )
    actual = [
        (int(dict(record["headers"])["page-id"]), record["payload"].decode())
        for record in records
    ]
    assert sorted(actual) == [
        (n, "" if 70 <= n < 100 else body) for n, body in enumerate(bodies)
    ]


def test_round_trip_with_empty_input(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/archives")
    assert collect_dicts(read_warc(spark, f"{tmp_path}/archives")) == []


def test_reads_third_party_records_with_offsets():
    block = random.Random(0).randbytes(100_000)
    digest = base64.b32encode(hashlib.sha1(block).digest())
    note = b"n" * 40_000
    header = (
        b"WARC/1.0\r\nwarc-block-digest: sha1:%b\r\nNote: %b\r\n folded\r\nCONTENT-LENGTH:100000"
        % (digest, note)
    )
    member = gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n")
    first, second = read_records(io.BytesIO(member + VALID_RECORD))
    assert (first.offset, first.payload, second.offset, second.payload) == (
        0,
        block,
        len(member),
        b"content",
    )
    assert first.headers["note"].endswith("n folded")


# Deliberately corrupted records, keyed by a fragment of the expected error message.
CORRUPT_RECORDS = {
    "block does not match": corrupt_record(b"content", b"CONTENT"),
    "payload does not match": encode_record(
        {"WARC-Payload-Digest": "sha256:00"}, b"content"
    ),
    "does not end where": corrupt_record(b"Length: 7", b"Length: 6"),
    "its Content-Length says": corrupt_record(b"Length: 7", b"Length: 9"),
    "no valid Content-Length": corrupt_record(b"Length: 7", b"Length: -7"),
    "no WARC header": gzip.compress(b"<html>"),
    "ends inside": VALID_RECORD[:-3],
    "incorrect data check": VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:],
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_records_raise(complaint):
    with pytest.raises(WarcError, match=f"byte {len(VALID_RECORD)}: .*{complaint}"):
        list(read_records(io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint])))


def test_non_strict_read_reports_corrupt_records(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:20])
    valid_row, corrupt_row = collect_dicts(
        read_warc(spark, str(tmp_path), strict=False)
    )
    assert (valid_row["payload"], valid_row["error"], corrupt_row["payload"]) == (
        b"content",
        None,
        None,
    )
    assert "ends inside" in corrupt_row["error"]


def test_warc_round_trip_query_matches_sql(spark, sample_folder):
    assert_matches_corpus_sql(
        queries.warc_round_trip(spark, sample_folder),
        queries_sql.ARCHIVED_PAGES,
        sample_folder,
    )
