"""Write pages to WARC files with payload deduplication, and read WARC files record by record."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farflung.llm.frames import text_slices
from farflung.llm.warc_records import (
    BLANK_LINE,
    WarcError,
    encode_record,
    compress_gzip_member,
    read_records,
)
from farflung.plans.arrow import Batches, map_batches
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import broadcast_if_small

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 32 << 20
MAX_WHOLE_FILE_BYTES = 192 << 20

# Standard WARC-Profile URI for a revisit record whose payload is unchanged.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 2048


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    capture_time: datetime | None = None,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
    rename: bool = True,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a ``response`` record and its duplicates as ``revisit``
    records, which contain only the HTTP header. Rows tied for the smallest id are all responses, and null ids sort
    last. Ids are stored in the Page-ID and Refers-To-Page-ID headers. A null URL becomes ``about:blank``, and
    whitespace in URLs is percent-encoded. Other columns are ignored, and empty input produces an empty archive. All
    records are timestamped with ``capture_time``.

    An archive exceeds ``archive_bytes`` only if it holds a single record. Writes use Spark's commit protocol, so task
    retries do not create duplicates. With ``rename=False`` the archives keep Spark's part file names, which avoids
    copying each file on an object store; ``read_warc`` does not depend on the file extension.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    eligible = hashed.where(F.length("payload") >= min_revisit_bytes)
    duplicates = (
        eligible.groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = hashed.join(broadcast_if_small(materialize(duplicates)), "digest", "left")
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    records = joined.select(
        "payload", "page_id", "url", "digest", original.alias("original")
    )
    date = (
        (capture_time or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_pages(batches: Batches) -> Iterator[bytes]:
        for chunk in (
            batch.slice(*span)
            for batch in batches
            for span in text_slices(batch["payload"])
        ):
            yield from (
                _encode_page_record(date=date, **page) for page in chunk.to_pylist()
            )

    def build_archives(batches: Batches) -> Batches:
        for archive in _roll_archives(encode_pages(batches), archive_bytes):
            yield pa.record_batch({"line": [_strip_trailing_zero(archive)]})

    lines = map_batches(records, build_archives, "line binary").selectExpr(
        "string(line)"
    )
    lines.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    if rename:
        _rename_part_files(pages.sparkSession, output_dir)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    whole_file_bytes: int | None = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a WARC file, directory or glob as ``archive, offset, headers, http_headers, payload, error``.

    Each archive is read sequentially by a single task, which verifies the framing and digests of every record. A
    corrupt record fails the job. With ``strict=False`` it instead yields one ``error`` row, and the rest of that
    archive is skipped.

    Files are loaded through Spark's file systems. Files larger than ``whole_file_bytes``, as other tools may write,
    are streamed in constant memory through PyArrow's file systems, which must be able to access them. Pass None to
    disable streaming.
    """
    files = spark.read.format("binaryFile").load(path)
    is_small = (
        F.lit(True) if whole_file_bytes is None else F.col("length") <= whole_file_bytes
    )
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select(
        "path", F.lit(None).cast("binary").alias("content")
    )

    def parse_archives(batches: Batches) -> Batches:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open_stream(archive_path)
                ) as stream:
                    yield from _to_record_batches(
                        _read_archive_rows(archive_path, stream, strict)
                    )

    return map_batches(
        small_files.unionByName(large_files),
        parse_archives,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _encode_page_record(
    payload: bytes,
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    original: dict,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return encode_record(
        headers, http_header.encode() + BLANK_LINE + (b"" if original else payload)
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _roll_archives(members: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members in order, starting a new archive whenever ``max_bytes`` would be exceeded."""
    archive = bytearray()
    for member in members:
        if archive and len(archive) + len(member) > max_bytes:
            yield bytes(archive)
            archive.clear()
        archive += member
    if archive:
        yield bytes(archive)


def _strip_trailing_zero(archive: bytes) -> bytes:
    """Drop the archive's final zero byte, which the text writer adds back as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If the last byte is
    nonzero, an empty member is appended first. Readers skip empty members.
    """
    return (archive + compress_gzip_member(b"") if archive[-1] else archive)[:-1]


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the committed part files to ``*.warc.gz`` so that other tools recognize them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in (
        status.getPath() for status in fs.listStatus(hadoop_path(output_dir))
    ):
        stem, _, extension = part_file.getName().rpartition(".")
        if extension == "txt" and not fs.rename(
            part_file, hadoop_path(part_file.getParent(), f"{stem}.warc.gz")
        ):
            raise OSError(f"could not rename {part_file.toString()}")


def _open_stream(uri: str) -> BinaryIO:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem().open_input_stream(
            unquote(uri.removeprefix("file:")), compression=None
        )
    fs, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.open_input_stream(path, compression=None)


def _read_archive_rows(
    archive_path: str, stream: BinaryIO, strict: bool
) -> Iterator[dict]:
    try:
        for record in read_records(stream):
            yield {"archive": archive_path, **record._asdict()}
    except WarcError as error:
        if strict:
            raise WarcError(f"{archive_path}: {error}") from None
        yield {"archive": archive_path, "error": str(error)}


def _to_record_batches(rows: Iterator[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b"")) + _RECORD_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
