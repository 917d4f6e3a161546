"""Read documents, labelled records and points from UTF-8 text files.

A path may be a file, a folder or a glob pattern. Lines end with CRLF, CR or LF. They are numbered from 0 across all
files in name order, and the numbers do not depend on how Spark splits the files.
"""

import logging
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from farflung.functions.parsing import parse_point, parse_record
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup

_log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """Raised in strict mode, with an example of a line that could not be parsed."""


@dataclass(frozen=True)
class ParseResult:
    """The successfully parsed ``rows`` and the ``malformed`` lines, which keep their raw text in ``line``."""

    rows: DataFrame
    malformed: DataFrame

    def check(self, strict: bool) -> int:
        """Count the malformed lines. If there are any, log the first, or raise an error in strict mode."""
        return report_malformed(
            *self.malformed.agg(F.count(F.lit(1)), F.min(F.struct("*"))).first(), strict
        )


def report_malformed(count: int, first: Row | None, strict: bool) -> int:
    """Return ``count``. If it is nonzero, log the ``first`` malformed line, or raise an error in strict mode."""
    if count:
        location = f" at line_no {first.line_no}" if "line_no" in first else ""
        message = f"{count} malformed line(s), such as {first.line!r}{location}"
        if strict:
            raise MalformedLineError(message)
        _log.warning("left out %s", message)
    return count


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read all lines into a ``line`` column, in no particular order."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(
    spark: SparkSession, path: str, parse_expr: Column | None = None
) -> DataFrame:
    """Read ``line_no, line``. Given ``parse_expr``, add ``parsed`` and set ``line`` to null where parsing succeeds.

    The lines are checkpointed once, with their position in their split, and are never sorted or shuffled. One count
    per split is collected to the driver, which is no larger than the split list Spark already holds to plan the scan.
    """
    split_origin = F.struct("_metadata.file_path", "_metadata.file_block_start")
    split_observation = Observation()
    scan = spark.read.text(path).select(
        split_origin.alias("origin"),
        F.xxhash64(split_origin).alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    scan = scan.observe(
        split_observation, F.collect_set(F.struct("origin.*", "split")).alias("all")
    ).drop("origin")
    if parse_expr is not None:
        scan = scan.withColumn("parsed", parse_expr).withColumn(
            "line", F.when(F.col("parsed").isNull(), F.col("line"))
        )
    lines = materialize(scan).df

    sort_keys = {
        split: (unquote(file), start)
        for file, start, split in split_observation.get["all"]
    }
    split_stats = (
        lines.groupBy("split")
        .agg(F.count(F.lit(1)).alias("n"), F.min("serial").alias("first"))
        .collect()
    )
    split_stats.sort(key=lambda row: sort_keys[row.split])
    start_lines = accumulate((row.n for row in split_stats), initial=0)
    offsets = pa.Table.from_pylist(
        [
            {"split": row.split, "shift": start_line - row.first}
            for row, start_line in zip(split_stats, start_lines)
        ],
        pa.schema([("split", pa.int64()), ("shift", pa.int64())]),
    )
    lines_with_offsets = join_lookup(lines, Materialized.of(spark, offsets), ["split"])
    return lines_with_offsets.selectExpr(
        "serial + shift AS line_no", *lines.drop("split", "serial").columns
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per line as ``line_no, text``, including empty and duplicate lines."""
    return read_numbered_lines(spark, path).withColumnRenamed("line", "text")


def read_records(spark: SparkSession, path: str) -> ParseResult:
    """Read ``<id> <class>`` lines as ``line_no, record_id, label``."""
    return _split_malformed_records(
        read_numbered_lines(spark, path, parse_record("line")).withColumnRenamed(
            "parsed", "record"
        )
    )


def parse_records(lines: DataFrame) -> ParseResult:
    """Parse the ``line`` column, replacing it with ``record_id, label``."""
    return _split_malformed_records(with_parsed_record(lines))


def with_parsed_record(lines: DataFrame) -> DataFrame:
    """Add ``record``, a struct of ``record_id, label`` that is null for a malformed ``line``."""
    # Use explode so the record is parsed once; a plain column expression would be re-evaluated in each filter.
    return lines.withColumn("record", F.explode(F.array(parse_record("line"))))


def _split_malformed_records(lines: DataFrame) -> ParseResult:
    passthrough_cols = [
        name for name in lines.columns if name not in ("line", "record")
    ]
    valid_rows = lines.filter("record IS NOT NULL").select(
        *passthrough_cols, "record.*"
    )
    return ParseResult(
        valid_rows, lines.filter("record IS NULL").select(*passthrough_cols, "line")
    )


def read_points(spark: SparkSession, path: str) -> ParseResult:
    """Read comma-separated numbers as ``line_no, vec``. Lines without the most common dimension are malformed."""
    dim = most_common_dimension(
        read_lines(spark, path).select(F.array_size(parse_point("line")).alias("dim"))
    )
    valid_vec = F.get(
        F.filter(F.array(parse_point("line")), lambda vec: F.array_size(vec) == dim), 0
    )
    lines = read_numbered_lines(spark, path, valid_vec).withColumnRenamed(
        "parsed", "vec"
    )
    return ParseResult(
        lines.filter("vec IS NOT NULL").drop("line"),
        lines.filter("vec IS NULL").drop("vec"),
    )


def most_common_dimension(lines: DataFrame, weight: Column | None = None) -> int:
    """Return the most common non-null ``dim``, optionally weighted, or 0 if there is none. Ties go to the lowest."""
    counts = lines.groupBy("dim").agg(
        F.sum(F.lit(1) if weight is None else weight).alias("n")
    )
    most_common = (
        counts.filter(F.col("dim").isNotNull()).orderBy(F.desc("n"), "dim").first()
    )
    return most_common.dim if most_common else 0
