"""Ingest text files into stored tables.

A table and its quarantine table are committed atomically, so reruns are idempotent, even after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession

from farflung.plans.checkpoints import temporary_checkpoints
from farflung.sources.store import Store
from farflung.sources.text_files import (
    ParseResult,
    read_documents,
    read_points,
    read_records,
)

QUARANTINE_TABLE = "quarantine"


@temporary_checkpoints()
def ingest_documents(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write ``line_no, text`` to the ``documents`` table under ``target`` and return it."""
    store = Store(spark, target)
    documents = store.replace("documents", read_documents(spark, source))
    store.commit(source=source)
    return documents


@temporary_checkpoints()
def ingest_records(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Write and return the ``records`` table (``line_no, record_id, label``). Malformed lines go to ``quarantine``."""
    return _ingest(
        Store(spark, target), "records", read_records(spark, source), source, strict
    )


@temporary_checkpoints()
def ingest_points(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Write and return the ``points`` table (``line_no, vec``). Malformed lines go to ``quarantine``."""
    return _ingest(
        Store(spark, target), "points", read_points(spark, source), source, strict
    )


def _ingest(
    store: Store, table_name: str, parsed: ParseResult, source: str, strict: bool
) -> DataFrame:
    quarantined = ParseResult(
        parsed.rows, store.replace(QUARANTINE_TABLE, parsed.malformed)
    ).check(strict)
    valid_df = store.replace(table_name, parsed.rows)
    store.commit(source=source, quarantined=quarantined)
    return valid_df
