"""Running counts over streams of documents and records. Each job returns its stored result when the stream ends."""

from pyspark.sql import DataFrame, SparkSession

from farflung.incremental.classes import (
    add_record_lines,
    get_class_counts,
    update_hourly_top,
)
from farflung.incremental.words import add_corpus_counts, corpus_counts
from farflung.streaming.runner import Feed, run_stream

DOCUMENT_SCHEMA = "corpus string, text string"
RECORD_SCHEMA = "record_id bigint, label string, labeled_at timestamp"


def stream_word_count(spark: SparkSession, config: Feed) -> DataFrame:
    """Count words per corpus in Parquet files of documents. Return ``corpus, word, n``."""
    return corpus_counts(
        run_stream(config.rows(spark, DOCUMENT_SCHEMA), config, add_corpus_counts)
    )


def stream_class_count(spark: SparkSession, config: Feed) -> DataFrame:
    """Count ``<id> <class>`` text lines by class, quarantining malformed ones. Return ``label, n, is_most_frequent``."""
    return get_class_counts(run_stream(config.lines(spark), config, add_record_lines))


def stream_hourly_top_class(spark: SparkSession, config: Feed) -> DataFrame:
    """Find the most frequent class per hour in Parquet files that may contain late or duplicate records.

    Return ``hour_start, n_records, top_label, top_n``.
    """
    return run_stream(
        config.rows(spark, RECORD_SCHEMA), config, update_hourly_top
    ).read("hours")
