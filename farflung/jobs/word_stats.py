"""Word statistics for text files with one document per line."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from farflung.jobs.report import Report
from farflung.operators.words import word_stats
from farflung.sources.text_files import read_lines


def run(
    spark: SparkSession, path: str, n_partitions: int, mode: str = "direct"
) -> Report:
    """Return a single-row report of ``n_docs, distinct_words, avg_word_length``.

    The result does not depend on ``mode`` or ``n_partitions``.
    """
    docs = read_lines(spark, path).withColumnRenamed("line", "text")
    stats_df = word_stats(docs, mode=mode, parts=n_partitions).drop("n_words")

    def format_lines() -> Iterator[str]:
        stats = stats_df.first()
        yield f"Documents: {stats.n_docs}"
        yield f"Distinct words: {stats.distinct_words}"
        yield f"Average word length: {stats.avg_word_length}"

    return Report(stats_df, format_lines)
