"""Incremental word counts. Previously processed documents are never reread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.operators.words import term_frequencies, word_count
from farflung.sources.store import Store


def merge_word_counts(store: Store, docs: DataFrame) -> None:
    """Merge documents with a ``load_no`` column into ``word_counts`` (``word, n, n_docs, first_load_no``)."""
    terms_df = term_frequencies(docs, ["load_no"]).selectExpr(
        "word", "n", "1L AS n_docs", "load_no AS first_load_no"
    )
    merged_df = (
        terms_df.unionByName(store.read("word_counts", like=terms_df))
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_docs").alias("n_docs"),
            F.min("first_load_no").alias("first_load_no"),
        )
    )
    store.replace("word_counts", merged_df)


def add_corpus_counts(store: Store, docs: DataFrame) -> None:
    """Append the documents' word counts to the table read by :func:`corpus_counts`.

    Intended for small, frequent batches: each batch writes only its own counts, regardless of stored vocabulary size.
    """
    store.append(
        "corpus_counts", word_count(docs, ["corpus"]), combine=_sum_word_counts
    )


def corpus_counts(store: Store) -> DataFrame:
    """Return ``corpus, word, n`` over all documents added so far."""
    return _sum_word_counts(store.read("corpus_counts"))


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("corpus", "word").agg(F.sum("n").alias("n"))
