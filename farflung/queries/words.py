"""Reports on words and vocabularies."""

from pyspark.sql import DataFrame, SparkSession

from farflung.functions.times import utc_date
from farflung.incremental.loads import apply_loads
from farflung.incremental.words import merge_word_counts
from farflung.operators import bayes, word_sketches, words
from farflung.plans.checkpoints import new_scratch_path
from farflung.queries.inputs import corpus_docs
from farflung.sources.store import Store
from farflung.sources.tables import read_table, repartition_small_scan


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document into words with their positions, preserving case and punctuation."""
    return words.tokenize(corpus_docs(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word per document."""
    return words.term_frequencies(corpus_docs(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.word_count(corpus_docs(spark, folder))


def word_count_by_random_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, pre-aggregating over 16 random salt keys to avoid skew from frequent words."""
    return words.word_count(corpus_docs(spark, folder), mode="random-keys", parts=16)


def word_count_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, pre-aggregating within balanced partitions, at least one per input split."""
    docs = read_table(spark, folder, "corpus_docs")
    num_partitions = max(
        docs.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return words.word_count(docs, mode="partitions", parts=num_partitions)


def vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document count, word count, vocabulary size and average distinct word length across all corpora."""
    return words.word_stats(corpus_docs(spark, folder))


def corpus_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document count, word count, vocabulary size and average distinct word length per corpus."""
    return words.word_stats(corpus_docs(spark, folder), ["corpus"])


def document_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word statistics and the most frequent word for each long document."""
    return words.document_stats(
        repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")
    )


def top_words_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words per corpus."""
    return words.top_words(corpus_docs(spark, folder), 20, ["corpus"])


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct words and total occurrences by word length."""
    return words.word_length_histogram(corpus_docs(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distinct word count, new word count and cumulative vocabulary size per UTC date."""
    docs = corpus_docs(spark, folder).withColumn("written_on", utc_date("written_at"))
    return words.vocabulary_growth(docs, "written_on")


def vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shared word count and the Jaccard similarity of the vocabularies for each pair of corpora."""
    return words.vocabulary_overlap(corpus_docs(spark, folder), "corpus")


def word_count_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge each load into stored word counts, tracking each word's document count and first load."""
    store = apply_loads(
        read_table(spark, folder, "corpus_docs"),
        new_scratch_path(spark, "words"),
        merge_word_counts,
    )
    return store.read("word_counts")


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-corpus and overall vocabulary sizes from one stored sketch per corpus."""
    store = Store(spark, new_scratch_path(spark, "sketches"))
    sketches = store.replace(
        "sketches",
        word_sketches.build_vocabulary_sketches(corpus_docs(spark, folder), "corpus"),
    )
    store.commit()
    return word_sketches.estimate_vocabulary(sketches, "corpus")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that make up at least 0.1% of all occurrences, undercounting by at most 0.01% of the total."""
    return word_sketches.frequent_words(
        corpus_docs(spark, folder), support=0.001, error=0.0001
    )


def word_count_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's corpus with a naive Bayes model trained on the labeled documents."""
    docs = corpus_docs(spark, folder).withColumnRenamed("corpus", "label")
    return bayes.predict(docs, bayes.train(docs)).withColumnRenamed(
        "predicted_label", "predicted_corpus"
    )
