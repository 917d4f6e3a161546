"""Exact word counts and vocabulary statistics. See :mod:`farflung.functions.text` for the tokenization rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farflung.functions import text
from farflung.functions.keys import random_bucket
from farflung.plans.blocks import pack, tiles
from farflung.plans.checkpoints import materialize
from farflung.plans.ranking import top_n_per_group, with_running_totals
from farflung.settings import DEFAULT_SEED, validate_positive

COUNTING_MODES = ("direct", "random-keys", "partitions")


def split_nonempty_lines(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys, line`` for each line that has words, trimmed so that splitting on spaces yields those words."""
    lines = docs.select(*keys, F.explode(text.lines("text")).alias("line")).filter(
        text.has_words(F.col("line"))
    )
    return lines.withColumn("line", F.rtrim("line"))


def explode_words(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys, word`` with one row per word occurrence."""
    return split_nonempty_lines(docs, keys).select(
        *keys, F.explode(F.split("line", " ")).alias("word")
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, pos, word``: every word with its zero-based position in the document."""
    return docs.select("doc_id", F.posexplode(text.words("text")).alias("pos", "word"))


def term_frequencies(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return ``keep, word, n``: the count of each word in each document. Requires no shuffle."""
    return docs.select(*keep, F.inline(text.term_counts("text")))


def word_count(
    docs: DataFrame, keys: Sequence[str] = (), mode: str = "direct", parts: int = 16
) -> DataFrame:
    """Return ``keys, word, n``: the number of occurrences of each word. All modes give the same counts.

    ``direct`` aggregates map-side and shuffles one row per word per task, which is usually the best choice.
    ``random-keys`` salts each (document, word) pair into one of ``parts`` buckets and aggregates in two stages.
    ``partitions`` first repartitions the documents evenly into ``parts`` partitions, for skewed input partitions.
    """
    validate_positive(parts=parts)
    if mode not in COUNTING_MODES:
        raise ValueError(f"mode must be one of {COUNTING_MODES}, got {mode!r}")
    count = F.count(F.lit(1)).alias("n")
    if mode == "random-keys":
        words = explode_words(
            docs.withColumn("_document", F.xxhash64("text")), [*keys, "_document"]
        )
        partial_counts = words.groupBy(
            random_bucket(DEFAULT_SEED, parts, "_document", "word"), *keys, "word"
        ).agg(count)
        return partial_counts.groupBy(*keys, "word").agg(F.sum("n").alias("n"))
    input_docs = (
        docs.select(*keys, "text").repartition(parts) if mode == "partitions" else docs
    )
    return explode_words(input_docs, keys).groupBy(*keys, "word").agg(count)


def word_stats(
    docs: DataFrame, keys: Sequence[str] = (), mode: str = "direct", parts: int = 16
) -> DataFrame:
    """Return ``keys, n_docs, n_words, distinct_words, avg_word_length`` for each group.

    The average is over distinct words, in code points, rounded down. It is null for groups without words.
    """
    doc_counts = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_docs"))
    counts = word_count(docs, keys, mode, parts).unionByName(
        doc_counts, allowMissingColumns=True
    )
    return counts.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_words"),
        F.count("word").alias("distinct_words"),
        F.expr("sum(length(word)) div nullif(count(word), 0)").alias("avg_word_length"),
    )


def document_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words, distinct_words, avg_word_length, top_word`` per document. Requires no shuffle."""
    terms = docs.select(
        "doc_id", F.coalesce(text.term_counts("text"), F.array()).alias("terms")
    )
    return terms.selectExpr(
        "doc_id",
        "aggregate(terms.n, 0L, (total, n) -> total + n) AS n_words",
        "bigint(size(terms)) AS distinct_words",
        "length(concat_ws('', terms.word)) div nullif(size(terms), 0) AS avg_word_length",
        "get(terms.word, int(array_position(terms.n, array_max(terms.n))) - 1) AS top_word",
    )


def top_words(docs: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, word_rank, word, n`` for the ``n`` most frequent words in each group."""
    ranked = top_n_per_group(
        word_count(docs, keys), keys, [F.desc("n"), "word"], n, "word_rank"
    )
    return ranked.select(*keys, "word_rank", "word", "n")


def most_frequent_words(docs: DataFrame, n: int) -> list[str]:
    """Collect the ``n`` most frequent words across all documents, most frequent first."""
    return [
        row.word
        for row in word_count(docs).orderBy(F.desc("n"), "word").limit(n).collect()
    ]


def word_length_histogram(docs: DataFrame) -> DataFrame:
    """Return ``word_length, distinct_words, occurrences``, with lengths in code points."""
    by_length = word_count(docs).groupBy(F.length("word").alias("word_length"))
    return by_length.agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("n").alias("occurrences")
    )


def vocabulary_growth(docs: DataFrame, period: str) -> DataFrame:
    """Return ``period, distinct_words, new_words, vocabulary_size`` for each non-null period that has a document."""
    dated_docs = docs.filter(F.col(period).isNotNull())
    period_words = explode_words(dated_docs, [period]).distinct()
    flagged = period_words.select(
        period,
        (F.col(period) == F.min(period).over(Window.partitionBy("word"))).alias(
            "is_new"
        ),
    )
    period_counts = (
        flagged.unionByName(dated_docs.select(period), allowMissingColumns=True)
        .groupBy(period)
        .agg(
            F.count("is_new").alias("distinct_words"),
            F.count_if("is_new").alias("new_words"),
        )
    )
    growth, _ = with_running_totals(
        period_counts, [period], vocabulary_size=F.col("new_words")
    )
    return growth


def vocabulary_overlap(docs: DataFrame, key: str) -> DataFrame:
    """Return ``<key>_a, <key>_b, shared_words, shared_fraction`` for each pair of non-null collections with words.

    The fraction is the Jaccard index of the vocabularies. Words that occur in the same set of collections are
    aggregated before pairs are generated, so a word shared by all collections costs no more than a rare one.
    """
    keyed_docs = docs.filter(F.col(key).isNotNull()).withColumnRenamed(key, "id")
    collection_words = materialize(explode_words(keyed_docs, ["id"]).distinct()).df
    vocab_sizes = materialize(
        collection_words.groupBy("id").agg(F.count(F.lit(1)).alias("words"))
    )
    tile_counts = (
        tiles(pack(collection_words, ["word"], at_most=vocab_sizes.rows))
        .groupBy("members", "others")
        .count()
    )
    shared_counts = (
        _explode_tile_pairs(tile_counts)
        .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .agg(F.sum("count").alias("n"))
    )
    size_sum = (F.col("a.words") + F.col("b.words")).alias("both")
    pairs = _explode_tile_pairs(
        tiles(pack(vocab_sizes.df, [], at_most=vocab_sizes.rows))
    )
    pairs = pairs.select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), size_sum
    ).join(shared_counts, ["a", "b"], "left")
    n_shared = F.coalesce("n", F.lit(0))
    return pairs.select(
        F.col("a").alias(f"{key}_a"),
        F.col("b").alias(f"{key}_b"),
        n_shared.alias("shared_words"),
        (n_shared / (F.col("both") - n_shared)).alias("shared_fraction"),
    )


def _explode_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    """Explode each tile into one row per pair of members ``a`` and ``b``, with the smaller id in ``a``."""
    later_members = F.slice("members", F.col("place") + 2, F.size("members"))
    exploded = tiles_df.select("*", F.posexplode("members").alias("place", "one"))
    pairs = exploded.withColumn("other", F.explode(F.coalesce("others", later_members)))
    return pairs.withColumns(
        {"a": F.least("one", "other"), "b": F.greatest("one", "other")}
    )
