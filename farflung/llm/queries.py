"""Corpus reports. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.llm import (
    decontamination,
    filter_audit,
    language,
    mixing,
    near_dedup,
    pii,
    quality,
    resampling,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
    warc,
)
from farflung.llm.frames import bounded_sample, repartition_if_small
from farflung.llm.pii_patterns import PATTERN_KINDS
from farflung.plans.checkpoints import materialize, new_scratch_path
from farflung.plans.joins import broadcast_if_small


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training mixture that rebalances the sources, with one row per occurrence of a document."""
    mixture = mixing.mix_sources(_read_documents(spark, folder))
    return mixture.select(
        "doc_id",
        "source",
        "n_tokens",
        "exponent",
        "weight",
        "epoch",
        "block",
        "position",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and a count and digest of those items."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document. A third of them, marked ``held_out``, are excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, folder).withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    languages_col = F.array_join(F.col("languages")["lang"], ",").alias("languages")
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", languages_col
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality counts and verdict. ``base_failed`` flags too short or mostly repeated text."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    return quality.assess_quality(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise the record for each page."""
    warc_path = new_scratch_path(spark, "archives")
    warc.write_warc(
        repartition_if_small(read_table(spark, folder, "pages")),
        warc_path,
        rename=False,
    )
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    payload_size = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("long")
    ).otherwise(F.length("payload"))
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_warc(spark, warc_path, whole_file_bytes=None).select(
        headers["page-id"].cast("long").alias("page_id"),
        payload_size.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.near_duplicate_classes(_read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words substring deduplication removes from each document, and a digest of the remaining words."""
    kept_text = F.coalesce("kept_text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(kept_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = substring_dedup.remove_duplicate_substrings(
        _read_documents(spark, folder)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, plus a list of all spans."""
    tagger = pii.bootstrap_tagger(read_table(spark, folder, "documents"))
    pattern_spans = F.filter("pii", lambda span: ~span["inferred"])
    tagged_docs = pii.find_pii(_read_documents(spark, folder), tagger)
    return tagged_docs.select(
        "doc_id", *_summarize_spans(F.col("pii"), pattern_spans, PATTERN_KINDS)
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier chain (spam, then toxicity) and flag the toxic ones.

    Spam is defined as a low quality label. A document with multiple labels gets the worst one. A probability of
    exactly 0.5 counts as toxic.
    """
    worst_label_aggs = (1 - F.min("quality")).alias("spam"), F.max("toxic").alias(
        "toxic"
    )
    labels = (
        read_table(spark, folder, "labels").groupBy("doc_id").agg(*worst_label_aggs)
    )
    # Training uses only a bounded sample. Sampling before the join avoids shuffling the text.
    sampled_labels = materialize(
        bounded_sample(
            labels, toxicity.MAX_SAMPLE_ROWS, toxicity.MAX_SAMPLE_BYTES, seed=0
        )
    )
    labelled = (
        read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
    )
    chain = toxicity.train_chain(labelled, ["spam", "toxic"])
    probabilities = F.col("toxicity")
    return toxicity.score_toxicity(_read_documents(spark, folder), chain).select(
        "doc_id",
        toxicity.is_flagged("toxic").alias("toxic"),
        probabilities["toxic"].alias("toxic_score"),
        probabilities["spam"].alias("p_spam"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, treating each source as an owner and each document as a repository."""
    high_confidence_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if detector.certain
    ]
    findings = F.col("findings")
    return secret_scan.scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *_summarize_spans(
            findings,
            F.filter(
                findings, lambda finding: finding["kind"].isin(high_confidence_kinds)
            ),
            high_confidence_kinds,
        ),
        _count_spans(findings, "verdict", "live").alias("n_live"),
        _count_spans(findings, "verdict", "example").alias("n_example"),
        F.array_join(findings["verdict"], ",").alias("verdicts"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's checksum and position in 40 byte-balanced shards. Identical texts share a shard."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    manifest = sharding.build_shard_manifest(
        docs, 40, group=text, keep=["doc_id", F.crc32(text).alias("text_crc32")]
    )
    # Balanced shards are replanned when the shard count changes, so a row's new shard is not known in advance.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five filters remove per language under every ordering, and each filter's Shapley value."""
    tables = _read_documents(spark, folder), read_table(spark, folder, "labels")
    filters = {
        "A": "short",
        "B": "repetitive",
        "C": "shouting",
        "D": "marked_up",
        "E": "copy",
    }
    steps = filter_audit.audit_filter_orders(
        filter_audit.flag_documents(*tables, filter_audit.text_filters()),
        filters,
        ["good", "toxic"],
    )
    return steps.withColumn("filter_order", F.array_join("filter_order", ""))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its unigram similarity to the benchmark, and rank a 10% importance sample."""
    docs = _read_documents(spark, folder)
    target = read_table(spark, folder, "benchmark")
    model = resampling.fit_importance(
        docs, target, resampling.FeatureConfig(max_words=1, buckets=10_000)
    )
    return resampling.rank_sample(
        docs, model, resampling.SampleConfig(percent=10, min_words=20, seed=2024)
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return F.size(F.filter(spans, lambda span: span[field] == value)).cast("long")


def _summarize_spans(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return columns with per-kind counts and a digest of ``base_spans``, and all ``spans`` formatted as a string."""

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = [
        _count_spans(base_spans, "kind", kind).alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
