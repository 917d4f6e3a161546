"""From raw documents to a training mixture: filter, deduplicate, decontaminate, redact and mix.

Usage: ``spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>``, where
``<tables>`` contains ``documents.parquet`` and ``benchmark.parquet``. With ``--work <folder>``, an interrupted run
resumes after its last completed stage. Every stage preserves extra input columns, processes texts of any length
without truncation, and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farflung.llm.bagminhash import Similarity
from farflung.llm.decontamination import drop_contaminated
from farflung.llm.frames import repartition_if_small
from farflung.llm.mixing import mix_sources
from farflung.llm.near_dedup import drop_near_duplicates
from farflung.llm.pii import bootstrap_tagger
from farflung.llm.quality import (
    DEFAULT_RULES,
    STOP_WORDS,
    QualityRule,
    filter_by_quality,
)
from farflung.llm.queries import read_table
from farflung.llm.redaction import redact_secrets
from farflung.plans.checkpoints import new_scratch_path, temporary_checkpoints
from farflung.sources.store import Store

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same outcome.

    The default stop words cover English, French, German and Spanish. Other languages need their own stop words.
    """
    return filter_by_quality(repartition_if_small(docs), rules, stop_words)


def remove_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs, similarity)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders and adjust ``n_chars``. All rows and nulls are preserved."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length),
        tagger=bootstrap_tagger(docs),
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mixture.

    Null sources are treated as a single source, and texts with no words are excluded. An input column that collides
    with an added column is renamed, for example ``weight`` to ``_input_weight``.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate tables to a new folder in the checkpoint directory."""
    return run_pending_stages(spark, sf_dir, new_scratch_path(spark, "pipeline"))


def run_pending_stages(
    spark: SparkSession, sf_dir: str, work: str, stages: Sequence[Stage] | None = None
) -> DataFrame:
    """Run the stages not yet committed under ``work``. Each result is written as Parquet and read back.

    An interrupted stage is rerun, and each table written by this run is deleted once the next one is committed.
    A work directory is tied to a single input, which must not change between runs.
    """
    store = Store(spark, work, kept_versions=1)
    if store.notes.get("input", sf_dir) != sf_dir:
        raise ValueError(
            f"{work} holds the stages of {store.notes['input']}, not of {sf_dir}"
        )
    docs = (
        store.read("documents")
        if store.version
        else read_table(spark, sf_dir, "documents")
    )
    for name, stage in stages or STAGES:
        if name not in (completed_stages := store.notes.get("stages", [])):
            with temporary_checkpoints():
                docs = store.replace("documents", stage(spark, docs, sf_dir))
            store.commit(input=sf_dir, stages=[*completed_stages, name])
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the mixture."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    parser.add_argument(
        "--work",
        help="a shared folder for the tables of the stages; give it again to resume",
    )
    parser.add_argument(
        "--stop-words",
        type=Path,
        help="a UTF-8 file with the function words of further languages",
    )
    parser.add_argument(
        "--similarity",
        type=float,
        default=Similarity.threshold,
        help="the least of two near copies",
    )
    args = parser.parse_args(argv)
    extra_stop_words = (
        args.stop_words.read_text("utf-8").split() if args.stop_words else []
    )
    stage_options = {
        filter_quality: {"stop_words": [*STOP_WORDS, *extra_stop_words]},
        remove_near_duplicates: {"similarity": Similarity.at(args.similarity)},
    }
    stages = [
        (name, partial(stage, **stage_options.get(stage, {}))) for name, stage in STAGES
    ]
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run_pending_stages(
        spark, args.tables, args.work or new_scratch_path(spark, "pipeline"), stages
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
