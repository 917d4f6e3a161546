"""A multinomial naive Bayes classifier built from class counts and word counts.

With add-one smoothing, each occurrence of a word adds ``ln(c + 1) - ln(t + V)`` to a class's score, where c is the
word's count in the class, t is the class's total word count and V is the vocabulary size. The first term is sparse
and the second is independent of the word, so the model stores them in two tables. Neither has to fit in memory.

Classes are batched into fixed-size panels, with one row per word and panel. Scoring a word then takes one lookup and
a few additions per panel, rather than one joined row per class.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farflung.operators.classes import class_count
from farflung.operators.words import explode_words, word_count
from farflung.plans.checkpoints import Materialized, materialize
from farflung.plans.joins import join_lookup
from farflung.plans.ranking import with_running_totals

_CLASSES_PER_PANEL = 32
# Weights are fixed-point integers with this scale, so sums do not depend on aggregation order. A 64-bit sum
# supports documents of up to 60 million words without overflow.
_WEIGHT_SCALE = 1 << 32


@dataclass(frozen=True)
class NaiveBayesModel:
    """A trained model: ``words`` has ``word, panel, weights, uses, leads`` and ``panels`` has ``panel, classes``.

    ``leads`` is true for exactly one row per word. ``classes`` lists ``label, prior, total`` in the same order as
    ``weights``.
    """

    words: Materialized
    panels: Materialized
    vocabulary_size: int


def train(docs: DataFrame) -> NaiveBayesModel:
    """Train a model on the documents with a non-null ``label``."""
    labelled = docs.filter(F.col("label").isNotNull())
    word_counts = materialize(word_count(labelled, ["label"])).df
    classes = _index_classes(labelled, word_counts)
    class_list = F.expr("sort_array(collect_list(struct(label, prior, total)))").alias(
        "classes"
    )
    panels = materialize(classes.df.groupBy("panel").agg(class_list))

    grouped = (
        join_lookup(word_counts, classes, ["label"])
        .repartition("word")
        .groupBy("word", "panel")
    )
    weights = _aggregate_per_slot(
        f"sum(if(slot = {{slot}}, bigint(rint(ln(n + 1) * {_WEIGHT_SCALE})), 0))"
    )
    is_first_panel = (
        F.row_number().over(Window.partitionBy("word").orderBy("panel")) == 1
    )
    word_weights = grouped.agg(
        weights.alias("weights"), F.sum("n").alias("uses")
    ).withColumn("leads", is_first_panel)
    words = materialize(word_weights, vocabulary=F.count_if("leads"))
    return NaiveBayesModel(words, panels, words.metrics["vocabulary"])


def predict(docs: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Return ``doc_id, predicted_label, score`` for every document, ignoring out-of-vocabulary words."""
    known_words = join_lookup(
        explode_words(docs, ["doc_id"]), model.words, ["word"], weight="uses"
    )
    # Pair each document with every panel so that classes containing none of its words are still scored.
    doc_panels = docs.selectExpr(
        "doc_id", f"explode(sequence(0, {max(model.panels.rows - 1, 0)})) AS panel"
    )
    panel_sums = (
        known_words.unionByName(doc_panels, allowMissingColumns=True)
        .groupBy("doc_id", "panel")
        .agg(
            _aggregate_per_slot("sum(weights[{slot}])").alias("evidence"),
            F.count_if("leads").alias("n_known"),
        )
        .withColumn("n_known", F.sum("n_known").over(Window.partitionBy("doc_id")))
    )
    evidence_sql = f"coalesce(evidence[slot], 0) / {_WEIGHT_SCALE}"
    score_sql = f"c.prior + {evidence_sql} - n_known * ln(c.total + {max(model.vocabulary_size, 1)})"
    class_scores_sql = f"transform(classes, (c, slot) -> struct(c.label AS predicted_label, {score_sql} AS score))"
    sort_keys_sql = (
        f"transform({class_scores_sql}, class -> struct(-class.score, class AS class))"
    )
    best = F.min(F.array_min(F.expr(sort_keys_sql))).alias("best")
    return (
        join_lookup(panel_sums, model.panels, ["panel"])
        .groupBy("doc_id")
        .agg(best)
        .select("doc_id", "best.class.*")
    )


def _index_classes(labelled: DataFrame, word_counts: DataFrame) -> Materialized:
    """Return ``label, panel, slot, prior, total``: each class's position in label order, log prior and word count."""
    class_stats = class_count(labelled).join(
        word_counts.groupBy("label").agg(F.sum("n").alias("total")), "label", "left"
    )
    ranked, totals = with_running_totals(
        class_stats, ["label"], rank=F.lit(1), docs=F.col("n")
    )
    return materialize(
        ranked.selectExpr(
            "label",
            f"(rank - 1) div {_CLASSES_PER_PANEL} AS panel",
            f"int((rank - 1) % {_CLASSES_PER_PANEL}) AS slot",
            f"ln(n / {totals['docs']}) AS prior",
            "coalesce(total, 0) AS total",
        )
    )


def _aggregate_per_slot(sql_template: str) -> Column:
    """Build an array column with one aggregate per panel slot, substituting ``{slot}`` in the template."""
    return F.expr(
        f"array({', '.join(sql_template.format(slot=slot) for slot in range(_CLASSES_PER_PANEL))})"
    )
