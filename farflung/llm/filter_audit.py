"""Audit filter interactions: what each filter removes in every ordering, and its Shapley value.

A coalition is a set of filters, and its value is the number of documents that fail any of them. Documents are grouped
by the filters they fail, and the group counts are aggregated into the value of every coalition. Each step of an
ordering is then the difference between two coalition values. Shapley values are computed as the additive fit that
minimizes the kernel-weighted squared error over all coalitions, constrained to sum to the value of the full set
(Charnes et al., 1988; Lundberg and Lee, 2017). The normal equations use rational arithmetic, so all results are exact.
"""

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.llm.frames import eval_once
from farflung.plans.checkpoints import checkpointed
from farflung.plans.joins import join_lookup

# Auditing n filters produces n * n! rows per part.
MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: array<string>, step: int, filter: int, before: int, own: int>>"


def text_filters(text: Column | str = "text") -> Column:
    """Return a struct of flags showing which of four common quality filters a text fails. Null is treated as empty.

    A text is ``short`` if it has fewer than 100 words, ``repetitive`` if under 80% of its words are distinct,
    ``shouting`` if over 10% of its characters are A to Z, and ``marked_up`` if it contains any of ``#$%&*|``. Words are
    split on ASCII whitespace and compared without normalization. A value exactly at a threshold passes.
    """
    text = F.coalesce(text, F.lit(""))
    n_uppercase = F.octet_length(F.regexp_replace(text, "[^A-Z]++", "")).cast("long")

    def build_flags(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        n_distinct = F.size(F.array_distinct(words)).cast("long")
        return F.struct(
            (n_words < 100).alias("short"),
            (100 * n_distinct < 80 * n_words).alias("repetitive"),
            (10 * n_uppercase > F.length(text)).alias("shouting"),
            text.rlike("[#$%&*|]").alias("marked_up"),
        )

    return eval_once(
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        build_flags,
    )


def flag_documents(
    docs_df: DataFrame, labels_df: DataFrame, filters: Column, part_col: str = "lang"
) -> DataFrame:
    """Return ``doc_id, part``, the fields of the ``filters`` struct, ``copy``, ``good`` and ``toxic`` per document.

    A document is a ``copy`` if a document with a smaller ID, in any part, has the same text; null text is treated as
    empty. It is ``good`` or ``toxic`` if any of its rows in ``labels_df`` (``doc_id, quality, toxic``) has a 1 in the
    corresponding column. A null part becomes the empty string.

    Duplicate rows are all retained and are not flagged as copies of each other. A null ID is neither smaller nor larger
    than any other and matches no label. Other columns are ignored. Texts are read once, in full, and only their digests
    are shuffled.
    """
    digest = F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    hashed_df = checkpointed(
        docs_df.select(
            "doc_id", part.alias("part"), digest.alias("digest"), filters.alias("fails")
        )
    ).df
    digests_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined_df = join_lookup(
        hashed_df,
        checkpointed(digests_df.filter("copies > 1")),
        ["digest"],
        "left",
        weight="copies",
    )

    label_aggs = F.max(F.col("quality") == 1).alias("good"), F.max(
        F.col("toxic") == 1
    ).alias("toxic")
    positives_df = (
        labels_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*label_aggs)
        .filter("good OR toxic")
    )
    labelled_df = join_lookup(joined_df, checkpointed(positives_df), ["doc_id"], "left")
    flags_df = labelled_df.selectExpr(
        "doc_id", "part", "fails.*", "doc_id > first_id AS copy", "good", "toxic"
    )
    return flags_df.fillna(False)


def audit_filter_orders(
    flags_df: DataFrame,
    filters: Mapping[str, str],
    label_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return removal counts per ``part``, ``filter_order`` (a list of filter names) and 1-based ``step``.

    ``filters`` maps each filter name to a boolean column that is true when a document fails it; null passes. The
    ``filter`` column names the filter applied at that step, and the counts cover the documents in the part:

    - ``kept``: remaining after this step;
    - ``removed``: removed by this step;
    - ``redundant``: failing this filter, but already removed by an earlier step;
    - ``unique_fails``: failing only this filter;
    - ``<label>_lost``: removed by this step and true in the corresponding column of ``label_cols``;
    - ``shapley``: the filter's ``removed`` summed over all orderings, i.e. its Shapley value times their count.

    Zero counts are included, and empty input returns no rows. If ``weight`` names an integer column, such as a word
    count, each document is weighted by it, with null treated as 0. This is useful because removing many short
    documents may cost a corpus less than removing a few long ones.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"between 1 and {MAX_FILTERS} filters can be audited, got {len(filters)}"
        )
    full_mask = (1 << len(filters)) - 1
    prior_mask = F.col("before")
    filter_mask = F.col("own")

    def marginal_gain(values_col: str, coalition: Column) -> Column:
        return F.get(values_col, coalition + filter_mask) - F.get(values_col, coalition)

    def sum_weighted_removals(coefficients: np.ndarray) -> Column:
        terms = F.zip_with(
            "removals",
            F.lit(coefficients),
            lambda value, coefficient: value * coefficient,
        )
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x)

    scaled_coefficients = (
        shapley_coefficients(len(filters)) * math.factorial(len(filters))
    ).astype(np.int64)
    removals_df = coalition_removals(
        flags_df, list(filters.values()), label_cols, weight
    )
    shapley_df = removals_df.withColumn(
        "shares", F.array(*map(sum_weighted_removals, scaled_coefficients))
    )
    return shapley_df.select(
        "*",
        F.inline(
            F.from_json(
                F.lit(json.dumps(_enumerate_steps(list(filters)))), _STEPS_SCHEMA
            )
        ),
    ).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.get("removals", prior_mask + filter_mask)).alias(
            "kept"
        ),
        marginal_gain("removals", prior_mask).alias("removed"),
        (F.get("removals", filter_mask) - marginal_gain("removals", prior_mask)).alias(
            "redundant"
        ),
        marginal_gain("removals", full_mask - filter_mask).alias("unique_fails"),
        *(
            marginal_gain(f"{label}_removals", prior_mask).alias(f"{label}_lost")
            for label in label_cols
        ),
        F.get("shares", "filter").alias("shapley"),
        F.element_at("filter_order", F.col("step")).alias("filter"),
    )


def cheapest_orders(steps_df: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return ``part, filter_order, cost, worst_cost`` for the lowest-cost filter ordering of each part.

    ``steps_df`` is the output of :func:`audit_filter_orders`. All orderings keep the same documents, but each filter
    only processes those that passed the earlier ones. ``costs`` maps each filter to its integer cost per document, in
    any unit; missing filters cost 0. Ties are broken lexicographically by filter names.
    """
    unit_cost = sum(
        (
            F.when(F.col("filter") == name, cost).otherwise(0)
            for name, cost in costs.items()
        ),
        F.lit(0),
    )
    costs_df = steps_df.groupBy("part", "filter_order").agg(
        F.sum(unit_cost * F.expr("kept + removed")).alias("cost")
    )
    min_max_df = costs_df.groupBy("part").agg(
        F.min(F.struct("cost", "filter_order")).alias("best"), F.max("cost")
    )
    return min_max_df.select(
        "part", "best.filter_order", "best.cost", F.col("max(cost)").alias("worst_cost")
    )


def pair_overlaps(
    flags_df: DataFrame, filters: Mapping[str, str], weight: str | None = None
) -> DataFrame:
    """Return ``part, first, second, both, only_both, either`` for each ``part`` and each pair of ``filters``.

    Arguments are as in :func:`audit_filter_orders`. The counts are of documents that fail both filters, both and no
    other, and at least one of the two. Documents in ``only_both`` are not in any filter's ``unique_fails``, so each
    filter looks redundant on its own, but dropping both would let those documents through.
    """
    if not 2 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"between 2 and {MAX_FILTERS} filters can be paired, got {len(filters)}"
        )
    names = list(filters)
    full_mask = (1 << len(filters)) - 1
    removals = F.col("removals")

    def compute_overlap(first: int, second: int) -> Column:
        a, b = 1 << first, 1 << second
        others = full_mask - a - b
        return F.struct(
            F.lit(names[first]).alias("first"),
            F.lit(names[second]).alias("second"),
            (removals[a] + removals[b] - removals[a + b]).alias("both"),
            (
                removals[others + a]
                + removals[others + b]
                - removals[full_mask]
                - removals[others]
            ).alias("only_both"),
            removals[a + b].alias("either"),
        )

    pairs = F.array(
        *(compute_overlap(*pair) for pair in combinations(range(len(names)), 2))
    )
    return coalition_removals(flags_df, list(filters.values()), weight=weight).select(
        "part", F.inline(pairs)
    )


def coalition_removals(
    flags_df: DataFrame,
    filter_cols: Sequence[str],
    label_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each ``part`` with its ``documents`` count and per-coalition ``removals`` and ``<label>_removals`` arrays.

    The arrays are indexed by coalition bitmask, where bit i is set if filter i is a member. Each document counts once
    unless a ``weight`` column is given.
    """

    def weighted_count(condition: Column) -> Column:
        if weight is None:
            return F.count_if(condition)
        return F.sum(
            F.coalesce(F.when(condition, F.col(weight).cast("long")), F.lit(0))
        )

    failed_mask = sum(
        F.when(F.col(name), 1 << bit).otherwise(0)
        for bit, name in enumerate(filter_cols)
    )
    counts = {"removals": weighted_count(F.lit(True))} | {
        f"{label}_removals": weighted_count(F.col(label)) for label in label_cols
    }
    patterns_df = flags_df.groupBy("part", failed_mask.alias("failed")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    coalition = F.explode(F.sequence(F.lit(0), F.lit((1 << len(filter_cols)) - 1)))
    removal_aggs = (
        F.sum(
            F.when(F.expr("failed & coalition != 0"), F.col(name)).otherwise(0)
        ).alias(name)
        for name in counts
    )
    by_coalition = patterns_df.withColumn("coalition", coalition).groupBy(
        "part", "coalition"
    )
    by_part = by_coalition.agg(
        F.sum("removals").alias("documents"), *removal_aggs
    ).groupBy("part", "documents")
    collected_df = by_part.agg(
        F.sort_array(F.collect_list(F.struct("coalition", *counts))).alias("values")
    )
    return collected_df.select(
        "part", "documents", *(F.col("values")[name].alias(name) for name in counts)
    )


def shapley_coefficients(n: int) -> np.ndarray:
    """Return the (filters, coalitions) matrix of fractions that maps coalition values to Shapley values.

    The equations are the same for every part, so they are solved once, with one right-hand side per coalition.
    The last unknown is the Lagrange multiplier for the constraint that the Shapley values sum to the total.
    """
    members = np.array(
        [[coalition >> bit & 1 for coalition in range(1 << n)] for bit in range(n)],
        object,
    )
    kernel = [
        Fraction(n - 1, math.comb(n, size) * size * (n - size)) if 0 < size < n else 0
        for size in sum(members)
    ]
    lhs = np.zeros((n + 1, n + 1), object)
    rhs = np.zeros((n + 1, 1 << n), object)
    lhs[:n, :n], rhs[:n] = members * kernel @ members.T, members * kernel
    lhs[:n, n] = lhs[n, :n] = rhs[n, -1] = 1
    return _solve_linear_system(lhs, rhs)[:n]


def _solve_linear_system(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matrix @ x = rhs`` exactly using Gauss-Jordan elimination over fractions."""
    augmented = np.hstack([matrix, rhs]) * Fraction(1)
    for column in range(len(augmented)):
        pivot = column + np.flatnonzero(augmented[column:, column])[0]
        augmented[[column, pivot]] = augmented[[pivot, column]]
        normalized_row = augmented[column] / augmented[column, column]
        augmented -= np.outer(augmented[:, column], normalized_row)
        augmented[column] = normalized_row
    return augmented[:, len(augmented) :]


def _enumerate_steps(names: list[str]) -> list[dict]:
    """List every step of every ordering, with bitmasks for the earlier filters (``before``) and its own (``own``)."""
    return [
        {
            "filter_order": [names[bit] for bit in order],
            "step": position + 1,
            "filter": order[position],
            "before": sum(1 << bit for bit in order[:position]),
            "own": 1 << order[position],
        }
        for order in permutations(range(len(names)))
        for position in range(len(names))
    ]
