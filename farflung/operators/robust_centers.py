"""k-center with outliers in any dimension, using a layered coreset, with a provable lower bound on the optimal radius.

The coreset is built by successive sampling (Mettu and Plaxton, 2004). Each round samples a layer from the remaining
points and removes the points closest to it. Later layers sample more remote regions at a higher rate, so small or
sparse clusters are represented even though the coreset grows only logarithmically with the input. Its size does not
depend on the number of outliers, which may be proportional to the row count.

Each coreset point is then weighted by the number of input points nearest to it. Greedy covers of the coreset produce
candidate center sets (proposals), and one full scan selects the best. Only the coreset is collected to the driver,
where its distance matrix is built, so this is suitable for k up to a few hundred.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farflung.kernels.arrays import Points
from farflung.kernels.covering import min_radius_cover
from farflung.kernels.distances import RELATIVE_TOLERANCE, find_best_matches, squared
from farflung.kernels.selection import farthest_first, limit_duplicates
from farflung.operators.kcenter import Centers
from farflung.operators.outliers import describe_cover, measure_cover
from farflung.plans.blocks import pack, apply_block_kernel
from farflung.plans.checkpoints import materialize
from farflung.plans.chunks import Chunks, ScoredParts, Scorer
from farflung.plans.ranking import with_running_totals
from farflung.settings import DEFAULT_SEED, validate_positive

POINTS_PER_LAYER = 256

# Each layer reduces the number of remaining points by about this factor.
_SHRINK_FACTOR = 6
# One cover is proposed for each combination of outlier budget fraction and radius multiplier.
_OUTLIER_BUDGET_FRACTIONS = (1.0, 0.5, 0.25)
_RADIUS_MULTIPLIERS = (1.0, 1.25, 3.0)
# Low-order bits dropped when binning squared distances into the histograms used to compare proposals.
_IGNORED_BITS = 43
# Each block contributes up to twice its share of the required witnesses, plus this margin.
_EXTRA_WITNESSES = 8


@dataclass(frozen=True)
class LayeredCoreset:
    """Distinct points sorted by id, each weighted by the number of input points nearest to it."""

    points: Points
    weights: np.ndarray


def find_robust_centers(
    points: DataFrame,
    k: int,
    outliers: int,
    layer_points: int = POINTS_PER_LAYER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select up to ``k`` centers, leaving at most ``outliers`` points uncovered.

    Returns ``center_rank, id, vec, n_points, radius, cover_radius, n_outliers, lower_bound``. ``cover_radius`` is the
    smallest radius at which these centers cover all but ``n_outliers <= outliers`` points. ``n_points`` and ``radius``
    describe the covered points assigned to each center. No k centers, at any position, can achieve a radius below
    ``lower_bound``. All metrics hold for the full input regardless of the sample, and the result is independent of
    row order and partitioning. Empty input returns no rows.

    Increasing ``layer_points`` gives more candidate centers; the layer size is at least ``2 * k``.
    """
    validate_positive(k=k, layer_points=layer_points)
    if outliers < 0:
        raise ValueError(f"outliers must not be negative, got {outliers}")
    points = points.select("id", "vec")
    chunks, centers = Chunks.of(points), Centers()
    if chunks.rows:
        coreset = build_layered_coreset(chunks, max(layer_points, 2 * k), seed)
        centers = Centers.of(
            _select_best_proposal(
                chunks, _propose_centers(coreset, k, outliers), outliers
            )
        )
    cover = describe_cover(
        centers, *measure_cover(points, centers, chunks.rows, outliers)
    )
    return cover.withColumn(
        "lower_bound", F.lit(radius_lower_bound(points, k, outliers))
    )


def build_layered_coreset(
    chunks: Chunks, layer_points: int = POINTS_PER_LAYER, seed: int = DEFAULT_SEED
) -> LayeredCoreset:
    """Build the weighted coreset of a non-empty input. The first layer dominates the total cost."""
    remaining, selected = chunks, chunks.first
    for depth in count():
        sample, _ = remaining.best(_make_random_scorer(seed, depth), 2 * layer_points)
        if len(sample) == remaining.rows:
            selected += sample
            break
        layer = sample[:layer_points]
        holdout = sample[layer_points:]
        sq_radius = np.quantile(
            find_best_matches(holdout, layer)[1], 1 - 1 / _SHRINK_FACTOR, method="lower"
        )
        selected, remaining = selected + layer, remaining.rescored(
            _make_uncovered_scorer(layer, sq_radius)
        )
        if not remaining.rows:
            break
    selected = selected[np.argsort(selected.ids)]
    selected = selected[limit_duplicates(selected.coords, 1)]
    weights = chunks.total(
        lambda part: np.bincount(
            find_best_matches(part, selected)[0], minlength=len(selected)
        ),
        (len(selected),),
    )
    return LayeredCoreset(selected, weights)


def radius_lower_bound(points: DataFrame, k: int, outliers: int) -> float:
    """Return a lower bound on the radius at which ``k`` balls can cover all but ``outliers`` points.

    Runs a farthest-first traversal on each block. Points selected at a distance of at least d are pairwise at least d
    apart, so a ball of radius below d / 2 contains at most one, and all but k of them stay uncovered. Blocks are
    disjoint, so the counts of these witnesses can be summed. The bound is half the largest d at which the total
    exceeds ``outliers``.
    """

    def compute_witness_gaps(members: Points, n_blocks: int) -> list[float]:
        depth = min(k + 2 * (outliers + 1) // n_blocks + _EXTRA_WITNESSES, len(members))
        traversal = farthest_first(members, np.full(len(members), np.inf))
        return [min(gap, np.finfo(float).max) for _, gap in islice(traversal, k, depth)]

    gaps = apply_block_kernel(
        compute_witness_gaps, "array<double>", "members", "n_blocks"
    )
    gaps_df = (
        pack(points.select("id", "vec"), [])
        .df.select(gaps.alias("gaps"))
        .select(F.explode("gaps").alias("gap"))
    )
    gap_counts = materialize(gaps_df.groupBy("gap").count()).df
    cumulative_counts, _ = with_running_totals(
        gap_counts, [F.desc("gap")], witnesses=F.col("count")
    )
    max_gap = (
        cumulative_counts.where(F.col("witnesses") > outliers)
        .agg(F.max("gap"))
        .first()[0]
    )
    return math.sqrt(max_gap or 0.0) / 2 * (1 - RELATIVE_TOLERANCE)


def _make_random_scorer(seed: int, depth: int) -> Scorer:
    salt = np.random.SeedSequence([seed % 2**64, depth]).generate_state(1, np.uint64)
    return lambda part, _: pd.util.hash_array(part.ids.view(np.uint64) ^ salt) + 1.0


def _make_uncovered_scorer(layer: Points, sq_radius: float) -> Scorer:
    return lambda part, _: (find_best_matches(part, layer)[1] > sq_radius).astype(float)


def _propose_centers(coreset: LayeredCoreset, k: int, outliers: int) -> list[Points]:
    sq_dists = squared(coreset.points.coords[:, None], coreset.points.coords)
    param_grid = product(_OUTLIER_BUDGET_FRACTIONS, _RADIUS_MULTIPLIERS)
    covers = {
        tuple(
            min_radius_cover(
                sq_dists, coreset.weights, k, fraction * outliers, multiplier
            )
        )
        for fraction, multiplier in param_grid
    }
    return [coreset.points[list(center_indices)] for center_indices in sorted(covers)]


def _select_best_proposal(
    chunks: Chunks, proposals: list[Points], outliers: int
) -> Points:
    """Return the first proposal with the smallest cover radius, excluding outliers, to a precision of about 0.1%."""

    def compute_histograms(parts: ScoredParts) -> Iterator[dict]:
        for part, _ in parts:
            for proposal_idx, centers in enumerate(proposals):
                _, sq_dists = find_best_matches(part, centers)
                bins, counts = np.unique(
                    sq_dists.view(np.int64) >> _IGNORED_BITS, return_counts=True
                )
                yield {
                    "proposal": np.full(len(bins), proposal_idx),
                    "bin": bins,
                    "n": counts,
                }

    partial_counts = chunks.scan(compute_histograms, "proposal long, bin long, n long")
    bin_counts = partial_counts.groupBy("proposal", "bin").agg(F.sum("n").alias("n"))
    n_uncovered = F.sum("n").over(
        Window.partitionBy("proposal").orderBy(F.desc("bin"))
    ) - F.col("n")
    feasible_bins = bin_counts.withColumn("beyond", n_uncovered).where(
        F.col("beyond") <= outliers
    )
    return proposals[feasible_bins.orderBy("bin", "proposal").first()["proposal"]]
