"""Temperature mixing of sources, in built-in functions alone.

A source with the share p of all tokens gets a weight proportional to p ** exponent. The exponent 1 keeps the corpus
as it is, and 0 weighs all sources alike. Bisection finds the exponent that meets a target entropy without repeating
any source too often. Each source is then cut into blocks of documents, and its share of the token budget is filled
from one permutation of its blocks after another.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farflung.functions.keys import random_sort_key
from farflung.llm.frames import look_up, unique_column_name
from farflung.llm.tokens import WORD_PATTERN
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import null_safe_join, broadcast_if_small
from farflung.settings import DEFAULT_SEED, validate_positive

# One pass over the sources judges every midpoint that this many halvings could ask for.
_BISECTIONS_PER_PASS = 8
_BISECTION_PASSES = 3

# A permutation is summed in this many sections, so that no task sees all blocks of a large source.
_SECTION_BITS = 12

_ADDED_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixTarget:
    """What a mixture should be.

    ``entropy`` is the wanted entropy of the weights as a share of that of equal weights; a corpus that is already
    as even keeps its shares. ``max_epochs`` limits how often a source is repeated and wins over the entropy.
    ``budget`` is the size of the mixture as a multiple of the corpus's tokens.
    """

    entropy: float = 0.97
    max_epochs: float = 4.0
    budget: float = 1.25
    block_tokens: int = 1 << 16

    def __post_init__(self) -> None:
        validate_positive(block_tokens=self.block_tokens)
        if not 0 <= self.entropy <= 1:
            raise ValueError(f"entropy must lie between 0 and 1, got {self.entropy}")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                f"budget must be above 0 and at most max_epochs, got {self.budget}"
            )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """The mixture: one row for each use of a document, which also needs a column ``source``.

    The added columns are ``n_tokens`` (words between ASCII white space), ``exponent``, the source's ``weight``,
    ``epoch`` (from 0), ``block`` and ``position``. Reading blocks by position, which runs from 0 to 1, keeps the
    sources at their weights all along. A source meets its budget to within one document.

    A null source is a source of its own. Null and empty texts have no tokens and are never drawn; without tokens
    the result is empty. Rows equal in source, id and text count as one document and are drawn together. A very long
    text is drawn whole or not at all. The result depends on the seed, not on the layout of the table. An input column
    that has the name of an added one is kept, as ``_input_<name>``.
    """
    docs = docs.withColumnsRenamed(
        {name: unique_column_name(docs, f"input_{name}") for name in _ADDED_COLUMNS}
    )
    n_tokens = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    draw = random_sort_key(seed, "doc_id", "text")
    sizes = materialize(
        docs.select("source", draw.alias("draw"), n_tokens.alias("tokens")),
        "tokens > 0",
    ).df
    sources = materialize(source_budgets(sizes, target))
    blocked = null_safe_join(sizes, broadcast_if_small(sources), ["source"]).withColumn(
        "block", F.pmod("draw", "blocks")
    )
    schedule = materialize(_schedule_blocks(blocked, seed))

    drawn = unique_column_name(docs, "draw")
    worded = (
        docs.filter(F.col("text").rlike(WORD_PATTERN))
        .withColumn(drawn, draw)
        .withColumn("n_tokens", n_tokens)
    )
    weighted, source = look_up(
        worded, broadcast_if_small(sources), "inner", source=F.col("source")
    )
    block = F.pmod(drawn, F.col(source)["blocks"])
    uses, slot = look_up(
        weighted,
        broadcast_if_small(schedule),
        "inner",
        source=F.col("source"),
        block=block,
    )
    added = {name: F.col(source)[name] for name in ("exponent", "weight")}
    added |= {name: F.col(slot)[name] for name in ("epoch", "block", "position")}
    return (
        uses.filter(F.col(drawn) <= F.col(slot)["last_draw"])
        .withColumns(added)
        .drop(drawn, source, slot)
    )


def source_budgets(sizes: DataFrame, target: MixTarget) -> DataFrame:
    """For rows of ``source`` and positive ``tokens``, each source's ``weight``, ``budget``, ``epochs``, ``blocks``."""
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("supply"))
    stored = materialize(totals, tokens=F.sum("supply"))
    corpus = stored.metrics["tokens"] or 1
    shares = stored.df.withColumn("share", F.col("supply") / corpus)
    exponent, normaliser = (
        _bisect_exponent(shares, stored.rows, target) if stored.rows > 1 else (1.0, 1.0)
    )
    weight = F.pow("share", exponent) / normaliser
    budget = F.round(weight * (target.budget * corpus)).cast("long")
    return shares.select(
        "source",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        budget.alias("budget"),
        F.ceil(budget / F.col("supply")).alias("epochs"),
        F.ceil(F.col("supply") / target.block_tokens).alias("blocks"),
    )


def _bisect_exponent(
    shares: DataFrame, n_sources: int, target: MixTarget
) -> tuple[float, float]:
    """The least exponent that exceeds neither the entropy nor the repetition limit, and its sum of powers.

    Both the entropy and the repetition of the smallest source fall as the exponent grows. If none fits, it is 1.
    """
    power = F.pow("share", "exponent")
    normaliser = F.sum(F.pow("share", "exponent"))
    entropy = F.log(normaliser) - F.sum(power * F.log(power)) / normaliser
    epochs = F.max(power / F.col("share")) / normaliser * target.budget
    fits = (entropy <= target.entropy * math.log(n_sources) + 1e-12) & (
        epochs <= target.max_epochs
    )

    high, high_normaliser, width, points = 1.0, 1.0, 1.0, 1 << _BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        width /= points
        midpoints = F.transform(
            F.sequence(F.lit(1), F.lit(points)), lambda step: high - step * width
        )
        trials = shares.select("share", F.explode(midpoints).alias("exponent")).groupBy(
            "exponent"
        )
        judged = (
            trials.agg(normaliser.alias("normaliser"), fits.alias("fits"))
            .filter("fits")
            .drop("fits")
        )
        high, high_normaliser = min(
            map(tuple, judged.collect()), default=(high, high_normaliser)
        )
    # Rounding hides the order in which the powers were added up.
    return high, float(f"{high_normaliser:.12g}")


def _schedule_blocks(blocked: DataFrame, seed: int) -> DataFrame:
    """The blocks that each epoch of a source uses, with their ``position`` and the ``last_draw`` taken from them."""
    blocks = blocked.groupBy("source", "block", "budget", "epochs").agg(
        F.sum("tokens").alias("tokens")
    )
    epoch = F.explode(F.sequence(F.lit(0), F.col("epochs").cast("int") - 1))
    turns = blocks.filter("epochs > 0").withColumn("epoch", epoch)
    turns = turns.withColumn("turn", random_sort_key(seed, "source", "epoch", "block"))
    placed = (
        _with_token_offsets(turns)
        .withColumn("room", F.col("budget") - F.col("before"))
        .filter("room > 0")
    )
    middle = F.col("before") + F.least("tokens", "room") / 2
    slots = materialize(placed.withColumn("position", middle / F.col("budget"))).df
    slot = ["source", "block", "epoch", "position"]

    # The budget of a source ends inside at most one block, which gives the documents whose middle still fits.
    partial = materialize(slots.filter("room < tokens").select(*slot, "room"))
    members = null_safe_join(
        blocked.select("source", "block", "draw", "tokens"),
        broadcast_if_small(partial),
        ["source", "block"],
    )
    documents = members.groupBy(*slot, "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    filled = F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("draw"))
    fitting = documents.withColumn("middle", filled - F.col("tokens") / 2).filter(
        "middle <= room"
    )
    cut = fitting.groupBy(*slot).agg(F.max("draw").alias("last_draw"))
    return (
        slots.filter("room >= tokens")
        .select(*slot, F.lit((1 << 63) - 1).alias("last_draw"))
        .unionByName(cut)
    )


def _with_token_offsets(turns: DataFrame) -> DataFrame:
    """Add ``before``, the tokens of the same source in earlier epochs and earlier turns."""
    keys = ["source", "epoch", "section"]
    turns = turns.withColumn("section", F.shiftright("turn", 64 - _SECTION_BITS))
    earlier_sections = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("epoch", "section")
    ) - F.col("tokens")
    starts = (
        turns.groupBy(*keys)
        .agg(F.sum("tokens").alias("tokens"))
        .select(*keys, earlier_sections.alias("start"))
    )
    earlier_turns = F.sum("tokens").over(
        Window.partitionBy(*keys).orderBy("turn", "block")
    ) - F.col("tokens")
    return null_safe_join(turns, starts, keys).withColumn(
        "before", F.col("start") + earlier_turns
    )
