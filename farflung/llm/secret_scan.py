"""Secret scanning by ownership, in built-in functions alone.

Patterns propose candidates. Their hashes are then counted over the whole corpus by distinct repositories and owners:
a value that many owners hold is an example copied from documentation, while a random-looking value that one owner
holds is probably a live credential. Only hashes of the values are shuffled, stored or returned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farflung.llm.frames import eval_once
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import broadcast_if_small


class Detector(NamedTuple):
    """A pattern whose group ``value`` is the secret, if it has ``min_length`` characters.

    Matches of a ``certain`` detector are always reported, those of the others only if they are judged live.
    """

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1
    certain: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)@",
        value=1,
        min_length=8,
        certain=False,
    ),
    # A long run that mixes digits with both cases of letters, as the tokens of most services do.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{28})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]++",
        certain=False,
    ),
)

# Parts of values that people write where a real one belongs.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|redacted|xxxx|123456|abcdef"
_MIN_RANDOM_LENGTH = 8
_MIN_CLASS_CHANGE_RATIO = 0.15


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    example_owners: int = 3,
) -> DataFrame:
    """One row for each input row: ``doc_id`` and its ``findings``, by start and then in the order of the detectors.

    A finding has ``start`` and ``end`` (code points of the whole match, end exclusive), ``kind``, ``secret_sha256``,
    ``n_repositories``, ``n_owners`` and a ``verdict``:

    * ``example``: ``example_owners`` owners or more hold the value;
    * ``weak``: it is short, word-like or a placeholder;
    * ``live``: it looks random and has a single owner, in however many repositories;
    * ``shared``: it looks random and has a few owners.

    Matches of one detector are leftmost and do not overlap. An uncertain match is left out if it lies within an
    earlier finding. Null and empty texts have no findings, and an empty table gives no rows. All null owners count
    as one, as do the null repositories of an owner. Repeated rows get equal results and add nothing to the counts.
    Other columns are ignored. Work is linear in the length of a text.
    """
    holders = docs.select("doc_id", "text", owner, repository).toDF(
        "doc_id", "text", "owner", "repository"
    )
    scanned = holders.withColumn(
        "matches", F.concat(*map(_find_matches, range(len(DETECTORS))))
    ).drop("text")
    rows = materialize(scanned.withColumn("row", F.monotonically_increasing_id())).df
    matches = rows.select("row", "owner", "repository", F.inline("matches"))

    ownership = materialize(_count_repos_and_owners(matches.filter("long_enough")))
    within_detector = Window.partitionBy("row", "detector").orderBy("number")
    located = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(within_detector)
    )
    candidates = located.withColumn("start", F.col("end") - F.col("length")).filter(
        "long_enough"
    )
    verdict = (
        F.when(F.col("n_owners") >= example_owners, "example")
        .when(~F.col("looks_random"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    judged = candidates.join(broadcast_if_small(ownership), "secret_sha256").withColumn(
        "verdict", verdict
    )
    listed = rows.select("row", "doc_id").join(
        _aggregate_findings(judged), "row", "left"
    )
    return listed.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def _find_matches(index: int) -> Column:
    """The matches of one detector in order, each with the ``gap`` since the previous one."""
    detector, text = DETECTORS[index], F.col("text")
    pattern = F.lit(detector.pattern)

    def describe(parts: Column) -> Column:
        def one(value: Column, number: Column) -> Column:
            return F.struct(
                F.lit(index).alias("detector"),
                number.alias("number"),
                F.length(parts["gaps"][number]).alias("gap"),
                F.length(parts["wholes"][number]).alias("length"),
                (F.length(value) >= detector.min_length).alias("long_enough"),
                _looks_random(value).alias("looks_random"),
                F.sha2(value, 256).alias("secret_sha256"),
            )

        return F.transform(F.regexp_extract_all(text, pattern, detector.value), one)

    pieces = F.struct(
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("wholes"),
    )
    return F.when(text.rlike(detector.pattern), eval_once(pieces, describe)).otherwise(
        F.array()
    )


def _looks_random(value: Column) -> Column:
    """Generated values keep changing between digits, small letters and capitals; words and numbers do not."""
    changes = F.regexp_count(
        value, F.lit(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
    )
    varied = changes >= _MIN_CLASS_CHANGE_RATIO * F.length(value)
    return (
        (F.length(value) >= _MIN_RANDOM_LENGTH)
        & (varied | value.startswith("AKIA"))
        & ~value.rlike(_PLACEHOLDER)
    )


def _count_repos_and_owners(matches: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value. Every step aggregates partially, so no value is hot."""
    repositories = matches.select("secret_sha256", "owner", "repository").distinct()
    owners = repositories.groupBy("secret_sha256", "owner").agg(
        F.count("*").alias("held")
    )
    return owners.groupBy("secret_sha256").agg(
        F.sum("held").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _aggregate_findings(judged: DataFrame) -> DataFrame:
    """The reported matches of each row as one ordered array."""
    certain = F.lit([detector.certain for detector in DETECTORS])[F.col("detector")]
    kind = F.lit([detector.kind for detector in DETECTORS])[F.col("detector")]
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    proposed = judged.filter(certain | (F.col("verdict") == "live")).withColumn(
        "reached", F.max("end").over(earlier)
    )
    reported = proposed.filter(
        certain | (F.col("end") > F.coalesce("reached", F.lit(0)))
    )
    finding = F.struct(
        "start",
        "end",
        kind.alias("kind"),
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding.alias("finding")))
    )
    return reported.groupBy("row").agg(ordered["finding"].alias("findings"))
