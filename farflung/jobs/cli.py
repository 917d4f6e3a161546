"""Command-line interface: ``python -m farflung <command> ...``, or the same arguments through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farflung.incremental.classes import current_labels, delete_records, upsert_labels
from farflung.incremental.index import add_to_index, search_index
from farflung.incremental.loads import apply_loads
from farflung.incremental.points import merge_daily_coresets, merge_delegates
from farflung.incremental.words import merge_word_counts
from farflung.jobs import (
    certificates,
    class_count,
    clustering,
    delegates,
    density,
    diameter,
    diversity,
    isolation,
    thinning,
    word_stats,
)
from farflung.jobs.report import Stopwatch
from farflung.operators import classes, distance_join, search, words
from farflung.operators.coresets import Quota
from farflung.operators.points import as_points
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.queries.catalog import discover_reports
from farflung.settings import DEFAULT_SEED
from farflung.sources import ingest
from farflung.sources.store import Store
from farflung.sources.text_files import MalformedLineError
from farflung.streaming import counts, points
from farflung.streaming.runner import Feed

_PATH_HELP = "a text file, a folder or a file pattern"
_TARGET_HELP = "folder of the stored tables"
_STRICT_HELP = "fail on a malformed line instead of leaving it out"
_RADIUS_HELP = "distance up to which two points are neighbours"
_DIM_HELP = "number of coordinates of a valid vec"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report. Invalid arguments exit with a usage message before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="farflung", description="Summaries of text, labelled records and points."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    configure_fns = (
        _word_stats,
        _class_count,
        _diameter,
        _diversity,
        _delegates,
        _certify,
        _cluster,
        _thin,
        _space,
    )
    for configure in (
        *configure_fns,
        _density,
        _isolate,
        _pairs,
        _ingest,
        _merge,
        _forget,
        _search,
        _stream,
        _report,
    ):
        command = subparsers.add_parser(
            configure.__name__.strip("_").replace("_", "-"),
            help=configure.__doc__,
            description=configure.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=configure(command))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farflung {args.command}").getOrCreate()
    try:
        for line in args.run(spark, args):
            print(line)
    except MalformedLineError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _word_stats(command: argparse.ArgumentParser) -> Callable:
    """Count the documents and distinct words in text files, and compute the average word length."""
    command.add_argument(
        "K",
        type=_positive,
        help="number of partitions or random keys; the direct mode uses neither",
    )
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument("--mode", choices=words.COUNTING_MODES, default="direct")
    return lambda spark, args: word_stats.run(
        spark, args.path, args.K, args.mode
    ).lines()


def _class_count(command: argparse.ArgumentParser) -> Callable:
    """Count the classes of '<id> <class>' lines, and find the most frequent class and the largest partition."""
    command.add_argument("K", type=_positive, help="number of partitions and buckets")
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument("--mode", choices=classes.COUNTING_MODES, default="partitions")
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    return lambda spark, args: class_count.run(
        spark, args.path, args.K, args.mode, args.strict
    ).lines()


def _diameter(command: argparse.ArgumentParser) -> Callable:
    """Compare the exact diameter of 'x1,x2,...' lines with a sampled and a k-center estimate."""
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument(
        "k", type=_positive, help="number of sampled points and of centers"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    return lambda spark, args: diameter.run(
        spark, args.path, args.k, args.seed, args.strict
    ).lines()


def _diversity(command: argparse.ArgumentParser) -> Callable:
    """Select k diverse points from 'x1,x2,...' lines using a coreset, and compute their average distance."""
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument("k", type=_positive, help="number of points to pick")
    command.add_argument("L", type=_positive, help="number of buckets")
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    stopwatch = Stopwatch()
    return lambda spark, args: diversity.run(
        spark, args.path, args.k, args.L, args.strict, stopwatch
    ).lines()


def _delegates(command: argparse.ArgumentParser) -> Callable:
    """Store a coreset with k delegates per center, which preserves clusters of outliers, and k diverse points."""
    _add_point_table_args(command)
    command.add_argument("k", type=_positive, help="number of points to pick")
    command.add_argument("L", type=_positive, help="number of buckets")
    command.add_argument(
        "--centers",
        type=_positive,
        help="number of centers in a bucket, if more than k",
    )
    command.add_argument("--dim", type=_positive, required=True, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        df = spark.read.parquet(args.table)
        return delegates.run(
            df, args.target, args.k, args.L, args.dim, args.centers
        ).lines()

    return run


def _certify(command: argparse.ArgumentParser) -> Callable:
    """Store k diverse points per table or group, with an upper bound on the average distance of any k points."""
    _add_point_table_args(command)
    command.add_argument("k", type=_positive, help="number of points to pick")
    command.add_argument(
        "--by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns that name a point's group",
    )
    command.add_argument(
        "--classes",
        metavar="COLUMN",
        help="column whose values may each fill only a quota of picks",
    )
    command.add_argument(
        "--quota",
        type=_positive,
        default=1,
        help="number of picks that may share a class",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        df = spark.read.parquet(args.table)
        quota = Quota(args.classes, args.quota) if args.classes else None
        return certificates.run(
            df, args.target, args.k, args.dim, args.by, quota
        ).lines()

    return run


def _cluster(command: argparse.ArgumentParser) -> Callable:
    """Store k farthest-first centers and each point's membership, going on from an earlier run."""
    _add_point_table_args(command)
    command.add_argument("k", type=_positive, help="number of centers")
    command.add_argument("--dim", type=_positive, required=True, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        return clustering.run(
            spark.read.parquet(args.table), args.target, args.k, args.dim
        ).lines()

    return run


def _thin(command: argparse.ArgumentParser) -> Callable:
    """Downsample a point table to centers that cover all its points, and store each point's nearest center."""
    _add_point_table_args(command)
    command.add_argument(
        "share",
        type=Fraction,
        help="share of the points to keep at most, such as 0.01 or 1/500",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        return thinning.run(
            spark.read.parquet(args.table), args.target, args.dim, args.share
        ).lines()

    return run


def _space(command: argparse.ArgumentParser) -> Callable:
    """Store centers more than a radius apart that cover all points within it, and each point's nearest center."""
    _add_point_table_args(command)
    command.add_argument(
        "radius",
        type=float,
        help="distance within which a kept point stands for another",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)
    command.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="decides which of close points is kept",
    )

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        df = spark.read.parquet(args.table)
        return thinning.run_by_radius(
            df, args.target, args.dim, args.radius, args.seed
        ).lines()

    return run


def _density(command: argparse.ArgumentParser) -> Callable:
    """Store the density-based clusters of a point table, their sizes and diameters, and each point's membership."""
    _add_point_table_args(command)
    command.add_argument("radius", type=float, help=_RADIUS_HELP)
    command.add_argument(
        "neighbors",
        type=_positive,
        help="number of neighbours that a core point must have",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        df = spark.read.parquet(args.table)
        return density.run(
            df, args.target, args.dim, args.radius, args.neighbors
        ).lines()

    return run


def _isolate(command: argparse.ArgumentParser) -> Callable:
    """Quarantine the isolated points of a table, then store the remaining points and compute their diameter."""
    _add_point_table_args(command)
    command.add_argument("radius", type=float, help=_RADIUS_HELP)
    command.add_argument(
        "neighbors",
        type=_positive,
        help="number of neighbours that a kept point must have",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        df = spark.read.parquet(args.table)
        return isolation.run(
            df, args.target, args.dim, args.radius, args.neighbors
        ).lines()

    return run


def _pairs(command: argparse.ArgumentParser) -> Callable:
    """Write the pairs of distinct points within a radius, and pair each duplicate with its first occurrence."""
    command.add_argument("table", help="a Parquet table with point_id and vec")
    command.add_argument("output", help="a new folder for the result, as Parquet")
    command.add_argument("radius", type=float, help=_RADIUS_HELP)
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        points_df = as_points(spark.read.parquet(args.table), "point_id", args.dim)
        with temporary_checkpoints():
            distance_join.find_close_pairs(points_df, args.radius).write.parquet(
                args.output
            )
        return _stored(spark.read.parquet(args.output), args.output)

    return run


def _ingest(command: argparse.ArgumentParser) -> Callable:
    """Load text files into a stored table of numbered lines, quarantining malformed lines."""
    command.add_argument("kind", choices=["documents", "records", "points"])
    command.add_argument("path", help=_PATH_HELP)
    command.add_argument("target", help=_TARGET_HELP)
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        ingest_fn = {
            "documents": ingest.ingest_documents,
            "records": partial(ingest.ingest_records, strict=args.strict),
            "points": partial(ingest.ingest_points, strict=args.strict),
        }[args.kind]
        return _stored(ingest_fn(spark, args.path, args.target), args.target)

    return run


def _merge(command: argparse.ArgumentParser) -> Callable:
    """Merge a table's pending loads into the stored results."""
    command.add_argument(
        "kind",
        choices=["word-counts", "labels", "daily-coresets", "delegates", "index"],
    )
    command.add_argument(
        "table", help="a Parquet table of documents, records or points, with load_no"
    )
    command.add_argument("target", help=_TARGET_HELP)
    command.add_argument(
        "--k",
        type=_positive,
        default=12,
        help="number of a date's centers, picks or neighbours",
    )
    command.add_argument(
        "--buckets",
        type=_positive,
        default=8,
        help="number of buckets of a load's delegates",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        merge_fn = {
            "word-counts": merge_word_counts,
            "labels": upsert_labels,
            "daily-coresets": partial(merge_daily_coresets, k=args.k, dim=args.dim),
            "delegates": partial(
                merge_delegates, k=args.k, buckets=args.buckets, dim=args.dim
            ),
            "index": partial(add_to_index, dim=args.dim, max_neighbors=args.k),
        }[args.kind]
        store = apply_loads(spark.read.parquet(args.table), args.target, merge_fn)
        return [f"Loads applied so far: {store.notes.get('loads', [])}"]

    return run


def _forget(command: argparse.ArgumentParser) -> Callable:
    """Delete records from the current labels and class counts stored by 'merge labels'."""
    command.add_argument("table", help="a Parquet table with record_id")
    command.add_argument("target", help=_TARGET_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        store = Store(spark, args.target)
        with temporary_checkpoints():
            delete_records(store, spark.read.parquet(args.table))
        store.commit()
        return _stored(current_labels(store), args.target)

    return run


def _search(command: argparse.ArgumentParser) -> Callable:
    """Write the k nearest neighbours in a stored index for each point of a table."""
    command.add_argument("index", help="folder that 'merge index' has filled")
    command.add_argument("table", help="a Parquet table with point_id and vec")
    command.add_argument("output", help="a new folder for the result, as Parquet")
    command.add_argument("k", type=_positive, help="number of neighbours")
    command.add_argument(
        "--recall",
        type=float,
        default=search.TARGET_RECALL,
        help="share of true neighbours; 1 is exact",
    )
    command.add_argument(
        "--others-only",
        action="store_true",
        help="skip the stored point that has a query's id",
    )
    command.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        queries = as_points(spark.read.parquet(args.table), "point_id", args.dim)
        neighbors = search_index(
            Store(spark, args.index), queries, args.k, args.recall, args.others_only
        )
        neighbors.withColumnRenamed("id", "point_id").write.parquet(args.output)
        return _stored(spark.read.parquet(args.output), args.output)

    return run


def _stream(command: argparse.ArgumentParser) -> Callable:
    """Incrementally update stored results as files arrive in a folder."""
    stream_options = argparse.ArgumentParser(add_help=False)
    point_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument("source", help="folder in which the files arrive")
    stream_options.add_argument("target", help=_TARGET_HELP)
    stream_options.add_argument("--files-per-batch", type=_positive)
    stream_options.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop after the files now present",
    )
    point_options.add_argument("--dim", type=_positive, default=2, help=_DIM_HELP)

    subparsers = command.add_subparsers(dest="kind", required=True)
    point_parents = [stream_options, point_options]
    for kind in ("word-count", "class-count", "hourly-top-class"):
        subparsers.add_parser(kind, parents=[stream_options])
    subparsers.add_parser("assign", parents=point_parents).add_argument(
        "centers", help="a Parquet table with id and vec"
    )
    subparsers.add_parser("diameter", parents=point_parents).add_argument(
        "days", type=_positive, help="length of a window"
    )
    subparsers.add_parser("k-center", parents=point_parents).add_argument(
        "k", type=_positive, help="number of centers"
    )
    subparsers.add_parser("diversity", parents=point_parents).add_argument(
        "k", type=_positive, help="number of points to pick"
    )

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        config = Feed(args.source, args.target, args.files_per_batch, args.interval)
        return _stored(_run_stream(spark, config, args), args.target)

    return run


def _run_stream(
    spark: SparkSession, config: Feed, args: argparse.Namespace
) -> DataFrame:
    match args.kind:
        case "word-count":
            return counts.stream_word_count(spark, config)
        case "class-count":
            return counts.stream_class_count(spark, config)
        case "hourly-top-class":
            return counts.stream_hourly_top_class(spark, config)
        case "assign":
            centers = as_points(spark.read.parquet(args.centers), "id", args.dim)
            return points.stream_assign_to_centers(spark, config, centers, args.dim)
        case "diameter":
            return points.stream_sliding_diameter(spark, config, args.days, args.dim)
        case "k-center":
            return points.stream_k_center(spark, config, args.k, args.dim)
        case _:
            return points.stream_diverse_subset(spark, config, args.k, args.dim)


def _report(command: argparse.ArgumentParser) -> Callable:
    """Write a built-in report over the tables in a data folder."""
    reports = discover_reports()
    command.epilog = "reports:\n" + "\n".join(
        f"  {name}: {inspect.getdoc(reports[name])}" for name in reports
    )
    command.add_argument(
        "name", choices=reports, metavar="name", help="one of the reports below"
    )
    command.add_argument("folder", help="folder of the Parquet tables")
    command.add_argument("output", help="a new folder for the result, as Parquet")

    def run(spark: SparkSession, args: argparse.Namespace) -> Iterable[str]:
        reports[args.name](spark, args.folder).write.parquet(args.output)
        return _stored(spark.read.parquet(args.output), args.output)

    return run


def _add_point_table_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("table", help="a Parquet table with point_id and vec")
    command.add_argument("target", help=_TARGET_HELP)


def _stored(df: DataFrame, path: str) -> list[str]:
    return [f"Rows stored under {path}: {df.count()}"]


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 1, got {text!r}"
        )
    return int(text)
