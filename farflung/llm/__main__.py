"""Command-line entry point for corpus reports: ``python -m farflung.llm <report> <tables> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farflung.llm import queries
from farflung.plans.checkpoints import temporary_checkpoints

_REPORTS = (
    queries.quality_verdicts,
    queries.document_languages,
    queries.toxic_documents,
    queries.personal_data,
    queries.secret_findings,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.filter_interactions,
    queries.importance_sample,
    queries.source_mixture,
    queries.document_shards,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the requested report. Invalid arguments exit with a usage message before Spark starts."""
    reports = {report.__name__: report for report in _REPORTS}
    summaries = (
        f"  {name}: {inspect.getdoc(report).splitlines()[0]}"
        for name, report in reports.items()
    )
    parser = argparse.ArgumentParser(
        prog="farflung.llm",
        description="Write one report on a corpus.",
        epilog="\n".join(["reports:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of the reports below"
    )
    parser.add_argument(
        "tables",
        help="the folder with the Parquet tables documents, benchmark, labels or pages",
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farflung {args.report}").getOrCreate()
    with temporary_checkpoints():
        reports[args.report](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
