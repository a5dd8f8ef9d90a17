"""Write a corpus report as Parquet. Also the entry point for ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.errors import ShelfrankError
from shelfrank.llm import queries
from shelfrank.sources.sinks import write_table

REPORTS = (
    queries.repeated_substrings,
    queries.secret_findings,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.token_shards,
    queries.document_languages,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfrank.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        description = inspect.getdoc(report)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=description
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", dest="folder", required=True, help="the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the report"
        )
        if "keep_in" in inspect.signature(report).parameters:
            subparser.add_argument(
                "--keep-in", help="the folder for files that outlive the run"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output = options.pop("output")
    spark = SparkSession.builder.appName("shelfrank").getOrCreate()
    try:
        report_df = write_table(report(spark, **options), output)
    except ShelfrankError as error:
        parser.exit(1, f"shelfrank: {error}\n")
    print(f"Wrote {report_df.count()} rows to {output}")


if __name__ == "__main__":
    main()
