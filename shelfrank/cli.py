"""Command-line interface: ``python -m shelfrank <command> --help``.

The master, memory settings and ``spark.checkpoint.dir`` come from ``spark-submit`` or the Spark
defaults. Each command's options are derived from the signature of its job function.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.errors import ShelfrankError
from shelfrank.jobs import batch, live, live_tables, release, upkeep
from shelfrank.jobs.inputs import FORMATS, Settings
from shelfrank.plans import all_queries
from shelfrank.plans.shop import working_in
from shelfrank.sources.sinks import write_table

_MAX_DISPLAY_ROWS = 100


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    work: str | None = None,
) -> DataFrame:
    """Run a ready-made query on a folder of tables, and optionally write its result as Parquet."""
    with working_in(work and f"{work}/{name}"):
        result = all_queries()[name](spark, data)
    return write_table(result, output) if output else result


COMMANDS = {
    "predict": batch.train_and_predict,
    "evaluate": batch.evaluate,
    "train": batch.train_model,
    "score": batch.score_pairs,
    "release": release.release_model,
    "predict-released": release.predict_with_release,
    "features": batch.export_features,
    "validate": upkeep.validate_delivery,
    "update-descriptions": upkeep.update_descriptions,
    "retrain": upkeep.retrain,
    "score-stream": live.score_stream,
    "ingest": live.ingest_files,
    "live": live_tables.keep_live_table,
    "query": run_query,
}

_OPTIONS = {
    "train": {"help": "the judged pairs"},
    "test": {"help": "the pairs to score"},
    "pairs": {"help": "the pairs to featurize"},
    "attributes": {"help": "the product attributes"},
    "descriptions": {"help": "the product descriptions"},
    "requests": {"help": "the live requests"},
    "grades": {"help": "the raters' votes on the requests"},
    "updates": {"help": "the changes to descriptions"},
    "store": {"help": "the folder that keeps the descriptions between runs"},
    "delivery": {"help": "the folder in which CSV files arrive"},
    "model": {"help": "the model folder"},
    "output": {"help": "the folder for the result"},
    "data": {"help": "the folder of Parquet tables"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "job": {
        "help": "one of: %(choices)s",
        "choices": live_tables.LIVE_TABLES,
        "metavar": "JOB",
    },
    "work": {"help": "the folder that keeps models, tables and progress between runs"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when done"
    },
    "judged": {"help": "the pairs have a label", "action": "store_true"},
    "reuse_idf": {
        "help": "score with the judged pairs' term weights",
        "action": "store_true",
    },
    "input_format": {
        "help": "default: csv for *.csv, else parquet",
        "choices": FORMATS,
    },
    "csv_options": {
        "help": "use Spark's CSV reader with these JSON options",
        "type": json.loads,
    },
    "stop_words": {
        "help": "a Parquet table with a column 'word'; default: Spark's English list"
    },
    "n_buckets": {
        "help": "the number of hash buckets; default: %(default)s",
        "type": int,
    },
    "quarantine": {"help": "the folder for rejected lines and pairs"},
    "strict": {
        "help": "fail on a bad label instead of setting it aside",
        "action": "store_true",
    },
    "allow_lost_feeds": {
        "help": "go on if no file of a feed is usable",
        "action": "store_true",
    },
}


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "settings":
            _add_options(parser, Settings)
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS[name], **kwargs
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfrank", description="Search relevance on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        _add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = COMMANDS[options.pop("command")]
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = Settings(
            **{f.name: options.pop(f.name) for f in fields(Settings)}
        )
    try:
        result = job(SparkSession.builder.appName("shelfrank").getOrCreate(), **options)
    except ShelfrankError as error:
        parser.exit(1, f"shelfrank: {error}\n")
    if isinstance(result, batch.PredictionRun):
        print(
            f"Fitted the boosted trees in {result.fit_seconds:.1f} s; wrote {options['output']}"
        )
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and not options.get("output"):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    else:
        print(f"Wrote {options.get('output') or options['model']}")
