"""File-source streaming jobs. On restart, each job resumes from its output directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.jobs.inputs import Inputs, Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.sources.delivery import FEED_COLUMNS, scan_text
from shelfrank.sources.files import Location
from shelfrank.sources.tables import read_stream
from shelfrank.streaming.ingest import CsvIngestJob
from shelfrank.streaming.scoring import RequestScoresJob


def score_stream(
    spark: SparkSession,
    model: str,
    requests: str,
    attributes: str,
    descriptions: str,
    output: str,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of requests from a Parquet directory with a saved model."""
    bundle = ModelBundle.load(spark, model)
    inputs = Inputs(spark, settings, attributes=attributes, descriptions=descriptions)
    job = RequestScoresJob(spark, output, bundle, inputs.catalog(bundle.analyzer))
    return job.start(read_stream(spark, requests, "pair_requests"), every)


def ingest_files(
    spark: SparkSession, delivery: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest CSV files as they arrive in a delivery directory with one subdirectory per feed."""
    feed_dirs = {feed: f"{delivery}/{feed}" for feed in FEED_COLUMNS}
    for feed_dir in feed_dirs.values():
        Location(spark, feed_dir).make_folder()
    return CsvIngestJob(spark, output).start(
        scan_text(spark.readStream, feed_dirs), every
    )
