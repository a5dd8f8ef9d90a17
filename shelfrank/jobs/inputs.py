"""Read job inputs from CSV files with headers, Parquet files or catalog tables."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.errors import BadInputError
from shelfrank.functions.analyzer import DEFAULT_BUCKETS, Analyzer
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.labels import filter_valid_labels
from shelfrank.sources.delivery import FEED_COLUMNS, Delivery
from shelfrank.sources.scratch import get_persistent_root
from shelfrank.sources.sinks import Quarantine
from shelfrank.sources.tables import select_required_columns, read_table

FORMATS = ("csv", "parquet", "table")
_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


@dataclass(frozen=True)
class Settings:
    """Configuration for reading job inputs.

    Attributes:
        input_format: One of ``FORMATS``. By default, paths ending in ``.csv`` are read as CSV and
            all others as Parquet. With ``table``, inputs are table names in the session catalog.
        csv_options: Options for Spark's built-in CSV reader, such as ``multiLine`` or ``encoding``.
            If any are set, that reader is used and per-line validation is skipped.
        stop_words: A Parquet table with a ``word`` column. Defaults to Spark's English stop words.
        n_buckets: The number of hash buckets for terms.
        quarantine: The directory for rejected lines and pairs with invalid labels. Defaults to
            ``quarantine`` under the checkpoint directory, or the warehouse directory if unset.
        strict: Fail on an invalid label instead of quarantining the pair.
        allow_lost_feeds: Continue without a feed if all of its CSV files are quarantined for
            missing header columns. By default, the run fails in that case.
    """

    input_format: str | None = None
    csv_options: dict | None = None
    stop_words: str | None = None
    n_buckets: int = DEFAULT_BUCKETS
    quarantine: str | None = None
    strict: bool = False
    allow_lost_feeds: bool = False

    def format_of(self, path: str) -> str:
        return self.input_format or ("csv" if path.endswith(".csv") else "parquet")

    def checks_lines(self, path: str) -> bool:
        """Return whether the input is read as a ``Delivery``, with per-line validation."""
        return self.format_of(path) == "csv" and not self.csv_options

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an input with one of Spark's built-in readers."""
        match self.format_of(path):
            case "table":
                return spark.table(path)
            case "parquet":
                return spark.read.parquet(path)
            case "csv":
                return spark.read.options(
                    **_CSV_OPTIONS | (self.csv_options or {})
                ).csv(path)
        raise BadInputError(f"the input format must be one of {FORMATS}")

    def analyzer(self, spark: SparkSession) -> Analyzer:
        if self.stop_words is None:
            return Analyzer.english(self.n_buckets)
        return Analyzer.from_table(
            read_table(spark, self.stop_words, "stop_words"), self.n_buckets
        )


class Inputs:
    """A run's input feeds, keyed by name: ``train``, ``test``, ``attributes``, ``descriptions``.

    Columns are resolved by name on construction, so a missing one fails before any expensive work.
    """

    def __init__(self, spark: SparkSession, settings: Settings, **paths: str):
        quarantine_dir = (
            settings.quarantine or f"{get_persistent_root(spark)}/quarantine"
        )
        self.quarantine = Quarantine(quarantine_dir)
        self._spark, self._settings = spark, settings
        file_paths = {
            feed: path for feed, path in paths.items() if settings.checks_lines(path)
        }
        table_paths = {
            feed: path for feed, path in paths.items() if feed not in file_paths
        }
        self.feeds = self._read_tables(table_paths) | self._read_files(file_paths)

    @cached_property
    def judged(self) -> DataFrame:
        """The ``train`` pairs with a valid label."""
        return filter_valid_labels(
            self.feeds["train"], self.quarantine, self._settings.strict
        )

    def catalog(self, analyzer: Analyzer | None = None) -> Catalog:
        """Build the product catalog with a saved model's analyzer, or the run's by default."""
        analyzer = analyzer or self._settings.analyzer(self._spark)
        return Catalog.build(
            self.feeds["attributes"], self.feeds["descriptions"], analyzer
        )

    def _read_tables(self, paths: dict[str, str]) -> dict[str, DataFrame]:
        def read_feed(feed: str, path: str) -> DataFrame:
            return select_required_columns(
                self._settings.read(self._spark, path), FEED_COLUMNS[feed], path
            )

        tasks = [partial(read_feed, feed, path) for feed, path in paths.items()]
        return dict(zip(paths, run_concurrently(self._spark, tasks)))

    def _read_files(self, paths: dict[str, str]) -> dict[str, DataFrame]:
        if not paths:
            return {}
        delivery = Delivery.from_files(self._spark, paths)
        self.quarantine.add("lines", delivery.rejected())
        if not self._settings.allow_lost_feeds:
            delivery.require_columns()
        return {feed: delivery.records(feed) for feed in paths}
