"""Jobs that maintain live tables, started and resumed by name in a persistent work directory.

Each job stores its tables and checkpoints in a subdirectory. The model is trained on the first run
and saved in the same work directory, so later processes reuse it.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shelfrank.errors import BadInputError
from shelfrank.jobs.inputs import Inputs, Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.reports import union_with_label
from shelfrank.sources.tables import read_stream
from shelfrank.streaming.ingest import DescriptionTermsJob
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.live_error import DailyRmseJob, requests_and_votes
from shelfrank.streaming.scoring import LatestScoresJob
from shelfrank.streaming.traffic import HourlyMatchRatesJob, QueryIdfJob


@dataclass(frozen=True)
class _LiveTableSpec:
    """A job's factory, required ``LiveTables`` attributes, streams and control total columns."""

    job: Callable[..., StreamJob]
    needs: tuple[str, ...]
    count: str
    value: str
    streams: tuple[str, ...] = ("pair_requests",)
    combine: Callable[..., DataFrame] = lambda stream: stream


_SCORING_DEPENDENCIES = ("model", "catalog")
LIVE_TABLES = {
    "stream_latest_scores": _LiveTableSpec(
        LatestScoresJob, _SCORING_DEPENDENCIES, "requests", "linear_score"
    ),
    "stream_query_idf": _LiveTableSpec(QueryIdfJob, ("analyzer",), "doc_freq", "idf"),
    "stream_hourly_match_rates": _LiveTableSpec(
        HourlyMatchRatesJob, ("descriptions",), "requests", "match_rate"
    ),
    "stream_description_terms": _LiveTableSpec(
        DescriptionTermsJob,
        ("analyzer", "descriptions"),
        "term_count",
        "bucket",
        streams=("description_updates",),
    ),
    "stream_daily_rmse": _LiveTableSpec(
        DailyRmseJob,
        _SCORING_DEPENDENCIES,
        "matched_votes",
        "rmse",
        streams=("pair_requests", "request_grades"),
        combine=requests_and_votes,
    ),
}


class LiveTables:
    """Manage the jobs in a work directory. ``train`` is required only if no model is saved yet."""

    def __init__(
        self,
        spark: SparkSession,
        work: str,
        attributes: str,
        descriptions: str,
        train: str | None = None,
        settings: Settings = Settings(),
    ):
        settings = replace(
            settings, quarantine=settings.quarantine or f"{work}/quarantine"
        )
        self._spark = spark
        self._work = work
        self._jobs = {}
        self._inputs = Inputs(
            spark, settings, attributes=attributes, descriptions=descriptions
        )
        self.descriptions = self._inputs.feeds["descriptions"]
        model_dir = f"{work}/model"
        if not ModelBundle.is_saved(spark, model_dir):
            if train is None:
                raise BadInputError(
                    f"{work} holds no model yet, so judged pairs are needed"
                )
            self.catalog = self._inputs.catalog()
            train_df = Inputs(spark, settings, train=train).judged
            ModelBundle.train(train_df, self.catalog, boosted=False).save(
                spark, model_dir
            )
        self.model = ModelBundle.load(spark, model_dir)
        self.analyzer = self.model.analyzer

    @cached_property
    def catalog(self) -> Catalog:
        return self._inputs.catalog(self.analyzer)

    def start(
        self, name: str, every: str | None = None, **paths: str | None
    ) -> StreamingQuery:
        """Start or resume a job. ``paths`` maps each source table to its input directory."""
        spec = LIVE_TABLES[name]
        if missing := [source for source in spec.streams if not paths.get(source)]:
            raise BadInputError(f"{name} needs a folder for each of {missing}")
        streams = [
            read_stream(self._spark, paths[source], source) for source in spec.streams
        ]
        return self._job(name).start(spec.combine(*streams), every)

    def read(self, name: str) -> DataFrame:
        """Read a job's table as of its last completed micro-batch."""
        return self._job(name).read()

    def describe(self, *names: str) -> DataFrame:
        """Return the row count and the sums of the count and value columns for each ``job``."""

        def compute_totals(name: str) -> DataFrame:
            spec = LIVE_TABLES[name]
            return self.read(name).agg(
                F.count("*").alias("n_rows"),
                zeroifnull(F.sum(spec.count)).alias("count_sum"),
                zeroifnull(F.sum(spec.value)).cast("double").alias("value_sum"),
            )

        return union_with_label({name: compute_totals(name) for name in names}, "job")

    def _job(self, name: str) -> StreamJob:
        if name not in self._jobs:
            spec = LIVE_TABLES[name]
            dependencies = [getattr(self, attr) for attr in spec.needs]
            self._jobs[name] = spec.job(
                self._spark, f"{self._work}/{name}", *dependencies
            )
        return self._jobs[name]


def keep_live_table(
    spark: SparkSession,
    job: str,
    work: str,
    attributes: str,
    descriptions: str,
    train: str | None = None,
    requests: str | None = None,
    grades: str | None = None,
    updates: str | None = None,
    settings: Settings = Settings(),
    every: str | None = None,
) -> DataFrame:
    """Start or resume a live table job in a work directory and return the table's summary."""
    tables = LiveTables(spark, work, attributes, descriptions, train, settings)
    paths = {
        "pair_requests": requests,
        "request_grades": grades,
        "description_updates": updates,
    }
    tables.start(job, every, **paths).awaitTermination()
    return tables.describe(job)
