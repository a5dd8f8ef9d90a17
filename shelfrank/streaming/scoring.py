"""Streaming request scoring with a fitted model and a static catalog, without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.models.bundle import ModelBundle
from shelfrank.operators.catalog import Catalog, fill_missing_text
from shelfrank.operators.features import materialize_catalog_vectors
from shelfrank.sources.journal import JournalTable, MergeRule
from shelfrank.streaming.job import STREAM, StreamJob, request_time


def score_requests(
    requests: DataFrame, model: ModelBundle, catalog: Catalog
) -> DataFrame:
    """Return one row per request with each model's max score across the product's descriptions."""
    scored = model.score(requests, catalog.narrowed_to(requests)).groupBy(
        "request_id", PRODUCT
    )
    return scored.agg(*(F.max(name).alias(name) for name in model.score_columns))


class RequestScoresJob(StreamJob):
    """Appends each request's scores to a table exactly once."""

    identity = ("request_id",)

    def __init__(
        self, spark: SparkSession, folder: str, model: ModelBundle, catalog: Catalog
    ):
        super().__init__(spark, folder)
        self._model = model
        self._catalog = materialize_catalog_vectors(catalog, model.idf)
        self._scores = JournalTable(spark, f"{folder}/scores")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        self._scores.merge(
            score_requests(rows, self._model, self._catalog), STREAM, batch_id
        )

    def read(self) -> DataFrame:
        return self._scores.read()


def _get_latest_per_pair(rows: DataFrame, payload: str = "linear_score") -> DataFrame:
    """Return the latest request, its payload and the total ``requests`` per query and product."""
    latest = F.max(struct("time", "request_id", payload)).alias("newest")
    pairs = rows.groupBy(QUERY, PRODUCT).agg(
        F.sum("requests").alias("requests"), latest
    )
    return pairs.select(QUERY, PRODUCT, "requests", "newest.*")


class LatestScoresJob(StreamJob):
    """Maintains a serving table with the latest request's score for each query and product."""

    identity = ("request_id",)

    def __init__(
        self, spark: SparkSession, folder: str, model: ModelBundle, catalog: Catalog
    ):
        super().__init__(spark, folder)
        self._model = model
        self._catalog = materialize_catalog_vectors(catalog, model.idf)
        rule = MergeRule([QUERY, PRODUCT], _get_latest_per_pair)
        self._latest = JournalTable(spark, f"{folder}/latest", rule)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Score and merge only the latest request for each pair in the batch."""
        requests = fill_missing_text(rows.dropna(subset=PRODUCT))
        requests = requests.withColumns({"time": request_time(), "requests": lit(1)})
        latest_requests = _get_latest_per_pair(requests, "product_title")
        scored = self._model.score(latest_requests, self._catalog.narrowed_to(requests))
        pairs = scored.groupBy(QUERY, PRODUCT, "requests", "time", "request_id")
        self._latest.merge(
            pairs.agg(F.max("linear_score").alias("linear_score")), STREAM, batch_id
        )

    def read(self) -> DataFrame:
        return self._latest.read().drop("time")
