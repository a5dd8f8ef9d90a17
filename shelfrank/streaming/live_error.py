"""Online model evaluation using rater votes that arrive hours or days after the requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.models.bundle import ModelBundle
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import materialize_catalog_vectors
from shelfrank.sources.journal import JournalTable, sum_by
from shelfrank.sources.scratch import materialize
from shelfrank.stores.judgments import is_valid_vote
from shelfrank.streaming.job import STREAM, StreamJob
from shelfrank.streaming.scoring import score_requests

_REQUEST_COLUMNS = ("request_id", PRODUCT, "product_title", QUERY)


def requests_and_votes(requests: DataFrame, votes: DataFrame) -> DataFrame:
    """Union requests and valid votes into one stream; votes have a non-null ``grade_id``."""
    valid_df = votes.filter(is_valid_vote()).select(
        "request_id", "grade_id", "grade", "graded_at"
    )
    return requests.select(*_REQUEST_COLUMNS).unionByName(
        valid_df, allowMissingColumns=True
    )


class DailyRmseJob(StreamJob):
    """Computes the RMSE of the linear score per vote date from a ``requests_and_votes`` stream.

    A vote and its request can arrive in either order with unbounded delay, so both are stored in
    tables rather than in stream-stream join state, which would have to expire. Each batch joins new
    votes to all scores and new scores to earlier votes, matching every vote exactly once. Votes are
    pre-aggregated by request and day before the join, and each lookup reads only the request id
    ranges that overlap the batch.
    """

    identity = ("request_id", "grade_id")

    def __init__(
        self, spark: SparkSession, folder: str, model: ModelBundle, catalog: Catalog
    ):
        super().__init__(spark, folder)
        self._model = model
        self._catalog = materialize_catalog_vectors(catalog, model.idf)
        self._scores = JournalTable(spark, f"{folder}/scores", sorted_by="request_id")
        self._votes = JournalTable(spark, f"{folder}/votes", sorted_by="request_id")
        self._days = JournalTable(spark, f"{folder}/days", sum_by(["grade_date"]))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        is_vote = col("grade_id").isNotNull()
        grade = col("grade")
        requests = rows.filter(~is_vote).select(*_REQUEST_COLUMNS)
        new_scores = score_requests(requests, self._model, self._catalog)
        new_scores = materialize(
            new_scores.select("request_id", "linear_score"), "new-scores"
        )
        new_votes = (
            rows.filter(is_vote)
            .groupBy("request_id", col("graded_at").cast("date").alias("grade_date"))
            .agg(
                count("*").alias("votes"),
                F.sum(grade).alias("grades"),
                F.sum(grade * grade).alias("squared_grades"),
            )
            .withColumn("batch_id", lit(batch_id))
        )
        new_votes = materialize(new_votes, "new-votes")
        self._scores.merge(new_scores, STREAM, batch_id)
        self._votes.merge(new_votes, STREAM, batch_id)

        earlier_votes = self._votes.read_near(new_scores).filter(
            col("batch_id") < batch_id
        )
        matched = self._scores.read_near(new_votes).join(new_votes, "request_id")
        matched = matched.unionByName(earlier_votes.join(new_scores, "request_id"))
        self._days.merge(
            _compute_daily_increments(new_votes, matched), STREAM, batch_id
        )

    def read(self) -> DataFrame:
        matched = col("matched_votes")
        return self._days.read().select(
            "grade_date",
            matched,
            (col("votes") - matched).alias("unmatched_votes"),
            try_divide("grades", matched).alias("mean_grade"),
            sqrt(try_divide("squared_errors", matched)).alias("rmse"),
        )


def _compute_daily_increments(new_votes: DataFrame, matched: DataFrame) -> DataFrame:
    """Compute a batch's daily increments from new votes and votes newly matched to a score."""
    votes, grades = col("votes"), col("grades")
    mean = grades / votes
    squared_deviations = col("squared_grades") - mean * grades
    squared_errors = votes * F.pow(col("linear_score") - mean, 2) + squared_deviations
    errors = matched.select(
        "grade_date",
        votes.alias("matched_votes"),
        grades,
        squared_errors.alias("squared_errors"),
    )
    increments = errors.unionByName(
        new_votes.select("grade_date", votes), allowMissingColumns=True
    )
    return sum_by(["grade_date"]).resolve(increments.fillna(0))
