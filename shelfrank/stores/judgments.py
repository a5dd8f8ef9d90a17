"""Labeled pairs aggregated from individual raters' votes on live requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from shelfrank.columns import LABEL, PRODUCT, QUERY
from shelfrank.operators.skew import materialize_for_join, skew_join
from shelfrank.sources.journal import JournalTable, latest_by
from shelfrank.sources.scratch import materialize

_VOTE_COLUMNS = ("grade_id", "request_id", "grade")
_REQUEST_COLUMNS = ("request_id", PRODUCT, "product_title", QUERY)


def is_valid_vote() -> Column:
    """Return a predicate that checks whether ``grade`` is 1, 2 or 3."""
    return col("grade").isNotNull() & col("grade").isin(1, 2, 3)


def get_distinct_valid_votes(votes: DataFrame) -> DataFrame:
    """Filter out invalid votes and deduplicate the rest."""
    return votes.filter(is_valid_vote()).select(*_VOTE_COLUMNS).distinct()


def graded_requests(requests: DataFrame, votes: DataFrame) -> DataFrame:
    """Label each request that has valid votes with its vote count and mean grade (``relevance``).

    Redelivered requests and votes are deduplicated.
    """
    votes_by_request = get_distinct_valid_votes(votes).groupBy("request_id")
    vote_stats = votes_by_request.agg(
        count("*").alias("votes"), avg("grade").alias(LABEL)
    )
    return (
        requests.select(*_REQUEST_COLUMNS)
        .dropDuplicates(["request_id"])
        .join(vote_stats, "request_id")
    )


class JudgmentStore:
    """A store for labeled pairs, their underlying votes and quarantined votes.

    Individual votes are retained to support overlapping and out-of-order deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._votes = JournalTable(spark, f"{folder}/votes")
        self._set_aside = JournalTable(spark, f"{folder}/set_aside")
        self._pairs = JournalTable(spark, f"{folder}/pairs", latest_by(["request_id"]))

    def merge(self, requests: DataFrame, votes: DataFrame, source: str) -> None:
        """Merge a batch of votes. ``requests`` must contain all requests known so far.

        Labels are recomputed only for requests voted on in this batch, and for requests that
        were still unknown when earlier votes referenced them.
        """
        if self._pairs.has(source):
            return
        valid_votes = get_distinct_valid_votes(votes)
        self._votes.merge(valid_votes, source)

        affected_ids = valid_votes.select("request_id")
        if self._set_aside.exists():
            pending_votes = self.set_aside().filter(col("reason") == "unknown_request")
            affected_ids = affected_ids.union(pending_votes.select("request_id"))
        affected_ids = materialize_for_join(affected_ids.distinct(), "voted-requests")
        updated_pairs = graded_requests(
            skew_join(requests, affected_ids, ["request_id"], "semi"),
            skew_join(self._votes.read(), affected_ids, ["request_id"], "semi"),
        )
        updated_pairs = materialize(updated_pairs, "revised-pairs")

        invalid_votes = votes.filter(~is_valid_vote()).select(*_VOTE_COLUMNS).distinct()
        invalid_votes = invalid_votes.withColumn("reason", lit("unusable_grade"))
        unmatched_votes = skew_join(valid_votes, updated_pairs, ["request_id"], "anti")
        unmatched_votes = unmatched_votes.withColumn("reason", lit("unknown_request"))
        self._set_aside.merge(invalid_votes.unionByName(unmatched_votes), source)
        self._pairs.merge(updated_pairs, source)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def set_aside(self) -> DataFrame:
        """Return the votes that were quarantined at ingestion, each with its ``reason``."""
        return self._set_aside.read()
