"""Running statistics of live requests, aggregated per batch into order-independent counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, hour, lit

from shelfrank.columns import PRODUCT, QUERY
from shelfrank.functions.analyzer import Analyzer
from shelfrank.functions.text import null_to_empty, split_query, count_term_hits
from shelfrank.operators.idf import count_documents, with_idf
from shelfrank.operators.skew import materialize_for_join, skew_join
from shelfrank.sources.journal import JournalTable, sum_by
from shelfrank.stores.frequencies import FrequencyStore
from shelfrank.streaming.job import STREAM, StreamJob, request_time


class QueryIdfJob(StreamJob):
    """Maintains document frequencies and IDF for the terms of all queries seen so far."""

    identity = ("request_id",)

    def __init__(self, spark: SparkSession, folder: str, analyzer: Analyzer):
        super().__init__(spark, folder)
        self._analyzer = analyzer
        self._counts = FrequencyStore(spark, f"{folder}/counts")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        queries = rows.groupBy(QUERY).agg(count("*").alias("n_rows"))
        queries = queries.withColumn("field", lit("query"))
        self._counts.add(
            count_documents(queries, self._analyzer.buckets(QUERY)), STREAM, batch_id
        )

    def read(self) -> DataFrame:
        return with_idf(self._counts.read()).select(
            "bucket", "doc_freq", "n_rows", "idf"
        )


class HourlyMatchRatesJob(StreamJob):
    """Counts requests per hour that match the product title, lack a description or arrive late."""

    identity = ("request_id",)

    def __init__(self, spark: SparkSession, folder: str, descriptions: DataFrame):
        super().__init__(spark, folder)
        described = descriptions.select(
            PRODUCT, lit(True).alias("is_described")
        ).distinct()
        self._described = materialize_for_join(described, "described-products")
        merge_rule = sum_by(["request_date", "request_hour"])
        self._hours = JournalTable(spark, f"{folder}/hours", merge_rule)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        time = request_time()
        is_late = col("received_at") > time + expr("INTERVAL 1 HOUR")
        title_hits = count_term_hits(split_query(QUERY), null_to_empty("product_title"))
        hourly_counts = (
            skew_join(rows, self._described, [PRODUCT])
            .groupBy(
                time.cast("date").alias("request_date"),
                hour(time).alias("request_hour"),
            )
            .agg(
                count("*").alias("requests"),
                count_if(is_late).alias("late_requests"),
                count_if(col("is_described").isNull()).alias("no_description"),
                count_if(title_hits > 0).alias("title_matches"),
            )
        )
        self._hours.merge(hourly_counts, STREAM, batch_id)

    def read(self) -> DataFrame:
        match_rate = col("title_matches") / col("requests")
        return self._hours.read().withColumn("match_rate", match_rate)
