"""Streaming ingestion of CSV files and description updates into the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shelfrank.columns import PRODUCT
from shelfrank.concurrency import run_concurrently
from shelfrank.functions.analyzer import Analyzer
from shelfrank.operators.reports import union_with_label
from shelfrank.sources.delivery import ACCEPTED, FEED_COLUMNS, Delivery
from shelfrank.sources.journal import JournalTable
from shelfrank.stores.descriptions import DescriptionTermStore
from shelfrank.streaming.job import STREAM, StreamJob


class CsvIngestJob(StreamJob):
    """Appends records from incoming files to one table per feed and quarantines rejected lines.

    The input is either a ``scan_text`` stream over the landing directories, or a stream over a
    table of raw lines in which each file arrives within a single micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = {
            feed: JournalTable(spark, f"{folder}/{feed}") for feed in FEED_COLUMNS
        }
        self.rejected = JournalTable(spark, f"{folder}/rejected")
        self.files = JournalTable(spark, f"{folder}/files")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        parse = Delivery.from_lines if "line_id" in rows.columns else Delivery.from_text
        delivery = parse(rows.filter(col("feed").isin(*FEED_COLUMNS)))
        appends = [
            (table, delivery.records(feed)) for feed, table in self.records.items()
        ]
        appends += [
            (self.rejected, delivery.rejected()),
            (self.files, delivery.report()),
        ]
        merge_tasks = [
            partial(table.merge, df, STREAM, batch_id) for table, df in appends
        ]
        run_concurrently(self.spark, merge_tasks)

    def read(self) -> DataFrame:
        """Count files, records, distinct products and rejected lines for each feed with files."""
        file_stats = (
            self.files.read()
            .groupBy("feed")
            .agg(
                count("*").alias("files"),
                F.sum(col("data_lines") - col(ACCEPTED)).alias("rejected_lines"),
            )
        )
        product_ids = {
            feed: table.read().select(PRODUCT) for feed, table in self.records.items()
        }
        record_stats = (
            union_with_label(product_ids, "feed")
            .groupBy("feed")
            .agg(count("*").alias("records"), count_distinct(PRODUCT).alias("products"))
        )
        feed_stats = file_stats.join(record_stats, "feed", "left").fillna(0)
        return feed_stats.select(
            "feed", "files", "records", "products", "rejected_lines"
        )


class DescriptionTermsJob(StreamJob):
    """Maintains description term counts per product from an initial export and an update stream.

    A duplicate update never supersedes the original, so no deduplication state is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        analyzer: Analyzer,
        descriptions: DataFrame,
    ):
        super().__init__(spark, folder)
        self._terms = DescriptionTermStore(spark, f"{folder}/terms", analyzer)
        self._terms.load_export(descriptions)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        self._terms.merge(rows, STREAM, batch_id)

    def read(self) -> DataFrame:
        return self._terms.read()
