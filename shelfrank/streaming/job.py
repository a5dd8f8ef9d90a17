"""Base streaming job: a single directory, exactly-once batches and no loss of late data."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources.scratch import (
    materialize,
    scratch_scope,
    use_small_arrow_batches,
)
from shelfrank.streaming.redelivery import deduplicate_stream, state_on_disk

# Source name used when a job merges into its tables; the batch id is the sequence number.
STREAM = "stream"


def request_time() -> Column:
    """Return the request's event time, falling back to its arrival time if null."""
    return coalesce("requested_at", "received_at")


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into tables under ``folder``.

    The checkpoint is stored in the same directory. On restart, Spark replays the uncommitted batch
    with its original id, and tables that already committed that id skip it, so no row is lost or
    counted twice. Late rows update the results and are never dropped by a watermark.
    """

    # Deduplication key columns. A row with a previously seen key is dropped as a redelivery.
    identity: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the new rows of one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        forget_ids_after: str | None = None,
    ) -> StreamingQuery:
        """Start the job with trigger interval ``every``, or with ``availableNow`` if omitted.

        ``forget_ids_after`` bounds the deduplication state; see ``deduplicate_stream``.
        """
        if self.identity:
            stream = deduplicate_stream(stream, list(self.identity), forget_ids_after)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        with state_on_disk(self.spark), use_small_arrow_batches(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available rows and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.identity:
                # Materialize the batch so state is updated once, however often it is read. Read it
                # in the main session, because stateful streams disable adaptive query execution.
                batch_df = materialize(batch_df, "batch", reader=self.spark)
            self.merge(batch_df, batch_id)
