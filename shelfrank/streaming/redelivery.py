"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(
    stream: DataFrame, key_cols: list[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate the stream on ``key_cols``, keeping the first row for each key.

    By default, keys are retained in state indefinitely. If duplicates are known to arrive within
    some interval of the first delivery, set ``state_ttl`` (e.g. ``"7 days"``) to bound the state.
    The TTL is based on processing time, so it never causes a row to be dropped as late.
    """
    stream = _deduplicate_within_batches(stream, key_cols)
    if state_ttl is None:
        return stream.dropDuplicates(key_cols)
    timestamped = stream.withColumn("read_at", current_timestamp())
    timestamped = timestamped.withWatermark("read_at", state_ttl)
    return timestamped.dropDuplicatesWithinWatermark(key_cols).drop("read_at")


def _deduplicate_within_batches(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so a producer that keeps resending one row would
    otherwise overload the single task that handles its key.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(drop_duplicates, stream.schema)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
