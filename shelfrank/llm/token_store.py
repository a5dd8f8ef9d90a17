"""Store a corpus as a single stream of token ids in grammar-compressed shards.

``shards/`` is a Parquet table with one row per shard, holding its document ids, token counts and
``Grammar`` arrays. A *part* is the sequence of shards written by one task, and each shard records
its ``offset`` within that part. ``parts/`` holds the start position of each part in the stream. It
is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import lengths_to_offsets, slice_by_size
from shelfrank.llm.encoder import Encoder
from shelfrank.llm.grammar import Grammar
from shelfrank.llm.words import text_chunks
from shelfrank.sources.scratch import use_low_resource_conf

_GRAMMAR_SCHEMA = (
    "alphabet binary, rules binary, lengths binary, sequence binary, seeks binary"
)
_ENCODE_CHUNK_BYTES = 3 << 20
_MIN_PART_BYTES = 4 << 20
# Keep row groups small: readers load a full row group at once, and each row is an entire shard.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class TokenStore:
    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.parquet(f"{path}/shards")
        self._parts = spark.read.parquet(f"{path}/parts")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 19,
        part_bytes: int = 80 << 20,
    ) -> "TokenStore":
        """Tokenize each document, append ``end_id``, and write in ascending ``doc_id`` order.

        Reads ``doc_id`` and ``text``, and fails if ``path`` already contains a store. Null text is
        treated as empty. Null ids sort last, ties on id are broken by a hash of the text, and
        duplicate rows are preserved. A document is never split across shards.
        """
        spark = docs.sparkSession
        texts = docs.select("doc_id", col("text").cast("string"))
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        min_partitions = min(
            spark.sparkContext.defaultParallelism, total_bytes // _MIN_PART_BYTES
        )
        sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
        sorted_texts = (
            texts.withColumn("tie", xxhash64("text"))
            .repartitionByRange(
                max(min_partitions, total_bytes // part_bytes + 1), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("part"), "doc_id", "text")
        )
        compress = partial(
            _compress_part,
            definition=Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        ids_field = f"doc_ids array<{texts.schema['doc_id'].dataType.simpleString()}>"
        schema = f"part int, offset long, n_tokens long, {ids_field}, doc_tokens array<long>, {_GRAMMAR_SCHEMA}"
        with use_low_resource_conf(spark):
            shards = sorted_texts.mapInArrow(compress, schema)
            shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/shards")

        written_shards = spark.read.parquet(f"{path}/shards")
        parts = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        parts.select("part", start.alias("part_start")).write.parquet(f"{path}/parts")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return one row (doc_id, start, n_tokens, ids) per document.

        ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
        """
        id_type = self._shards.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, start long, n_tokens long, ids binary"
        return self._placed_shards().mapInArrow(_decode_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in [start, stop) as one row (start, ids) per overlapping shard."""
        shard_start = col("start")
        shard_stop = col("start") + col("n_tokens")
        overlaps = greatest(shard_start, lit(start)) < least(shard_stop, lit(stop))
        part_bounds = self._parts.agg(
            F.max(when(col("part_start") <= start, col("part"))),
            F.max(when(col("part_start") < stop, col("part"))),
        )
        in_part_range = col("part").between(
            *(part or 0 for part in part_bounds.first())
        )
        shards = (
            self._placed_shards()
            .filter(in_part_range & overlaps)
            .drop("doc_ids", "doc_tokens")
        )
        decode = partial(_decode_range, start=start, stop=stop)
        return shards.mapInArrow(decode, "start long, ids array<long>")

    def _placed_shards(self) -> DataFrame:
        joined = self._shards.join(broadcast(self._parts), "part")
        return joined.withColumn("start", col("part_start") + col("offset"))


def _compress_part(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    encoder, offset = None, 0
    for batch in text_chunks(batches, _ENCODE_CHUNK_BYTES):
        encoder = encoder or Encoder(definition, end_id)
        token_ids, token_counts = encoder.encode(batch["text"])
        doc_offsets = lengths_to_offsets(token_counts)
        for doc_slice in slice_by_size(token_counts, shard_tokens):
            shard = token_ids[
                doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]
            ]
            list_offsets = [0, doc_slice.stop - doc_slice.start]
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(shard)],
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][doc_slice]
                    ),
                    "doc_tokens": pa.ListArray.from_arrays(
                        list_offsets, token_counts[doc_slice]
                    ),
                    **{
                        name: [data]
                        for name, data in Grammar.compress(shard).to_bytes().items()
                    },
                }
            )
            offset += len(shard)


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            shard = {name: batch[name][row_index] for name in batch.schema.names}
            yield shard, Grammar.from_bytes(shard)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_grammars(batches):
        token_counts = shard["doc_tokens"].values
        offsets = lengths_to_offsets(token_counts.to_numpy())
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(grammar.expand())]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(token_counts), buffers)
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].values,
                "start": offsets[:-1] + shard["start"].as_py(),
                "n_tokens": token_counts,
                "ids": token_ids.cast(pa.binary()),
            }
        )


def _decode_range(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_grammars(batches):
        shard_start = shard["start"].as_py()
        begin = max(start - shard_start, 0)
        end = min(stop - shard_start, shard["n_tokens"].as_py())
        token_ids = grammar.extract(begin, end).astype(np.int64)
        yield pa.record_batch(
            {"start": [shard_start + begin], "ids": pa.array([token_ids])}
        )
