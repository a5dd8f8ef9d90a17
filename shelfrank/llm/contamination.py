"""Detect benchmark contamination in training documents using an FM-index per training shard.

Each task indexes its documents' words one shard at a time, runs a backward search for every
benchmark window, locates the matches and merges them into spans. Documents are searched within
their partitions. The benchmark is broadcast, in blocks if it is too large to send at once.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import (
    list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    struct_array,
    count_values,
)
from shelfrank.llm.fm_index import FMIndex
from shelfrank.llm.frames import (
    attach,
    map_text_chunks,
    row_key,
    stored,
    with_struct_fields,
)
from shelfrank.llm.words import NON_PUNCTUATION, Words, find_indices
from shelfrank.sources.scratch import materialize_result

_SPANS_TYPE = "array<struct<first_word long, stop_word long, start long, end long>>"
_HITS_TYPE = f"struct<n_words long, spans {_SPANS_TYPE}, item_ids array<string>>"
_ARRAY_FIELDS = ("spans", "item_ids")
# The index reserves 0 for the end-of-shard sentinel and 1 for the document separator.
_FIRST_WORD_CODE = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with the spans of words that match a benchmark window.

    Reads ``doc_id`` and ``text``, and the benchmark's ``item_id`` and ``text``. Text is tokenized
    on non-alphanumeric ASCII characters, and A to Z are lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``, ``spans``
    (merged runs of matched words, as word and code point offsets), ``item_ids`` (sorted as strings)
    and ``n_hit``.

    Null text has no words, and an item without words has no windows. Benchmark items are
    deduplicated. An item with a null id produces spans but is omitted from ``item_ids``. Document
    ids may be null or duplicated, and each row gets its own result.
    """
    items = benchmark.selectExpr(
        "string(item_id) item_id", "string(text) text"
    ).distinct()
    items = items.filter("text != ''")
    n_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        return map_text_chunks(
            _Windows.of(block_items.toArrow(), window_words).search,
            _HITS_TYPE,
            shard_bytes,
        )

    def search_remaining_blocks() -> DataFrame:
        keyed_docs = docs.select(row_key().alias("key"), "text")
        results = (
            with_struct_fields(keyed_docs, search_block(block)).drop("text")
            for block in range(1, n_blocks)
        )
        hit_dfs = [stored(df.filter("size(spans) > 0"), "hits") for df in results]
        agg_exprs = [flatten(collect_set(name)).alias(name) for name in _ARRAY_FIELDS]
        return reduce(DataFrame.union, hit_dfs).groupBy("key").agg(*agg_exprs)

    # The first block is searched inline, so only hits from the remaining blocks need a join.
    hits = search_block(0)
    if n_blocks > 1:
        remaining_hits = materialize_result(
            docs.sparkSession, "leaks", search_remaining_blocks
        )
        docs = attach(docs, {"key": row_key()}, remaining_hits)
        spans, ids = (
            array_union(hits[name], coalesce(name, array())) for name in _ARRAY_FIELDS
        )
        hits = struct(
            hits["n_words"], _merge_sorted_spans(array_sort(spans)), ids
        ).cast(_HITS_TYPE)
    n_hit = expr(
        "aggregate(spans, 0L, (n, span) -> n + span.stop_word - span.first_word)"
    )
    item_ids = array_sort(array_distinct("item_ids"))
    return with_struct_fields(docs, hits).withColumns(
        {"item_ids": item_ids, "n_hit": n_hit}
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Run ``find_contamination`` and remove the matched spans from ``text``, preserving nulls."""
    clean_segments = expr("""zip_with(
            array_prepend(spans.end, 0L),
            array_append(spans.start, bigint(length(text))),
            (start, stop) -> substring(text, start + 1, stop - start))""")
    text = when(size("spans") > 0, array_join(clean_segments, "")).otherwise(
        col("text")
    )
    return find_contamination(docs, benchmark, **kwargs).withColumn("text", text)


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks. Input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_span = last.withField(
            "stop_word", greatest(last["stop_word"], span["stop_word"])
        )
        extended_span = extended_span.withField(
            "end", greatest(last["end"], span["end"])
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        should_merge = span["first_word"] <= last["stop_word"]
        return when(should_merge, merged_spans).otherwise(array_append(acc, span))

    return aggregate(spans, array().cast(_SPANS_TYPE), merge_span)


@dataclass(frozen=True)
class _Windows:
    """Distinct windows and their source items. ``codes`` indexes ``vocabulary``, padded with -1."""

    vocabulary: pa.Array
    codes: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_Windows":
        words = Words.of(items["text"].combine_chunks(), NON_PUNCTUATION)
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        item_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        positions = concat_ranges(words.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        in_bounds = positions < words.offsets[item_indices + 1, None]
        codes = np.where(
            in_bounds, words.codes.astype(np.int32).take(positions, mode="clip"), -1
        )
        codes, window_indices = np.unique(codes, axis=0, return_inverse=True)
        window_items, _ = count_values(window_indices.reshape(-1) << 32 | item_indices)
        offsets = lengths_to_offsets(
            np.bincount(window_items >> 32, minlength=len(codes))
        )
        ids = items["item_id"].combine_chunks()
        return cls(words.vocabulary, codes, ids, window_items & 0xFFFFFFFF, offsets)

    def search(self, shard: pa.Array) -> pa.StructArray:
        """Index a shard and return each text's word count, matched spans and matched item ids."""
        words = Words.of(shard, NON_PUNCTUATION)
        delimited_codes = np.insert(
            words.codes + _FIRST_WORD_CODE, words.offsets[1:], 1
        )
        separators = words.offsets[1:] + np.arange(len(shard))
        index = FMIndex(np.append(delimited_codes, 0))
        # Padding maps to the appended 0. Windows with a word missing from the shard cannot match.
        patterns = np.append(find_indices(self.vocabulary, words.vocabulary), 0)[
            self.codes
        ]
        candidates = np.flatnonzero((patterns >= 0).all(axis=1))
        lengths = (self.codes >= 0).sum(axis=1)
        matches, positions = index.find(
            patterns[candidates] + _FIRST_WORD_CODE, lengths[candidates]
        )
        matches = candidates[matches]

        word_starts, word_ends = merge_spans(positions, positions + lengths[matches])
        match_docs = np.searchsorted(separators, positions)
        span_docs = np.searchsorted(separators, word_starts)
        word_starts = word_starts - span_docs
        word_ends = word_ends - span_docs
        starts, ends = words.char_spans(word_starts, word_ends)
        doc_offsets = words.offsets[span_docs]
        spans = struct_array(
            first_word=word_starts - doc_offsets,
            stop_word=word_ends - doc_offsets,
            start=starts,
            end=ends,
        )
        return struct_array(
            n_words=np.diff(words.offsets),
            spans=list_array(span_docs, len(shard), spans),
            item_ids=self._items_by_document(matches, match_docs, len(shard)),
        )

    def _items_by_document(
        self, windows: np.ndarray, docs: np.ndarray, n_docs: int
    ) -> pa.Array:
        doc_windows, _ = count_values(docs << 32 | windows)
        windows = doc_windows & 0xFFFFFFFF
        starts = self.item_offsets[windows]
        counts = self.item_offsets[windows + 1] - starts
        doc_items, _ = count_values(
            np.repeat(doc_windows - windows, counts)
            | self.items[concat_ranges(starts, counts)]
        )
        ids = self.item_ids.take(doc_items & 0xFFFFFFFF)
        has_id = pc.is_valid(ids).to_numpy(zero_copy_only=False)
        return list_array(doc_items[has_id] >> 32, n_docs, ids.drop_null())
