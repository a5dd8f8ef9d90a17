"""Exact substring deduplication using enhanced suffix arrays.

A *window* is a string of ``min_bytes`` bytes. Its *anchor* is its minimizer: the minimum hash of
its shorter fixed-length substrings, so identical windows have identical anchors. A *piece* is a
span of text whose windows share an anchor. Pieces are sharded by anchor, which co-locates all
occurrences of a repeat. Within each shard, a stack-based traversal of the LCP interval tree finds
the left-diverse intervals: the maximal repeats, each with all its occurrences.

Only pieces whose anchor occurs more than once are shuffled, and they are deduplicated first. A
skewed anchor (one with too many distinct pieces) is handled by recursively splitting its pieces
with longer anchors; at the full window length, each anchor has a single piece.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfrank.llm.arrays import (
    merge_spans,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    mix64,
)
from shelfrank.llm.frames import attach, row_key, stored
from shelfrank.llm.suffixes import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from shelfrank.llm.words import Texts, text_chunks
from shelfrank.sources.scratch import materialize_result

_PIECE_LOCATION_SCHEMA = "owner binary, weight long, start int, length int, anchor long, piece binary, folded boolean"
_PIECE_SCHEMA = "anchor long, piece binary, weight long, text binary"
_SPAN_SCHEMA = "piece binary, start int, end int, string binary"

_WINDOWS_PER_BATCH = 1 << 16
_MAX_PIECE_WINDOWS = 1024
_HASH_BASE = 0xD1342543DE82EF95
_SEPARATOR = 256


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Reads ``doc_id`` and ``text`` as UTF-8. Adds ``removed``, the maximal removed byte spans
    (start, end), and ``kept``, the remaining bytes. Spans may split a multi-byte character.

    All occurrences are removed, including overlapping ones within a text. Matches never cross
    document boundaries. Null text is treated as empty. Ids may be null or duplicated, and duplicate
    rows count as repeats of each other.
    """
    search = _RepeatSearch(min_bytes, shard_bytes, merges=True)

    def build_removed_spans() -> DataFrame:
        spans = search.spans(_select_weighted_texts(docs))
        span = struct("start", "end")
        return spans.groupBy("owner").agg(
            array_sort(collect_list(span)).alias("removed")
        )

    removed_spans = materialize_result(
        docs.sparkSession, "repeats", build_removed_spans
    )
    docs_with_spans = attach(docs, {"owner": row_key()}, removed_spans)
    docs_with_spans = docs_with_spans.withColumn(
        "removed", coalesce("removed", array())
    )
    remove_udf = arrow_udf(_remove_spans, "binary")
    return docs_with_spans.withColumn(
        "kept", remove_udf(col("text").cast("binary"), "removed")
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Return (group_id, n_occurrences, doc_id, start, end) for each occurrence of a maximal repeat.

    Each group lists all occurrences of one substring. A repeat that contains a more frequent repeat
    may be reported in parts, one on each side of it. Duplicate input rows are listed once but
    counted each time. Other edge cases are handled as in ``remove_repeats``.
    """
    search = _RepeatSearch(min_bytes, shard_bytes, merges=False)

    def build_groups() -> DataFrame:
        doc_counts = docs.groupBy(row_key().alias("owner"), "doc_id").count()
        matches = stored(
            search.spans(_select_weighted_texts(docs))
            .distinct()
            .join(doc_counts, "owner"),
            "found",
        )
        first_start = F.min(struct("owner", "start"))["start"].alias("origin")
        matches = matches.join(
            stored(matches.groupBy("string").agg(first_start), "origins"), "string"
        )
        matches = matches.withColumn("shift", col("start") - col("origin"))
        # A long repeat is found in parts, which share a layout: the same rows and relative offsets.
        layouts = matches.groupBy("string").agg(
            bit_xor(xxhash64("owner", "shift")).alias("layout"),
            F.sum("count").alias("n_occurrences"),
        )
        parts = matches.join(stored(layouts, "layouts"), "string")
        merged = _merge_overlaps(
            parts, ["layout", "n_occurrences", "owner", "doc_id", "shift"]
        )
        group_id = xxhash64("layout", col("start") - col("shift")).alias("group_id")
        return merged.select(group_id, "n_occurrences", "doc_id", "start", "end")

    return materialize_result(docs.sparkSession, "repeat-groups", build_groups)


@dataclass(frozen=True)
class _RepeatSearch:
    """Find all occurrences of repeated substrings, merging their spans if ``merges`` is set."""

    window: int
    shard_bytes: int
    merges: bool

    def spans(self, texts: DataFrame, choices: int | None = None) -> DataFrame:
        """Return (owner, start, end) spans, plus a substring digest in ``string`` if not merged.

        ``choices`` is the number of candidate substrings for each window's anchor.
        """
        choices = choices or max(1, self.window * 16 // 25)
        locations = materialize_result(
            texts.sparkSession, "places", lambda: self._places(texts, choices)
        )
        pieces = stored(_deduplicate_pieces(texts, locations), "pieces")
        total_bytes = F.sum(octet_length("text")).alias("bytes")
        anchor_stats = pieces.groupBy("anchor").agg(
            total_bytes, count("*").alias("pieces")
        )
        is_skewed = (col("bytes") > 4 * self.shard_bytes) & (col("pieces") > 1)
        skewed_anchors = stored(
            anchor_stats.filter(is_skewed & lit(choices > 1)).select("anchor"),
            "crowded",
        )

        n_shards = (pieces.agg(total_bytes).first().bytes or 0) // self.shard_bytes + 1
        find_spans = _find_covered_spans if self.merges else _find_occurrence_spans
        matches = (
            pieces.join(skewed_anchors, "anchor", "anti")
            .withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(_make_shard_reporter(self.window, find_spans), _SPAN_SCHEMA)
        )
        if not skewed_anchors.isEmpty():
            skewed_pieces = pieces.join(skewed_anchors, "anchor", "semi")
            skewed_pieces = stored(
                skewed_pieces.select(col("piece").alias("owner"), "weight", "text"),
                "again",
            )
            skewed_matches = self.spans(skewed_pieces, max(1, choices // 16))
            matches = matches.unionByName(
                skewed_matches.withColumnRenamed("owner", "piece")
            )
        piece_offsets = locations.select("piece", "owner", col("start").alias("origin"))
        joined = piece_offsets.join(stored(matches, "found"), "piece")
        spans = joined.selectExpr(
            "owner", "origin + start start", "origin + end end", "string"
        )
        return _merge_overlaps(spans, ["owner", "string"]) if self.merges else spans

    def _places(self, texts: DataFrame, choices: int) -> DataFrame:
        """Locate pieces whose anchor occurs more than once. Duplicate rows share a location."""
        split_texts = partial(_split_into_pieces, window=self.window, choices=choices)
        locations = stored(
            texts.mapInArrow(split_texts, _PIECE_LOCATION_SCHEMA), "all-places"
        )
        occurrences = F.sum(col("weight") + col("folded").cast("int")).alias(
            "occurrences"
        )
        repeated_anchors = (
            locations.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
        )
        locations = locations.join(
            stored(repeated_anchors.select("anchor"), "anchors"), "anchor", "semi"
        )
        location_cols = ["owner", "start", "length", "anchor", "piece"]
        return locations.groupBy(*location_cols).agg(F.sum("weight").alias("weight"))


def _select_weighted_texts(docs: DataFrame) -> DataFrame:
    weight = lit(1).cast("long").alias("weight")
    return docs.select(
        row_key().alias("owner"), weight, col("text").cast("binary").alias("text")
    )


def _deduplicate_pieces(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per distinct piece, with its occurrence count and bytes."""
    pieces = locations.groupBy("piece", "anchor", "length").agg(
        F.sum("weight").alias("weight"), F.min(struct("owner", "start")).alias("place")
    )
    piece = struct("anchor", "piece", "weight", "place.start", "length")
    pieces_by_owner = pieces.groupBy("place.owner").agg(
        collect_list(piece).alias("wanted")
    )
    sources = (
        texts.select("owner", "text")
        .join(pieces_by_owner, "owner")
        .dropDuplicates(["owner"])
    )
    return sources.mapInArrow(_read_pieces, _PIECE_SCHEMA)


def _merge_overlaps(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key, returning the key columns, start and end."""
    span_window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(span_window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


class _Minimizers:
    """Compute rolling substring hashes and select the minimum in each window."""

    def __init__(self, window: int, choices: int):
        self.window, self.choices = window, choices
        size = _WINDOWS_PER_BATCH + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64((1 << size.bit_length()) - 1)

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor hash of each run of windows sharing a minimizer."""
        block_offsets = range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH)
        blocks = [self._block_runs(data, offset) for offset in block_offsets]
        run_starts, anchor_positions, anchors = map(np.concatenate, zip(*blocks))
        distinct_runs = find_run_starts(anchor_positions)
        return run_starts[distinct_runs], anchors[distinct_runs].view(np.int64)

    def _block_runs(self, data: np.ndarray, offset: int):
        data = data[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
        length = self.window - self.choices + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        hashes = mix64(hashes * self._inverses[: len(hashes)])
        minima = hashes & ~self._position_mask | self._positions[: len(hashes)]
        covered = 1
        while covered < self.choices:
            step = min(covered, self.choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        run_starts = find_run_starts(minima)
        anchor_positions = (minima[run_starts] & self._position_mask).astype(np.int64)
        return run_starts + offset, anchor_positions + offset, hashes[anchor_positions]


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces and yield their locations, anchors and digests.

    ``folded`` is true if the anchor recurs within the piece, as it does in periodic text.
    """
    minimizers = _Minimizers(window, choices)
    for batch in text_chunks(batches):
        texts = Texts.of(batch["text"])
        n_windows = np.diff(texts.offsets) - window + 1
        if n_windows.max() <= 0:
            continue
        change_points, hashes = minimizers.runs(texts.data)
        text_starts = texts.offsets[:-1]
        run_starts = np.union1d(change_points, text_starts)
        text_indices = np.searchsorted(texts.offsets[1:-1], run_starts, "right")
        in_bounds = run_starts < (text_starts + n_windows)[text_indices]
        run_starts = run_starts[in_bounds]
        text_indices = text_indices[in_bounds]
        anchors = hashes[np.searchsorted(change_points, run_starts, "right") - 1]

        is_piece_start = np.concatenate(
            [[True], (anchors[1:] != anchors[:-1]) | (np.diff(text_indices) != 0)]
        )
        relative_offsets = run_starts - np.maximum.accumulate(
            run_starts * is_piece_start
        )
        is_piece_start[1:] |= np.diff(relative_offsets // _MAX_PIECE_WINDOWS) != 0
        first_runs = np.flatnonzero(is_piece_start)
        starts = run_starts[first_runs]
        text_indices = text_indices[first_runs]
        next_starts = np.append(starts[1:], len(texts.data))
        ends = np.minimum(next_starts + window - 1, texts.offsets[text_indices + 1])
        data, bounds = memoryview(texts.data), zip(starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds]
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(text_indices),
                "weight": batch["weight"].take(text_indices),
                "start": (starts - text_starts[text_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[first_runs],
                "piece": pa.array(digests, pa.binary()),
                "folded": np.diff(first_runs, append=len(run_starts)) > 1,
            }
        )


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        texts, locations = Texts.of(batch["text"]), batch["wanted"].flatten()
        text_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        starts = texts.offsets[text_indices] + locations.field("start").to_numpy()
        data, lengths = texts.data.tobytes(), locations.field("length").to_pylist()
        pieces = [data[start : start + n] for start, n in zip(starts.tolist(), lengths)]
        metadata = {
            name: locations.field(name) for name in ("anchor", "piece", "weight")
        }
        yield pa.record_batch({**metadata, "text": pa.array(pieces, pa.binary())})


class _Shard:
    """The suffix array and maximal repeats of a shard's pieces, concatenated with separators."""

    def __init__(self, pieces: pa.Table, window: int):
        texts = Texts.of(pieces["text"].combine_chunks())
        self.ids = pieces["piece"]
        self.symbols = np.insert(
            texts.data.astype(np.int16), texts.offsets[1:], _SEPARATOR
        )
        self.offsets = texts.offsets + np.arange(len(texts.offsets))
        self.owners = offsets_to_parent_indices(self.offsets)
        self.order = build_suffix_array(self.symbols)

        piece_indices = self.owners[self.order]
        suffix_lengths = self.offsets[piece_indices + 1] - 1 - self.order
        lcp = np.minimum(build_lcp_array(self.symbols, self.order), suffix_lengths)
        # The symbol preceding a piece is unknown here, so give each piece a unique sentinel.
        preceding = self.symbols[self.order - 1].astype(np.int64)
        start_ranks = np.flatnonzero(preceding == _SEPARATOR)
        preceding[start_ranks] = -1 - start_ranks
        repeats = list(find_maximal_repeats(lcp, preceding, window))

        # A deduplicated piece with multiple occurrences is itself a repeat: a leaf of the tree.
        longest_match = np.maximum(lcp, np.append(lcp[1:], 0))[start_ranks]
        weights = pieces["weight"].to_numpy()[piece_indices[start_ranks]]
        leaves = start_ranks[
            (weights > 1) & (longest_match < suffix_lengths[start_ranks])
        ]
        repeats += zip(suffix_lengths[leaves], leaves, leaves + 1)
        self.lengths, self.firsts, self.stops = (
            np.array(repeats, np.int64).reshape(-1, 3).T
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, digests: pa.Array
    ) -> pa.Table:
        piece_indices = self.owners[starts]
        return pa.table(
            {
                "piece": self.ids.take(piece_indices),
                "start": (starts - self.offsets[piece_indices]).astype(np.int32),
                "end": (ends - self.offsets[piece_indices]).astype(np.int32),
                "string": digests,
            }
        )


def _make_shard_reporter(window: int, find_spans: Callable[[_Shard], pa.Table]):
    return lambda pieces: find_spans(_Shard(pieces, window))


def _find_covered_spans(shard: _Shard) -> pa.Table:
    """Return the merged spans covered by any occurrence of a maximal repeat."""
    max_lengths = np.zeros(len(shard.order), np.int64)
    for repeat in np.argsort(shard.lengths):
        max_lengths[shard.firsts[repeat] : shard.stops[repeat]] = shard.lengths[repeat]
    ranks = np.flatnonzero(max_lengths)
    starts, ends = merge_spans(
        shard.order[ranks], shard.order[ranks] + max_lengths[ranks]
    )
    return shard.spans(starts, ends, pa.nulls(len(starts), pa.binary()))


def _find_occurrence_spans(shard: _Shard) -> pa.Table:
    """Return the span and substring digest of every occurrence of each maximal repeat."""
    counts = shard.stops - shard.firsts
    digests = [
        xxhash.xxh3_128_digest(shard.symbols[start : start + length])
        for start, length in zip(shard.order[shard.firsts], shard.lengths)
    ]
    repeat_indices = np.repeat(np.arange(len(counts)), counts)
    starts = shard.order[concat_ranges(shard.firsts, counts)]
    span_digests = pa.array(digests, pa.binary()).take(repeat_indices)
    return shard.spans(starts, starts + shard.lengths[repeat_indices], span_digests)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    cleaned = (
        strip_spans(text.as_py() or b"", removed.as_py())
        for text, removed in zip(texts, spans)
    )
    return pa.array(cleaned, pa.binary(), size=len(texts))
