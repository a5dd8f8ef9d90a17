"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its known character n-grams, using the largest n with a match.
The method follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from shelfrank.errors import BadInputError
from shelfrank.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    struct_array,
    count_values,
)
from shelfrank.llm.frames import map_text_chunks, stored, with_struct_fields
from shelfrank.llm.words import LETTERS, Words, code_points, find_indices, text_chunks
from shelfrank.sources.scratch import use_low_resource_conf, scratch_scope

UNDETERMINED = "und"
_COUNT_CHUNK_BYTES = 8 << 20
_SCORE_CHUNK_BYTES = 32 << 20
_UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class FrequencyTable:
    """Log frequencies with a row per key and a column per language."""

    keys: pa.Array
    scores: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Word and character n-gram frequency tables for language identification.

    ``grams[n - 1]`` is keyed by the hashes of the character n-grams of space-padded words.
    """

    languages: list[str]
    words: FrequencyTable
    grams: list[FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, LETTERS)
        has_letter = pc.match_substring_regex(words.vocabulary, r"\PM")
        n_words = list_sums(
            has_letter.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )
        best_indices = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            log_scores = list_sums(
                self._word_scores(words.vocabulary)[words.codes], words.offsets
            )
            # Words are not independent, so normalize by the square root of the word count.
            log_scores /= np.sqrt(np.maximum(n_words, 1))[:, None]
            odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
            best_indices = np.where(
                n_words > 0, log_scores.argmax(axis=1), best_indices
            )
            confidence = np.where(n_words > 0, 1 / odds.sum(axis=1), 0.0)
        language_codes = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            lang_pred=language_codes.take(best_indices), score=confidence
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        rows = find_indices(vocabulary, self.words.keys)
        scores = np.zeros((len(vocabulary), len(self.languages)), np.float32)
        scores[rows >= 0] = self.words.scores[rows[rows >= 0]]
        oov_indices = np.flatnonzero(rows < 0)
        for length, table in reversed(list(enumerate(self.grams, 1))):
            if not len(oov_indices):
                break
            ngram_hashes, word_indices = _hash_character_ngrams(
                vocabulary.take(oov_indices), length
            )
            rows = pd.Index(table.keys.to_numpy()).get_indexer(ngram_hashes)
            counts = np.bincount(word_indices[rows >= 0], minlength=len(oov_indices))
            sums = list_sums(table.scores[rows[rows >= 0]], lengths_to_offsets(counts))
            scores[oov_indices] = sums / np.maximum(counts, 1)[:, None]
            oov_indices = oov_indices[counts == 0]
        return scores


def train_language_model(
    docs: DataFrame,
    max_gram: int = 5,
    table_entries: int = 200_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of ``text``, grouped by ``lang``.

    The word table and each n-gram table keep about ``table_entries`` of the most frequent entries,
    split evenly across languages, so model size is bounded regardless of corpus size. Rows with no
    language or no words are ignored. Duplicate rows are counted each time they occur.
    """
    spark = docs.sparkSession
    labelled = docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) lang", "string(text) text"
    )
    with scratch_scope(spark), use_low_resource_conf(spark):
        words = labelled.mapInArrow(
            _count_words, "lang string, text string, count long"
        )
        words = stored(
            words.groupBy("lang", "text").agg(F.sum("count").alias("count")), "words"
        )
        language_rows = (
            words.select("lang").distinct().limit(max_languages + 1).collect()
        )
        languages = sorted(row.lang for row in language_rows)
        if len(languages) > max_languages:
            raise BadInputError(
                f"there are more than max_languages={max_languages} languages"
            )
        top_k = max(1, table_entries // max(1, len(languages)))

        count_ngrams = partial(_count_ngrams, max_gram=max_gram)
        ngrams = words.mapInArrow(
            count_ngrams, "lang string, length long, key long, count long"
        )
        ngrams = ngrams.groupBy("lang", "length", "key").agg(
            F.sum("count").alias("count")
        )
        ngrams = _select_most_frequent(stored(ngrams, "grams"), top_k)
        words = words.selectExpr("lang", "0 AS length", "text AS key", "count")
        words = _select_most_frequent(words, top_k)
    by_length = [ngrams.filter(pc.field("length") == n) for n in range(1, max_gram + 1)]
    return LanguageModel(
        languages,
        _table(words, languages),
        [_table(entries, languages) for entries in by_length],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is
    empty. Ties go to the language that sorts first. Each row is scored independently.
    """
    chunk_bytes = _SCORE_CHUNK_BYTES // max(8, len(model.languages))
    return_type = "struct<lang_pred string, score double>"
    return with_struct_fields(
        docs, map_text_chunks(model.predict, return_type, chunk_bytes)
    )


def _hash_character_ngrams(
    words: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each character n-gram in the space-padded words."""
    codepoints = code_points(f" {'  '.join(words.to_numpy(zero_copy_only=False))} ")
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    ngram_counts = np.maximum(padded_lengths - length + 1, 0)
    hashes = np.zeros(max(0, len(codepoints) - length + 1), np.uint64)
    for shift in range(length):
        hashes = mix64(hashes) ^ codepoints[shift : shift + len(hashes)]
    starts = concat_ranges(lengths_to_offsets(padded_lengths)[:-1], ngram_counts)
    word_indices = offsets_to_parent_indices(lengths_to_offsets(ngram_counts))
    non_padding = codepoints[starts] != ord(" ") if length == 1 else slice(None)
    return hashes[starts[non_padding]].view(np.int64), word_indices[non_padding]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, _COUNT_CHUNK_BYTES):
        words = Words.of(batch["text"], LETTERS)
        languages = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
        )
        packed_keys, counts = count_values(lang_ids << 32 | words.codes)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(packed_keys >> 32),
                "text": words.vocabulary.take(packed_keys & 0xFFFFFFFF),
                "count": counts,
            }
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        for length in range(1, max_gram + 1):
            keys, word_indices = _hash_character_ngrams(batch["text"], length)
            ngrams = pa.table(batch.select(["lang", "count"]).take(word_indices))
            ngrams = ngrams.append_column("key", pa.array(keys))
            sums = ngrams.group_by(["lang", "key"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = [
                sums["lang"],
                np.full(len(sums), length),
                sums["key"],
                sums["count_sum"],
            ]
            yield from pa.table(
                columns, ["lang", "length", "key", "count"]
            ).to_batches()


def _select_most_frequent(counts: DataFrame, top_k: int) -> pa.Table:
    """Return roughly the ``top_k`` keys per language and length, with the total count of all keys.

    The count cutoff comes from a histogram, so no single task has to rank an entire language.
    Keys tied at the cutoff are sampled by hash to fill the remaining slots.
    """
    group_cols = ["lang", "length"]
    histogram = counts.groupBy(*group_cols, "count").agg(count("*").alias("keys"))
    group_window = Window.partitionBy(*group_cols)
    n_more_frequent = F.sum("keys").over(group_window.orderBy(desc("count"))) - col(
        "keys"
    )
    cutoffs = (
        histogram.withColumn(
            "total", F.sum(col("count") * col("keys")).over(group_window)
        )
        .withColumn("share", (top_k - n_more_frequent) / col("keys"))
        .where("share > 0")
        .groupBy(*group_cols, "total")
        .agg(F.min("count").alias("least"), min_by("share", "count").alias("share"))
    )
    is_sampled = pmod(xxhash64("key"), lit(1 << 40)) < col("share") * (1 << 40)
    is_top_k = (col("count") > col("least")) | (
        col("count") == col("least")
    ) & is_sampled
    top_entries = counts.join(broadcast(cutoffs), group_cols).where(is_top_k)
    return top_entries.select(*group_cols, "key", "count", "total", "least").toArrow()


def _table(entries: pa.Table, languages: list[str]) -> FrequencyTable:
    keys = pc.unique(entries["key"])
    counts, totals, min_counts = (
        entries[name].to_numpy() for name in ("count", "total", "least")
    )
    # A key missing from a language is scored as rarer than any key in the tables.
    penalty = np.log(_UNSEEN_PSEUDOCOUNT * (min_counts / totals).min(initial=1))
    scores = np.full((len(keys), len(languages)), penalty, np.float32)
    columns = find_indices(entries["lang"], pa.array(languages, pa.string()))
    scores[find_indices(entries["key"], keys), columns] = np.log(counts / totals)
    return FrequencyTable(keys, scores)
