"""Classify text quality with an additive model over document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfrank.llm.additive import AdditiveModel
from shelfrank.llm.arrays import (
    list_sums,
    offsets_to_parent_indices,
    mix64,
    count_values,
)
from shelfrank.llm.frames import map_text_chunks
from shelfrank.llm.labels import sample_labelled_documents
from shelfrank.llm.words import NON_SPACE, Alphabet, Texts, Words
from shelfrank.sources.scratch import scratch_scope

_LINE = Alphabet("".join(map(chr, range(128))).replace("\n", ""))
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}

# Ordered by the model's feature index. Character class features are fractions of total bytes.
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "stutters",
    "top_word",
    "repeated_words",
    "repeated_2grams",
    "repeated_5grams",
    "repeated_lines",
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000, **fit_kwargs
) -> AdditiveModel:
    """Train on up to ``max_documents`` labelled documents; see ``sample_labelled_documents``.

    Features are computed in Spark, so no text is collected to the driver. ``fit_kwargs`` are passed
    to ``AdditiveModel.fit``. If there are no labels, the model scores every text 0.5.
    """
    features = map_text_chunks(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, max_documents)
        # Deduplicate to avoid overweighting repeated texts, and sort to make sums reproducible.
        rows = sample.select(features.alias("features"), "label").distinct()
        rows = (
            rows.orderBy(xxhash64("features", "label")).limit(max_documents).toArrow()
        )
    matrix = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(matrix, rows["label"].to_numpy(), **fit_kwargs)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of label 1, based only on the full ``text``.

    Null text is treated as empty, with all features 0. Identical texts get identical scores.
    """
    score = map_text_chunks(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
    return docs.withColumn("score", score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    words = Words.of(texts, NON_SPACE)
    n_words = np.diff(words.offsets)
    text_indices = offsets_to_parent_indices(words.offsets)
    word_bytes = words.ends - words.starts
    packed_keys = text_indices << 32 | words.codes
    unique_keys, counts = count_values(packed_keys)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, unique_keys >> 32, counts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return list_sums(values, words.offsets) / np.maximum(n_words, 1)

    features = {
        **_compute_character_fractions(words.texts),
        "log_words": np.log1p(n_words),
        "mean_word_bytes": mean_over_words(word_bytes),
        "short_words": mean_over_words(word_bytes <= 3),
        "long_words": mean_over_words(word_bytes >= 20),
        "stutters": mean_over_words(np.diff(packed_keys, prepend=-1) == 0),
        "top_word": top_word_count / np.maximum(n_words, 1),
        "repeated_words": _compute_repeated_ngram_fraction(words, 1),
        "repeated_2grams": _compute_repeated_ngram_fraction(words, 2),
        "repeated_5grams": _compute_repeated_ngram_fraction(words, 5),
        "repeated_lines": _compute_repeated_ngram_fraction(Words.of(texts, _LINE), 1),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _compute_character_fractions(texts: Texts) -> dict[str, np.ndarray]:
    bounds = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
    counts = np.stack(
        [np.bincount(texts.data[start:end], minlength=256) for start, end in bounds]
    )
    sizes = np.maximum(np.diff(texts.offsets), 1)
    return {
        name: counts[:, list(chars.encode())].sum(axis=1) / sizes
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _compute_repeated_ngram_fraction(words: Words, width: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one in that text."""
    text_indices = offsets_to_parent_indices(words.offsets)
    n_windows = max(0, len(text_indices) - width + 1)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes ^ words.codes[shift : shift + n_windows].view(np.uint64))
    packed_keys = text_indices[:n_windows] << 40 | (hashes >> 24).view(np.int64)
    unique_keys, _ = count_values(
        packed_keys[text_indices[:n_windows] == text_indices[width - 1 :]]
    )
    n_ngrams = np.maximum(np.diff(words.offsets) - width + 1, 0)
    return (
        n_ngrams - np.bincount(unique_keys >> 40, minlength=len(n_ngrams))
    ) / np.maximum(n_ngrams, 1)
