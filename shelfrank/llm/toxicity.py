"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each word is scored by its log-odds in toxic versus clean text under a Dirichlet prior; rare words
back off to their stems. A single linear scan finds all maximal segments (Ruzzo and Tompa, 1999).
Segment scores in clean text follow an extreme value distribution (Karlin and Altschul, 1990), which
gives each segment a p-value adjusted for text length. The evidence from all segments is summed and
calibrated to a single probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    concat,
    explode,
    expr,
    lit,
    pmod,
    substring,
    xxhash64,
)

from shelfrank.llm.additive import sigmoid
from shelfrank.llm.arrays import (
    list_array,
    offsets_to_parent_indices,
    find_run_starts,
    struct_array,
    count_values,
)
from shelfrank.llm.frames import map_text_chunks, stored, with_struct_fields
from shelfrank.llm.labels import sample_labelled_documents
from shelfrank.llm.words import LETTERS_AND_DIGITS, Words, find_indices, text_chunks
from shelfrank.sources.scratch import use_low_resource_conf, scratch_scope

_STEM_LENGTHS = range(3, 9)
_STEM_MARK = "-"
_FOLDS = 5
_NUM_STD_DEVIATIONS = 1.5
# Log-odds up to this threshold are attributed to topic or language rather than toxicity.
_NEUTRAL_LOG_ODDS = 1.5
_NEUTRAL_WORD_SCORE = -0.01
_RESULT_TYPE = "struct<score double, passages array<struct<start long, end long, score double, p double>>>"


@dataclass(frozen=True)
class Lexicon:
    """Confidence bounds on the log-odds of words and stems. Stems end in a hyphen."""

    terms: pa.Array
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def estimate(
        cls, terms: pa.Array, counts: np.ndarray, totals: np.ndarray, prior: float
    ) -> "Lexicon":
        """Estimate a lexicon from (clean, toxic) counts per term and totals over all words.

        Adds ``prior`` pseudocounts to each term, split by the overall class proportions. Keeps only
        terms that are toxic or have a toxic stem, since no others can affect a score.
        """
        proportions = (totals + 1) / (totals + 1).sum()
        posterior = counts + prior * proportions
        log_odds = np.log(posterior / proportions) @ [-1, 1]
        margin = _NUM_STD_DEVIATIONS * np.sqrt((1 / posterior).sum(axis=1))
        lower = log_odds - margin
        upper = log_odds + margin
        toxic = terms.filter(lower > _NEUTRAL_LOG_ODDS)
        relevant = np.any(
            [find_indices(stems, toxic) >= 0 for stems in _iter_stems(terms)], axis=0
        )
        return cls(terms.filter(relevant), lower[relevant], upper[relevant])

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word in the vocabulary.

        Log-odds start at zero and are clipped to the confidence bounds of each known stem, from
        shortest to longest, and finally to those of the word itself.
        """
        log_odds = np.zeros(len(vocabulary))
        for stems in _iter_stems(vocabulary):
            term_indices = find_indices(stems, self.terms)
            known = np.flatnonzero(term_indices >= 0)
            bounds = self.lower[term_indices[known]], self.upper[term_indices[known]]
            log_odds[known] = np.clip(log_odds[known], *bounds)
        excess = log_odds - _NEUTRAL_LOG_ODDS
        return np.where(excess > 0, excess, _NEUTRAL_WORD_SCORE)

    def segments(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and stop word indices and scores of all maximal segments in a batch."""
        scores = self.word_scores(words.vocabulary)[words.codes]
        doc_indices = words.owners(np.flatnonzero(scores > 0))
        candidates = doc_indices[find_run_starts(doc_indices)]
        segments = [
            (doc_start + start, doc_start + stop, score)
            for doc_start, doc_stop in zip(
                words.offsets[candidates], words.offsets[candidates + 1]
            )
            for start, stop, score in find_maximal_segments(scores[doc_start:doc_stop])
        ]
        starts, stops, segment_scores = np.array(segments, np.float64).reshape(-1, 3).T
        return starts.astype(np.int64), stops.astype(np.int64), segment_scores


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon and its calibration parameters.

    A clean text of n words is expected to contain ``n * rate * exp(-decay * s)`` segments with a
    score of at least s.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float
    slope: float

    def judge(self, texts: pa.Array, significance: float) -> pa.StructArray:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_starts, word_stops, scores = self.lexicon.segments(words)
        doc_indices = words.owners(word_starts)
        surprisal = _compute_surprisal(
            scores, np.diff(words.offsets)[doc_indices], self.rate, self.decay
        )
        evidence = np.log1p(np.bincount(doc_indices, surprisal, len(texts)))
        is_significant = surprisal >= -np.log(significance)
        starts, ends = words.char_spans(
            word_starts[is_significant], word_stops[is_significant]
        )
        p_values = np.exp(-surprisal[is_significant])
        passages = struct_array(
            start=starts, end=ends, score=scores[is_significant], p=p_values
        )
        return struct_array(
            score=sigmoid(self.intercept + self.slope * evidence),
            passages=list_array(doc_indices[is_significant], len(texts), passages),
        )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, stop, score), in linear time."""
    cumsum = np.cumsum(scores)
    positives = np.flatnonzero(scores > 0)
    lows = np.append(0.0, cumsum)[positives]
    # Each entry also stores the index of the nearest earlier entry with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positives.tolist(), lows.tolist(), cumsum[positives].tolist()
    ):
        stop, lower_index = start + 1, len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= low:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= high:
                break
            start, _, low, _, previous_index = stack[lower_index]
            del stack[lower_index:]
            lower_index = previous_index
        stack.append((start, stop, low, high, lower_index))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 100_000,
    max_terms: int = 200_000,
    prior: float = 2.0,
) -> ToxicityModel:
    """Train on up to ``max_documents`` labelled documents; see ``sample_labelled_documents``.

    Texts are deduplicated, and each word is counted once per text. The lexicon is selected from the
    ``max_terms`` terms most frequent in toxic texts. Calibration is out-of-fold: each text is
    scanned with a lexicon trained without it. If there are no labels, every text scores below 0.5.
    """
    spark = docs.sparkSession
    with scratch_scope(spark), use_low_resource_conf(spark):
        sample = sample_labelled_documents(docs, labels, max_documents).distinct()
        sample = stored(
            sample.withColumn("fold", pmod(xxhash64("text"), _FOLDS)), "sample"
        )
        terms, counts, totals = _term_counts(sample, max_terms)
        out_of_fold_lexicons = [
            Lexicon.estimate(
                terms, counts.sum(1) - counts[:, f], totals.sum(0) - totals[f], prior
            )
            for f in range(_FOLDS)
        ]
        scan = partial(_scan_folds, lexicons=out_of_fold_lexicons)
        scored = sample.mapInArrow(
            scan, "label int, n_words long, scores array<double>"
        )
        calibration = _calibrate(stored(scored, "segments"))
    return ToxicityModel(
        Lexicon.estimate(terms, counts.sum(1), totals.sum(0), prior), *calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``passages``, using only the full ``text``.

    A passage is a maximal segment with a p-value of at most ``significance``, given as
    (start, end, score, p) with code point offsets. If nested segments tie on score, the inner one
    is used. Null or empty text gets no passages and the lowest score. Identical texts get identical
    scores.
    """
    return with_struct_fields(
        docs,
        map_text_chunks(partial(model.judge, significance=significance), _RESULT_TYPE),
    )


def _iter_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the word stems from shortest to longest, followed by the full words."""
    for length in _STEM_LENGTHS:
        yield pc.utf8_replace_slice(words, length, 2**31 - 1, _STEM_MARK)
    yield words


def _compute_surprisal(
    scores: np.ndarray, n_words: np.ndarray, rate: float, decay: float
) -> np.ndarray:
    """Return the negative log p-value of each segment score for a clean text of the same length."""
    log_expected = np.log(rate * n_words) - decay * scores
    p_values = -np.expm1(-np.exp(np.maximum(log_expected, -30)))
    return np.where(log_expected < -30, -log_expected, -np.log(p_values))


def _term_counts(
    sample: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms, their counts by fold and label, and the matching totals over all words."""
    count_cols = [f"cell{index}" for index in range(2 * _FOLDS)]
    sums = [F.sum(name).alias(name) for name in count_cols]
    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    words = stored(
        sample.mapInArrow(_count_words, schema).groupBy("word").agg(*sums), "words"
    )
    totals = np.array([total or 0 for total in words.agg(*sums).first()]).reshape(
        _FOLDS, 2
    )

    stems = [concat(substring("word", 1, n), lit(_STEM_MARK)) for n in _STEM_LENGTHS]
    term = explode(array_distinct(array(*stems, "word"))).alias("term")
    terms = words.select(term, *count_cols).groupBy("term").agg(*sums)
    n_clean, n_toxic = (expr(" + ".join(count_cols[label::2])) for label in (0, 1))
    frequent = terms.filter(n_clean + n_toxic > 1).orderBy(
        n_toxic.desc(), n_clean.desc(), "term"
    )
    table = stored(frequent.limit(max_terms), "terms").toArrow()
    counts = np.column_stack([table[name].to_numpy() for name in count_cols])
    return table["term"].combine_chunks(), counts.reshape(-1, _FOLDS, 2), totals


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        words = Words.of(batch["text"], LETTERS_AND_DIGITS)
        pairs, _ = count_values(
            offsets_to_parent_indices(words.offsets) << 32 | words.codes
        )
        cells = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[pairs >> 32]
        size = len(words.vocabulary)
        counts = np.bincount(
            cells * size + (pairs & 0xFFFFFFFF), minlength=2 * _FOLDS * size
        )
        columns = {
            f"cell{n}": cell for n, cell in enumerate(counts.reshape(2 * _FOLDS, size))
        }
        yield pa.record_batch({"word": words.vocabulary, **columns})


def _scan_folds(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            for chunk in text_chunks([batch.filter(pc.equal(batch["fold"], fold))]):
                words = Words.of(chunk["text"], LETTERS_AND_DIGITS)
                word_starts, _, scores = lexicon.segments(words)
                yield pa.record_batch(
                    {
                        "label": chunk["label"],
                        "n_words": np.diff(words.offsets),
                        "scores": list_array(
                            words.owners(word_starts), len(chunk), scores
                        ),
                    }
                )


def _calibrate(scored: DataFrame) -> tuple[float, float, float, float]:
    """Fit the extreme value distribution on clean texts and a logistic curve on all texts.

    The curve maps evidence to the probability of label 1. Returns (rate, decay, intercept, slope).
    """
    total = expr("aggregate(scores, 0D, (total, score) -> total + score)").cast(
        "decimal(28, 9)"
    )
    sums = scored.filter("label = 0").agg(
        F.sum("n_words"), F.sum(F.size("scores")), F.sum(total)
    )
    n_words, n_segments, total_score = (float(value or 0) for value in sums.first())
    # Smooth with one pseudo-segment of score 1, which alone gives the decay of true log-odds.
    rate = (n_segments + 1) / (n_words + 1)
    decay = (n_segments + 1) / (total_score + 1)

    def compute_evidence(scores: pa.Array, lengths: pa.Array) -> pa.Array:
        doc_indices = pc.list_parent_indices(scores).to_numpy()
        surprisal = _compute_surprisal(
            scores.flatten().to_numpy(), lengths.to_numpy()[doc_indices], rate, decay
        )
        return pa.array(np.log1p(np.bincount(doc_indices, surprisal, len(scores))))

    bucket = F.round(
        arrow_udf(compute_evidence, "double")("scores", "n_words"), 2
    ).alias("evidence")
    histogram = scored.select(bucket, "label").groupBy("evidence", "label").count()
    # Three pseudo-observations keep the slope positive and zero-evidence texts classified as clean.
    points = [*sorted(histogram.collect()), (0.0, 0, 2), (5.0, 1, 1)]
    return rate, decay, *_fit_logistic_curve(*np.array(points, np.float64).T)


def _fit_logistic_curve(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the intercept and slope using Newton's method with weak L2 regularization."""
    design = np.column_stack([np.ones(len(x)), x])
    coefficients = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (labels - predicted)) - ridge * coefficients
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients.tolist()
