"""Tests for the language, quality and toxicity classifiers on synthetic data."""

import random

import numpy as np
import pytest

from shelfrank.errors import BadInputError
from shelfrank.llm.additive import AdditiveModel
from shelfrank.llm.language import identify_languages, train_language_model
from shelfrank.llm.quality import score_quality, train_quality_model
from shelfrank.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    sort_rows,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [
    (None, 1),
    (0, None),
    (1, 7),
    (9001, 0),
    (9005, 0),
    (9005, 0),
    (9005, 1),
    (12345, 1),
]
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ä ung ver ne", "cc": "да ни ко ре му"}
TOXIC_WORDS = [f"grobl{suffix}" for suffix in ("ak", "ix", "um", "ot")]


def test_identifies_languages_by_words_with_subword_fallback(spark):
    rng = random.Random(11)
    train_rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    # A word that looks like one language but is frequent in another.
    train_rows += [
        ("kalomineru " * 9, "bb"),
        (None, "aa"),
        ("unlabelled", None),
        ("42", "dd"),
    ]
    model = train_language_model(
        spark.createDataFrame(train_rows, ["text", "lang"]), table_entries=300
    )
    assert model.languages == list(SYLLABLES) and len(model.words.keys) < 350

    expected = {
        generate_text(rng, 8, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    }
    expected |= {
        "Kalomineru!": "bb",
        "rulokamilo": "aa",
        "ДАНИКОРЕМУ": "cc",
        "qqäqq": "bb",
    }
    expected |= {"ka " * 50 + "schung " * 400_000: "bb", "漢字": "aa"}
    expected |= dict.fromkeys([None, "", "12 + 3 😀", "́"], "und")
    rows = [*enumerate(expected), *EDGE_CASE_ROWS]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "fields", "lang", "score"
    )
    actual = identify_languages(docs, model).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert {
        row.text: row.lang_pred for row in actual if row.text in expected
    } == expected
    assert all(0 <= row.score <= 1 for row in actual)
    assert preserves_extra_columns(actual, "fields", "lang")


def test_rejects_too_many_languages(spark):
    with pytest.raises(BadInputError):
        train_language_model(
            spark.range(3).selectExpr("'a' text", "id lang"), max_languages=2
        )


def test_quality_model_generalises_to_unlabelled_texts(spark):
    rng = random.Random(12)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:9]} " * 30,
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [
        text if i % 3 else rng.choice(corruptions)(text) for i, text in enumerate(texts)
    ]
    rows = [
        *enumerate(texts),
        (402, f"{texts[1]} {'buy now ' * 400_000}"),
        *EDGE_CASE_ROWS,
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(300)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "label", "features", "score"
    )

    actual = score_quality(
        docs, train_quality_model(docs, labels, max_documents=250)
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    scores = {row.doc_id: row.score for row in actual}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in [*range(300, 400), 402])
    assert all(0 <= row.score <= 1 for row in actual) and scores[9001] == scores[9002]
    assert preserves_extra_columns(actual, "label", "features")


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(13).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    main_effects, pairwise = (
        AdditiveModel.fit(features[:3000], labels[:3000], pairs=n) for n in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert (
        np.mean((main_effects.probabilities(features[3000:]) > 0.5) == labels[3000:])
        < 0.6
    )
    assert (
        np.mean((pairwise.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.95
    )


def test_detects_toxic_passages_at_any_position_in_unlabelled_texts(spark):
    rng = random.Random(14)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(500)]
    texts = [
        t if i % 5 else f"{t} {' '.join(rng.sample(TOXIC_WORDS, 2))}"
        for i, t in enumerate(texts)
    ]
    passages = ["Groblak, ka groblix groblum", "groblen groblot GROBLAK"]
    long_text = f"é {passages[0]} {'ka lo mi ' * 100_000}{passages[1]}!"
    rows = [*enumerate(texts), (500, long_text), *EDGE_CASE_ROWS]
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(400)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "label", "fold", "passages"
    )

    actual = score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    by_id = {row.doc_id: row for row in actual}
    assert all((by_id[i].score >= 0.5) == (i % 5 == 0) for i in range(400, 501))
    assert [
        long_text[passage.start : passage.end] for passage in by_id[500].passages
    ] == passages
    assert (
        0 <= by_id[9001].score == by_id[9002].score == min(row.score for row in actual)
    )
    assert preserves_extra_columns(actual, "label", "fold")


def test_models_trained_on_empty_input_return_default_predictions(spark):
    docs = spark.createDataFrame([(1, "some text", "aa")], f"{SCHEMA}, lang string")
    empty_docs = docs.limit(0)
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    cases = [
        (
            identify_languages,
            train_language_model(empty_docs),
            lambda row: row.lang_pred == "und",
        ),
        (
            score_quality,
            train_quality_model(empty_docs, labels),
            lambda row: row.score == 0.5,
        ),
        (
            score_toxicity,
            train_toxicity_model(empty_docs, labels),
            lambda row: 0 < row.score < 0.5,
        ),
    ]
    for predict, model, is_expected in cases:
        assert predict(empty_docs, model).collect() == []
        assert is_expected(predict(docs, model).first())
