"""Property checks for queries that sample or estimate and so have no exact expected output."""

import math
from collections import Counter

import numpy as np
import pytest

from shelfrank.columns import FEATURES
from shelfrank.plans import evaluation, features, scoring, streams, text, training
from tests.brute_force import queries as brute_force
from tests.brute_force.shop import (
    FIELDS,
    LeastSquares,
    group_by,
    mean,
    root_mean_square,
)
from tests.brute_force.text import draw, side, tokens
from tests.compare import assert_same_rows


def of(*queries):
    return pytest.mark.parametrize("query", queries)


def is_non_increasing(values):
    return all(curr <= prev + 1e-12 for prev, curr in zip(values, values[1:]))


def compute_rmse(rows, column="prediction"):
    return root_mean_square(row[column] - row.relevance for row in rows)


@of(training.fit_tree, training.fit_forest, training.fit_boosted_trees)
def test_tree_models_score_every_labeled_row(query, rows, shop):
    assert_same_rows(
        [r[:3] for r in rows], [(r.id, side(r.id), r.relevance) for r in shop.train]
    )
    train_rows = [row for row in rows if row.split == "fit"]
    assert compute_rmse(train_rows) < np.std([row.relevance for row in train_rows])


@of(training.fit_tree)
def test_leaf_predicts_mean_training_label(query, rows):
    leaves = group_by(rows, lambda row: row.leaf)
    assert 1 < len(leaves) <= 32
    for leaf in leaves.values():
        expected = mean(row.relevance for row in leaf if row.split == "fit")
        assert [row.prediction for row in leaf] == pytest.approx([expected] * len(leaf))


@of(scoring.train_and_predict)
def test_main_job_scores_every_unlabeled_row(query, rows, shop):
    assert Counter(row.id for row in rows) == Counter(row.id for row in shop.test)
    model = shop.saved_model
    linear_scores = (
        shop.test_weights.matrix(shop.test) @ model.coefficients + model.intercept
    )
    scores_by_id = dict(zip((row.id for row in shop.test), linear_scores))
    predictions = [row.prediction for row in rows]
    assert np.corrcoef(predictions, [scores_by_id[row.id] for row in rows])[0, 1] > 0.5
    assert abs(mean(predictions) - linear_scores.mean()) < 0.15


@of(scoring.predict_from_csv_delivery)
def test_delivery_job_scores_every_valid_record(query, rows, shop):
    description_counts = Counter(
        uid for uid, _ in brute_force.read_descriptions_csv(shop) if uid
    )
    expected = Counter()
    for feed, pair_id, uid, *_ in brute_force.read_pairs_csv(shop):
        if feed == "test":
            expected[pair_id or ""] += max(description_counts[uid], 1)
    assert Counter(row.id for row in rows) == expected
    assert all(math.isfinite(row.prediction) for row in rows)


@of(scoring.score_with_saved_model)
def test_saved_models_score_with_training_weights(query, rows, shop):
    expected = [(row.id, row.product, shop.saved_model(row)) for row in shop.test]
    assert_same_rows([row[:3] for row in rows], expected)
    assert np.corrcoef([row[2:] for row in rows], rowvar=False)[0, 1] > 0.5


@of(scoring.explain_scores)
def test_feature_contributions_sum_to_score(query, rows, shop):
    expected_keys = [
        (name, pair.id) for name, pairs, _ in shop.pair_sets for pair in pairs
    ]
    assert_same_rows([row[:2] for row in rows], expected_keys)
    assert [r.base + sum(r.contributions) for r in rows] == pytest.approx(
        [r.score for r in rows]
    )
    train_contributions = np.array(
        [row.contributions for row in rows if row.pair_set == "train"]
    )
    assert train_contributions.mean(axis=0) == pytest.approx(np.zeros(12), abs=1e-9)
    assert train_contributions.any(axis=0).sum() >= 6


@of(features.latent_similarities)
def test_latent_similarities_approximate_exact_svd(query, rows, shop):
    buckets = sorted({b for field in FIELDS for b in shop.weights.doc_freq[field]})

    def build_unit_vectors(pairs, field):
        vectors = [shop.weights.vector(field, pair.text(field)) for pair in pairs]
        norms = np.array([math.hypot(*vector.values()) or 1 for vector in vectors])
        return (
            np.array([[vec.get(b, 0.0) for b in buckets] for vec in vectors])
            / norms[:, None]
        )

    matrix = sum(build_unit_vectors(shop.train, field) for field in FIELDS)
    components = np.linalg.svd(matrix, full_matrices=False).Vh[:50].T
    for name, pairs, _ in shop.pair_sets:
        projected = [build_unit_vectors(pairs, field) @ components for field in FIELDS]
        norms = [np.linalg.norm(vecs, axis=1, keepdims=True) for vecs in projected]
        queries, *docs = (
            vecs / np.where(n < 1e-6, np.inf, n) for vecs, n in zip(projected, norms)
        )
        for column, vecs in enumerate(docs, 3):
            expected = sorted(
                zip((pair.id for pair in pairs), (queries * vecs).sum(axis=1))
            )
            actual = sorted(
                (row.id, row[column]) for row in rows if row.pair_set == name
            )
            assert np.abs(np.subtract(actual, expected)).sum(axis=1).mean() < 0.01


@of(evaluation.score_shift_by_idf)
def test_score_shifts_are_reported_for_both_models(query, rows, shop):
    by_model = {row.model: row[1:] for row in rows}
    assert by_model.keys() == {"linear", "boosted_trees"}
    assert by_model["linear"] == pytest.approx(brute_force.linear_score_shift(shop))


@of(streams.stream_score_requests)
def test_each_request_is_scored_once(query, rows, shop):
    requests = shop.requests.values()
    expected = [
        (r.request_id, r.product_uid, brute_force.score_request(shop, r))
        for r in requests
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert np.corrcoef([row[2:] for row in rows], rowvar=False)[0, 1] > 0.5


@of(training.compare_models)
def test_models_are_compared_on_same_split(query, rows, shop):
    assert [row.model for row in rows] == ["linear", "tree", "forest", "boosted_trees"]
    assert {row[1:3] for row in rows} == {(len(shop.fitting), len(shop.validation))}
    assert rows[0].rmse == pytest.approx(shop.holdout_model.rmse(shop.validation))
    assert all(row.rmse > 0 and row.seconds > 0 for row in rows)


@of(training.cross_validate_models)
def test_folds_are_assigned_by_id_hash(query, rows, shop):
    assert len({(row.model, row.fold) for row in rows}) == len(rows) == 20
    for row in rows:
        validation = [pair for pair in shop.train if draw(pair.id) % 5 == row.fold]
        train = [pair for pair in shop.train if draw(pair.id) % 5 != row.fold]
        assert (row.fit_rows, row.validation_rows) == (len(train), len(validation))
        baseline = LeastSquares(shop.weights, train, used=[])
        assert row.baseline_rmse == pytest.approx(baseline.rmse(validation))
        assert row.rmse > 0
        if row.model == "linear":
            assert row.rmse == pytest.approx(
                LeastSquares(shop.weights, train).rmse(validation)
            )


@of(training.boosting_curve)
def test_boosting_stops_five_trees_after_best_iteration(query, rows):
    assert [row.trees for row in rows] == list(range(1, len(rows) + 1))
    best = min(rows, key=lambda row: row.validation_rmse)
    assert [row for row in rows if row.is_best] == [best]
    assert len(rows) == min(best.trees + 5, 60)
    assert is_non_increasing([row.fit_rmse for row in rows])


@of(training.tune_boosted_trees)
def test_tuning_covers_parameter_grid(query, rows, shop):
    assert [row[:2] for row in rows] == [
        (d, n) for d in (3, 5, 7) for n in (10, 20, 40)
    ]
    assert {row[2:4] for row in rows} == {(len(shop.fitting), len(shop.validation))}
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.validation_rmse)
    ]
    for depth_rows in group_by(rows, lambda row: row.max_depth).values():
        assert is_non_increasing([row.fit_rmse for row in depth_rows])


@of(training.blend_models)
def test_blend_averages_four_models(query, rows, shop):
    expected = [
        (row.id, row.relevance, shop.holdout_model(row)) for row in shop.validation
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for row in rows:
        assert (row.blend, row.spread) == pytest.approx(
            (mean(row[2:6]), np.ptp(row[2:6]))
        )
    assert compute_rmse(rows, "blend") <= mean(
        compute_rmse(rows, column) for column in range(2, 6)
    )


@of(evaluation.feature_importance)
def test_feature_importances_sum_to_one(query, rows, shop):
    weights = shop.holdout_model.coefficients
    scaled_weights = weights * shop.weights.matrix(shop.fitting).std(axis=0)
    assert_same_rows(
        [row[:4] for row in rows], zip(FEATURES, range(12), weights, scaled_weights)
    )
    for importances in zip(*(row[4:] for row in rows)):
        assert min(importances) >= 0 and sum(importances) == pytest.approx(1)


@of(evaluation.lasso_path)
def test_lasso_solutions_are_optimal(query, rows, shop):
    raw = shop.weights.matrix(shop.fitting)
    raw_val = shop.weights.matrix(shop.validation)
    x, x_val = (
        (values - raw.mean(axis=0)) / raw.std(axis=0) for values in (raw, raw_val)
    )
    y = np.array([row.relevance for row in shop.fitting])
    assert [row.penalty for row in rows] == [0.1, 0.03, 0.01, 0.003, 0.001]
    for row in rows:
        weights = np.array(row.coefficients)
        residuals = y - y.mean() - x @ weights
        neg_gradient = x.T @ residuals / len(y)
        is_active = weights != 0
        assert neg_gradient[is_active] == pytest.approx(
            row.penalty * np.sign(weights[is_active])
        )
        assert np.all(np.abs(neg_gradient) <= row.penalty + 1e-9)
        objective = np.mean(residuals**2) / 2 + row.penalty * np.abs(weights).sum()
        errors = (
            y.mean() + x_val @ weights - [pair.relevance for pair in shop.validation]
        )
        assert (row.objective, row.non_zero) == pytest.approx(
            (objective, is_active.sum())
        )
        assert row.validation_rmse == pytest.approx(root_mean_square(errors))


@of(features.approx_feature_bins)
def test_bin_edges_approximate_quantiles(query, rows, shop):
    columns = dict(zip(FEATURES, shop.weights.matrix(shop.train).T))
    n = len(shop.train)
    assert_same_rows(
        [r[:3] for r in rows], [(f, k, n) for f in FEATURES for k in range(1, 32)]
    )
    for row in rows:
        values = columns[row.feature]
        target_rank = n * row.edge_no / 32
        tolerance = 0.001 * n + 1
        assert np.abs(values - row.edge).min() < 1e-9
        assert np.sum(values < row.edge - 1e-9) <= target_rank + tolerance
        assert np.sum(values <= row.edge + 1e-9) >= target_rank - tolerance


@of(text.approx_vocabulary_size)
def test_vocabulary_estimates_are_within_tolerance(query, rows, shop):
    texts = {field: shop.texts(field) for field in FIELDS}
    texts["all"] = [doc for field in FIELDS for doc in texts[field]]
    assert sorted(row.field for row in rows) == sorted(texts)
    for row in rows:
        field_tokens = [
            token for doc in texts[row.field] for token in tokens(doc) if token
        ]
        terms = {term for doc in texts[row.field] for term in shop.terms(doc) if term}
        assert row.token_count == len(field_tokens)
        assert row[2:] == pytest.approx(
            (len(set(field_tokens)), len(terms)), rel=0.05, abs=2
        )


@of(scoring.approx_retrieve_candidates)
def test_approximate_search_scores_are_close_to_exact_top_k(query, rows, shop):
    hits_by_query = group_by(
        sorted(rows, key=lambda row: row.place), lambda row: row.search_term
    )
    queries = {pair.search_term for pair in shop.test_pairs} - {None}
    assert hits_by_query.keys() <= queries
    for search_term, cosines in brute_force.matches(shop, queries):
        hits = hits_by_query.get(search_term, [])
        products = [row.product_uid for row in hits]
        assert bool(hits) == bool(cosines) and len(hits) <= 10
        assert products == [product for product in cosines if product in products]
        assert [row.place for row in hits] == list(range(1, len(hits) + 1))
        assert [row.cosine for row in hits] == pytest.approx(
            [cosines[p] for p in products]
        )
        assert sum(row.cosine for row in hits) >= 0.9 * sum(list(cosines.values())[:10])
