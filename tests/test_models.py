"""Tests for model training, evaluation and explanation on synthetic data."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression

from shelfrank.columns import FEATURE_VECTOR, FEATURES, LABEL
from shelfrank.errors import BadInputError
from shelfrank.functions import branching
from shelfrank.functions.analyzer import Analyzer
from shelfrank.models import boosting, diagnostics, selection, trees
from shelfrank.models.bayes import fit_naive_bayes
from shelfrank.models.explanation import Explainer
from shelfrank.models.linear import fit_linear, fit_pairwise_ranker
from shelfrank.models.trees import fit_boosted_trees, fit_forest, fit_tree
from shelfrank.operators.evaluation import rmse, compute_score_shift
from shelfrank.operators.features import assemble_features
from shelfrank.operators.holdout import with_split
from tests.compare import get_physical_plan

N_ROWS = 80


@pytest.fixture
def x():
    return np.random.default_rng(3).random((N_ROWS, 12))


@pytest.fixture
def y(x):
    return x @ np.arange(12) / 20 + np.random.default_rng(4).random(N_ROWS)


@pytest.fixture
def table(spark):
    def build_features(x, y):
        rows = [
            (i, f"q{i % 9}", "fit", *x[i].tolist(), float(y[i])) for i in range(len(y))
        ]
        numeric_fields = ", ".join(f"{name} double" for name in (*FEATURES, LABEL))
        schema = f"id bigint, search_term string, split string, {numeric_fields}"
        return spark.createDataFrame(rows, schema).coalesce(2).cache()

    return build_features


def predictions(model, features):
    return [row.prediction for row in model.score(features).orderBy("id").collect()]


def test_least_squares_matches_spark_ml(table, x, y):
    features = table(x, y)
    estimator = LinearRegression(featuresCol=FEATURE_VECTOR, labelCol=LABEL, maxIter=10)
    expected = estimator.fit(assemble_features(features))
    model = fit_linear(features)
    assert list(model.coefficients.values()) == pytest.approx(
        expected.coefficients.toArray()
    )
    assert model.intercept == pytest.approx(expected.intercept)


@pytest.mark.parametrize("n_rows", [1, 5, N_ROWS])
def test_least_squares_handles_constant_and_collinear_features(table, x, y, n_rows):
    x[:, 0], x[:, 1], x[:, 2], x[:, 3] = 0.1, 0.0, x[:, 4], x[:, 5] - 3 * x[:, 6]
    x, y = x[:n_rows], y[:n_rows]
    design_matrix = np.column_stack([np.ones(n_rows), x])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    features = table(x, y)
    assert predictions(fit_linear(features), features) == pytest.approx(expected)


def test_constant_feature_has_null_correlation_and_zero_lasso_coefficient(table, x, y):
    x[:, 0] = 0.1
    features = table(x, y)
    null_rows = (
        diagnostics.feature_correlations(features)
        .filter("correlation IS NULL")
        .collect()
    )
    assert [row.variable_a for row in null_rows] == [FEATURES[0]] * 12
    for row in diagnostics.lasso_path(features).collect():
        assert row.coefficients[0] == 0 and row.validation_rmse is None


def test_pairwise_ranker_ignores_per_query_label_offset(table, x):
    query_ids = np.arange(N_ROWS) % 9
    x[:, 11] = query_ids / 7
    weights = np.append(np.arange(11.0), 0.0)
    model = fit_pairwise_ranker(table(x, x @ weights + query_ids**2))
    assert list(model.coefficients.values()) == pytest.approx(weights, abs=1e-8)


def test_naive_bayes_breaks_ties_by_lower_grade(table):
    features = table(np.ones((2, 12)), [2.33, -1.5])
    rows = fit_naive_bayes(features).score(features).collect()
    assert [(row.prediction, row.probability) for row in rows] == [(-1.5, 0.5)] * 2


@pytest.mark.parametrize("fit", [*selection.REGRESSORS.values(), fit_naive_bayes])
def test_empty_training_set_raises(table, fit):
    with pytest.raises(BadInputError):
        fit(table([], []))


@pytest.mark.parametrize(
    "fit", [fit_tree, fit_forest, partial(fit_boosted_trees, n_trees=3)]
)
def test_tree_models_are_independent_of_partitioning(spark, fit):
    """Use enough rows that the estimators compute bin edges from a sample."""
    exprs = [
        f"pmod(xxhash64(id, '{name}'), 9973) / 9973 AS {name}"
        for name in (*FEATURES, LABEL)
    ]
    features = spark.range(15_000, numPartitions=2).selectExpr("id", *exprs)
    first = fit(features)
    second = fit(features.repartition(7))
    assert predictions(first, features) == pytest.approx(
        predictions(second, features), abs=1e-12
    )


def test_boosting_stops_early_without_improvement(table, x, monkeypatch):
    tree_counts = []

    def fit_spy(features, n_trees):
        tree_counts.append(n_trees)
        return fit_boosted_trees(features, n_trees)

    monkeypatch.setattr(selection, "fit_boosted_trees", fit_spy)
    curve_df = selection.boosting_curve(
        with_split(table(x, np.full(N_ROWS, 2.0)).drop("split"))
    )
    assert [row.trees for row in curve_df.collect()] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ] and tree_counts == [6]


def test_only_predictive_feature_has_nonzero_contribution(table, x):
    x[:, 4] = np.arange(N_ROWS) % 4 == 0
    features = table(x, 1 + 2 * x[:, 4])
    explainer = Explainer.fit(fit_boosted_trees(features, n_trees=2), features)
    for row in explainer.explain(features).collect():
        assert row.base == pytest.approx(1.5)
        assert row.contributions == pytest.approx((row.relevance - 1.5) * np.eye(12)[4])


def test_task_payload_limits_are_configurable(spark, table, x, y):
    with pytest.raises(BadInputError, match="max_classes"):
        fit_naive_bayes(table(x, y), max_classes=5)
    with pytest.raises(BadInputError, match="max_words"):
        Analyzer.from_table(
            spark.range(3).selectExpr("string(id) AS word"), max_words=2
        )


def test_staged_rmse_matches_model_with_fewer_trees(table, x, y):
    features = table(x, y)
    expected_df = (
        fit_boosted_trees(features, n_trees=2, max_depth=2).score(features).agg(rmse())
    )
    staged_rmse = fit_boosted_trees(features, n_trees=4, max_depth=2).staged_rmse(
        features
    )
    assert staged_rmse[1] == pytest.approx(expected_df.first()[0])


def test_reported_rmse_is_null_without_validation_rows(table, x, y):
    tuning = selection.tune_boosted_trees(
        table(x, y), depths=(1, 2), tree_counts=(1, 2)
    )
    assert [(r.validation_rmse, r.is_best) for r in tuning.grid.collect()][:2] == [
        (None, True),
        (None, False),
    ]
    assert tuning.settings == {"max_depth": 1, "n_trees": 1}
    assert tuning.model.fitted.getNumTrees == 1
    folds = selection.cross_validate(table(x[:1], y[:1])).collect()
    assert len(folds) == 20 and {(row.rmse, row.baseline_rmse) for row in folds} == {
        (None, None)
    }


def test_rmse(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], ["relevance", "prediction"]
    )
    assert df.agg(rmse()).first()[0] == pytest.approx(0.816497)


@pytest.mark.parametrize(
    "n_rows, n_trees, depth", [(1, 2, 2), (20, 22, 1), (15_000, 2, 7)]
)
def test_blockwise_boosting_matches_spark_ml(
    spark, monkeypatch, n_rows, n_trees, depth
):
    columns = enumerate((*FEATURES, LABEL))
    exprs = [
        f"pmod(xxhash64(id, {k}), {2**k}) / 7 - {k % 3} AS {name}"
        for k, name in columns
    ]
    features = spark.range(n_rows).selectExpr("id", *exprs)
    column_params = {"featuresCol": FEATURE_VECTOR, "labelCol": LABEL}
    estimator = GBTRegressor(
        maxIter=n_trees, maxDepth=depth, seed=-131597770, **column_params
    )
    expected = trees._fit_estimator(estimator, features)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("learns row by row")
    )
    actual = fit_boosted_trees(features, n_trees, depth).fitted
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert actual.featureImportances == expected.featureImportances


def test_residual_sums_aggregates_blocks_into_one_histogram():
    batch = pa.record_batch(
        [np.full(9000, 2.0), np.arange(9000.0) % 3], ["label", "feature"]
    )
    blocks = list(
        map(branching.to_block, branching.bin_batches([batch] * 10, [np.array([1.0])]))
    )
    root = np.array([0]), np.array([255]), np.array([0]), np.array([0.0])
    (sums,) = branching.residual_sums(root, 0, 2, 1.0, blocks)
    assert len(blocks) == 3
    assert sums[:, 0, 0].tolist() == [
        [60_000, 30_000],
        [120_000, 60_000],
        [240_000, 120_000],
    ]


def test_score_shift_uses_single_shuffle(spark):
    schema = "id bigint, prediction double"
    old_df = spark.createDataFrame(
        [(1, 1.0), (1, 2.0), (2, 3.0), (3, 1.0), (None, 1.0)], schema
    )
    new_df = spark.createDataFrame(
        [(1, 3.0), (2, 1.0), (2, 0.0), (4, 9.0), (None, 9.0)], schema
    )
    report_df = compute_score_shift(old_df, new_df)
    plan = get_physical_plan(report_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert report_df.first() == pytest.approx((2, -0.5, 2.5**0.5, 2.0))


def test_explanations_sum_to_score_without_per_row_leaf_vectors(table, x, y):
    features = table(x, y)
    explained = Explainer.fit(fit_boosted_trees(features, n_trees=3), features).explain(
        features
    )
    assert "as array<int>" not in get_physical_plan(explained)
    rows = explained.collect()
    assert [r.base + sum(r.contributions) for r in rows] == pytest.approx(
        [r.score for r in rows]
    )
    assert np.mean([r.contributions for r in rows], axis=0) == pytest.approx(
        np.zeros(12)
    )


def test_cross_validation_uses_blockwise_boosting_for_every_fold(table, x, monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("learns row by row")
    )
    x[:, 4] = np.arange(N_ROWS) % 2
    folds_df = selection.cross_validate(table(x, 1 + x[:, 4]), n_folds=2)
    assert [
        row.rmse for row in folds_df.filter("model = 'boosted_trees'").collect()
    ] == [0, 0]


def test_tuning_uses_blockwise_boosting_and_unpersists_blocks(
    spark, table, x, y, monkeypatch
):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("learns row by row")
    )
    features = table(x, y)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    features.count()
    cached_before = set(get_cached_rdds())
    grid = selection.tune_boosted_trees(
        features, depths=(2,), tree_counts=(1, 3)
    ).grid.collect()
    assert (
        grid[1].fit_rmse < grid[0].fit_rmse and set(get_cached_rdds()) <= cached_before
    )


def make_synthetic_features(spark, n_rows):
    columns = enumerate((*FEATURES, LABEL))
    exprs = [
        f"pmod(xxhash64(id, {k}), {2**k}) / 7 - {k % 3} AS {name}"
        for k, name in columns
    ]
    return spark.range(n_rows).selectExpr("id", *exprs)


def test_blockwise_decision_tree_matches_spark_ml(spark, monkeypatch):
    features = make_synthetic_features(spark, 15_000)
    estimator = DecisionTreeRegressor(
        featuresCol=FEATURE_VECTOR, labelCol=LABEL, seed=926680331
    )
    expected = trees._fit_estimator(estimator, features)
    monkeypatch.setattr(
        DecisionTreeRegressor, "fit", lambda *_: pytest.fail("learns row by row")
    )
    actual = fit_tree(features).fitted
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )


def test_cross_validation_assigns_folds_once(table, x, y, monkeypatch):
    plans = []

    def capture_plans(fit, *split_dfs):
        plans.extend(df._jdf.queryExecution().analyzed().toString() for df in split_dfs)

    monkeypatch.setattr(selection, "_held_out_rmse", capture_plans)
    selection.cross_validate(table(x, y))
    assert len(plans) == 30 and not any("md5(" in plan for plan in plans)


def test_batched_staged_rmse_matches_spark_ml(spark, monkeypatch):
    features = make_synthetic_features(spark, 25_000)
    model = fit_boosted_trees(features.filter("id < 500"), n_trees=3, max_depth=3)
    expected = model.fitted.evaluateEachIteration(
        assemble_features(features), "squared"
    )
    monkeypatch.delattr(type(model.fitted), "evaluateEachIteration")
    assert model.staged_rmse(features) == pytest.approx(np.sqrt(expected), rel=1e-12)
    assert model.staged_rmse(features.filter("id < 0")) == [None] * 3


def test_tuning_reuses_cached_training_data_across_depths(spark, monkeypatch):
    plans = []

    def boost_spy(train_df, *args):
        plans.append(get_physical_plan(train_df))
        return boosting.boost(train_df, *args)

    monkeypatch.setattr(trees, "boost", boost_spy)
    selection.tune_boosted_trees(
        with_split(make_synthetic_features(spark, 50)), (1, 2), tree_counts=(1,)
    )
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]
