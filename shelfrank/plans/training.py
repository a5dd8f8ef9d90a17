"""Queries that fit models on the training split of the labeled pairs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import LABEL, PREDICTION, QUERY
from shelfrank.jobs.batch import evaluate
from shelfrank.models import bayes, linear, ridge, selection, trees
from shelfrank.models.bundle import ModelBundle
from shelfrank.operators.holdout import split_train_validation
from shelfrank.operators.reports import create_small_dataframe
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.scratch import materialize

_JUDGMENT_COLUMNS = ("id", "split", LABEL)


def _fit_and_score(
    dataset: ShopDataset, fit: Callable, *extra_columns: str
) -> DataFrame:
    features = dataset.stored_train_features()
    train_df, _ = split_train_validation(features)
    return (
        fit(train_df)
        .score(features)
        .select(*_JUDGMENT_COLUMNS, PREDICTION, *extra_columns)
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression and score all labeled pairs."""
    return _fit_and_score(ShopDataset(spark, data_dir), linear.fit_linear)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree and return the leaf and prediction for each labeled pair."""
    features = ShopDataset(spark, data_dir).stored_train_features()
    train_df, _ = split_train_validation(features)
    return (
        trees.fit_tree(train_df)
        .score_with_leaf(features)
        .select(*_JUDGMENT_COLUMNS, "leaf", PREDICTION)
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and score all labeled pairs."""
    return _fit_and_score(ShopDataset(spark, data_dir), trees.fit_forest)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score all labeled pairs."""
    return _fit_and_score(ShopDataset(spark, data_dir), trees.fit_boosted_trees)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes and return each labeled pair's most likely grade and its probability."""
    return _fit_and_score(
        ShopDataset(spark, data_dir), bayes.fit_naive_bayes, "probability"
    )


def fit_ridge_on_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on the features and query term weights, and score all labeled pairs."""
    dataset = ShopDataset(spark, data_dir)
    wide_df = ridge.assemble_wide_features(
        dataset.train_features("query_weights"), dataset.analyzer.n_buckets
    )
    wide_df = materialize(
        wide_df.select(*_JUDGMENT_COLUMNS, ridge.WIDE_VECTOR), "wide-features"
    )
    train_df, _ = split_train_validation(wide_df)
    return (
        ridge.fit_ridge(train_df).score(wide_df).select(*_JUDGMENT_COLUMNS, PREDICTION)
    )


def fit_pairwise_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a within-query pairwise ranker on all labeled pairs and return its feature weights."""
    model = linear.fit_pairwise_ranker(
        ShopDataset(spark, data_dir).stored_train_features(QUERY)
    )
    return create_small_dataframe(
        spark, model.coefficients.items(), "feature string, weight double"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error and training time of each of the four regressors."""
    dataset = ShopDataset(spark, data_dir)
    return evaluate(
        spark, dataset.path("train_pairs"), *dataset.catalog_paths, dataset.settings
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the per-fold error of all four regressors."""
    return selection.cross_validate(
        ShopDataset(spark, data_dir).stored_train_features()
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors by boosting iteration, with early stopping on the validation error."""
    return selection.boosting_curve(
        ShopDataset(spark, data_dir).stored_train_features()
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors per depth and tree count, and save the best model with its settings."""
    dataset = ShopDataset(spark, data_dir)
    features = dataset.stored_train_features()
    tuning = selection.tune_boosted_trees(features)
    baseline = linear.fit_linear(split_train_validation(features)[0])
    best_bundle = ModelBundle(
        dataset.analyzer, dataset.train_idf, baseline, tuning.model, tuning.settings
    )
    best_bundle.save(spark, dataset.output("model"))
    return tuning.grid


def blend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation pairs with all four regressors and add the prediction mean and spread."""
    return selection.blend_models(ShopDataset(spark, data_dir).stored_train_features())
