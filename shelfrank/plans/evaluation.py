"""Queries for model evaluation and diagnostics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from shelfrank.columns import QUERY
from shelfrank.models import diagnostics
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.linear import Moments
from shelfrank.operators import evaluation, ranking
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.features import featurize, materialize_features
from shelfrank.operators.holdout import split_train_validation, with_split
from shelfrank.operators.idf import Idf
from shelfrank.operators.reports import union_with_label
from shelfrank.operators.synonyms import expand_queries, learn_synonyms
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.scratch import materialize
from shelfrank.stores.judgments import get_distinct_valid_votes


def _with_linear_and_mean_predictions(features: DataFrame) -> DataFrame:
    """Add ``linear`` and ``mean`` predictions from models fitted on the training split."""
    moments = Moments.of(split_train_validation(features)[0])
    scored = moments.least_squares().score(features, "linear")
    return moments.least_squares(features=()).score(scored, "mean")


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation errors for least squares and a constant baseline."""
    scored = _with_linear_and_mean_predictions(
        ShopDataset(spark, data_dir).stored_train_features()
    )
    return evaluation.compute_errors_by_split(scored, ["linear", "mean"])


def evaluate_unseen_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear model RMSE on a split by query, fitting IDF on the training split only."""
    shop = ShopDataset(spark, data_dir)
    pairs = with_split(shop.judged, QUERY)
    idf = Idf.fit(split_train_validation(pairs)[0], shop.catalog)
    features = materialize_features(featurize(pairs, shop.catalog, idf), "split", QUERY)
    return (
        _with_linear_and_mean_predictions(features)
        .groupBy("split")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(QUERY).alias("search_terms"),
            evaluation.rmse("linear"),
            evaluation.rmse("mean").alias("baseline_rmse"),
        )
    )


def evaluate_synonym_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear model errors with and without query synonyms learned on the training split."""
    shop = ShopDataset(spark, data_dir)
    pairs = with_split(shop.judged)
    catalog = shop.catalog
    synonyms = learn_synonyms(split_train_validation(pairs)[0], catalog)
    expanded = materialize(
        expand_queries(pairs, synonyms, shop.analyzer), "expanded-pairs"
    )
    variants = {"as_typed": pairs, "expanded": expanded}
    return diagnostics.compare_feature_sets(
        spark,
        "variant string",
        list(variants),
        lambda name: featurize(variants[name], catalog),
    )


def hash_space_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear model errors at 0.1x, 1x and 10x the configured number of hash buckets."""
    shop = ShopDataset(spark, data_dir)
    judged = shop.judged
    catalog_tables = (shop.attributes, shop.descriptions)
    analyzer = shop.analyzer

    def build_features(n_buckets: int) -> DataFrame:
        catalog = Catalog.build(*catalog_tables, replace(analyzer, n_buckets=n_buckets))
        return with_split(featurize(judged, catalog))

    bucket_counts = (
        analyzer.n_buckets // 10,
        analyzer.n_buckets,
        analyzer.n_buckets * 10,
    )
    return diagnostics.compare_feature_sets(
        spark, "n_buckets int", bucket_counts, build_features
    )


def score_shift_by_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's score shift when using the batch's IDF instead of the training IDF."""
    shop = ShopDataset(spark, data_dir)
    pairs = shop.unjudged
    bundle = ModelBundle.train(shop.judged, shop.catalog)
    feature_sets = [
        materialize_features(featurize(pairs, shop.catalog, idf))
        for idf in (bundle.idf, None)
    ]
    models = {"linear": bundle.linear, "boosted_trees": bundle.boosted}
    shifts = {
        name: evaluation.compute_score_shift(*map(model.score, feature_sets))
        for name, model in models.items()
    }
    return union_with_label(shifts, "model")


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-rater agreement on requests, which gives a noise floor for model error."""
    return evaluation.compute_rater_agreement(
        get_distinct_valid_votes(ShopDataset(spark, data_dir).table("request_grades"))
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the linear model's validation error by query length and missing catalog text."""
    shop = ShopDataset(spark, data_dir)
    scored = shop.linear_validation(QUERY, "has_description", "has_attributes")
    return evaluation.compute_errors_by_segment(scored, shop.analyzer)


def worst_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 queries that contribute most to the linear model's validation error."""
    return evaluation.find_worst_queries(
        ShopDataset(spark, data_dir).linear_validation(QUERY)
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rater grade per 0.25-wide bin of the linear model's validation scores."""
    return evaluation.build_calibration_table(
        ShopDataset(spark, data_dir).linear_validation()
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's NDCG@10 for each validation query."""
    return ranking.compute_ndcg(ShopDataset(spark, data_dir).linear_validation(QUERY))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear model errors with each text field and each feature type removed in turn."""
    return diagnostics.feature_ablation(ShopDataset(spark, data_dir).train_features())


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features a linear model retains as the L1 penalty increases."""
    return diagnostics.lasso_path(ShopDataset(spark, data_dir).train_features())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear model errors when training on increasing fractions of the judgments."""
    return diagnostics.learning_curve(ShopDataset(spark, data_dir).train_features())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the linear, random forest and boosted tree models."""
    train_df, _ = split_train_validation(
        ShopDataset(spark, data_dir).stored_train_features()
    )
    return diagnostics.feature_importance(train_df)
