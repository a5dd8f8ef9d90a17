"""Batch jobs for prediction, evaluation, model training, scoring and feature export."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import PRODUCT
from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.inputs import Inputs, Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.selection import compare_models
from shelfrank.models.trees import BoostedModel, fit_boosted_trees
from shelfrank.operators.features import (
    assemble_features,
    select_feature_columns,
    featurize,
    materialize_features,
)
from shelfrank.operators.holdout import with_split
from shelfrank.operators.idf import Idf
from shelfrank.sources.sinks import write_predictions, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionRun:
    """The written predictions and the training time of the boosted trees."""

    predictions: DataFrame
    fit_seconds: float


def train_and_predict(
    spark: SparkSession,
    train: str,
    test: str,
    attributes: str,
    descriptions: str,
    output: str,
    settings: Settings = Settings(),
    reuse_idf: bool = False,
) -> PredictionRun:
    """Fit boosted trees on all labeled pairs and write predictions for the test pairs as CSV.

    IDF weights are fitted separately on the test pairs, unless ``reuse_idf`` is set to reuse the
    training weights. Test features are computed concurrently with training.
    """
    inputs = Inputs(
        spark,
        settings,
        train=train,
        test=test,
        attributes=attributes,
        descriptions=descriptions,
    )
    train_df = inputs.judged
    catalog = inputs.catalog()
    shared_idf = Idf.fit(train_df, catalog) if reuse_idf else None

    def build_features(pairs: DataFrame) -> DataFrame:
        return materialize_features(featurize(pairs, catalog, shared_idf))

    def fit() -> tuple[BoostedModel, float]:
        features = build_features(train_df)
        start_time = time.perf_counter()
        return fit_boosted_trees(features), time.perf_counter() - start_time

    tasks = [fit, lambda: build_features(inputs.feeds["test"])]
    (model, fit_seconds), test_features = run_concurrently(spark, tasks)
    log.info("fitted the boosted trees in %.1f seconds", fit_seconds)
    return PredictionRun(
        write_predictions(model.score(test_features), output), fit_seconds
    )


def evaluate(
    spark: SparkSession,
    train: str,
    attributes: str,
    descriptions: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit the four regressors on 70% of the labeled pairs and report their holdout errors."""
    inputs = Inputs(
        spark, settings, train=train, attributes=attributes, descriptions=descriptions
    )
    features = with_split(featurize(inputs.judged, inputs.catalog()))
    return compare_models(materialize_features(features, "split"))


def train_model(
    spark: SparkSession,
    train: str,
    attributes: str,
    descriptions: str,
    model: str,
    settings: Settings = Settings(),
) -> ModelBundle:
    """Fit linear regression and boosted trees on all labeled pairs and save the model bundle."""
    inputs = Inputs(
        spark, settings, train=train, attributes=attributes, descriptions=descriptions
    )
    bundle = ModelBundle.train(inputs.judged, inputs.catalog())
    bundle.save(spark, model)
    return bundle


def score_pairs(
    spark: SparkSession,
    model: str,
    test: str,
    attributes: str,
    descriptions: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score unlabeled pairs with a saved model and write the scores as a Parquet table."""
    bundle = ModelBundle.load(spark, model)
    inputs = Inputs(
        spark, settings, test=test, attributes=attributes, descriptions=descriptions
    )
    scored_df = bundle.score(inputs.feeds["test"], inputs.catalog(bundle.analyzer))
    return write_table(scored_df.select("id", PRODUCT, *bundle.score_columns), output)


def export_features(
    spark: SparkSession,
    pairs: str,
    attributes: str,
    descriptions: str,
    output: str,
    settings: Settings = Settings(),
    judged: bool = False,
) -> DataFrame:
    """Write the pairs' twelve features, as columns and as one vector, to a Parquet table."""
    paths = {"train" if judged else "test": pairs}
    inputs = Inputs(
        spark, settings, attributes=attributes, descriptions=descriptions, **paths
    )
    features = featurize(
        inputs.judged if judged else inputs.feeds["test"], inputs.catalog()
    )
    return write_table(assemble_features(select_feature_columns(features)), output)
