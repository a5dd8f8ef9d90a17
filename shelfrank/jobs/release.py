"""Tune the production model, save it to a persistent release directory, and predict with it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.errors import IncompleteModelError
from shelfrank.jobs.inputs import Inputs, Settings
from shelfrank.models.bundle import ModelBundle
from shelfrank.models.linear import fit_linear
from shelfrank.models.selection import tune_boosted_trees
from shelfrank.operators.features import featurize, materialize_features
from shelfrank.operators.holdout import with_split
from shelfrank.operators.idf import Idf
from shelfrank.sources.sinks import write_predictions


def release_model(
    spark: SparkSession,
    train: str,
    attributes: str,
    descriptions: str,
    model: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune the tree hyperparameters, refit on all labeled pairs, and save a new model version.

    Returns the grid search results, which are also saved. Pairs with invalid labels are quarantined
    under the model directory unless ``settings.quarantine`` is set. If the run is interrupted, the
    previous version stays active.
    """
    settings = replace(
        settings, quarantine=settings.quarantine or f"{model}/quarantine"
    )
    inputs = Inputs(
        spark, settings, train=train, attributes=attributes, descriptions=descriptions
    )
    catalog = inputs.catalog()
    idf = Idf.fit(inputs.judged, catalog)
    features = materialize_features(
        with_split(featurize(inputs.judged, catalog, idf)), "split"
    )
    tuning = tune_boosted_trees(features, refit_on_all=True)
    search_results = [row.asDict() for row in tuning.grid.collect()]
    models = fit_linear(features), tuning.model
    ModelBundle(catalog.analyzer, idf, *models, tuning.settings, search_results).save(
        spark, model
    )
    return tuning.grid


def predict_with_release(
    spark: SparkSession,
    model: str,
    test: str,
    attributes: str,
    descriptions: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write a released model's predictions for the test pairs as CSV, without training data.

    Returns the written rows with the release's hyperparameters and validation RMSE.
    """
    bundle = ModelBundle.load(spark, model)
    best_trial = next((row for row in bundle.search if row["is_best"]), None)
    if best_trial is None:
        raise IncompleteModelError(f"the newest version in {model} is no release")
    inputs = Inputs(
        spark, settings, test=test, attributes=attributes, descriptions=descriptions
    )
    features = featurize(
        inputs.feeds["test"], inputs.catalog(bundle.analyzer), bundle.idf
    )
    metadata_columns = {name: lit(best_trial[name]) for name in ("max_depth", "trees")}
    metadata_columns["validation_rmse"] = lit(best_trial["validation_rmse"]).cast(
        "double"
    )
    return write_predictions(bundle.boosted.score(features), output).withColumns(
        metadata_columns
    )
