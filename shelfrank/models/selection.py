"""Model selection and hyperparameter tuning.

These functions take the features of judged pairs with a ``split`` column and scan them many times,
so pass a materialized table. Independent fits run concurrently.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from shelfrank.columns import FEATURES, LABEL, PREDICTION
from shelfrank.concurrency import run_concurrently
from shelfrank.functions.splits import draw
from shelfrank.models.linear import Moments, fit_linear
from shelfrank.models.trees import (
    BoostedModel,
    fit_boosted_trees,
    fit_forest,
    fit_tree,
    laid_out_once,
)
from shelfrank.operators.evaluation import rmse
from shelfrank.operators.holdout import count_split_rows, split_train_validation
from shelfrank.operators.reports import create_small_dataframe
from shelfrank.sources.scratch import materialize, scratch_scope

TREE_REGRESSORS = {
    "tree": fit_tree,
    "forest": fit_forest,
    "boosted_trees": fit_boosted_trees,
}
REGRESSORS = {"linear": fit_linear, **TREE_REGRESSORS}


def _held_out_rmse(fit, train: DataFrame, validation: DataFrame) -> float | None:
    return fit(train).score(validation).agg(rmse()).first()[0]


def compare_models(features: DataFrame) -> DataFrame:
    """Fit each regressor on the same rows, and report its validation RMSE and elapsed seconds.

    Models run sequentially so that resource contention does not distort the timings.
    """
    split_counts = count_split_rows(features)
    rows = []
    for name, fit in REGRESSORS.items():
        start_time = time.perf_counter()
        error = _held_out_rmse(fit, *split_train_validation(features))
        rows.append((name, *split_counts, error, time.perf_counter() - start_time))
    schema = "model string, fit_rows bigint, validation_rows bigint, rmse double, seconds double"
    return create_small_dataframe(features.sparkSession, rows, schema)


def cross_validate(features: DataFrame, n_folds: int = 5) -> DataFrame:
    """Report each regressor's RMSE per fold, with a baseline that predicts the training mean."""
    # Assigning a fold costs more than reading the row, and every fit scans its rows several times.
    with_folds = features.select(
        "id", LABEL, *FEATURES, (draw("id") % n_folds).alias("fold")
    )
    with scratch_scope(features.sparkSession):
        return _compute_fold_errors(materialize(with_folds, "folds"), n_folds)


def _compute_fold_errors(features: DataFrame, n_folds: int) -> DataFrame:
    spark, fold = features.sparkSession, col("fold")
    val_moments = Moments.by(features, fold)
    folds = range(n_folds)
    train_moments = {
        k: sum((val_moments[j] for j in folds if j != k), Moments()) for k in folds
    }
    usable_folds = [
        k for k in folds if val_moments[k].n_rows and train_moments[k].n_rows
    ]

    def evaluate_tree_models(k: int) -> dict[tuple[str, int], float | None]:
        train = features.filter(fold != k)
        validation = features.filter(fold == k)
        with laid_out_once(train):
            regressors = TREE_REGRESSORS.items()
            return {
                (name, k): _held_out_rmse(fit, train, validation)
                for name, fit in regressors
            }

    errors_by_fold = run_concurrently(
        spark, [partial(evaluate_tree_models, k) for k in usable_folds]
    )
    errors = {
        key: error
        for fold_errors in errors_by_fold
        for key, error in fold_errors.items()
    }
    errors.update(
        {
            ("linear", k): val_moments[k].rmse(train_moments[k].least_squares())
            for k in usable_folds
        }
    )
    baselines = {
        k: val_moments[k].rmse(train_moments[k].least_squares(features=()))
        for k in usable_folds
    }
    rows = [
        (
            name,
            k,
            train_moments[k].n_rows,
            val_moments[k].n_rows,
            errors.get((name, k)),
            baselines.get(k),
        )
        for name in REGRESSORS
        for k in folds
    ]
    schema = (
        "model string, fold int, fit_rows bigint, validation_rows bigint, "
        "rmse double, baseline_rmse double"
    )
    return create_small_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class _BoostingRun:
    """A boosted model with its training and validation RMSE after each tree."""

    model: BoostedModel
    errors: list[tuple[float, float | None]]

    @classmethod
    def on(cls, features: DataFrame, **settings: int) -> "_BoostingRun":
        train, validation = split_train_validation(features)
        model = fit_boosted_trees(train, **settings)
        return cls(
            model, list(zip(model.staged_rmse(train), model.staged_rmse(validation)))
        )

    def validation_rmse(self, n_trees: int) -> float:
        """Return the RMSE at ``n_trees``, or inf without validation rows so all settings tie."""
        error = self.errors[n_trees - 1][1]
        return float("inf") if error is None else error


def boosting_curve(
    features: DataFrame, max_trees: int = 60, patience: int = 5
) -> DataFrame:
    """Report RMSE per tree count, stopping after ``patience`` trees with no validation improvement.

    A fitted ensemble cannot be warm-started, so it is refitted with three times as many trees
    until early stopping triggers. A shorter run is a prefix of a longer one.
    """
    tree_counts = [max_trees]
    while tree_counts[0] // 3 > patience:
        tree_counts.insert(0, tree_counts[0] // 3)
    for n_trees in tree_counts:
        run = _BoostingRun.on(features, n_trees=n_trees)
        best_iter = last_iter = 1
        while last_iter < n_trees and last_iter - best_iter < patience:
            last_iter += 1
            best_iter = min(best_iter, last_iter, key=run.validation_rmse)
        if last_iter - best_iter == patience:
            break
    rows = [(n, *run.errors[n - 1], n == best_iter) for n in range(1, last_iter + 1)]
    schema = "trees int, fit_rmse double, validation_rmse double, is_best boolean"
    return create_small_dataframe(features.sparkSession, rows, schema)


@dataclass(frozen=True)
class TuningResult:
    """Grid search results, with the best model and its hyperparameters."""

    grid: DataFrame
    model: BoostedModel
    settings: dict[str, int]


def tune_boosted_trees(
    features: DataFrame,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (10, 20, 40),
    refit_on_all: bool = False,
) -> TuningResult:
    """Grid search over depth and tree count. Break ties by lower depth, then by fewer trees.

    One run per depth covers all tree counts, since a shorter run is a prefix of a longer one. With
    ``refit_on_all``, the returned model is refitted on both the training and validation rows.
    """
    spark = features.sparkSession
    max_trees = max(tree_counts)
    fit_tasks = [
        partial(_BoostingRun.on, features, n_trees=max_trees, max_depth=d)
        for d in depths
    ]
    with laid_out_once(split_train_validation(features)[0]):
        runs = dict(zip(depths, run_concurrently(spark, fit_tasks)))
    param_grid = sorted((depth, n_trees) for depth in depths for n_trees in tree_counts)
    best_params = min(
        param_grid, key=lambda params: runs[params[0]].validation_rmse(params[1])
    )
    split_counts = count_split_rows(features)
    rows = [
        (d, n, *split_counts, *runs[d].errors[n - 1], (d, n) == best_params)
        for d, n in param_grid
    ]
    schema = (
        "max_depth int, trees int, fit_rows bigint, validation_rows bigint, "
        "fit_rmse double, validation_rmse double, is_best boolean"
    )
    settings = {"max_depth": best_params[0], "n_trees": best_params[1]}
    model = runs[best_params[0]].model
    if refit_on_all or settings["n_trees"] < max_trees:
        model = fit_boosted_trees(
            features if refit_on_all else split_train_validation(features)[0],
            **settings,
        )
    return TuningResult(create_small_dataframe(spark, rows, schema), model, settings)


def blend_models(features: DataFrame) -> DataFrame:
    """Score the validation rows with each regressor, and add the predictions' mean and range."""
    train, scored = split_train_validation(features)
    prediction_cols = [
        f"{name.removesuffix('_trees')}_{PREDICTION}" for name in REGRESSORS
    ]
    fit_tasks = [partial(fit, train) for fit in REGRESSORS.values()]
    for prediction_col, model in zip(
        prediction_cols, run_concurrently(features.sparkSession, fit_tasks)
    ):
        scored = model.score(scored, prediction_col)
    return scored.select(
        "id",
        LABEL,
        *prediction_cols,
        (sum(map(col, prediction_cols)) / len(prediction_cols)).alias("blend"),
        (greatest(*prediction_cols) - least(*prediction_cols)).alias("spread"),
    )
