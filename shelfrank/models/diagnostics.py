"""Model and feature diagnostics. All linear fits in a report share one pass over the data."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.columns import FEATURES, PRODUCT_FIELDS, SIMILARITIES
from shelfrank.concurrency import run_concurrently
from shelfrank.functions.splits import FIT, FIT_PERCENT, VALIDATION, draw
from shelfrank.models.linear import VARIABLES, Moments
from shelfrank.models.trees import fit_boosted_trees, fit_forest
from shelfrank.operators.reports import create_small_dataframe


def _compute_split_moments(features: DataFrame) -> tuple[Moments, Moments]:
    moments = Moments.by(features, col("split"))
    return moments[FIT], moments[VALIDATION]


def feature_ablation(features: DataFrame) -> DataFrame:
    """Report least-squares RMSE with all features and with each field or measure left out."""
    train, validation = _compute_split_moments(features)
    variants = {"all": FEATURES}
    for group in (*PRODUCT_FIELDS, *SIMILARITIES, "hits"):
        variants[f"no_{group}"] = [
            name for name in FEATURES if group not in name.split("_")
        ]
    rows = []
    for variant, feature_names in variants.items():
        model = train.least_squares(feature_names)
        rows.append(
            (variant, len(feature_names), train.rmse(model), validation.rmse(model))
        )
    schema = "variant string, n_features int, fit_rmse double, validation_rmse double"
    return create_small_dataframe(features.sparkSession, rows, schema)


def compare_feature_sets(
    spark: SparkSession,
    variant_ddl: str,
    variants: Sequence,
    build_features: Callable[..., DataFrame],
) -> DataFrame:
    """Report least-squares RMSE per variant. ``variant_ddl`` defines the variant column."""

    def evaluate_variant(variant) -> tuple:
        train, validation = _compute_split_moments(build_features(variant))
        model = train.least_squares()
        return variant, train.rmse(model), validation.rmse(model)

    rows = run_concurrently(
        spark, [partial(evaluate_variant, variant) for variant in variants]
    )
    return create_small_dataframe(
        spark, rows, f"{variant_ddl}, fit_rmse double, validation_rmse double"
    )


def lasso_path(
    features: DataFrame, penalties: Sequence[float] = (0.1, 0.03, 0.01, 0.003, 0.001)
) -> DataFrame:
    """Report the standardized lasso coefficients and validation RMSE for each L1 penalty."""
    train, validation = _compute_split_moments(features)
    rows = []
    for path_no, penalty in enumerate(penalties, start=1):
        model, weights = train.lasso(penalty)
        objective = train.rmse(model) ** 2 / 2 + penalty * np.abs(weights).sum()
        n_nonzero = np.count_nonzero(weights)
        rows.append(
            (path_no, penalty, objective, weights, n_nonzero, validation.rmse(model))
        )
    schema = (
        "path_no int, penalty double, objective double, coefficients array<double>, "
        "non_zero int, validation_rmse double"
    )
    return create_small_dataframe(features.sparkSession, rows, schema)


def learning_curve(
    features: DataFrame, percentages: Sequence[int] = (10, 20, 40, 70)
) -> DataFrame:
    """Report least-squares RMSE for increasing percentages of IDs, with a fixed validation set."""
    bucket_moments = Moments.by(features, draw("id"))
    validation = sum(
        (bucket_moments[bucket] for bucket in range(FIT_PERCENT, 100)), Moments()
    )
    rows = []
    for percentage in percentages:
        train = sum((bucket_moments[bucket] for bucket in range(percentage)), Moments())
        errors = (None, None)
        if train.n_rows:
            model = train.least_squares()
            errors = (train.rmse(model), validation.rmse(model))
        rows.append((percentage, train.n_rows, *errors))
    schema = "draw_limit int, fit_rows bigint, fit_rmse double, validation_rmse double"
    return create_small_dataframe(features.sparkSession, rows, schema)


def feature_importance(features: DataFrame) -> DataFrame:
    """Report each feature's linear coefficient and its random forest and GBT importances."""
    spark = features.sparkSession
    fit_jobs = [
        partial(fit, features) for fit in (fit_boosted_trees, fit_forest, Moments.of)
    ]
    boosted, forest, moments = run_concurrently(spark, fit_jobs)
    weights = list(moments.least_squares().coefficients.values())
    rows = zip(
        FEATURES,
        range(len(FEATURES)),
        weights,
        weights * moments.stddev[:-1],
        forest.importances.values(),
        boosted.importances.values(),
    )
    schema = (
        "feature string, feature_no int, coefficient double, scaled_coefficient double, "
        "forest_importance double, boosted_importance double"
    )
    return create_small_dataframe(spark, rows, schema)


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label (null for constants)."""
    moments = Moments.of(features)

    def compute_correlation(i: int, j: int) -> float | None:
        scale = moments.stddev[i] * moments.stddev[j] if moments.n_rows else 0.0
        return np.clip(moments.covariance[i, j] / scale, -1.0, 1.0) if scale else None

    rows = [
        (VARIABLES[i], VARIABLES[j], moments.n_rows, compute_correlation(i, j))
        for i, j in combinations(range(len(VARIABLES)), 2)
    ]
    schema = "variable_a string, variable_b string, n_rows bigint, correlation double"
    return create_small_dataframe(features.sparkSession, rows, schema)
