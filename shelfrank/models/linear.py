"""Linear models fitted from sufficient statistics that Spark aggregates in one pass.

The cross-product sums of the twelve features and the label determine any least-squares fit on them
and its error. They are additive over disjoint sets of rows, so one aggregation by split or fold
supports any number of fits, and nothing larger than a 14x14 matrix is collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, posexplode_outer

from shelfrank.columns import FEATURES, LABEL, PREDICTION, QUERY
from shelfrank.errors import BadInputError

VARIABLES = (*FEATURES, LABEL)
_N_VARIABLES = len(VARIABLES)

# Relative tolerances for floating-point noise: in a variable's range, and in the variance of a
# linear combination of standardized features.
_CONSTANT_RANGE_TOLERANCE = 1e-12
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature used."""

    intercept: float
    coefficients: dict[str, float]

    def score(self, features: DataFrame, output: str = PREDICTION) -> DataFrame:
        terms = "".join(
            f" + {weight}D * {name}" for name, weight in self.coefficients.items()
        )
        return features.withColumn(output, expr(f"{self.intercept}D{terms}"))


@dataclass(frozen=True, eq=False)
class Moments:
    """Cross-product sums of a constant 1 and the ``VARIABLES``, with the min and max of each.

    ``Moments()`` represents an empty dataset.
    """

    products: np.ndarray = field(
        default_factory=lambda: np.zeros((_N_VARIABLES + 1, _N_VARIABLES + 1))
    )
    least: np.ndarray = field(default_factory=lambda: np.full(_N_VARIABLES + 1, np.inf))
    greatest: np.ndarray = field(
        default_factory=lambda: np.full(_N_VARIABLES + 1, -np.inf)
    )

    @classmethod
    def of(cls, features: DataFrame, weight: str = "1") -> "Moments":
        """Compute the moments of all rows, using the ``weight`` column as frequency weights."""
        return cls.by(features, lit("all"), weight)["all"]

    @classmethod
    def by(cls, features: DataFrame, group: Column, weight: str = "1") -> defaultdict:
        """Compute moments per ``group``, which must be low-cardinality, such as a split or fold."""
        factors = array(lit(1), *VARIABLES).cast("array<double>").alias("factors")
        weighted = col("value") * col("weight")
        cross_products = [
            F.sum(weighted * col("factors")[j]) for j in range(_N_VARIABLES + 1)
        ]
        matrix_rows = (
            features.select(group.alias("group"), factors, expr(weight).alias("weight"))
            .select("*", posexplode_outer("factors").alias("index", "value"))
            .groupBy("group", "index")
            .agg(array(*cross_products), F.min("value"), F.max("value"))
        )
        moments_by_group = defaultdict(cls)
        for key, index, *aggregates in matrix_rows.collect():
            moments = moments_by_group[key]
            moments.products[index], moments.least[index], moments.greatest[index] = (
                aggregates
            )
        return moments_by_group

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.products + other.products,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
        )

    @property
    def n_rows(self) -> int:
        return int(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        if not self.n_rows:
            raise BadInputError("there are no judged pairs to learn from")
        return self.products[0, 1:] / self.n_rows

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance, exactly 0 for a constant variable."""
        mean = self.mean
        non_constant = (self.greatest - self.least)[
            1:
        ] > _CONSTANT_RANGE_TOLERANCE * np.abs(mean)
        covariance = self.products[1:, 1:] / self.n_rows - np.outer(mean, mean)
        return covariance * np.outer(non_constant, non_constant)

    @property
    def stddev(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.covariance), 0.0))

    def least_squares(self, features: Sequence[str] = FEATURES) -> LinearModel:
        """Fit ordinary least squares with an intercept. With no features, it predicts the mean."""
        indices = [VARIABLES.index(name) for name in features]
        return self._model(
            features, _solve_normal_equations(self.covariance, self.stddev, indices)
        )

    def lasso(self, penalty: float) -> tuple[LinearModel, np.ndarray]:
        """Minimize half the mean squared error plus an L1 penalty on standardized coefficients.

        Returns the model on the original feature scale, and the standardized coefficients.
        """
        inv_stddev = _safe_reciprocal(self.stddev[:-1])
        covariance = self.covariance
        correlation = covariance[:-1, :-1] * np.outer(inv_stddev, inv_stddev)
        standardized = _coordinate_descent(
            correlation, covariance[:-1, -1] * inv_stddev, penalty
        )
        return self._model(FEATURES, standardized * inv_stddev), standardized

    def rmse(self, model: LinearModel) -> float | None:
        """Return the model's root mean squared error on these rows, or None if there are none."""
        if not self.n_rows:
            return None
        residual_coefs = np.array(
            [*(model.coefficients.get(name, 0.0) for name in FEATURES), -1.0]
        )
        bias = model.intercept + residual_coefs @ self.mean
        return float(
            np.sqrt(
                max(residual_coefs @ self.covariance @ residual_coefs, 0.0)
                + bias * bias
            )
        )

    def _model(self, features: Sequence[str], weights: np.ndarray) -> LinearModel:
        means = self.mean[[VARIABLES.index(name) for name in features]]
        intercept = float(self.mean[-1] - weights @ means)
        return LinearModel(intercept, dict(zip(features, weights.tolist())))


def fit_linear(features: DataFrame) -> LinearModel:
    """Fit least squares in closed form. Constant or collinear features are allowed."""
    return Moments.of(features).least_squares()


def fit_pairwise_ranker(features: DataFrame) -> LinearModel:
    """Fit weights whose score differences best match the label differences within each query.

    The sum of squared pairwise differences within a query, divided by its row count, equals the
    sum of squared deviations from the query mean. This avoids generating pairs: the fit only needs
    the total covariance minus the covariance of the query means.
    """
    query_means = features.groupBy(QUERY).agg(
        count("*").alias("n_rows"), *(avg(name).alias(name) for name in VARIABLES)
    )
    total = Moments.of(features)
    within_query_cov = (
        total.covariance - Moments.of(query_means, weight="n_rows").covariance
    )
    weights = _solve_normal_equations(
        within_query_cov, total.stddev, list(range(len(FEATURES)))
    )
    return LinearModel(0.0, dict(zip(FEATURES, weights.tolist())))


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)


def _solve_normal_equations(
    covariance: np.ndarray, stddev: np.ndarray, indices: list[int]
) -> np.ndarray:
    """Solve the normal equations on standardized features, dropping zero-variance directions."""
    inv_stddev = _safe_reciprocal(stddev[indices])
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(indices, indices)] * np.outer(inv_stddev, inv_stddev)
    )
    inverse = _safe_reciprocal(
        np.where(eigenvalues > _COLLINEARITY_TOLERANCE, eigenvalues, 0.0)
    )
    return inv_stddev * (
        eigenvectors
        @ (inverse * (eigenvectors.T @ (covariance[indices, -1] * inv_stddev)))
    )


def _coordinate_descent(
    correlation: np.ndarray, target: np.ndarray, penalty: float, max_iter: int = 100_000
) -> np.ndarray:
    """Solve the lasso using covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(target))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for j, row in enumerate(correlation):
            unpenalized = target[j] - row @ weights + weights[j]
            weights[j] = unpenalized - min(max(unpenalized, -penalty), penalty)
        if np.abs(weights - prev_weights).max() < 1e-13:
            break
    return weights
