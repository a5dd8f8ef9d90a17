"""Wide ridge regression on the twelve dense features plus sparse query term weights."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    lit,
    map_concat,
    map_from_arrays,
    sequence,
    stddev_samp,
    transform_keys,
)

from shelfrank.columns import FEATURES, LABEL, PREDICTION
from shelfrank.errors import BadInputError
from shelfrank.functions.vectors import to_sparse_ml
from shelfrank.operators.features import feature_array
from shelfrank.operators.skew import packed

WIDE_VECTOR = "wide_features"
PENALTY = 0.005
_TASK_BYTES = 6 << 20


def assemble_wide_features(features: DataFrame, n_buckets: int) -> DataFrame:
    """Replace ``query_weights`` with one sparse vector of the twelve features and those weights."""
    offset = len(FEATURES)
    dense_features = map_from_arrays(sequence(lit(0), lit(offset - 1)), feature_array())
    term_features = transform_keys("query_weights", lambda bucket, _: bucket + offset)
    wide_vector = to_sparse_ml(
        map_concat(dense_features, term_features), offset + n_buckets
    )
    return features.withColumn(WIDE_VECTOR, wide_vector).drop("query_weights")


@dataclass(frozen=True)
class RidgeModel:
    fitted: LinearRegressionModel

    def score(self, wide_features: DataFrame, output: str = PREDICTION) -> DataFrame:
        return self.fitted.transform(wide_features, {self.fitted.predictionCol: output})


def fit_ridge(wide_features: DataFrame, penalty: float = PENALTY) -> RidgeModel:
    """Minimize half the mean squared error plus ``penalty`` times the sum of squared coefficients.

    Features are not standardized and the intercept is not penalized. Each L-BFGS step is one pass
    over the sparse rows, so the Gram matrix is never built.
    """
    n_rows, label_stddev = wide_features.agg(count("*"), stddev_samp(LABEL)).first()
    if not n_rows:
        raise BadInputError("there are no judged pairs to learn from")
    estimator = LinearRegression(
        featuresCol=WIDE_VECTOR,
        labelCol=LABEL,
        # Spark halves its L2 penalty and divides it by the label's sample standard deviation.
        regParam=2 * penalty * (label_stddev or 0.0),
        standardization=False,
        solver="l-bfgs",
        maxIter=5000,
        tol=1e-13,
    )
    return RidgeModel(estimator.fit(packed(wide_features, _TASK_BYTES)))
