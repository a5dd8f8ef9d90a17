"""Multinomial naive Bayes with relevance grades as classes: a baseline for the regressors."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, lit

from shelfrank.columns import FEATURE_VECTOR, LABEL, PREDICTION
from shelfrank.errors import BadInputError
from shelfrank.operators.features import assemble_features


@dataclass(frozen=True)
class GradeClassifier:
    """A classifier that maps class index ``i`` to ``grades[i]``, with grades in ascending order."""

    fitted: NaiveBayesModel
    grades: list[float]

    def score(self, features: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add the predicted grade and its posterior ``probability``. Ties go to the lower grade."""
        return self.fitted.transform(assemble_features(features)).select(
            *features.columns,
            get(lit(self.grades), col("best_class").cast("int")).alias(output),
            array_max(vector_to_array("posteriors")).alias("probability"),
        )


def fit_naive_bayes(features: DataFrame, max_classes: int = 100_000) -> GradeClassifier:
    """Fit naive Bayes with Laplace smoothing. Grades may be any numbers, including fractions.

    Every task receives 13 values per grade, so input with over ``max_classes`` grades is rejected.
    """
    distinct_labels = features.select(LABEL).distinct().limit(max_classes + 1)
    grades = sorted(row[LABEL] for row in distinct_labels.collect())
    if not 0 < len(grades) <= max_classes:
        raise BadInputError(
            f"naive Bayes needs from 1 to max_classes={max_classes} grades"
        )
    estimator = NaiveBayes(
        featuresCol=FEATURE_VECTOR,
        labelCol="class",
        predictionCol="best_class",
        probabilityCol="posteriors",
        smoothing=1.0,
    )
    class_index = array_position(lit(grades), col(LABEL)) - 1
    return GradeClassifier(
        estimator.fit(assemble_features(features).withColumn("class", class_index)),
        grades,
    )
