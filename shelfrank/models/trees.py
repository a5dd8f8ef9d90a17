"""Regression trees, random forests and boosted trees, as ``pyspark.ml`` models."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, xxhash64

from shelfrank.columns import FEATURE_VECTOR, FEATURES, LABEL, PREDICTION
from shelfrank.errors import BadInputError
from shelfrank.functions import branching
from shelfrank.models.boosting import boost
from shelfrank.operators.features import assemble_features

# Production hyperparameters, which match Spark's defaults.
MAX_DEPTH = 5
MAX_BINS = 32
N_TREES = 20
STEP_SIZE = 0.1

# The default seed of Spark's JVM estimator. PySpark's own default changes with every process.
_FOREST_SEED = 235498149
# The seed that ``DecisionTreeRegressor`` uses by default when sampling rows to compute bin edges.
_TREE_EDGE_SEED = 1563110346

# Each of the many training passes launches new tasks, so small tables get few partitions.
_SMALL_DATASET_ROWS = 2_000
_MAX_TASK_ROWS = 2_000_000

_COMMON_PARAMS = {"featuresCol": FEATURE_VECTOR, "labelCol": LABEL, "maxBins": MAX_BINS}

# Matches a split or a leaf in a tree's debug string, which lists nodes depth-first.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree or ensemble of trees."""

    fitted: Model

    def score(self, features: DataFrame, output: str = PREDICTION) -> DataFrame:
        scored = self.fitted.transform(
            assemble_features(features), {self.fitted.predictionCol: output}
        )
        return scored.drop(FEATURE_VECTOR)

    def score_with_leaf(self, features: DataFrame) -> DataFrame:
        """Add each row's ``prediction`` and ``leaf`` index. Only supports single-tree models."""
        scored = self.fitted.transform(
            assemble_features(features), {self.fitted.leafCol: "leaf"}
        )
        return scored.withColumn("leaf", scored["leaf"].cast("int")).drop(
            FEATURE_VECTOR
        )

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's share of the total variance reduction."""
        return dict(zip(FEATURES, self.fitted.featureImportances.toArray().tolist()))


class BoostedModel(TreeModel):
    """Gradient-boosted trees. The first n trees equal the model from an n-iteration run."""

    @property
    def trees(self) -> list[branching.Tree]:
        return [_parse_tree(tree.toDebugString) for tree in self.fitted.trees]

    def staged_rmse(self, features: DataFrame) -> list[float | None]:
        """Compute the RMSE after each tree in one pass. All values are None for empty input."""
        trees = self.trees
        weights = self.fitted.treeWeights

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                squared_errors = branching.compute_staged_squared_errors(
                    trees, weights, batch
                )
                columns = [
                    np.arange(len(trees)),
                    [len(batch)] * len(trees),
                    squared_errors,
                ]
                yield pa.record_batch(columns, ["stage", "n_rows", "squares"])

        examples = features.select(
            *(col(name).cast("double") for name in (LABEL, *FEATURES))
        )
        partial_sums = examples.mapInArrow(
            sum_squared_errors, "stage bigint, n_rows bigint, squares double"
        )
        rmse = sqrt(try_divide(F.sum("squares"), F.sum("n_rows")))
        rmse_by_stage = dict(partial_sums.groupBy("stage").agg(rmse).collect())
        return [rmse_by_stage.get(stage) for stage in range(len(trees))]


def fit_tree(features: DataFrame) -> TreeModel:
    """Fit one regression tree with variance-reduction splits, as a single boosting iteration."""
    ensemble = boost(
        *_repartition_for_training(features),
        1,
        MAX_DEPTH,
        STEP_SIZE,
        MAX_BINS,
        _TREE_EDGE_SEED,
    )
    return TreeModel(ensemble.trees[0].setFeaturesCol(FEATURE_VECTOR))


def fit_forest(features: DataFrame) -> TreeModel:
    """Fit a random forest on bootstrap samples, sampling a third of the features at each node."""
    estimator = RandomForestRegressor(
        numTrees=N_TREES,
        maxDepth=MAX_DEPTH,
        featureSubsetStrategy="onethird",
        seed=_FOREST_SEED,
        **_COMMON_PARAMS,
    )
    return TreeModel(_fit_estimator(estimator, features))


def fit_boosted_trees(
    features: DataFrame, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH
) -> BoostedModel:
    """Fit gradient-boosted trees with squared loss, the model used for production scoring."""
    return BoostedModel(
        boost(
            *_repartition_for_training(features),
            n_trees,
            max_depth,
            STEP_SIZE,
            MAX_BINS,
        )
    )


def _parse_tree(description: str) -> branching.Tree:
    nodes, stack = [None], [0]
    for feature, threshold, prediction in _NODE_PATTERN.findall(description):
        node_index = stack.pop()
        if prediction:
            nodes[node_index] = (0, np.inf, node_index, float(prediction))
        else:
            nodes[node_index] = (int(feature), float(threshold), len(nodes), 0.0)
            stack += [len(nodes) + 1, len(nodes)]
            nodes += [None, None]
    return tuple(map(np.array, zip(*nodes)))


def _to_training_data(features: DataFrame) -> DataFrame:
    return assemble_features(features).select(LABEL, FEATURE_VECTOR)


def _fit_estimator(estimator: Estimator, features: DataFrame) -> Model:
    return estimator.fit(_to_training_data(_repartition_for_training(features)[0]))


@contextmanager
def laid_out_once(features: DataFrame) -> Iterator[None]:
    """Cache the repartitioned rows so fits on them within the block share one shuffle and sort."""
    examples = _repartition_for_training(features)[0].persist()
    try:
        examples.count()
        yield
    finally:
        examples.unpersist()


def _repartition_for_training(features: DataFrame) -> tuple[DataFrame, int]:
    """Return deterministically partitioned rows and their count, since sampling is by partition."""
    n_rows = features.count()
    if not n_rows:
        raise BadInputError("there are no judged pairs to learn from")
    n_partitions = max(
        1, math.isqrt(n_rows // _SMALL_DATASET_ROWS), n_rows // _MAX_TASK_ROWS
    )
    # Hash in single precision, because the low-order bits of a sum may differ between runs.
    value_cols = [col(name).cast("float") for name in (LABEL, *FEATURES)]
    id_cols = [col("id").cast("string")] if "id" in features.columns else []
    examples = features.select(
        xxhash64(*id_cols, *value_cols).alias("place"), LABEL, *FEATURES
    )
    return (
        examples.repartition(n_partitions, "place").sortWithinPartitions("place"),
        n_rows,
    )
