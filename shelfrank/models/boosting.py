"""Gradient boosting with squared loss, on cached blocks of binned rows.

Each level of each tree requires a full pass over the data, so training takes hundreds of passes.
``GBTRegressor`` stores and visits several objects per row; here a row takes 28 bytes in a columnar
block, and a task returns only its sums per node and bin. The bin edges, splits and tree weights
match those of ``GBTRegressor``, and the result is a ``GBTRegressionModel``.
"""

import json
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.columns import FEATURE_VECTOR, FEATURES, LABEL
from shelfrank.functions import branching
from shelfrank.operators.reports import create_small_dataframe
from shelfrank.sources.scratch import create_scratch_folder, scratch_scope

cloudpickle.register_pickle_by_value(branching)

# The default size and seed of the sample that ``GBTRegressor`` uses to compute bin edges.
_EDGE_ROWS = 10_000
_EDGE_SEED = -1822810109

# Below this row count, task startup costs more than the pass itself.
_MIN_TASK_ROWS = 400_000
# Checkpoint the blocks after this many trees to truncate their lineage.
_TREES_PER_LINEAGE = 20
# With a serialized storage level, every pass would have to decompress and copy the blocks.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class _Node:
    """A regression tree node. A leaf has no ``left`` child.

    ``moments`` holds the count, sum and sum of squares of the node's residuals.
    """

    moments: np.ndarray
    output: float
    left: int | None = None
    feature: int = 0
    last_bin: int = 0
    gain: float = 0.0

    @classmethod
    def of(cls, moments: np.ndarray) -> "_Node":
        return cls(moments.copy(), float(moments[1] / moments[0]))


def boost(
    examples: DataFrame,
    n_rows: int,
    n_trees: int,
    max_depth: int,
    step_size: float,
    max_bins: int,
    edge_seed: int = _EDGE_SEED,
) -> GBTRegressionModel:
    """Fit boosted trees on all ``n_rows`` examples, which must have label and feature columns."""
    if n_trees < 1 or max_depth < 0 or not 2 <= max_bins <= 128:
        raise ValueError(
            "boosting needs a tree, a depth of at least 0, and 2 to 128 bins"
        )
    spark = examples.sparkSession
    examples = examples.select(
        *(col(name).cast("double") for name in (LABEL, *FEATURES))
    )
    edges = _compute_bin_edges(examples, n_rows, min(max_bins, n_rows), edge_seed)
    weights = [1.0] + [step_size] * (n_trees - 1)
    trees = []
    _enable_worker_reuse(spark)
    with scratch_scope(spark):
        # Cache each Python step before the next one starts, so a task needs only one worker.
        packed = _build_binned_blocks(examples, n_rows, edges).persist(_STORAGE_LEVEL)
        cached_rdds = [packed, packed.map(branching.to_block)]
        try:
            for weight in weights:
                if trees and len(trees) % _TREES_PER_LINEAGE == 0:
                    path = f"{create_scratch_folder(spark, 'blocks')}/rows"
                    cached_rdds[-1].saveAsPickleFile(path, batchSize=1)
                    cached_rdds[-1] = spark.sparkContext.pickleFile(
                        path, minPartitions=1
                    )
                blocks = cached_rdds[-1].persist(_STORAGE_LEVEL)
                # The first tree fits the labels; later trees fit the negative gradient of the loss.
                trees.append(
                    _grow_tree(blocks, edges, max_depth, 2.0 if trees else 1.0)
                )
                for stale_rdd in cached_rdds[:-1]:
                    stale_rdd.unpersist()
                add_tree = partial(
                    branching.add_tree, _to_tree_arrays(trees[-1]), weight
                )
                cached_rdds = [blocks, blocks.map(add_tree)]
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
        params = {
            "maxIter": n_trees,
            "maxDepth": max_depth,
            "stepSize": step_size,
            "maxBins": max_bins,
        }
        return _to_gbt_model(spark, trees, weights, edges, params)


def _enable_worker_reuse(spark: SparkSession) -> None:
    """Let RDD tasks reuse the Python workers of Arrow UDFs instead of starting new ones.

    Executors keep one worker pool per environment, and the two differ only in this variable.
    """
    if (
        spark.conf.get("spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled")
        == "true"
    ):
        spark.sparkContext.environment.setdefault("SPARK_SIMPLIFIED_TRACEBACK", "1")


def _compute_bin_edges(
    examples: DataFrame, n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute approximate quantile bin edges for each feature from a sample of bounded size."""
    spark = examples.sparkSession
    fraction = min(1.0, _EDGE_ROWS / n_rows)
    sample = examples.select(*FEATURES)
    if fraction < 1:
        sampled_rdd = sample._jdf.javaRDD().sample(False, fraction, seed)
        sample = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, sample._jdf.schema()),
            spark,
        )
    return [
        _compute_feature_edges(column.to_numpy(), fraction * n_rows, n_bins)
        for column in sample.toArrow().columns
    ]


def _compute_feature_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Select bin edges from the midpoints between distinct values.

    The number of zeros is inferred as ``expected_size`` minus the number of non-zero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-9:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cum_counts, edges = counts.cumsum().tolist(), []
    target = stride = expected_size / n_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _build_binned_blocks(
    examples: DataFrame, n_rows: int, edges: list[np.ndarray]
) -> RDD:
    """Bin the rows, using at most one partition per core to bound the result size of each pass."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, labels in branching.bin_batches(batches, edges):
            yield pa.record_batch([[bins], [labels]], ["bins", "labels"])

    n_partitions = min(
        n_rows // _MIN_TASK_ROWS + 1,
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    packed = examples.mapInArrow(pack_batches, "bins binary, labels binary")
    return packed.coalesce(n_partitions).rdd


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def _grow_tree(
    blocks: RDD, edges: list[np.ndarray], max_depth: int, scale: float
) -> list[_Node]:
    """Grow a tree breadth-first, maximizing variance reduction. Ties go to the first split."""
    blocks = blocks.mapPartitions(branching.settled)
    # As in ``GBTRegressor``, a larger-than-expected sample can produce one extra edge.
    n_bins = max(map(len, edges)) + 1
    nodes, level_start = [_Node(np.zeros(3), 0.0)], 0
    for depth in range(max(max_depth, 1)):
        sum_residuals = partial(
            branching.residual_sums, _to_tree_arrays(nodes), level_start, n_bins, scale
        )
        left_moments = (
            blocks.mapPartitions(sum_residuals).reduce(operator.add).cumsum(axis=-1)
        )
        right_moments = left_moments[..., -1:] - left_moments
        if not depth:
            feature = np.argmax([len(feature_edges) > 0 for feature_edges in edges])
            nodes = [_Node.of((left_moments + right_moments)[:, 0, feature, 0])]
        level = nodes[level_start:]
        level_start = len(nodes)
        for node, left, right in zip(
            level, left_moments.swapaxes(0, 1), right_moments.swapaxes(0, 1)
        ):
            variance = _variance(node.moments)
            count = node.moments[0]
            if not max_depth or (depth and abs(variance) < np.finfo(float).eps):
                continue
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = variance - left[0] / count * _variance(left)
                gains -= right[0] / count * _variance(right)
            gains[left[0] * right[0] == 0] = 0
            feature, last_bin = divmod(int(gains.argmax()), n_bins)
            if (gain := float(gains[feature, last_bin])) > 0:
                node.left, node.gain = len(nodes), gain
                node.feature, node.last_bin = feature, last_bin
                nodes += [
                    _Node.of(side[:, feature, last_bin]) for side in (left, right)
                ]
        if level_start == len(nodes):
            break
    _merge_equal_leaves(nodes)
    return nodes


def _merge_equal_leaves(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        if node.left:
            left, right = nodes[node.left : node.left + 2]
            if not (left.left or right.left) and left.output == right.output:
                node.left, node.output = None, left.output


def _to_tree_arrays(nodes: list[_Node]) -> branching.Tree:
    return (
        np.array([node.feature for node in nodes]),
        np.array([node.last_bin if node.left else 255 for node in nodes], np.uint8),
        np.array([node.left or index for index, node in enumerate(nodes)]),
        np.array([node.output for node in nodes]),
    )


def _to_node_rows(
    nodes: list[_Node], edges: list[np.ndarray], index: int, node_id: int
) -> list[tuple]:
    """Serialize the subtree at ``index`` to node rows, numbered depth-first from ``node_id``."""
    node = nodes[index]
    moments = node.moments.tolist()
    node_fields = (node_id, node.output, _variance(moments), moments, int(moments[0]))
    if not node.left:
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
    left = _to_node_rows(nodes, edges, node.left, node_id + 1)
    right = _to_node_rows(nodes, edges, node.left + 1, node_id + 1 + len(left))
    split = (node.feature, [edges[node.feature][node.last_bin]], -1)
    return [(*node_fields, node.gain, left[0][0], right[0][0], split), *left, *right]


def _to_gbt_model(
    spark: SparkSession,
    trees: list[list[_Node]],
    weights: list[float],
    edges: list[np.ndarray],
    params: dict,
) -> GBTRegressionModel:
    """Save the trees and load them as a model, since ``pyspark.ml`` cannot build one directly."""
    params = params | {
        "featuresCol": FEATURE_VECTOR,
        "labelCol": LABEL,
        "impurity": "variance",
    }

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "timestamp": 0,
        }
        metadata |= {
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | sizes)

    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(FEATURES), numTrees=len(trees)
    )
    trees_metadata = [
        (k, build_metadata("DecisionTreeRegressionModel", {}), w)
        for k, w in enumerate(weights)
    ]
    node_rows = [
        (k, row)
        for k, tree in enumerate(trees)
        for row in _to_node_rows(tree, edges, 0, 0)
    ]
    folder = create_scratch_folder(spark, "trees")
    for name, rows, schema, file_format in (
        ("metadata", [(model_metadata,)], "value string", "text"),
        (
            "treesMetadata",
            trees_metadata,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        ("data", node_rows, _NODE_SCHEMA, "parquet"),
    ):
        create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{folder}/{name}", file_format
        )
    return GBTRegressionModel.load(folder)
