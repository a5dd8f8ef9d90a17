"""Decompose boosted tree predictions into a base value and per-feature contributions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from shelfrank.columns import FEATURES
from shelfrank.functions import branching
from shelfrank.models.trees import BoostedModel

cloudpickle.register_pickle_by_value(branching)


@dataclass(frozen=True, eq=False)
class Explainer:
    """Attribute predictions to features along each tree's decision path.

    A node's value is the mean output of its tree over the training rows that reach it. Each split
    on a path attributes the change in that value to its feature. For each tree, ``credits`` holds
    the cumulative contributions by node and feature.
    """

    model: BoostedModel
    base: float
    credits: list[np.ndarray]

    @classmethod
    def fit(cls, model: BoostedModel, train_df: DataFrame) -> "Explainer":
        """Count the training rows per leaf and derive all node values from those counts."""
        trees = model.trees

        def count_leaf_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = np.array(
                    [column.to_numpy() for column in batch.columns], float
                )
                for tree_id, tree in enumerate(trees):
                    leaves_and_counts = np.unique(
                        branching.find_leaf_indices(tree, columns), return_counts=True
                    )
                    tree_ids = np.full_like(leaves_and_counts[0], tree_id)
                    yield pa.record_batch(
                        [tree_ids, *leaves_and_counts], ["tree", "leaf", "n_rows"]
                    )

        leaves = train_df.select(*FEATURES)
        leaves = leaves.mapInArrow(count_leaf_rows, "tree long, leaf long, n_rows long")
        counts = [np.zeros(len(tree[0])) for tree in trees]
        for tree, leaf, count in leaves.groupBy("tree", "leaf").sum("n_rows").collect():
            counts[tree][leaf] = count
        root_values, contributions = zip(
            *map(_compute_contributions, trees, counts, model.fitted.treeWeights)
        )
        return cls(model, float(sum(root_values)), list(contributions))

    def explain(self, features: DataFrame) -> DataFrame:
        """Add ``score``, ``base`` and per-feature ``contributions`` summing to ``score - base``."""
        tree_tables = list(zip(self.model.trees, self.credits))

        def sum_contributions(*values: pa.Array) -> pa.Array:
            columns = np.array([column.to_numpy() for column in values], float)
            sums = np.zeros(columns.shape[::-1])
            for tree, node_contributions in tree_tables:
                sums += node_contributions.take(
                    branching.find_leaf_indices(tree, columns), axis=0
                )
            offsets = np.arange(0, sums.size + 1, len(columns), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, sums.ravel())

        contributions = arrow_udf(sum_contributions, "array<double>")(*FEATURES).alias(
            "contributions"
        )
        base = lit(self.base).alias("base")
        scored = self.model.score(features, "score")
        return scored.select(*features.columns, "score", base, contributions)


def _compute_contributions(
    tree: branching.Tree, counts: np.ndarray, weight: float
) -> tuple[float, np.ndarray]:
    """Compute the root value and each node's feature contributions from the leaf ``counts``."""
    features, _, left_children, outputs = tree
    splits = [
        (node, [left, left + 1])
        for node, left in enumerate(left_children)
        if left != node
    ]
    values, counts = weight * outputs, counts.copy()
    for node, children in reversed(splits):
        counts[node] = counts[children].sum()
        values[node] = np.average(
            values[children], weights=counts[children] if counts[node] else None
        )
    contributions = np.zeros((len(left_children), len(FEATURES)))
    for node, children in splits:
        contributions[children] = contributions[node]
        contributions[children, features[node]] += values[children] - values[node]
    return values[0], contributions
