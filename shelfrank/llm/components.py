"""Connected components of an edge table, without collecting a component on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from shelfrank.llm.frames import stored

_EDGE_SCHEMA = "node long, root long"
_EDGES_PER_BATCH = 1 << 19


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a copy of ``roots``, which maps each node to its component's minimum."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def propagate_min_label(
    nodes: DataFrame, edges: DataFrame, label_col: str
) -> DataFrame:
    """Assign each ``node`` the minimum ``label_col`` in its component. Edges are (node, other)."""
    node_roots = nodes.join(find_component_roots(edges), "node", "left")
    node_roots = stored(
        node_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    min_labels = stored(
        node_roots.groupBy("root").agg(F.min(label_col).alias(label_col)), "least"
    )
    return node_roots.drop(label_col).join(min_labels, "root").drop("root")


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each connected node other than its component's minimum node.

    In each iteration, tasks contract their local edges into stars. Each node then reattaches its
    other edges to its minimum neighbour and points to that neighbour's own minimum neighbour
    (pointer jumping), which halves all path lengths.
    """
    edges = _contract_edges(input_edges)
    while not (
        unconverged := stored(_find_unconverged_nodes(edges), "unsettled")
    ).isEmpty():
        joined_df = edges.join(unconverged, "node", "left")
        joined_df = joined_df.join(unconverged.toDF("root", "above"), "root", "left")
        node = when(col("least") < col("root"), col("least")).otherwise(col("node"))
        other = coalesce("above", "root")
        edges = _contract_edges(
            joined_df.select(node.alias("node"), other.alias("other"))
        )
    return edges.distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum root of each node that has multiple roots, or both a root and children."""
    endpoints = edges.union(edges.select("root", lit(None)))
    node_stats = endpoints.groupBy("node").agg(
        F.min("root").alias("least"),
        F.max("root").alias("greatest"),
        bool_or(isnull("root")).alias("is_followed"),
    )
    unconverged = node_stats.filter(
        "least < greatest OR least IS NOT NULL AND is_followed"
    )
    return unconverged.select("node", "least")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into stars. A pre-shuffle pass leaves high-degree nodes one edge per task."""
    edges = edges.filter("node != other").selectExpr("node", "other AS root")
    # Sort for determinism, so a task retried after executor loss produces the same stars.
    edges = edges.sortWithinPartitions("root", "node")
    stars = (
        edges.mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
        .repartition("node")
        .mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
    )
    return stored(stars, "edges")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_rows += batch.num_rows
        if n_rows >= _EDGES_PER_BATCH:
            yield _build_star_batch(np.hstack(buffer))
            buffer, n_rows = [], 0
    if buffer:
        yield _build_star_batch(np.hstack(buffer))


def _build_star_batch(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = nodes[
        union_components(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
    ]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
