"""Find near-duplicate embeddings with an exact similarity join using pigeonhole filtering.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
After a random rotation to balance variance across axes, the coordinates are split into blocks, each
with a share of that distance budget proportional to its width. A matching pair must be within
budget in at least one block. Each block is therefore range-joined on a grid, candidates are
verified on the full vectors, and a pair is counted only in the first block where it is within
budget. Tasks return link counts and spanning trees rather than the pairs themselves.

On unstructured vectors, a small fixed fraction of all pairs passes each block's filter, so the join
is cheaper than brute force but still quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from shelfrank.llm.arrays import list_array, struct_array
from shelfrank.llm.components import propagate_min_label, union_components
from shelfrank.llm.frames import attach, stored
from shelfrank.llm.tiles import BOTH, LEFT, RIGHT, assign_tiles
from shelfrank.operators.skew import get_shuffle_partitions
from shelfrank.sources.scratch import materialize_result

_CELL_ASSIGNMENTS_TYPE = "array<struct<block int, cell long, is_home boolean>>"
_LINK_SCHEMA = "node long, other long, n_links long"
_PROBES_PER_BATCH = 128
_PAIRS_PER_BATCH = 1 << 10
_DENSITY_THRESHOLD = 0.05
_DOUBLE_SLACK, _FLOAT_SLACK = 1e-9, 1e-5


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_width: int = 8,
    task_vectors: int = 32_768,
    grid_sample: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Reads ``vec_id`` and ``embedding``. Adds ``n_links`` (the number of other directly linked rows),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether the row has
    that id). Grid boundaries are quantiles of ``grid_sample`` vectors and only affect performance.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other, and each gets its
    own result. ``component_id`` is null only if every id in the component is null.
    """
    spark = vectors.sparkSession
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vectors = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))

    def build_components() -> DataFrame:
        nodes = valid_vectors.groupBy("embedding").agg(
            F.count("*").alias("weight"), F.min("vec_id").alias("component_id")
        )
        nodes = stored(
            nodes.withColumn("node", monotonically_increasing_id()), "vectors"
        )
        link_dfs = [spark.createDataFrame([], _LINK_SCHEMA)]
        dim_counts = nodes.groupBy(size("embedding")).count().filter("count > 1")
        for dim, count in dim_counts.collect():
            dim_nodes = nodes.filter(size("embedding") == dim)
            sample = (
                dim_nodes.orderBy(xxhash64("embedding"))
                .limit(grid_sample)
                .select("embedding")
            )
            subspaces = _Subspaces.of(dim, block_width, min_cosine, seed)
            # A cell receives several times as many replicas from other cells as it has own vectors.
            grids = subspaces.grids(
                sample.toArrow()["embedding"], 4 * count / task_vectors
            )
            link_dfs.append(_links(dim_nodes, subspaces, grids, task_vectors))
        links = stored(reduce(DataFrame.union, link_dfs), "links")
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
        n_links = (coalesce("partners", lit(0)) + col("weight") - 1).alias("n_links")
        labels = propagate_min_label(
            nodes.select("node", "component_id"), links, "component_id"
        )
        labelled = (
            nodes.drop("component_id")
            .join(labels, "node")
            .join(degrees, "node", "left")
        )
        return labelled.select("embedding", n_links, "component_id")

    components = materialize_result(spark, "near-vectors", build_components)
    linked = attach(vectors, {"embedding": col("embedding")}, components)
    component_id = coalesce("component_id", "vec_id")
    return linked.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": col("vec_id").eqNullSafe(component_id),
        }
    )


@dataclass(frozen=True)
class _Subspaces:
    min_cosine: float
    rotation: np.ndarray
    blocks: list[slice]
    budgets: np.ndarray

    @classmethod
    def of(
        cls, dim: int, block_width: int, min_cosine: float, seed: int
    ) -> "_Subspaces":
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
        blocks = [
            slice(i, min(i + block_width, dim)) for i in range(0, dim, block_width)
        ]
        fractions = np.array([block.stop - block.start for block in blocks]) / dim
        return cls(
            min_cosine,
            rotation,
            blocks,
            (2 - 2 * min_cosine) * fractions + _DOUBLE_SLACK,
        )

    def read(self, embeddings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rescaled vectors, their squared norms, and the rotated unit vectors."""
        if isinstance(embeddings, pa.ChunkedArray):
            embeddings = embeddings.combine_chunks()
        vectors = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        # Scaling by a power of two is exact and prevents overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        return vectors, sq_norms, vectors @ self.rotation / np.sqrt(sq_norms)[:, None]

    def grids(
        self, sample: pa.ChunkedArray, target_cells: float
    ) -> list[list[np.ndarray]]:
        """Return the equal-frequency bin edges for each block and axis."""
        *_, points = self.read(sample)
        n_splits = max(0, math.ceil(math.log2(target_cells)))
        grids = []
        for block in self.blocks:
            axes = points[:, block].T
            n_bins = [
                2 ** len(splits)
                for splits in np.array_split(np.arange(n_splits), len(axes))
            ]
            grids.append(
                [
                    np.quantile(axis, np.arange(1, n) / n)
                    for axis, n in zip(axes, n_bins)
                ]
            )
        return grids

    def first_close_block(self, differences: np.ndarray) -> np.ndarray:
        starts = [block.start for block in self.blocks]
        return (
            np.add.reduceat(differences**2, starts, axis=1) <= self.budgets
        ).argmax(axis=1)


def _links(
    nodes: DataFrame, subspaces: _Subspaces, grids: list, task_vectors: int
) -> DataFrame:
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return _places(embeddings, subspaces, grids)

    cells = arrow_udf(assign_cells, _CELL_ASSIGNMENTS_TYPE)("embedding").alias("places")
    assignments = stored(nodes.select("node", "weight", "embedding", cells), "placed")
    assignments = assignments.select("node", "weight", "embedding", inline("places"))
    cell_loads = assignments.groupBy("block", "cell").agg(
        (count_if("is_home") / task_vectors).alias("homes"),
        (count_if(~col("is_home")) / task_vectors).alias("guests"),
    )
    tiles = assign_tiles(col("node"), col("is_home"), col("homes"), col("guests"))
    return (
        assignments.join(stored(cell_loads, "loads"), ["block", "cell"])
        .select("block", "cell", "node", "weight", "embedding", inline(tiles))
        .repartition(
            get_shuffle_partitions(nodes.sparkSession), "block", "cell", "tile"
        )
        .groupBy("block", "cell", "tile")
        .applyInArrow(lambda tile: _join_tile(tile, subspaces), _LINK_SCHEMA)
    )


def _places(embeddings: pa.Array, subspaces: _Subspaces, grids: list) -> pa.Array:
    """Assign each vector, per block, to its home cell and higher-numbered cells within budget."""
    *_, points = subspaces.read(embeddings)
    candidates = [
        _find_candidate_cells(points[:, block], grid, budget)
        for block, grid, budget in zip(subspaces.blocks, grids, subspaces.budgets)
    ]
    blocks = np.repeat(
        np.arange(len(candidates), dtype=np.int32),
        [len(rows) for rows, *_ in candidates],
    )
    rows, cells, is_home = map(np.concatenate, zip(*candidates))
    assignments = struct_array(block=blocks, cell=cells, is_home=is_home)
    return list_array(
        rows, len(points), assignments.take(np.argsort(rows, kind="stable"))
    )


def _find_candidate_cells(points: np.ndarray, grid: list[np.ndarray], budget: float):
    rows = np.arange(len(points))
    sq_dists = np.zeros(len(points))
    cells = home_cells = np.zeros(len(points), np.int64)
    for axis, edges in zip(points.T, grid):
        n_bins = len(edges) + 1
        home_cells = home_cells * n_bins + np.searchsorted(edges, axis)
        values = axis[rows, None]
        nearest = np.clip(values, np.append(-np.inf, edges), np.append(edges, np.inf))
        bin_sq_dists = sq_dists[:, None] + (values - nearest) ** 2
        idx, bins = np.nonzero(bin_sq_dists <= budget)
        rows = rows[idx]
        cells = cells[idx] * n_bins + bins
        sq_dists = bin_sq_dists[idx, bins]
    keep_mask = cells >= home_cells[rows]
    return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]


def _join_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    block = tile["block"][0].as_py()
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    vectors, sq_norms, points = subspaces.read(tile["embedding"])
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for left, right in _range_join(points, tile["side"].to_numpy(), subspaces, block):
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_link = (
            dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
            >= subspaces.min_cosine
        )
        if not is_link.any():
            continue
        left, right = left[is_link], right[is_link]
        is_first_block = (
            subspaces.first_close_block(points[left] - points[right]) == block
        )
        left = left[is_first_block]
        right = right[is_first_block]
        np.add.at(degrees, left, weights[right])
        np.add.at(degrees, right, weights[left])
        roots = union_components(roots, left, right)
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": degrees}).filter(
        degrees > 0
    )


def _range_join(
    points: np.ndarray, sides: np.ndarray, subspaces: _Subspaces, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within a block's budget, plus a tolerance, by sweeping along its last axis."""
    axis = points[:, subspaces.blocks[block].stop - 1]
    radius = math.sqrt(subspaces.budgets[block])
    order = np.argsort(axis)
    probes = order[sides[order] != RIGHT]
    targets = order[sides[order] != LEFT]
    *earlier_factors, (probe_factors, target_factors) = (
        _budget_factors(points[:, dims], budget, targets)
        for dims, budget in zip(subspaces.blocks[: block + 1], subspaces.budgets)
    )
    target_coords = axis[targets]
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        batch = probes[start : start + _PROBES_PER_BATCH]
        low, high = np.searchsorted(
            target_coords, axis[batch[[0, -1]]] + [-radius, radius]
        )
        is_close = probe_factors[batch] @ target_factors[low:high].T >= -_FLOAT_SLACK
        # In a dense cluster, most pairs clearly match in an earlier block and can be pruned.
        for earlier_probe, earlier_target in earlier_factors:
            if np.count_nonzero(is_close) <= _DENSITY_THRESHOLD * is_close.size:
                break
            is_close &= earlier_probe[batch] @ earlier_target[low:high].T < _FLOAT_SLACK
        rows, columns = np.divmod(np.flatnonzero(is_close), max(1, high - low))
        left, right = batch[rows], targets[low + columns]
        is_canonical_pair = (left < right) | (sides[right] != BOTH)
        left = left[is_canonical_pair]
        right = right[is_canonical_pair]
        for i in range(0, len(left), _PAIRS_PER_BATCH):
            yield left[i : i + _PAIRS_PER_BATCH], right[i : i + _PAIRS_PER_BATCH]


def _budget_factors(points: np.ndarray, budget: float, targets: np.ndarray):
    """Return matrices whose product is ``(budget - squared distance) / 2`` per point and target."""
    ones = np.ones(len(points))
    bias = budget / 4 - (points**2).sum(axis=1) / 2
    probe_factors = np.column_stack([points, bias, ones]).astype(np.float32)
    return (
        probe_factors,
        np.column_stack([points, ones, bias]).astype(np.float32)[targets],
    )
