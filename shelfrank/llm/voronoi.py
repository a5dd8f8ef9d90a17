"""An exact set similarity join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. By the triangle inequality, a set can only have a
match in another cell if it lies in a window along their boundary, so it is replicated there. Cells
are joined recursively: by Spark while they are too large for a task, then within a task, and
finally by exact intersections. If the windows are too wide for pivots to prune comparisons, the
region is compared pairwise, in tiles.

Each member carries *tags*. Two members that share a tag are not compared: their pair belongs to
another region, cannot be a link, or is already known to be connected.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfrank.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from shelfrank.llm.components import union_components
from shelfrank.llm.frames import stored
from shelfrank.llm.tiles import BOTH, assign_tiles

_MEMBER_COLUMNS = ["region", "node", "weight", "items", "tags"]
_CELL_ASSIGNMENT_SCHEMA = (
    "region long, node long, weight long, items array<long>, tags array<long>, "
    "parent long, is_home boolean, other long"
)
_LINK_SCHEMA = "node long, other long, n_links long"

_MEMBER_COST = 256
_MATRIX_CELLS = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MetricJoin:
    """Similarity join settings. Only ``threshold`` affects which sets are connected.

    Unless ``count_links`` is set, sets linked to a pivot are not compared with each other, so a
    dense cluster of near-duplicates takes linear time. A task holds about ``task_items`` set
    elements.
    """

    threshold: Fraction
    count_links: bool = False
    pivots: int = 8
    leaf_sets: int = 48
    task_items: int = 1 << 20

    def links(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def join_regions(members: DataFrame, join: MetricJoin) -> DataFrame:
    """Run the similarity join within each region.

    ``members`` has the columns region, node, weight, items and tags. The result has enough edges
    (node, other) to connect all linked sets. With ``count_links``, a node's ``n_links`` values sum
    to the total weight of its neighbors.
    """
    members = members.selectExpr(
        *_MEMBER_COLUMNS, "region AS parent", "true AS is_home"
    )
    members = stored(members, "members")
    link_dfs = []
    is_top_level = True
    while True:
        large_regions = stored(
            _find_large_regions(members, join, is_top_level), "large-regions"
        )
        if large_regions.isEmpty():
            link_dfs.append(_join_within_tasks(members, join))
            break
        small_df = members.join(large_regions, "region", "anti").select(
            *_MEMBER_COLUMNS
        )
        large_df = stored(members.join(large_regions, "region"), "crowded")
        link_dfs.append(
            _join_within_tasks(
                small_df.union(
                    _partition_into_tiles(large_df.filter("NOT divide"), join)
                ),
                join,
            )
        )
        if large_regions.filter("divide").isEmpty():
            break
        members = stored(
            _partition_into_cells(large_df.filter("divide"), join), "members"
        )
        is_top_level = False
        link_dfs.append(
            members.filter("is_home AND node != other").select("node", "other", lit(0))
        )
    return stored(reduce(DataFrame.union, link_dfs), "links")


def _estimate_task_load(join: MetricJoin) -> Column:
    """Estimate the fraction of a task's capacity that one member uses."""
    return (F.size("items") + _MEMBER_COST) / join.task_items


def _find_large_regions(
    members: DataFrame, join: MetricJoin, is_top_level: bool
) -> DataFrame:
    """Find regions too large for one task. Splitting continues while it halves the pair count."""
    regions = members.groupBy("parent", "region").agg(
        F.sum(_estimate_task_load(join)).alias("load"),
        F.sum(when(col("is_home"), _estimate_task_load(join))).alias("home_load"),
    )
    if is_top_level:
        return regions.filter("load > 1").select(
            "region", "load", lit(True).alias("divide")
        )
    by_parent = Window.partitionBy("parent")
    should_split = (
        2 * F.sum(col("load") ** 2).over(by_parent)
        <= F.sum("home_load").over(by_parent) ** 2
    )
    return regions.select("region", "load", should_split.alias("divide")).filter(
        "load > 1"
    )


def _partition_into_cells(members: DataFrame, join: MetricJoin) -> DataFrame:
    """Apply one level of Voronoi partitioning, replicating a region's pivots to all its slices."""
    sample_hash = xxhash64("node", "region")
    n_slices = ceil("load")
    pivots = members.groupBy("region", "load", pmod(sample_hash, lit(join.pivots))).agg(
        min_by(struct("node", "weight", "items", "tags"), sample_hash).alias("pivot")
    )
    slice_ids = explode(sequence(lit(0), n_slices - 1)).alias("slice")
    # A weight of zero marks a row as a pivot.
    pivots = pivots.select("region", "pivot.*", slice_ids).withColumn("weight", lit(0))
    sliced_df = members.select(
        *_MEMBER_COLUMNS, pmod(xxhash64("node"), n_slices).alias("slice")
    ).union(pivots)
    sliced_df = sliced_df.repartition("region", "slice").sortWithinPartitions(
        "region", "slice", "node"
    )
    return sliced_df.mapInArrow(
        partial(_partition_slices, join=join), _CELL_ASSIGNMENT_SCHEMA
    )


def _partition_into_tiles(members: DataFrame, join: MetricJoin) -> DataFrame:
    """Partition regions into tiles, skipping pairs that share the region's most common tag."""
    tags = (
        members.select("region", explode("tags").alias("tag"))
        .groupBy("region", "tag")
        .count()
    )
    common_tags = tags.groupBy("region").agg(
        F.max(struct("count", "tag"))["tag"].alias("common")
    )
    is_active = ~coalesce(array_contains("tags", col("common")), lit(False))
    members = members.join(stored(common_tags, "common-tags"), "region", "left")
    loads = members.groupBy("region").agg(
        F.sum(when(is_active, _estimate_task_load(join)).otherwise(0)).alias("actives"),
        F.sum(when(is_active, 0).otherwise(_estimate_task_load(join))).alias(
            "passives"
        ),
    )
    assignments = assign_tiles(col("node"), is_active, col("actives"), col("passives"))
    tiled_df = members.join(stored(loads, "loads"), "region").select(
        *_MEMBER_COLUMNS, inline(assignments)
    )
    tags_with_side = array_append("tags", xxhash64("region", "tile", "side"))
    tags = when(col("side") == BOTH, col("tags")).otherwise(tags_with_side)
    return tiled_df.select(xxhash64("region", "tile"), "node", "weight", "items", tags)


def _join_within_tasks(members: DataFrame, join: MetricJoin) -> DataFrame:
    regions = (
        members.select(*_MEMBER_COLUMNS)
        .repartition("region")
        .sortWithinPartitions("region", "node")
    )
    return regions.mapInArrow(partial(_join_whole_regions, join=join), _LINK_SCHEMA)


@dataclass(frozen=True)
class _Member:
    node: int
    weight: int
    size: int
    items: np.ndarray
    tags: np.ndarray

    def tagged(self, tag: int) -> "_Member":
        return (
            self if tag in self.tags else replace(self, tags=np.append(self.tags, tag))
        )


def _iter_member_groups(
    batches: Iterator[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, list[_Member]]]:
    """Yield ``(key, members)`` for each group of consecutive rows with the same key."""

    def iter_rows():
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in key_columns))
            scalar_columns = [batch["node"].to_pylist(), batch["weight"].to_pylist()]
            array_columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in ("items", "tags")
            ]
            for key, node, weight, items, tags in zip(
                keys, *scalar_columns, *array_columns
            ):
                yield key, _Member(node, weight, len(items), items, tags)

    for key, group in groupby(iter_rows(), itemgetter(0)):
        yield key, [member for _, member in group]


def _partition_slices(
    batches: Iterator[pa.RecordBatch], join: MetricJoin
) -> Iterator[pa.RecordBatch]:
    long_array_type = pa.list_(pa.int64())
    for (region, _), rows in _iter_member_groups(batches, "region", "slice"):
        members = [row for row in rows if row.weight]
        if not members:
            continue
        cells, pivot_links = _assign_cells(
            region, members, [row for row in rows if not row.weight], join
        )
        cell_ids, assigned = zip(
            *((cell_id, member) for cell_id, cell in cells.items() for member in cell)
        )
        yield pa.record_batch(
            {
                "region": cell_ids,
                "node": [member.node for member in assigned],
                "weight": [member.weight for member in assigned],
                "items": pa.array(
                    [member.items for member in assigned], long_array_type
                ),
                "tags": pa.array([member.tags for member in assigned], long_array_type),
                "parent": [region] * len(assigned),
                "is_home": [
                    cell_id not in member.tags
                    for cell_id, member in zip(cell_ids, assigned)
                ],
                "other": [
                    pivot_links.get(member.node, member.node) for member in assigned
                ],
            }
        )


def _join_whole_regions(
    batches: Iterator[pa.RecordBatch], join: MetricJoin
) -> Iterator[pa.RecordBatch]:
    for (region,), members in _iter_member_groups(batches, "region"):
        links = Counter()
        if len(members) > 1:
            _join_region(region, _drop_unshared_items(members), join, links)
        if links:
            nodes, others = zip(*links)
            yield pa.record_batch(
                {"node": nodes, "other": others, "n_links": list(links.values())}
            )


def _join_region(
    region: int, members: list[_Member], join: MetricJoin, links: Counter
) -> None:
    """Recursively join a region that fits in one task, updating ``links`` in place."""
    if len(members) <= join.leaf_sets:
        _add_exact_links(members, join, links)
        return
    pivot_indices = np.random.default_rng(region % 2**64).permutation(len(members))[
        : join.pivots
    ]
    cells, pivot_links = _assign_cells(
        region, members, [members[index] for index in pivot_indices], join
    )
    links.update(dict.fromkeys(pivot_links.items(), 0))
    halves_pairs = (
        2 * sum(len(cell) ** 2 for cell in cells.values()) <= len(members) ** 2
    )
    for cell_id, cell in cells.items():
        if halves_pairs:
            _join_region(cell_id, cell, join, links)
        else:
            _add_exact_links(cell, join, links)


def _assign_cells(
    region: int, members: list[_Member], pivots: list[_Member], join: MetricJoin
) -> tuple[dict[int, list[_Member]], dict[int, int]]:
    """Return the Voronoi cells, including boundary windows, and a map of linked nodes to pivots."""
    overlap = _compute_intersection_sizes(
        [m.items for m in members], [p.items for p in pivots]
    )
    union = _get_set_sizes(members)[:, None] + _get_set_sizes(pivots) - overlap
    pivot_links = (
        {}
        if join.count_links
        else _find_pivot_links(members, pivots, join.links(overlap, union))
    )
    members = [
        (
            m.tagged(_derive_id("with", pivot_links[m.node]))
            if m.node in pivot_links
            else m
        )
        for m in members
    ]

    distance = 1 - overlap / union
    nearest_pivot = distance.argmin(axis=1)
    window_width = 2 * float(1 - join.threshold) + _ROUNDING_TOLERANCE
    in_window = distance <= distance.min(axis=1, keepdims=True) + window_width
    cells = {}
    for index, pivot in enumerate(pivots):
        cell_id = _derive_id(region, pivot.node)
        # A cross-cell pair is compared in the lower-indexed cell. Replicas share a tag, so they
        # are not compared with each other.
        replicas = np.flatnonzero(in_window[:, index] & (nearest_pivot > index))
        cells[cell_id] = [members[i] for i in np.flatnonzero(nearest_pivot == index)]
        cells[cell_id] += [members[i].tagged(cell_id) for i in replicas]
    return cells, pivot_links


def _find_pivot_links(
    members: list[_Member], pivots: list[_Member], is_link: np.ndarray
) -> dict[int, int]:
    """Map each member linked to a pivot to the first pivot in its connected component."""
    rows, columns = np.nonzero(is_link)
    roots = union_components(
        np.arange(len(pivots)), columns, is_link.argmax(axis=1)[rows]
    )
    return {
        members[row].node: pivots[root].node for row, root in zip(rows, roots[columns])
    }


def _add_exact_links(members: list[_Member], join: MetricJoin, links: Counter) -> None:
    """Compare members pairwise by exact intersection size, updating ``links`` in place."""
    if len(members) < 2:
        return
    tag_counts = Counter(tag for member in members for tag in member.tags.tolist())
    common_tag, n_passive = tag_counts.most_common(1)[0] if tag_counts else (0, 0)
    members = sorted(members, key=lambda member: common_tag in member.tags)
    sizes = _get_set_sizes(members)
    weights = np.array([member.weight for member in members])
    roots = np.arange(len(members))
    degrees = np.zeros(len(members), np.int64)
    n_active = len(members) - n_passive
    block_size = max(1, _MATRIX_CELLS // len(members))
    for start in range(0, n_active, block_size):
        block = slice(start, min(start + block_size, n_active))
        left, right = members[block], members[start:]
        overlap = _compute_intersection_sizes(
            [m.items for m in left], [m.items for m in right]
        )
        is_link = np.triu(
            join.links(overlap, sizes[block, None] + sizes[start:] - overlap), 1
        )
        if join.count_links:
            is_link &= (
                _compute_intersection_sizes(
                    [m.tags for m in left], [m.tags for m in right]
                )
                == 0
            )
            degrees[block] += is_link @ weights[start:]
            degrees[start:] += weights[block] @ is_link
        rows, columns = np.nonzero(is_link)
        roots = union_components(roots, rows + start, columns + start)
    for index in np.flatnonzero((roots != np.arange(len(members))) | (degrees > 0)):
        links[members[index].node, members[roots[index]].node] += int(degrees[index])


def _compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the two lists' incidence matrices."""
    sets = left + right
    items = np.concatenate(sets)
    set_indices = offsets_to_parent_indices(lengths_to_offsets([len(s) for s in sets]))
    order = np.argsort(items)
    columns = np.cumsum(np.diff(items[order], prepend=items[order[:1]]) != 0)
    set_indices = set_indices[order]
    block_width = max(1, _MATRIX_CELLS // len(sets))
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, block_width):
        entries = slice(*np.searchsorted(columns, [start, start + block_width]))
        matrix = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        matrix[set_indices[entries], columns[entries] - start] = 1
        overlap += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return overlap


def _drop_unshared_items(members: list[_Member]) -> list[_Member]:
    """Drop items that occur in only one set; they affect its size but no intersection."""
    items = np.concatenate([member.items for member in members])
    _, inverse, counts = np.unique(items, return_inverse=True, return_counts=True)
    masks = np.split(
        counts[inverse] > 1, lengths_to_offsets(_get_set_sizes(members))[1:-1]
    )
    return [
        replace(member, items=member.items[mask])
        for member, mask in zip(members, masks)
    ]


def _get_set_sizes(members: list[_Member]) -> np.ndarray:
    return np.array([member.size for member in members])


def _derive_id(*parts) -> int:
    """Hash the values into a signed 64-bit tag or region ID."""
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) - 2**63
