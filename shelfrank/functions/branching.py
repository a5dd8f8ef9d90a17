"""Executor-side regression tree routines: leaf assignment and histogram aggregation."""

import gc
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Sized so that a block's working arrays fit in the CPU cache.
BLOCK_ROWS = 1 << 15

# Per-node arrays: split feature, threshold (<= goes left), left child index and prediction. The
# right child is at left + 1. A leaf is its own left child, and no value exceeds its threshold.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Bin indices of shape (n_features, n_rows), labels, and current predictions.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row. ``columns`` has shape (n_features, n_rows)."""
    features, thresholds, left_children, _ = tree
    n_rows = columns.shape[1]
    offsets = features * n_rows
    rows = np.arange(n_rows)
    nodes = np.zeros(n_rows, np.intp)
    frontier = np.zeros(1, np.intp)
    while len(frontier := frontier[left_children[frontier] != frontier]):
        goes_right = columns.take(offsets.take(nodes) + rows) > thresholds.take(nodes)
        nodes = left_children.take(nodes) + goes_right
        frontier = np.append(left_children[frontier], left_children[frontier] + 1)
    return nodes


def _find_binned_leaf_indices(
    tree: Tree, bins: np.ndarray, node: int = 0
) -> np.ndarray:
    """Return leaf indices for a binned block, as ``find_leaf_indices`` does.

    Comparing entire byte columns is faster than a per-row lookup.
    """
    features, thresholds, left_children, _ = tree
    if len(left_children) > 256:
        return find_leaf_indices(tree, bins)
    if left_children[node] == node:
        return np.full(bins.shape[1], node, np.uint8)
    left, right = (
        _find_binned_leaf_indices(tree, bins, left_children[node] + side)
        for side in (0, 1)
    )
    right ^= left
    right *= (bins[features[node]] > thresholds[node]).view(np.uint8)
    right ^= left
    return right


def bin_batches(
    batches: Iterable, edges: Sequence[np.ndarray]
) -> Iterator[tuple[bytes, bytes]]:
    """Bin Arrow batches of (label, features...) into serialized (uint8 bins, labels) blocks."""
    bins, labels = [], []
    for batch in batches:
        label, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if not np.isfinite([label, *columns]).all():
            raise ValueError("labels and features must be finite numbers")
        bins.append(np.array(list(map(np.searchsorted, edges, columns)), np.uint8))
        labels.append(label)
        if sum(map(len, labels)) >= BLOCK_ROWS:
            yield np.hstack(bins).tobytes(), np.hstack(labels).tobytes()
            bins, labels = [], []
    if labels:
        yield np.hstack(bins).tobytes(), np.hstack(labels).tobytes()


def settled(blocks: Iterable[Block]) -> Iterable[Block]:
    """Exclude the worker's loaded libraries from post-task GC and return the blocks unchanged.

    Scanning pandas and PyArrow objects takes about as long as a pass over a task's rows.
    """
    if not gc.get_freeze_count():
        gc.freeze()
    return blocks


def to_block(packed: tuple[bytes, bytes]) -> Block:
    bins = np.frombuffer(packed[0], np.uint8)
    labels = np.frombuffer(packed[1])
    return bins.reshape(-1, len(labels)), labels, np.zeros(len(labels))


def add_tree(tree: Tree, weight: float, block: Block) -> Block:
    bins, labels, predictions = block
    return (
        bins,
        labels,
        predictions + (tree[-1] * weight).take(_find_binned_leaf_indices(tree, bins)),
    )


def compute_staged_squared_errors(
    trees: Sequence[Tree], weights: Sequence[float], batch
) -> list[float]:
    """Return the total squared error after each tree for an Arrow batch of (label, features...)."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    predictions = np.zeros(len(batch))
    squared_errors = []
    for tree, weight in zip(trees, weights):
        predictions += (tree[-1] * weight).take(find_leaf_indices(tree, values[1:]))
        squared_errors.append(float(np.square(values[0] - predictions).sum()))
    return squared_errors


def residual_sums(
    tree: Tree, first: int, n_bins: int, scale: float, blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Yield the count, sum and sum of squares of scaled residuals per node, feature and bin.

    Only nodes from index ``first`` onward are included.
    """
    size = (len(tree[0]) - first + 1) * n_bins
    counts = 0
    sums = 0
    for bins, labels, predictions in blocks:
        # Rows in leaves before ``first`` share one histogram slot, which is dropped at the end.
        offsets = (
            np.maximum(
                _find_binned_leaf_indices(tree, bins).astype(np.intp) - (first - 1), 0
            )
            * n_bins
        )
        residuals = scale * (labels - predictions)
        # Pack each residual and its square into a complex number to accumulate both in one pass.
        packed_moments = np.empty(len(labels), complex)
        packed_moments.real, packed_moments.imag = residuals, residuals * residuals
        block_counts = np.zeros((len(bins), size))
        block_sums = np.zeros((len(bins), size), complex)
        for feature, column in enumerate(bins):
            hist_idx = offsets + column
            block_counts[feature] = np.bincount(hist_idx, minlength=size)
            np.add.at(block_sums[feature], hist_idx, packed_moments)
        counts = counts + block_counts
        sums = sums + block_sums
    if np.ndim(counts):
        moments = np.stack([counts, sums.real, sums.imag]).reshape(
            3, len(counts), -1, n_bins
        )
        yield moments.swapaxes(1, 2)[:, 1:]
