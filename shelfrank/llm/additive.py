"""A generalised additive classifier with pairwise interactions, trained by cyclic boosting.

Each term is a lookup table over the bins of one or two features. Boosting cycles through the terms,
fits a shallow tree on each term's bins and adds it to the table. See Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions by bin. ``edges`` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, gradient_stats: np.ndarray) -> np.ndarray:
        """Return the gradient and Hessian sums per cell, stacked along a new last axis."""
        sums = [
            np.bincount(cells, values, self.table.size) for values in gradient_stats
        ]
        return np.stack(sums, axis=-1).reshape(*self.table.shape, 2)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        cycles: int = 60,
        learning_rate: float = 0.05,
        pairs: int = 8,
        bins: int = 128,
        pair_bins: int = 24,
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, [])
        logits = np.full(len(labels), intercept)
        features = range(rows.shape[1])
        main_edges, pair_edges = (
            [_compute_bin_edges(column, n) for column in rows.T]
            for n in (bins, pair_bins)
        )
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        _boost(main_effects, rows, labels, logits, cycles, learning_rate)

        gradient_stats = _compute_gradient_stats(logits, labels)

        def score_interaction(term: Term) -> float:
            return _fit_interaction_tree(
                term.histogram(term.cells(rows), gradient_stats)
            )[0]

        candidates = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
        _boost(interactions, rows, labels, logits, cycles, learning_rate)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return quantile and equal-width bin edges, snapped to midpoints between distinct values."""
    distinct = np.unique(values)
    steps = np.linspace(0, 1, bins // 2, endpoint=False)
    raw_edges = np.concatenate(
        [np.quantile(values, steps), distinct[0] + steps * np.ptp(distinct)]
    )
    upper_indices = np.unique(np.searchsorted(distinct, raw_edges, "right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _compute_gradient_stats(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    probabilities = 0.5 + 0.5 * np.tanh(logits / 2)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the term tables and ``logits`` in place."""
    term_cells = [(term, term.cells(rows)) for term in terms]
    for _ in range(cycles):
        for term, cells in term_cells:
            hist = term.histogram(cells, _compute_gradient_stats(logits, labels))
            update = learning_rate * (
                _fit_tree(hist, 2)
                if term.table.ndim == 1
                else _fit_interaction_tree(hist)[1]
            )
            term.table[...] += update
            logits += update.take(cells)


def _compute_gain(hist: np.ndarray) -> np.ndarray:
    return hist[..., 0] ** 2 / (hist[..., 1] + _L2_PENALTY)


def _compute_split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the split gain after each bin of the last feature. The last entry means no split."""
    left_sums = np.cumsum(hist, axis=-2)
    return _compute_gain(left_sums) + _compute_gain(left_sums[..., -1:, :] - left_sums)


def _fit_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    split = int(_compute_split_gains(hist).argmax()) + 1 if depth else len(hist)
    if split == len(hist):
        gradient, hessian = hist.sum(axis=0)
        return np.full(len(hist), gradient / (hessian + _L2_PENALTY))
    return np.concatenate(
        [_fit_tree(hist[:split], depth - 1), _fit_tree(hist[split:], depth - 1)]
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree splitting on one feature, then the other."""

    def fit_rows_first(hist: np.ndarray) -> tuple[float, np.ndarray]:
        left = np.cumsum(hist, axis=0)
        right = left[-1] - left
        gains = _compute_split_gains(left).max(axis=1) + _compute_split_gains(
            right
        ).max(axis=1)
        split = int(gains.argmax())
        is_left = np.arange(len(hist))[:, None] <= split
        return gains[split], np.where(
            is_left, _fit_tree(left[split], 1), _fit_tree(right[split], 1)
        )

    (row_gain, row_values), (col_gain, col_values) = fit_rows_first(
        hist
    ), fit_rows_first(hist.swapaxes(0, 1))
    return (row_gain, row_values) if row_gain >= col_gain else (col_gain, col_values.T)
