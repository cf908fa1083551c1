"""A generalized additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of lookup tables: one per binned feature, and one per selected feature pair
(Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013).
Cyclic gradient boosting updates each table in turn with a depth-two tree fitted to its residual
histogram. The main effects are fitted first, and the pairs with the highest gain from such a tree
are then selected as interactions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``damping`` is an L2 penalty added to each leaf's Hessian to shrink small leaves."""

    cycles: int = 60
    pair_cycles: int = 20
    pairs: int = 8
    learning_rate: float = 0.04
    bins: int = 64
    pair_bins: int = 16
    damping: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis per feature and bin boundaries in ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index in the flattened table."""
        bin_indices = map(np.searchsorted, self.edges, samples[:, self.features].T)
        return np.ravel_multi_index(list(bin_indices), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        contributions = (term.table.ravel()[term.cells(samples)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to a feature matrix and 0/1 labels. With no samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    samples, log_odds, features = (
        np.asfortranarray(samples),
        np.full(len(labels), intercept),
        range(samples.shape[1]),
    )
    main_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (params.bins, params.pair_bins)
    )
    main_effects = [_empty_term((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, params.cycles, params)

    def compute_gain(term: Term) -> float:
        residuals, hessians = _build_histograms(
            term, term.cells(samples), labels, log_odds
        )
        return (residuals * _fit_tree(residuals, hessians, params.damping)).sum()

    candidates = [_empty_term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[: params.pairs]
    _boost(interactions, samples, labels, log_odds, params.pair_cycles, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place one bin edge between each pair of adjacent quantiles, at the midpoint of the widest gap in the values."""
    unique_values = np.unique(values)
    quantile_indices = np.unique(
        np.searchsorted(
            unique_values,
            np.quantile(values, np.linspace(0, 1, num_bins), method="lower"),
        )
    )
    gaps = np.diff(unique_values)
    gap_indices = np.array(
        [low + gaps[low:high].argmax() for low, high in pairwise(quantile_indices)], int
    )
    return unique_values[gap_indices] + gaps[gap_indices] / 2


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            step = params.learning_rate * _fit_tree(
                *_build_histograms(term, cells, labels, log_odds), params.damping
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals (negative gradients) and Hessians of the log loss for each cell."""
    probs = _sigmoid(log_odds)
    sums = (
        np.bincount(cells, values, term.table.size)
        for values in (labels - probs, probs * (1 - probs))
    )
    return [values.reshape(term.table.shape) for values in sums]


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, damping: float
) -> np.ndarray:
    """Fit a depth-two tree to the histograms and return the leaf value of each cell."""
    if residuals.ndim == 1:
        return _fit_univariate_tree(residuals, hessians, damping, depth=2)
    trees = (
        _fit_interaction_tree(residuals, hessians, damping),
        _fit_interaction_tree(residuals.T, hessians.T, damping).T,
    )
    return max(trees, key=lambda leaf_values: (residuals * leaf_values).sum())


def _fit_univariate_tree(
    residuals: np.ndarray, hessians: np.ndarray, damping: float, depth: int
) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value of each bin."""
    split = (
        int(_compute_split_gains(residuals, hessians, damping).argmax()) + 1
        if depth
        else len(residuals)
    )
    if split == len(residuals):
        return np.full(split, residuals.sum() / (hessians.sum() + damping))
    sides = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_univariate_tree(residuals[side], hessians[side], damping, depth - 1)
            for side in sides
        ]
    )


def _fit_interaction_tree(
    residuals: np.ndarray, hessians: np.ndarray, damping: float
) -> np.ndarray:
    """Fit a tree by exhaustive search: one split on the first feature, then one on the second in each child."""
    above = residuals.cumsum(axis=0), hessians.cumsum(axis=0)
    below = tuple(sums[-1] - sums for sums in above)
    split = int(
        sum(
            _compute_split_gains(*side, damping).max(axis=1) for side in (above, below)
        ).argmax()
    )
    upper, lower = (
        _fit_univariate_tree(side[0][split], side[1][split], damping, depth=1)
        for side in (above, below)
    )
    return np.where(np.arange(len(residuals))[:, None] <= split, upper, lower)


def _compute_split_gains(
    residuals: np.ndarray, hessians: np.ndarray, damping: float
) -> np.ndarray:
    """Compute the gain of splitting after each bin along the last axis. The last entry represents no split."""
    left_residual = residuals.cumsum(axis=-1)
    left_hessian = hessians.cumsum(axis=-1)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    return left_residual**2 / (left_hessian + damping) + right_residual**2 / (
        right_hessian + damping
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
