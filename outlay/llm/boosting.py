"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `min_leaf_weight` is the minimum Hessian sum per leaf."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.12
    l2: float = 1.0
    min_leaf_weight: float = 0.5
    min_gain: float = 2.0


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row. Node `n` has children `2n + 1` and `2n + 2`.

    An unsplit node has an infinite threshold, which routes every sample to its left child.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized across all samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


def fit(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> FlatTrees:
    """Fit trees to minimize log loss on `labels` in [0, 1]. With no samples, they predict 0.5."""
    n_internal = 2**params.depth - 1
    model = FlatTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, n_internal), np.intp),
        thresholds=np.full((params.trees, n_internal), np.inf),
        leaves=np.zeros((params.trees, n_internal + 1)),
    )
    if not len(samples):
        return model

    edges = np.stack([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margin = np.full(len(samples), model.prior)
    for tree in range(params.trees):
        probs = _sigmoid(margin)
        grad, hess = probs - labels, probs * (1 - probs)
        node = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, n_nodes, grad, hess, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level] = feature
            model.thresholds[tree, level] = edges[feature, split_bin]
            node = 2 * node + (
                binned[feature[node], np.arange(len(samples))] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, x, n_internal + 1) for x in (grad, hess)
        )
        model.leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margin += model.leaves[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    distinct = np.append(np.unique(values).astype(float), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    lower_idx = np.searchsorted(distinct, quantiles)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.bins
    hist_indices = binned + node * n_bins

    def build_cumulative_hist(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * n_bins) for idx in hist_indices
        ]
        return np.stack(
            [hist.reshape(n_nodes, n_bins) for hist in histograms], axis=1
        ).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.l2)

    left_grad = build_cumulative_hist(grad)
    left_hess = build_cumulative_hist(hess)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gain -= score_leaf(total_grad, total_hess)
    gain[np.minimum(left_hess, total_hess - left_hess) < params.min_leaf_weight] = 0
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return feature, np.where(gain.max(axis=1) > params.min_gain, split_bin, n_bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
