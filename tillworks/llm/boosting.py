"""Histogram gradient boosting with logistic loss, using complete binary trees stored in flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``feature_share`` is the fraction of features sampled for each tree."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    min_leaf_share: float = 0.002
    feature_share: float = 0.5


class BoostedTrees(NamedTuple):
    """A tree ensemble stored as arrays with one row per tree.

    Node ``n`` has left child ``2n + 1`` and right child ``2n + 2``. Values above its threshold go right.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict a probability per sample, traversing all trees at once, level by level."""
        tree_ids = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, targets: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit boosted trees to ``targets`` in [0, 1]. With no samples, the model always predicts 0.5."""
    n_internal = 2**params.depth - 1
    n_trees = params.trees if len(samples) else 0
    bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    model = BoostedTrees(
        bias,
        np.zeros((n_trees, n_internal), np.intp),
        np.zeros((n_trees, n_internal)),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return model
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), bias)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - targets, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(params.feature_share * len(binned)))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            best_indices, split_bins = _find_best_splits(
                binned[sampled_features], nodes, n_nodes, gradients, hessians, params
            )
            features = sampled_features[best_indices]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                features,
                bin_edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (gradients, hessians)
        )
        model.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between adjacent values, at quantiles and in the widest gaps.

    The last edge is infinite.
    """
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    quantiles = np.quantile(
        values, np.linspace(0, 1, n_bins - len(widest_gaps)), method="lower"
    )
    edges = midpoints[np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)]
    return np.pad(edges, (0, n_bins - len(edges)), mode="edge")


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. A node with no gain sends all rows left."""
    shape = (n_nodes, len(binned), params.bins)
    bin_indices = (
        (nodes * len(binned) + np.arange(len(binned))[:, None]) * params.bins + binned
    ).ravel()
    weights = (np.tile(gradients, len(binned)), np.tile(hessians, len(binned)), None)
    left = np.array(
        [
            np.bincount(bin_indices, weight, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weight in weights
        ]
    )
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    meets_min_leaf_size = np.minimum(left[2], right[2]) >= max(
        1, params.min_leaf_share * len(nodes)
    )
    gains = np.where(
        meets_min_leaf_size,
        leaf_score(left) + leaf_score(right) - leaf_score(parent),
        0,
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
