"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree depth, binning and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees, one per row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    An example goes to the right child if its feature value exceeds the node's threshold. Nodes
    without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        rows = np.arange(len(examples))[:, None]
        nodes = np.zeros((len(examples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = examples[rows, self.features[trees, nodes]]
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def train_boosted_trees(
    examples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> GradientBoostedTrees:
    """Fit a model to labels between 0 and 1 using Newton steps on the log loss.

    If the training set is empty, the model always predicts 0.5.
    """
    num_internal_nodes = (1 << params.depth) - 1
    num_trees = params.trees if len(labels) else 0
    model = GradientBoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((num_trees, num_internal_nodes), np.intp),
        thresholds=np.full((num_trees, num_internal_nodes), np.inf),
        leaves=np.zeros((num_trees, num_internal_nodes + 1)),
    )
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in examples.T]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, examples.T)])
    margins = np.full(len(labels), model.bias)
    rows = np.arange(len(labels))

    for tree in range(num_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for level_width in (1 << level for level in range(params.depth)):
            features, split_bins = _find_best_splits(
                binned, nodes, level_width, gradients, hessians, params
            )
            model.features[tree, level_width - 1 : 2 * level_width - 1] = features
            model.thresholds[tree, level_width - 1 : 2 * level_width - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = -params.learning_rate * grad_sums / (hess_sums + params.l2)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, each at the midpoint of the widest gap between two quantiles."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    quantile_ranges = np.array_split(np.arange(len(gaps)), num_bins - 1)
    max_gap_indices = [
        indices[gaps[indices].argmax()]
        for indices in quantile_ranges
        if gaps[indices].any()
    ]
    bin_edges = np.full(num_bins, np.inf)
    bin_edges[: len(max_gap_indices)] = (
        sorted_values[max_gap_indices] + gaps[max_gap_indices] / 2
    )
    return bin_edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    level_width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + nodes * params.bins

    def compute_split_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, level_width * params.bins)
                for indices in histogram_indices
            ]
        )
        left_sums = (
            histograms.reshape(len(binned), level_width, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left_sums, left_sums[:, :, -1:] - left_sums])

    grad_sums, hess_sums, row_counts = (
        compute_split_sums(values) for values in (gradients, hessians, None)
    )
    parent_scores = grad_sums.sum(axis=0) ** 2 / (hess_sums.sum(axis=0) + params.l2)
    gains = (grad_sums**2 / (hess_sums + params.l2)).sum(axis=0) - parent_scores
    gains = np.where(row_counts.min(axis=0) >= params.min_leaf_rows, gains, 0).reshape(
        level_width, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
