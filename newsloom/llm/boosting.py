"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Values above the threshold go to the right child, so unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.bias + self.leaves[tree, node - num_internal].sum(axis=1))


class BoostingParams(NamedTuple):
    """Training hyperparameters. ``min_weight`` is the minimum hessian sum required in each child of a split."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 0.25

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Minimise the logistic loss with Newton boosting. With no training samples, the model always predicts 0.5."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        num_internal = (1 << self.depth) - 1
        forest = Forest(
            np.zeros((self.trees, num_internal), np.intp),
            np.full((self.trees, num_internal), np.inf),
            np.zeros((self.trees, num_internal + 1)),
            bias,
        )
        if not len(samples):
            return forest
        edges = np.stack([_bin_edges(column, self.bins) for column in samples.T])
        binned = np.stack(
            [
                np.searchsorted(edge, column)
                for edge, column in zip(edges, samples.T, strict=True)
            ]
        )
        margins = np.full(len(samples), bias)
        sample_indices = np.arange(len(samples))
        for tree in range(self.trees):
            predicted = sigmoid(margins)
            gradient, hessian = predicted - labels, predicted * (1 - predicted)
            node = np.zeros(len(samples), np.intp)
            for width in 1 << np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node, width, gradient, hessian
                )
                forest.features[tree, width - 1 : 2 * width - 1] = feature
                forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], sample_indices] > split_bin[node]
                )
            gradient_sum, hessian_sum = (
                np.bincount(node, values, num_internal + 1)
                for values in (gradient, hessian)
            )
            forest.leaves[tree] = (
                -self.learning_rate * gradient_sum / (hessian_sum + self.l2)
            )
            margins += forest.leaves[tree, node]
        return forest

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        width: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        bin_indices = node * self.bins + binned

        def accumulate_histograms(values: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(indices, values, width * self.bins).reshape(width, -1)
                for indices in bin_indices
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        left_g = accumulate_histograms(gradient)
        left_h = accumulate_histograms(hessian)
        right_g = left_g[..., -1:] - left_g
        right_h = left_h[..., -1:] - left_h
        score = left_g**2 / (left_h + self.l2) + right_g**2 / (right_h + self.l2)
        gains = np.where(
            np.minimum(left_h, right_h) >= self.min_weight, score - score[..., -1:], 0
        ).reshape(width, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges midway between each quantile and the next distinct value. The last edge is infinite."""
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    distinct = np.append(np.unique(values), np.inf)
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2
