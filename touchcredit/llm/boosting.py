"""Histogram-based gradient-boosted decision trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from touchcredit.llm.calibration import sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble by minimising log loss with Newton boosting."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        binned = np.column_stack(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(samples), bias), []
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node_ids, features, thresholds = np.zeros(len(samples), int), [], []
            for level in range(depth):
                feature, split_bin = _find_best_splits(
                    binned, node_ids, 2**level, residuals, hessians
                )
                features.extend(feature)
                thresholds.extend(bin_edges[feature, split_bin])
                node_ids = 2 * node_ids + (
                    binned[np.arange(len(samples)), feature[node_ids]]
                    > split_bin[node_ids]
                )
            residual_sum, hessian_sum = (
                np.bincount(node_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            leaf_values = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            margins += leaf_values[node_ids]
            trees.append((features, thresholds, leaf_values))
        return cls(bias, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), int)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, node_ids], 1)
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges that split the distinct values evenly, as features may be sparse."""
    values = np.unique(column).astype(float)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[:: max(1, -(-len(midpoints) // (_NUM_BINS - 1)))]
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split's gain exceeds ``_MIN_GAIN``, all samples go to the left child.
    """
    num_features = binned.shape[1]
    hist_indices = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
        + binned
    ).ravel()
    residual_sum, hessian_sum = (
        np.bincount(
            hist_indices,
            values.repeat(num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    left_score = residual_sum**2 / (hessian_sum + _L2_PENALTY)
    right_score = (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY
    )
    gains = (left_score + right_score - left_score[..., -1:]).reshape(num_nodes, -1)
    return np.divmod(
        np.where(gains.max(1) > _MIN_GAIN, gains.argmax(1), _NUM_BINS - 1), _NUM_BINS
    )
