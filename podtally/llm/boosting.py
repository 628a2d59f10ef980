"""Gradient-boosted trees for binary classification, trained on a sample that fits in memory.

The trees are oblivious: all nodes at a level share the same split. Inference for the whole
ensemble is therefore one comparison and one table lookup, which suits Arrow batches.
"""

from dataclasses import dataclass

import numpy as np

from podtally.llm.logistic import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Split features and thresholds (``limits``) per tree and level, and leaf values per tree."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each sample."""
        goes_right = samples[:, self.features] > self.limits
        leaf_indices = goes_right @ (1 << np.arange(self.features.shape[1])[::-1])
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    targets: np.ndarray,
    num_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees sequentially, each to a Newton step on the current ensemble's logistic loss."""
    quantiles = np.linspace(0, 1, _BINS, endpoint=False)[:-1]
    thresholds = np.array(
        [np.quantile(np.unique(x), quantiles, method="lower") for x in samples.T]
    )
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, samples.T)]
    )

    margins = np.zeros(len(samples))
    splits = []
    leaf_values = []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = targets - probs, probs * (1 - probs)
        node_ids = np.zeros(len(samples), np.int64)
        for level in range(depth):
            feature, split_bin = _find_best_split(
                bins, node_ids, 1 << level, residuals, hessians, l2_penalty
            )
            node_ids = 2 * node_ids + (bins[feature] > split_bin)
            splits.append((feature, split_bin))
        residual_sums, hessian_sums = (
            np.bincount(node_ids, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaf_values.append(learning_rate * residual_sums / (hessian_sums + l2_penalty))
        margins += leaf_values[-1][node_ids]
    features, split_bins = np.array(splits).T.reshape(2, num_trees, depth)
    return BoostedTrees(
        features, thresholds[features, split_bins], np.array(leaf_values)
    )


def _find_best_split(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[int, int]:
    """Return the feature and bin with the highest split gain, summed over the level's nodes."""
    cum_residual, cum_hessian = (
        np.array(
            [
                np.bincount(indices, values, num_nodes * _BINS)
                for indices in bins + node_ids * _BINS
            ]
        )
        .reshape(-1, num_nodes, _BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + l2_penalty
    )
    gains = (cum_residual**2 / (cum_hessian + l2_penalty) + right_gain).sum(axis=1)[
        :, :-1
    ]
    return np.unravel_index(gains.argmax(), gains.shape)
