"""Least-squares regression trees, bagged (Breiman, 2001) or boosted (Friedman, 2001).

``features`` has one row per training month, followed by one row per test month. ``target`` covers
the training months only.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-10


def grow_trees(
    features: np.ndarray,
    target: np.ndarray,
    samples: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow all trees level by level, one per row of training row indices in ``samples``.

    Returns each tree's prediction for every row, and the total gain (squared error reduction)
    per feature.
    """
    num_trees, (num_rows, num_features), num_train = (
        len(samples),
        features.shape,
        len(target),
    )
    sort_order = np.argsort(features[:num_train], axis=0, kind="stable").T
    ranks = np.argsort(sort_order, axis=1).astype(np.int32)
    ranked_features = np.take_along_axis(features.T, sort_order, axis=1).ravel()
    ranked_target = target[sort_order].ravel()
    sample_ranks = ranks.take(samples.ravel(), axis=1)
    sample_target = target[samples.ravel()]
    positions = np.arange(samples.size)
    row_node = np.repeat(
        np.arange(num_trees, dtype=np.int32)[:, None], num_rows, axis=1
    )
    feature_gains = np.zeros(num_features)

    for level in range(max_depth + 1):
        sample_node = np.take_along_axis(row_node, samples, axis=1).ravel()
        node_size = np.bincount(sample_node, minlength=num_trees << level)
        node_mean = np.bincount(
            sample_node, sample_target, len(node_size)
        ) / np.maximum(node_size, 1)
        if level == max_depth:
            return node_mean[row_node], feature_gains

        # For each feature, sort the samples by node and value. Each position is a candidate split.
        sorted_node = np.repeat(np.arange(len(node_size)), node_size)
        node_start = np.cumsum(node_size) - node_size
        sorted_indices = (
            np.sort(sample_node * num_train + sample_ranks, axis=1)
            - sorted_node * num_train
        )
        sorted_indices += np.arange(num_features)[:, None] * num_train
        values = ranked_features[sorted_indices]
        left_size = positions + 1 - node_start[sorted_node]
        right_size = node_size[sorted_node] - left_size
        gain = (
            np.cumsum(ranked_target[sorted_indices] - node_mean[sorted_node], axis=1)
            ** 2
        )
        gain *= (right_size > 0) * (1 / left_size + 1 / np.maximum(right_size, 1))
        gain[:, :-1] *= values[:, :-1] < values[:, 1:]

        # Features often tie on gain in small nodes. Break ties randomly so that none is favoured.
        best_gain = np.zeros((num_features, len(node_size)))
        best_gain[:, node_size > 0] = np.maximum.reduceat(
            gain, node_start[node_size > 0], axis=1
        )
        best_feature = np.argmax(
            best_gain * (1 + rng.random(best_gain.shape) * 1e-7), axis=0
        )
        best_gain = best_gain[best_feature, np.arange(len(node_size))]
        best_positions = np.flatnonzero(
            gain[best_feature[sorted_node], positions]
            == np.maximum(best_gain, _TOLERANCE)[sorted_node]
        )
        split_nodes, first_index = np.unique(
            sorted_node[best_positions], return_index=True
        )
        split_feature = best_feature[split_nodes]
        split_position = best_positions[first_index]

        threshold = np.full(len(node_size), np.inf)
        lower = values[split_feature, split_position]
        upper = values[split_feature, split_position + 1]
        threshold[split_nodes] = np.minimum(
            lower / 2 + upper / 2, np.nextafter(upper, lower)
        )
        feature_gains += np.bincount(
            split_feature, best_gain[split_nodes], num_features
        )
        row_node = 2 * row_node + (
            features[np.arange(num_rows), best_feature[row_node]] > threshold[row_node]
        )


def fit_bagged_trees(
    features: np.ndarray,
    target: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit trees on bootstrap samples and return the mean test predictions and feature gains."""
    samples = rng.integers(len(target), size=(num_trees, len(target)))
    predictions, feature_gains = grow_trees(features, target, samples, max_depth, rng)
    return predictions[:, len(target) :].mean(axis=0), feature_gains


def fit_boosted_trees(
    features: np.ndarray,
    target: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit trees sequentially to the residuals and return the test predictions and feature gains."""
    num_train = len(target)
    train_indices = np.arange(num_train)[None, :]
    predictions = np.full(len(features), target.mean())
    feature_gains = np.zeros(features.shape[1])
    for _ in range(num_trees):
        (tree_predictions,), tree_gains = grow_trees(
            features, target - predictions[:num_train], train_indices, max_depth, rng
        )
        predictions += learning_rate * tree_predictions
        feature_gains += tree_gains
    return predictions[num_train:], feature_gains
