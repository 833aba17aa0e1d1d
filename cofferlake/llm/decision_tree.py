"""A binary decision tree classifier for small datasets, using Gini impurity as the split criterion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node: rows with `feature` at most `threshold` go to `low`, others to `high`. Leaves are booleans."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, leading: int = 0
) -> Split | bool:
    """Fit a tree by splitting until each node is pure, cannot be split, or reaches `depth`.

    Tied splits use the lower feature index, and tied leaves predict False.

    Args:
        leading: The number of leading features to split on before any others. They partition the rows into
            groups that follow different rules, which a greedy search would miss on a small dataset.
    """
    candidates = [
        (
            _gini_impurity(labels[column <= threshold])
            + _gini_impurity(labels[column > threshold]),
            feature,
            float(threshold),
        )
        for feature, column in enumerate(features.T)
        for values in [np.unique(column)]
        for threshold in (values[1:] + values[:-1]) / 2
    ]
    if depth == 0 or not candidates or _gini_impurity(labels) == 0:
        return bool(2 * labels.sum() > len(labels))
    _, feature, threshold = min(
        [candidate for candidate in candidates if candidate[1] < leading] or candidates
    )
    is_low = features[:, feature] <= threshold
    return Split(
        feature,
        threshold,
        *(
            fit_tree(features[mask], labels[mask], depth - 1, leading)
            for mask in (is_low, ~is_low)
        ),
    )


def predict_label(tree: Split | bool, features: Sequence[float]) -> bool:
    """Predict the label for one feature vector."""
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _gini_impurity(labels: np.ndarray) -> float:
    return float(labels.sum() * (~labels).sum() / len(labels))
