"""A binary random forest classifier (Breiman, 2001), fitted with numpy and evaluated as a Spark SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are floats holding the fraction of positive examples."""

    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class Forest:
    trees: tuple[Split | float, ...]

    def sql(self, struct_name: str) -> str:
        """Return SQL for the mean tree prediction (0 to 1), reading features from the struct ``struct_name``."""
        return f"({' + '.join(_tree_sql(tree, struct_name) for tree in self.trees)}) / {len(self.trees)}"


def fit_forest(
    feature_names: Sequence[str],
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 24,
    depth: int = 8,
    seed: int = 0,
) -> Forest:
    """Fit each tree on a bootstrap sample, splitting by Gini impurity on a random subset of the features."""
    rng = np.random.default_rng(seed)

    def grow_tree(indices: np.ndarray, remaining_depth: int) -> Split | float:
        positive_rate = float(labels[indices].mean())
        nonconstant_features = np.flatnonzero(np.ptp(examples[indices], axis=0))
        if (
            not remaining_depth
            or positive_rate in (0, 1)
            or not nonconstant_features.size
        ):
            return positive_rate
        candidate_features = rng.permutation(nonconstant_features)[
            : ceil(sqrt(len(feature_names)))
        ]
        _, threshold, feature = min(
            (*_find_best_split(examples[indices, feature], labels[indices]), feature)
            for feature in candidate_features
        )
        is_left = examples[indices, feature] <= threshold
        return Split(
            feature_names[feature],
            threshold,
            grow_tree(indices[is_left], remaining_depth - 1),
            grow_tree(indices[~is_left], remaining_depth - 1),
        )

    return Forest(
        tuple(
            grow_tree(rng.integers(len(labels), size=len(labels)), depth)
            for _ in range(trees)
        )
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the split with the lowest weighted Gini impurity."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    left_counts = np.cumsum(np.bincount(inverse))[:-1]
    left_positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    sides = (
        (left_counts, left_positives),
        (len(labels) - left_counts, labels.sum() - left_positives),
    )
    impurity = sum(positives * (1 - positives / size) for size, positives in sides)
    low, high = unique_values[impurity.argmin() :][:2]
    return impurity.min(), float(min((low + high) / 2, np.nextafter(high, low)))


def _tree_sql(tree: Split | float, struct_name: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = ", ".join(
        _tree_sql(branch, struct_name) for branch in (tree.at_most, tree.above)
    )
    return f"if({struct_name}.{tree.feature} <= {tree.threshold!r}D, {branches})"
