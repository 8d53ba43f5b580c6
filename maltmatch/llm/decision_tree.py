"""A small classification tree (Breiman et al., 1984) that compiles to a Spark SQL expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node: rows with ``feature <= threshold`` go to ``low``, the rest to ``high``.

    Leaves are represented by their predicted boolean label.
    """

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int = 1,
    leaf_cost: float = 1e-4,
) -> Tree:
    """Fit a tree by greedily minimizing Gini impurity.

    Ties go to the first feature, then to the lowest threshold. A subtree is pruned unless it
    reduces the overall training error rate by more than ``leaf_cost`` per added leaf.
    """
    leaf_penalty = leaf_cost * len(labels)

    def build_subtree(indices: np.ndarray, depth: int) -> tuple[Tree, float]:
        """Return the best subtree for these rows and its cost (errors plus leaf penalties)."""
        node_labels = labels[indices]
        errors = min(node_labels.sum(), len(node_labels) - node_labels.sum())
        leaf = bool(2 * node_labels.sum() > len(node_labels)), errors + leaf_penalty
        if depth == max_depth or errors <= leaf_penalty:
            return leaf
        splits = {
            name: _find_best_split(values[indices], node_labels, min_leaf)
            for name, values in features.items()
        }
        feature = min(splits, key=lambda name: splits[name][0])
        impurity, threshold = splits[feature]
        if impurity == np.inf:
            return leaf
        low_mask = features[feature][indices] <= threshold
        children, costs = zip(
            build_subtree(indices[low_mask], depth + 1),
            build_subtree(indices[~low_mask], depth + 1),
        )
        return (
            (Split(feature, threshold, *children), sum(costs))
            if sum(costs) < leaf[1]
            else leaf
        )

    return build_subtree(np.arange(len(labels)), 0)[0]


def tree_to_sql(tree: Tree, struct_name: str) -> str:
    """Return a SQL expression for the tree's prediction on the feature struct ``struct_name``."""
    if isinstance(tree, bool):
        return str(tree)
    condition = f"{struct_name}.{tree.feature} <= {tree.threshold!r}D"
    return f"IF({condition}, {tree_to_sql(tree.low, struct_name)}, {tree_to_sql(tree.high, struct_name)})"


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the split on ``values`` with the lowest impurity."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return np.inf, 0.0
    cumulative = np.cumsum([np.bincount(inverse), np.bincount(inverse, labels)], axis=1)
    below = cumulative[:, :-1]
    above = cumulative[:, -1:] - cumulative[:, :-1]
    impurity = sum(
        positive * (count - positive) / count for count, positive in (below, above)
    )
    impurity[np.minimum(below[0], above[0]) < min_leaf] = np.inf
    best = int(np.argmin(impurity))
    return float(impurity[best]), float(unique_values[best : best + 2].mean())
