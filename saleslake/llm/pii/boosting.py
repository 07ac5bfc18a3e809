"""Gradient-boosted trees, trained on a bounded sample and evaluated as a SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# L2 penalty on leaf values, and the minimum gain required to split a node.
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.01


class Split(NamedTuple):
    """An internal tree node. Rows with a feature value <= `bound` go to `low`. Leaves are floats."""

    feature: int
    bound: float
    low: "Split | float"
    high: "Split | float"


type Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees by Newton boosting on logistic loss. They sum to the positive class's log-odds."""
    bins = [np.unique(feature, return_inverse=True) for feature in features.T]
    ensemble, margins = [], np.zeros(len(features))

    def grow_tree(indices: np.ndarray, remaining_depth: int) -> Tree:
        node_grad = gradient[indices]
        node_hess = hessian[indices]
        best_gain = _MIN_GAIN + node_grad.sum() ** 2 / (
            node_hess.sum() + _L2_REGULARIZATION
        )
        best_split = None
        for feature, (bin_values, bin_ids) in enumerate(
            bins if remaining_depth else []
        ):
            left_grad = np.bincount(bin_ids[indices], node_grad).cumsum()
            left_hess = np.bincount(bin_ids[indices], node_hess).cumsum()
            gain = left_grad**2 / (left_hess + _L2_REGULARIZATION)
            gain += (left_grad[-1] - left_grad) ** 2 / (
                left_hess[-1] - left_hess + _L2_REGULARIZATION
            )
            if gain.max() > best_gain:
                best_gain = gain.max()
                best_split = (feature, float(bin_values[gain.argmax()]))
        if best_split is None:
            return float(
                -learning_rate
                * node_grad.sum()
                / (node_hess.sum() + _L2_REGULARIZATION)
            )
        is_left = features[indices, best_split[0]] <= best_split[1]
        return Split(
            *best_split,
            grow_tree(indices[is_left], remaining_depth - 1),
            grow_tree(indices[~is_left], remaining_depth - 1),
        )

    for _ in range(trees):
        probs = logistic(margins)
        gradient, hessian = probs - labels, probs * (1 - probs)
        ensemble.append(grow_tree(np.arange(len(features)), depth))
        margins += predict_margins(ensemble[-1:], features)
    return ensemble


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of tree outputs) for each row."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.bound,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Tree], feature_names: Sequence[str]) -> str:
    """Build a SQL expression that computes the raw margin from the named feature columns."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{feature_names[tree.feature]} <= {tree.bound!r}D"
        return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return " + ".join(map(tree_to_sql, trees))


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities (Platt, 1999)."""
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = logistic(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    return 0.5 * (1 + np.tanh(margins / 2))
