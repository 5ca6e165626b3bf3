"""Gradient-boosted trees, trained on a bounded sample of integer features and compiled to SQL.

Each tree takes a Newton step on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
"""

from dataclasses import dataclass

import numpy as np

from tillstar.llm.calibration import sigmoid

NUM_TREES = 30
MAX_DEPTH = 5
LEARNING_RATE = 0.4
L2_PENALTY = 1.0
MIN_GAIN = 1.0
SPLITS_PER_FEATURE = 32


@dataclass(frozen=True)
class Split:
    """A tree node that routes feature values <= ``cut`` to ``below``. Leaves are float margins."""

    feature: int
    cut: int
    below: "Split | float"
    above: "Split | float"


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray) -> list[Split | float]:
    """Fit trees whose leaf values sum to the log odds of the positive class."""
    splits = [
        (feature, int(threshold))
        for feature, values in enumerate(map(np.unique, features.T))
        for threshold in values[: -1 : len(values) // SPLITS_PER_FEATURE + 1]
    ]
    left_masks = np.array(
        [features[:, feature] <= threshold for feature, threshold in splits], np.float32
    )

    def grow_tree(
        rows: np.ndarray, grad_stats: np.ndarray, depth: int
    ) -> Split | float:
        total = grad_stats[rows].sum(axis=0)
        if depth and splits:
            left_stats = left_masks[:, rows] @ grad_stats[rows]
            gains = (
                _leaf_gain(left_stats)
                + _leaf_gain(total - left_stats)
                - _leaf_gain(total)
            )
            if gains[best := gains.argmax()] > MIN_GAIN:
                children = (
                    rows[left_masks[best, rows] == 1],
                    rows[left_masks[best, rows] == 0],
                )
                return Split(
                    *splits[best],
                    *(grow_tree(child, grad_stats, depth - 1) for child in children),
                )
        return round(float(LEARNING_RATE * total[0] / (total[1] + L2_PENALTY)), 6)

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(NUM_TREES):
        probabilities = sigmoid(log_odds)
        grad_stats = np.column_stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        trees.append(grow_tree(np.arange(len(labels)), grad_stats, MAX_DEPTH))
        log_odds += predict_margins(trees[-1:], features)
    return trees


def _leaf_gain(grad_stats: np.ndarray) -> np.ndarray:
    """Compute the optimal leaf's loss reduction from summed residuals and Hessians."""
    return grad_stats[..., 0] ** 2 / (grad_stats[..., 1] + L2_PENALTY)


def predict_margins(trees: list[Split | float], features: np.ndarray) -> np.ndarray:
    """Predict the log odds for each row of ``features``."""

    def predict_tree(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        goes_left = features[:, node.feature] <= node.cut
        return np.where(goes_left, predict_tree(node.below), predict_tree(node.above))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Split | float], features_expr: str) -> str:
    """Build the SQL equivalent of ``predict_margins`` for the array ``features_expr``."""

    def compile_tree(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        goes_left = f"{features_expr}[{node.feature}] <= {node.cut}"
        return (
            f"if({goes_left}, {compile_tree(node.below)}, {compile_tree(node.above)})"
        )

    return f"aggregate(array({', '.join(map(compile_tree, trees))}), 0D, (total, leaf) -> total + leaf)"
