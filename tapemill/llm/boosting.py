"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression.

The trees take Newton steps on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016), and
their margin becomes a probability by Platt scaling on held-out rows.
"""

from typing import NamedTuple

import numpy as np

_RIDGE = 1.0


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


class Booster(NamedTuple):
    """A tree ensemble whose calibrated log-odds are ``slope * margin + intercept``."""

    trees: list[Split | float]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margin (sum of leaf values) for each row of integer features."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def as_sql(self, features: str) -> str:
        """Build Spark SQL for the positive-class probability, given a feature array expression."""
        margin = " + ".join(_tree_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"


def fit_booster(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> Booster:
    """Fit boosted trees to small non-negative integer features and binary (0 or 1) labels."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        predicted = _sigmoid(margins)
        residuals = learning_rate * (labels - predicted)
        hessians = predicted * (1 - predicted)
        trees.append(_grow_tree(features, residuals, hessians, max_depth))
        margins += _predict_tree(trees[-1], features)
    return Booster(trees)


def calibrate(booster: Booster, features: np.ndarray, labels: np.ndarray) -> Booster:
    """Fit slope and intercept on held-out rows. Smoothed targets keep them finite (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([booster.margins(features), np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + _RIDGE * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
    return booster._replace(
        slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _RIDGE) + 1e-3
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        low_residual, low_hessian = (
            np.cumsum(np.bincount(values, x)) for x in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + _RIDGE)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + _RIDGE
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(residual_sum / (hessian_sum + _RIDGE))
    is_low = features[:, best_split[0]] <= best_split[1]
    subsets = [
        (features[mask], residuals[mask], hessians[mask]) for mask in (is_low, ~is_low)
    ]
    return Split(
        *best_split, *(_grow_tree(*subset, max_depth - 1) for subset in subsets)
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    is_low = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_sql(tree: Split | float, features: str) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    low = _tree_sql(tree.low, features)
    high = _tree_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.at_most}, {low}, {high})"
