"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal with an elastic-net penalty (McMahan et al., "Ad Click Prediction: a
View from the Trenches", 2013), and the calibration is temperature scaling (Guo et al., 2017).
"""

from typing import NamedTuple

import numpy as np

from tapemill.llm.batches import sizes_to_bounds, ranges


class SparseRows(NamedTuple):
    """A CSR matrix, where ``bounds`` holds the row offsets into ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = ranges(self.bounds[rows], sizes)
        return SparseRows(
            sizes_to_bounds(sizes), self.columns[entries], self.values[entries]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored entry."""
        is_nonempty = np.diff(self.bounds) > 0
        sums = np.zeros(len(is_nonempty))
        sums[is_nonempty] = np.add.reduceat(
            terms, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weight vector."""
        terms = (
            weight_vector.take(self.columns) * self.values for weight_vector in weights
        )
        return np.column_stack(list(map(self.row_sums, terms)))


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. Penalties are relative to gradients summed over the examples."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 32


def fit(
    examples: SparseRows, labels: np.ndarray, shape: tuple[int, int], config: FtrlConfig
) -> np.ndarray:
    """Fit a (classes, features) weight matrix. Weights with ``|z|`` below ``l1`` are exactly 0."""
    seen = np.bincount(examples.columns, minlength=shape[1]) > 0
    examples = examples._replace(
        columns=(np.cumsum(seen, dtype=np.int32) - 1)[examples.columns]
    )
    z, grad_sq_sum = np.zeros((2, seen.sum(), shape[0]))

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[features]) * np.maximum(np.abs(z[features]) - config.l1, 0)
        return -shrunk / (
            (config.smoothing + np.sqrt(grad_sq_sum[features])) / config.rate
            + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), config.batch_size):
            rows = order[start : start + config.batch_size]
            batch = examples.take(rows)
            features, columns = np.unique(batch.columns, return_inverse=True)
            inputs = np.zeros((len(rows), len(features)))
            inputs[np.repeat(np.arange(len(rows)), np.diff(batch.bounds)), columns] = (
                batch.values
            )
            weights = compute_weights(features)
            errors = softmax(inputs @ weights)
            errors[np.arange(len(rows)), labels[rows]] -= 1
            grad = inputs.T @ errors
            old_norm = np.sqrt(grad_sq_sum[features])
            grad_sq_sum[features] += grad**2
            z[features] += (
                grad
                - (np.sqrt(grad_sq_sum[features]) - old_norm) / config.rate * weights
            )
    fitted_weights = np.zeros(shape, np.float32)
    fitted_weights[:, seen] = compute_weights(slice(None)).T
    return fitted_weights


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy, or 1 if there are no examples.

    Label smoothing with the weight of one example keeps a perfectly accurate model from becoming
    overconfident.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))
