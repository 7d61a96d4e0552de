"""L1-penalised logistic regression on binary features, for a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

from tillstream.llm.batches import distinct_by_group

_MAX_ROUNDS = 12
_FEATURES_PER_ROUND = 32
_SWEEPS = 8


@dataclass(frozen=True)
class Examples:
    """Binary features in COO format (row `rows[i]` has `features[i]`), plus `dense` columns."""

    rows: np.ndarray
    features: np.ndarray
    n_features: int
    dense: np.ndarray

    def with_column(self, values: np.ndarray) -> "Examples":
        """Return the examples with `values` appended as a dense column."""
        dense = np.column_stack([self.dense, values])
        return Examples(self.rows, self.features, self.n_features, dense)

    def subset(self, row_mask: np.ndarray) -> "Examples":
        """Return the rows where `row_mask` is true."""
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return Examples(
            rows, self.features[entry_mask], self.n_features, self.dense[row_mask]
        )


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per binary feature and per dense column."""

    intercept: float
    weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability for each row."""
        sparse_logits = np.bincount(
            examples.rows, self.weights[examples.features], len(examples.dense)
        )
        return _sigmoid(
            self.intercept + sparse_logits + examples.dense @ self.dense_weights
        )


def fit_lasso(
    examples: Examples, labels: np.ndarray, penalty: float, dense_penalty: float = 0.1
) -> LinearModel:
    """Fit by coordinate descent, adding the largest-gradient features to the active set each round.

    Dense columns get a lower penalty because they are few and were not selected using the labels.
    """
    weights = np.zeros(examples.n_features)
    dense_weights = np.zeros(examples.dense.shape[1])
    n_positive = labels.sum()
    # The prior gives an unseen class a low probability, even when the training set is empty.
    intercept = float(np.log((n_positive + 0.01) / (len(labels) - n_positive + 0.99)))
    if n_positive in (0, len(labels)):
        return LinearModel(intercept, weights, dense_weights)

    rows_by_feature, offsets = distinct_by_group(
        examples.features, examples.rows, examples.n_features
    )
    logits = np.full(len(labels), intercept)

    def update_weight(
        weight: float, rows: np.ndarray | slice, values, l1_penalty: float
    ) -> float:
        """Apply a clipped, soft-thresholded Newton step to a weight, updating `logits` in place."""
        probs = _sigmoid(logits[rows])
        hessian = (probs * (1 - probs) * values**2).sum() + 1e-9
        target = weight + ((labels[rows] - probs) * values).sum() / hessian
        thresholded = np.sign(target) * max(abs(target) - l1_penalty / hessian, 0)
        step = min(max(thresholded - weight, -1), 1)
        logits[rows] += step * values
        return weight + step

    for _ in range(_MAX_ROUNDS):
        residuals = labels - _sigmoid(logits)
        abs_gradient = np.abs(
            np.bincount(
                examples.features, residuals[examples.rows], examples.n_features
            )
        )
        candidates = np.flatnonzero((abs_gradient > penalty) & (weights == 0))
        new_features = candidates[
            np.argsort(-abs_gradient[candidates], kind="stable")[:_FEATURES_PER_ROUND]
        ]
        active_set = [*np.flatnonzero(weights), *new_features]
        for _ in range(_SWEEPS):
            for index, column in enumerate(examples.dense.T):
                weight = dense_weights[index]
                dense_weights[index] = update_weight(
                    weight, slice(None), column, dense_penalty
                )
            for feature in active_set:
                rows = rows_by_feature[offsets[feature] : offsets[feature + 1]]
                weights[feature] = update_weight(weights[feature], rows, 1, penalty)
            intercept = update_weight(intercept, slice(None), 1, 0)
    return LinearModel(intercept, weights, dense_weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
