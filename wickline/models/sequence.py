"""Full-sequence classifier: multinomial logistic regression with a coefficient for every feature at every lag.

Consecutive samples overlap in all but one row, so their scores are computed as a convolution over a block's rows.
This avoids materializing the sequences, which would be 24 times as large.
"""

from dataclasses import dataclass

import numpy as np

from wickline.functions.classes import per_class_columns
from wickline.models.blocks import Block
from wickline.models.linear import softmax
from wickline.operators.labels import Labelling

INTERCEPT = "intercept"


@dataclass(frozen=True)
class SequenceModel:
    """A fitted classifier, with the feature order and label configuration used in training."""

    features: tuple[str, ...]
    labelling: Labelling
    coefficients: np.ndarray
    """Shape (row, feature, class), with the oldest row of the sequence first."""
    intercepts: np.ndarray
    n_train: int
    objective: float
    trailing_scale = False

    def predict(self, block: Block) -> np.ndarray:
        """Predict class probabilities. The block's features must be in the model's order."""
        return softmax(
            compute_sequence_scores(self.coefficients, block.values) + self.intercepts
        )

    def weights_by_lag(self) -> list[dict]:
        """Return the intercepts, then the per-class coefficients by `feature` and `lag`. Lag 0 is the latest row."""
        weight_columns = per_class_columns("w")
        return [
            {"feature": INTERCEPT, "lag": 0}
            | dict(zip(weight_columns, self.intercepts.tolist()))
        ] + [
            {"feature": feature, "lag": lag} | dict(zip(weight_columns, weights))
            for lag, row in enumerate(self.coefficients[::-1].tolist())
            for feature, weights in zip(self.features, row)
        ]


def compute_sequence_scores(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute per-class logits, excluding intercepts, for each sliding window over `values`."""
    (length, n_features, n_classes), n_samples = (
        coefficients.shape,
        len(values) - len(coefficients) + 1,
    )
    # Use one matrix multiplication for all lags. One per lag would reread the rows for just three output columns.
    terms = (
        coefficients.transpose(0, 2, 1).reshape(-1, n_features) @ values.T
    ).reshape(length, n_classes, -1)
    return sum(
        terms[offset, :, offset : offset + n_samples] for offset in range(length)
    ).T


def compute_coefficient_gradient(
    grad_scores: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Backpropagate the loss gradient from the output of `compute_sequence_scores` to the coefficients."""
    (n_samples, n_classes), length = (
        grad_scores.shape,
        len(values) - len(grad_scores) + 1,
    )
    grad_terms = np.zeros((length, n_classes, len(values)))
    for offset in range(length):
        grad_terms[offset, :, offset : offset + n_samples] = grad_scores.T
    return (
        (grad_terms.reshape(-1, len(values)) @ values)
        .reshape(length, n_classes, -1)
        .transpose(0, 2, 1)
    )
