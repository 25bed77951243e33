"""Fit a logistic regression with non-negative weights using a distributed Newton method.

The L1 penalty keeps most weights at zero. Each pass therefore computes the full gradient, but restricts the Hessian to
a working set of weights that are nonzero or should become so. The next step updates only those weights, so any feature
can enter the model regardless of the number of features, and training examples never leave the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.word_features import SparseRows
from wickline.models.sums import sum_partition_vectors
from wickline.storage import checkpoint

EXAMPLE_SCHEMA = "labels binary, texts binary, changes binary, n_changes bigint"
"""A batch of examples: labels as bytes, plus features and counterfactual feature deltas from `SparseRows.to_bytes`."""

_WORKING_SET = 768
_ROWS_PER_CHUNK = 2048
_TEXTS_PER_TASK = 4096
# The fit has converged once no single-coordinate update can reduce the objective by more than this.
_TOLERANCE = 1e-12
_MIN_STEP_SIZE = 1e-6


@dataclass(frozen=True)
class Objective:
    """Class-weighted log loss, plus a squared counterfactual logit pairing penalty and L1 and L2 regularization."""

    label_shares: tuple[float, float]
    """Class weights for the loss, indexed by label."""
    pairing: float
    sparsity: float
    ridge: float


@dataclass(frozen=True)
class _ObjectiveEvaluation:
    """The objective and its derivatives at `point`. The last entry is the bias, which is always in the working set."""

    point: np.ndarray
    working: np.ndarray
    value: float
    gradient: np.ndarray
    diagonal: np.ndarray
    curvature: np.ndarray

    @property
    def gains(self) -> np.ndarray:
        """The estimated decrease in the objective from updating each coordinate on its own."""
        step = np.maximum(
            -self.gradient / self.diagonal, np.append(-self.point[:-1], -np.inf)
        )
        return -step * (self.gradient + self.diagonal * step / 2)

    def next_working_set(self, point: np.ndarray) -> np.ndarray:
        """Select the highest-gain weights, then as many nonzero weights as the working set size allows."""
        gains = self.gains[:-1]
        candidates = np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains > _TOLERANCE)
        ]
        priority_order = dict.fromkeys(
            [*candidates[: _WORKING_SET // 4], *np.flatnonzero(point[:-1]), *candidates]
        )
        return np.array([*sorted(list(priority_order)[:_WORKING_SET]), len(gains)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    examples: DataFrame, n_texts: int, n_features: int, objective: Objective
) -> np.ndarray:
    """Minimize the objective and return the fitted weights followed by the bias."""
    n_tasks = math.ceil(n_texts / _TEXTS_PER_TASK)
    evaluate = partial(
        _evaluate_objective, checkpoint(examples.coalesce(n_tasks)), n_tasks, objective
    )
    current = evaluate(np.zeros(n_features + 1), np.array([n_features]))
    while current.gains.max() > _TOLERANCE:
        step, step_size = np.zeros(n_features + 1), 1.0
        step[current.working] = _newton_step(
            current.point[current.working],
            current.gradient[current.working],
            current.curvature,
        )
        while True:
            point = current.point + step_size * step
            trial = evaluate(point, current.next_working_set(point))
            if trial.value <= current.value + _TOLERANCE:
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return current.point
        current = trial
    return current.point


def _newton_step(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Compute a bound-constrained Newton step. Weights that reach zero are fixed there for the rest of the step."""
    point = start.copy()
    is_bounded = np.arange(len(start)) < len(start) - 1
    is_free = ~is_bounded | (start > 0) | (gradient < 0)
    while True:
        direction = np.zeros(len(start))
        direction[is_free] = -np.linalg.solve(
            hessian[np.ix_(is_free, is_free)],
            (gradient + hessian @ (point - start))[is_free],
        )
        max_steps = np.divide(
            point,
            -direction,
            out=np.full(len(start), np.inf),
            where=is_bounded & (direction < 0),
        )
        if max_steps.min() >= 1:
            return point + direction - start
        point = np.where(
            max_steps > max_steps.min(), point + max_steps.min() * direction, 0
        )
        is_free = is_free & (max_steps > max_steps.min())


def _evaluate_objective(
    examples: DataFrame,
    n_tasks: int,
    objective: Objective,
    point: np.ndarray,
    working: np.ndarray,
) -> _ObjectiveEvaluation:
    sums = sum_partition_vectors(
        examples, partial(_compute_partial_sums, objective, point, working), n_tasks
    )
    (loss,), gradient, hessian_diag, hessian = np.split(
        sums, [1, 1 + len(point), 1 + 2 * len(point)]
    )
    weights = point[:-1]
    gradient[:-1] += objective.sparsity + 2 * objective.ridge * weights
    value = (
        loss + objective.sparsity * weights.sum() + objective.ridge * weights @ weights
    )
    hessian = hessian.reshape(len(working), -1) + 2 * objective.ridge * np.eye(
        len(working)
    )
    return _ObjectiveEvaluation(
        point, working, value, gradient, hessian_diag + 2 * objective.ridge, hessian
    )


def _compute_partial_sums(
    objective: Objective,
    point: np.ndarray,
    working: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for record in (row for batch in batches for row in batch.to_pylist()):
        labels = np.frombuffer(record["labels"], np.uint8)
        features = SparseRows.from_bytes(record["texts"]).with_constant(1)
        sample_weights = np.take(objective.label_shares, labels)
        logits = features.times(point)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        probs = sigmoid(logits)
        yield _pack_loss_derivatives(
            loss,
            features,
            sample_weights * (probs - labels),
            sample_weights * probs * (1 - probs),
            working,
        )

        feature_deltas = SparseRows.from_bytes(record["changes"]).with_constant(0)
        logit_deltas = feature_deltas.times(point)
        row_hessians = np.full(feature_deltas.shape[0], 2 * objective.pairing)
        yield _pack_loss_derivatives(
            objective.pairing * logit_deltas @ logit_deltas,
            feature_deltas,
            row_hessians * logit_deltas,
            row_hessians,
            working,
        )


def _pack_loss_derivatives(
    loss: float,
    rows: SparseRows,
    row_gradients: np.ndarray,
    row_hessians: np.ndarray,
    working: np.ndarray,
) -> np.ndarray:
    """Pack the loss, gradient, Hessian diagonal and working set Hessian into a single vector.

    `row_gradients` and `row_hessians` are the first and second derivatives of the loss with respect to each row's
    linear predictor.
    """
    hessian_diag = np.bincount(
        rows.columns, row_hessians[rows.rows] * rows.values**2, rows.shape[1]
    )
    hessian = np.zeros((len(working), len(working)))
    for offset in range(0, rows.shape[0], _ROWS_PER_CHUNK):
        scaled = rows.dense(offset, _ROWS_PER_CHUNK, working) * np.sqrt(
            row_hessians[offset : offset + _ROWS_PER_CHUNK, None]
        )
        hessian += scaled.T @ scaled
    return np.concatenate(
        [[loss], rows.transposed_times(row_gradients), hessian_diag, hessian.ravel()]
    )
