"""Linear trend classifier: multinomial logistic regression on a sequence's trailing means.

MLlib's logistic regression cannot report validation loss per epoch, keep the best epoch or resume a run, so the
optimizer is implemented here with one step per epoch. It uses Newton's method, because scanning the samples costs
far more than computing the update and Newton's method converges in a few iterations.
"""

from dataclasses import dataclass, replace

import numpy as np

from wickline.functions.classes import BUY, HOLD, SELL
from wickline.models.blocks import Block
from wickline.models.history import (
    METRIC_SUMS_SIZE,
    History,
    Scores,
    TrainingState,
    compute_metric_sums,
)
from wickline.operators.labels import Labelling

# Each feature is mean-pooled over trailing windows covering these fractions of the sequence (at least one row).
POOLING_FRACTIONS = (0.0, 0.25, 1.0)

# Hold is the reference class: the weights give the log-odds of these classes relative to it.
_MOVE_CLASSES = [SELL, BUY]
# The ridge penalty is 1 plus this amount per sample, to stabilize the fit when features are collinear.
_RIDGE_PER_SAMPLE = 1e-5
# The fit has converged once a step's expected decrease in mean loss falls below this threshold.
_MIN_IMPROVEMENT = 1e-5
_SUMMATION_TOLERANCE = 1e-12


def count_weights(n_features: int) -> int:
    """Return the number of weights in a model with `n_features` features."""
    return len(_MOVE_CLASSES) * (len(POOLING_FRACTIONS) * n_features + 1)


def build_pooled_inputs(block: Block) -> np.ndarray:
    """Build the design matrix: one row per sample, with mean-pooled features and an intercept column."""
    n_samples = len(block)
    length = block.length
    n_features = block.values.shape[1]
    prefix_sums = np.vstack([np.zeros(n_features), np.cumsum(block.values, axis=0)])
    window_sizes = [max(1, int(fraction * length)) for fraction in POOLING_FRACTIONS]
    means = [
        (prefix_sums[length:] - prefix_sums[length - size :][:n_samples]) / size
        for size in window_sizes
    ]
    return np.hstack([*means, np.ones((n_samples, 1))])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def probabilities(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the Sell, Hold and Buy probabilities for each row from `build_pooled_inputs`."""
    return softmax(
        np.insert(
            inputs @ np.reshape(weights, (len(_MOVE_CLASSES), -1)).T, HOLD, 0.0, axis=1
        )
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted classifier, with the feature order and label configuration used in training."""

    features: tuple[str, ...]
    labelling: Labelling
    weights: np.ndarray
    trailing_scale: bool = False
    """Whether input bars are scaled over a trailing window instead of by fitted ranges."""

    def predict(self, block: Block) -> np.ndarray:
        """Predict class probabilities. The block's features must be in the model's order."""
        return probabilities(self.weights, build_pooled_inputs(block))


@dataclass(frozen=True)
class Prior:
    """A Gaussian prior from earlier samples: the fitted weights and the Hessian of the loss at those weights."""

    weights: np.ndarray
    curvature: np.ndarray

    @classmethod
    def flat(cls, n_features: int) -> "Prior":
        """Return an uninformative prior, with uniform class probabilities and zero precision."""
        n_weights = count_weights(n_features)
        return cls(np.zeros(n_weights), np.zeros((n_weights, n_weights)))


@dataclass(frozen=True)
class Fit:
    """Optimizer state. Each epoch sums `measure` over all samples and passes the result to `advance`."""

    history: History
    trial: np.ndarray
    """The candidate weights to evaluate in the next epoch."""
    accepted: np.ndarray
    """The weights with the lowest training objective so far."""
    best: np.ndarray
    """The weights from the epoch with the lowest validation loss."""
    objective: float = np.inf
    converged: bool = False

    @classmethod
    def start(
        cls, class_counts: np.ndarray, n_features: int, prior: Prior | None = None
    ) -> "Fit":
        """Initialize from the prior's weights if given, otherwise from zeros (uniform probabilities)."""
        weights = (
            np.zeros(count_weights(n_features)) if prior is None else prior.weights
        )
        return cls(History(class_counts), weights, weights, weights)

    @property
    def is_decided(self) -> bool:
        """Whether the best model is final because training has stopped or converged."""
        return self.history.is_over() or self.converged

    @property
    def n_sums(self) -> int:
        """The length of the vector returned by `measure`."""
        return 2 * METRIC_SUMS_SIZE + len(self.trial) * (len(self.trial) + 1)

    def measure(
        self, inputs: np.ndarray, target: np.ndarray, train: np.ndarray, val: np.ndarray
    ) -> np.ndarray:
        """Return a batch's train and val metric sums, followed by the gradient and Hessian of the training loss."""
        predicted = probabilities(self.trial, inputs)
        val_sums = compute_metric_sums(predicted[val], target[val])
        predicted = predicted[train]
        target = target[train]
        weight = self.history.class_weights[target]
        inputs = inputs[train]
        residuals = (
            predicted[:, _MOVE_CLASSES] - (target[:, None] == _MOVE_CLASSES)
        ) * weight[:, None]
        derivatives = (residuals.T @ inputs).ravel(), curvature(
            inputs, predicted, weight
        ).ravel()
        return np.concatenate(
            [compute_metric_sums(predicted, target, weight), val_sums, *derivatives]
        )

    def repeated(self) -> "Fit":
        """Repeat the last epoch's metrics for a converged fit. The weights are unchanged, so no scan is needed."""
        return replace(self, history=self.history.after(self.history.passes[-1]))

    def advance(
        self, sums: np.ndarray, prior: Prior | None = None, step_size: float = 1.0
    ) -> "Fit":
        """Record the epoch that evaluated `trial` and compute the next candidate weights.

        A `step_size` below 1 damps each Newton step and disables the convergence check.
        """
        n_weights = len(self.trial)
        train_sums, val_sums, gradient, hessian = np.split(
            sums,
            [METRIC_SUMS_SIZE, 2 * METRIC_SUMS_SIZE, 2 * METRIC_SUMS_SIZE + n_weights],
        )
        penalty_matrix = (1 + _RIDGE_PER_SAMPLE * self.history.n_train) * np.eye(
            n_weights
        )
        offset = self.trial
        if prior is not None:
            penalty_matrix = penalty_matrix + prior.curvature
            offset = self.trial - prior.weights
        objective = train_sums[0] + offset @ penalty_matrix @ offset / 2
        is_first = np.isinf(self.objective)

        if objective > self.objective * (1 + _SUMMATION_TOLERANCE):
            # The objective increased, so backtrack: keep the accepted weights and retry with half the step.
            history = (
                self.history.after(self.history.passes[-1])
                if self.history.passes
                else self.history
            )
            return replace(
                self, history=history, trial=(self.accepted + self.trial) / 2
            )

        history = (
            self.history
            if is_first
            else self.history.after(Scores.of(train_sums, val_sums))
        )
        best_weights = self.trial if history.just_improved else self.best
        fit = replace(
            self,
            history=history,
            accepted=self.trial,
            best=best_weights,
            objective=objective,
        )
        gradient = gradient + penalty_matrix @ offset
        newton_step = np.linalg.solve(
            hessian.reshape(n_weights, n_weights) + penalty_matrix, gradient
        )
        if (
            step_size == 1
            and not is_first
            and gradient @ newton_step / 2 < _MIN_IMPROVEMENT * history.n_train
        ):
            return replace(fit, converged=True)
        return replace(fit, trial=self.trial - step_size * newton_step)

    def to_state(self) -> TrainingState:
        values = {
            name: np.asarray(value)
            for name, value in vars(self).items()
            if name != "history"
        }
        return self.history.to_state() | values

    @classmethod
    def from_state(cls, state: TrainingState) -> "Fit":
        weights = (state[name] for name in ("trial", "accepted", "best"))
        return cls(
            History.from_state(state),
            *weights,
            float(state["objective"]),
            bool(state["converged"])
        )


def curvature(
    inputs: np.ndarray, predicted: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Compute the Hessian of the weighted cross-entropy with respect to the model weights.

    Many patterns never occur in a few hundred bars. These constant columns are treated as multiples of a ones column.
    """
    is_varying = (inputs != inputs[:1]).any(axis=0)
    reduced_inputs = np.hstack(
        [inputs.compress(is_varying, axis=1), np.ones((len(inputs), 1))]
    )
    indices = np.where(is_varying, np.cumsum(is_varying), reduced_inputs.shape[1]) - 1
    indices = np.concatenate([indices, indices + reduced_inputs.shape[1]])
    scales = np.tile(
        np.where(is_varying, 1, inputs[:1].sum(axis=0)), len(_MOVE_CLASSES)
    )
    hessian = (
        _dense_curvature(reduced_inputs, predicted, weight).take(indices, axis=1)
        * scales
    ).take(indices, axis=0)
    hessian *= scales[:, None]
    return hessian


def _dense_curvature(
    inputs: np.ndarray, predicted: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    def compute_gram(factor: np.ndarray) -> np.ndarray:
        scaled = inputs * np.sqrt(weight * factor)[:, None]
        return scaled.T @ scaled

    p_sell, p_buy = predicted[:, _MOVE_CLASSES].T
    off_diagonal = -compute_gram(p_sell * p_buy)
    return np.block(
        [
            [compute_gram(p_sell * (1 - p_sell)), off_diagonal],
            [off_diagonal, compute_gram(p_buy * (1 - p_buy))],
        ]
    )
