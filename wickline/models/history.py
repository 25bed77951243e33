"""Shared training utilities: class weights, learning curves, early stopping and checkpointing."""

import io
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wickline.functions.classes import CLASSES
from wickline.operators.arrow import create_local_df
from wickline.operators.runs import EARLY_STOPPING_PATIENCE
from wickline.storage import VersionedStore, read_bytes, write_bytes

MAX_EPOCHS = 100
METRIC_SUMS_SIZE = 4

# Round metrics so that floating-point summation order does not affect which epoch is selected as best.
_SCORE_DECIMALS = 8

LEARNING_CURVE_SCHEMA = """step int, n_train bigint, n_val bigint, loss double, accuracy double,
    val_loss double, val_accuracy double, is_best boolean"""

TrainingState = dict[str, np.ndarray]


def count_classes(target: np.ndarray, *masks: np.ndarray) -> np.ndarray:
    """Count the samples in each class, returning one row per mask."""
    return np.array(
        [np.bincount(target[mask], minlength=len(CLASSES)) for mask in masks]
    )


def compute_metric_sums(
    probabilities: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None
) -> np.ndarray:
    """Return sums that are additive across batches: weighted loss, total weight, correct count and sample count."""
    weight = np.ones(len(target)) if weight is None else weight
    loss = -np.log(
        np.maximum(
            probabilities[np.arange(len(target)), target],
            np.finfo(probabilities.dtype).tiny,
        )
    )
    return np.array(
        [
            weight @ loss,
            weight.sum(),
            np.sum(probabilities.argmax(axis=1) == target),
            len(target),
        ]
    )


@dataclass(frozen=True)
class Scores:
    """Metrics for one epoch. The training loss is class-weighted; the validation loss is not."""

    loss: float
    accuracy: float
    val_loss: float
    val_accuracy: float

    @classmethod
    def of(cls, train_sums: np.ndarray, val_sums: np.ndarray) -> "Scores":
        """Compute metrics from each split's `compute_metric_sums` result. An empty split yields NaN."""
        sums, counts = np.concatenate([train_sums, val_sums]).reshape(-1, 2).T
        means = (
            float(total / count) if count else np.nan
            for total, count in zip(sums, counts)
        )
        return cls(*(round(mean, _SCORE_DECIMALS) for mean in means))


@dataclass(frozen=True)
class History:
    """A run's class counts (one row each for train and val) and the metrics of its completed epochs."""

    class_counts: np.ndarray
    passes: tuple[Scores, ...] = ()
    keeps_last: bool = False
    """Whether to select the last epoch regardless of validation loss."""

    @property
    def n_train(self) -> int:
        return int(self.class_counts[0].sum())

    @property
    def n_val(self) -> int:
        return int(self.class_counts[1].sum())

    @property
    def class_weights(self) -> np.ndarray:
        """Balanced weights over train and val: n_samples / (n_present_classes * class_count), or 0 if absent."""
        counts = self.class_counts.sum(axis=0)
        return np.divide(
            counts.sum(),
            np.count_nonzero(counts) * counts,
            out=np.zeros(len(counts)),
            where=counts > 0,
        )

    @property
    def best_step(self) -> int:
        """The first epoch (1-based) with the lowest validation loss, or the last epoch without validation data."""
        if self.keeps_last or self.n_val == 0 or not self.passes:
            return len(self.passes)
        return (
            int(
                np.argmin(
                    np.nan_to_num(
                        [scores.val_loss for scores in self.passes], nan=np.inf
                    )
                )
            )
            + 1
        )

    @property
    def best(self) -> Scores:
        """The metrics of the best epoch."""
        return self.passes[self.best_step - 1]

    @property
    def just_improved(self) -> bool:
        """Whether the latest epoch is the best so far."""
        return self.best_step == len(self.passes)

    def is_over(self, max_epochs: int = MAX_EPOCHS) -> bool:
        """Return whether the epoch limit is reached or early stopping has triggered."""
        return (
            len(self.passes) >= max_epochs
            or len(self.passes) - self.best_step >= EARLY_STOPPING_PATIENCE
        )

    def after(self, scores: Scores) -> "History":
        """Return a copy with one epoch's metrics appended."""
        return replace(self, passes=(*self.passes, scores))

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve, with one row per epoch."""
        split_sizes = {"n_train": self.n_train, "n_val": self.n_val}
        best_step = self.best_step
        rows = [
            {"step": step, "is_best": step == best_step} | split_sizes | vars(scores)
            for step, scores in enumerate(self.passes, 1)
        ]
        return create_local_df(spark, rows, LEARNING_CURVE_SCHEMA)

    def to_state(self) -> TrainingState:
        return {
            "class_counts": self.class_counts,
            "passes": np.array([astuple(scores) for scores in self.passes]),
        }

    @classmethod
    def from_state(cls, state: TrainingState) -> "History":
        return cls(
            state["class_counts"],
            tuple(Scores(*row) for row in state["passes"].tolist()),
        )


def encode(state: TrainingState) -> bytes:
    """Serialize named arrays to NumPy's .npz format."""
    buffer = io.BytesIO()
    np.savez(buffer, **state)
    return buffer.getvalue()


def decode(content: bytes) -> TrainingState:
    """Deserialize the named arrays written by `encode`."""
    return dict(np.load(io.BytesIO(content)))


@dataclass(frozen=True)
class TrainingCheckpoint:
    """Training state saved after each completed epoch so that an interrupted run can resume."""

    versions: VersionedStore
    settings: str = ""
    """Identifies the run configuration, to prevent resuming with different settings."""

    def record(self, state: TrainingState) -> None:
        """Save the training state after an epoch."""
        with self.versions.writing() as version_dir:
            write_bytes(
                self.versions.spark,
                f"{version_dir}/state.npz",
                encode(state | {"settings": self.settings}),
            )

    def resume(self, class_counts: np.ndarray) -> TrainingState | None:
        """Load the latest checkpoint. Return None if there is none or its settings or class counts differ."""
        version = self.versions.newest()
        if version is None:
            return None
        state = decode(
            read_bytes(self.versions.spark, f"{self.versions.path(version)}/state.npz")
        )
        is_same_run = state["settings"] == self.settings and np.array_equal(
            state["class_counts"], class_counts
        )
        return state if is_same_run else None
