"""Recurrent trend classifier: two bidirectional LSTM layers, a dense ReLU layer and a softmax.

Each weight matrix has one row per input, then (for an LSTM) one row per hidden unit, then a bias row. An LSTM's
columns form four blocks: input gate, forget gate, candidate and output gate (Hochreiter and Schmidhuber, 1997).
Activations have one column per sample, which keeps each gate contiguous in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wickline.functions.classes import CLASSES
from wickline.models.blocks import Block
from wickline.models.linear import softmax
from wickline.operators.labels import Labelling

# Inference chunks are sized so that one timestep's gate activations fit in a CPU core's cache.
_GATE_VALUES_PER_CHUNK = 51_200
# float32 probabilities have an error of about 1e-6. Top-two margins below this threshold are recomputed in float64.
_SAFE_MARGIN = 1e-3


@dataclass(frozen=True)
class Network:
    """A fitted network, with the feature order and label configuration used in training."""

    name: str
    features: tuple[str, ...]
    labelling: Labelling
    matrices: tuple[np.ndarray, ...]
    """Weight matrices in layer order, with the forward direction before the backward direction."""
    trailing_scale = False

    def predict(self, block: Block) -> np.ndarray:
        """Predict class probabilities. The block's features must be in the model's order."""
        return predict_block(self.matrices, block)

    def rank(self, block: Block) -> np.ndarray:
        """Return approximate probabilities with the same argmax as `predict`, in under half the time.

        All samples are scored in float32, then low-margin samples are rescored in float64.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            probabilities = predict_block(
                [matrix.astype(np.float32) for matrix in self.matrices], block
            )
        second_highest, highest = np.sort(probabilities, axis=1)[:, -2:].T
        is_low_margin = ~(highest - second_highest > _SAFE_MARGIN)
        probabilities[is_low_margin] = predict_windows(
            self.matrices, block.windows[is_low_margin]
        )
        return probabilities


def predict_windows(matrices: Sequence[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Predict class probabilities for an array of sequences with shape (sample, row, feature)."""
    probabilities = np.empty((len(windows), len(CLASSES)))
    for start, end in _iter_chunk_bounds(matrices, len(windows)):
        probabilities[start:end] = ForwardPass(
            matrices, windows[start:end]
        ).probabilities
    return probabilities


def predict_block(matrices: Sequence[np.ndarray], block: Block) -> np.ndarray:
    """Predict like `predict_windows`, but reuse each row's first-layer input projection across overlapping windows."""
    probabilities = np.empty((len(block), len(CLASSES)))
    for start, end in _iter_chunk_bounds(matrices, len(block)):
        rows = block.values[start : end + block.length - 1].astype(
            matrices[0].dtype, copy=False
        )
        windows = sliding_window_view(rows, block.length, axis=0).transpose(0, 2, 1)
        probabilities[start:end] = ForwardPass(
            matrices, windows, series=rows
        ).probabilities
    return probabilities


def _iter_chunk_bounds(
    matrices: Sequence[np.ndarray], n_samples: int
) -> Iterator[tuple[int, int]]:
    chunk_size = max(1, _GATE_VALUES_PER_CHUNK // matrices[0].shape[1])
    return ((start, start + chunk_size) for start in range(0, n_samples, chunk_size))


def _to_gate_exponent_weights(matrix: np.ndarray) -> np.ndarray:
    """Transpose and scale rows of an LSTM weight matrix to produce the exponents of the gate activations.

    sigmoid(x) = 1 / (1 + exp(-x)) and tanh(x) = 2 / (1 + exp(-2x)) - 1, and `exp` is twice as fast as `tanh`.
    """
    factors = np.repeat(np.array([-1, -1, -2, -1], matrix.dtype), matrix.shape[1] // 4)
    return np.ascontiguousarray((matrix * factors).T)


def _one_plus_exp(exponents: np.ndarray) -> np.ndarray:
    """Compute 1 + exp(x) in place. Overflow to infinity is safe because it saturates the gate."""
    with np.errstate(over="ignore"):
        np.exp(exponents, out=exponents)
    exponents += 1
    return exponents


class LstmLayerPass:
    """A forward pass through one direction of an LSTM layer, for inputs of shape (step, feature, sample).

    With `training`, `tape` records each step's concatenated input, four gates, previous cell state and tanh of the
    new cell state. With `weighed`, the inputs are already projected and are added directly to the gate exponents.
    """

    def __init__(
        self,
        matrix: np.ndarray,
        inputs: np.ndarray,
        training: bool,
        weighed: bool = False,
    ) -> None:
        units, (length, _, n_samples) = matrix.shape[1] // 4, inputs.shape
        self.matrix, self.tape = matrix, []
        self.outputs = np.empty((length, units, n_samples), matrix.dtype)

        weights = _to_gate_exponent_weights(matrix[-units - 1 :] if weighed else matrix)
        hidden = cell = np.zeros((units, n_samples), matrix.dtype)
        ones = np.ones((1, n_samples), matrix.dtype)
        for step, step_input in enumerate(inputs):
            concat_input = np.concatenate(
                [hidden, ones] if weighed else [step_input, hidden, ones],
                dtype=matrix.dtype,
            )
            gates = weights @ concat_input
            if weighed:
                gates += step_input
            input_gate, forget_gate, candidate, output_gate = np.divide(
                1, _one_plus_exp(gates), out=gates
            ).reshape(4, units, n_samples)
            candidate *= 2
            candidate -= 1
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = 2 / _one_plus_exp(-2 * cell) - 1
            hidden = np.multiply(output_gate, tanh_cell, out=self.outputs[step])
            if training:
                self.tape.append(
                    (
                        concat_input,
                        input_gate,
                        forget_gate,
                        candidate,
                        output_gate,
                        prev_cell,
                        tanh_cell,
                    )
                )


class ForwardPass:
    """A forward pass over a batch of sequences. Passing dropout `masks`, one per LSTM layer, enables training mode.

    When scoring every sliding window over consecutive rows, pass those rows as `series` for faster inference.
    """

    def __init__(
        self,
        matrices: Sequence[np.ndarray],
        windows: np.ndarray,
        masks: Sequence[np.ndarray] | None = None,
        series: np.ndarray | None = None,
    ) -> None:
        *lstm_weights, dense1, dense2 = matrices
        training, (n_samples, _, n_features) = masks is not None, windows.shape

        def run_first_layer(matrix: np.ndarray, direction: int) -> LstmLayerPass:
            if training or series is None:
                return LstmLayerPass(
                    matrix, windows.transpose(1, 2, 0)[::direction], training
                )
            projections = sliding_window_view(
                _to_gate_exponent_weights(matrix[:n_features]) @ series.T,
                n_samples,
                axis=1,
            )
            return LstmLayerPass(
                matrix,
                projections.transpose(1, 0, 2)[::direction],
                training,
                weighed=True,
            )

        self.layer1 = run_first_layer(lstm_weights[0], 1), run_first_layer(
            lstm_weights[1], -1
        )
        layer1_outputs = np.concatenate(
            [self.layer1[0].outputs, self.layer1[1].outputs[::-1]], axis=1
        )
        if training:
            layer1_outputs *= masks[0]

        self.layer2 = LstmLayerPass(
            lstm_weights[2], layer1_outputs, training
        ), LstmLayerPass(lstm_weights[3], layer1_outputs[::-1], training)
        self.summary = np.concatenate(
            [layer_pass.outputs[-1] for layer_pass in self.layer2]
        )
        if training:
            self.summary *= masks[1]

        self.hidden = np.maximum(dense1[:-1].T @ self.summary + dense1[-1:].T, 0)
        self.probabilities = softmax(self.hidden.T @ dense2[:-1] + dense2[-1])
