"""Tests for the numerical routines that training tasks run. No Spark session is required."""

import platform
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from wickline.models import linear
from wickline.models.blocks import Block
from wickline.models.history import History, Scores, count_classes, decode, encode
from wickline.models.linear import Fit, Prior, curvature, probabilities
from wickline.models.sequence import (
    compute_coefficient_gradient,
    compute_sequence_scores,
)


def make_history(val_losses):
    return History(
        np.ones((2, 3), int), tuple(Scores(1.0, 0.0, loss, 0.0) for loss in val_losses)
    )


def fit_model(inputs, target, is_val, prior=None):
    fit = Fit.start(count_classes(target, ~is_val, is_val), n_features=1, prior=prior)
    while not (fit.history.is_over() if is_val.any() else fit.is_decided):
        fit = Fit.from_state(decode(encode(fit.to_state())))
        fit = (
            fit.repeated()
            if fit.converged
            else fit.advance(fit.measure(inputs, target, ~is_val, is_val), prior)
        )
    return fit


def test_early_stopping_after_five_epochs_without_strict_improvement():
    losses = [1.0, 0.8, 0.9, 0.8, 0.85, 0.81, 0.82]
    assert not make_history(losses[:6]).is_over()
    assert make_history(losses).is_over()
    assert make_history(losses).best_step == 2
    assert make_history(np.linspace(1, 0, 100)).is_over()


def test_class_weights_stay_aligned_when_a_class_is_missing():
    assert History(np.array([[1, 2, 2], [0, 1, 0]])).class_weights == pytest.approx(
        [2, 2 / 3, 1]
    )
    assert History(np.array([[1, 0, 2], [0, 0, 1]])).class_weights == pytest.approx(
        [2, 0, 2 / 3]
    )


@hypothesis_settings(deadline=None, max_examples=40, database=None)
@given(
    seed=st.integers(0, 1000),
    n=st.integers(2, 60),
    n_classes=st.integers(1, 3),
    scale=st.sampled_from([1, 1000]),
)
def test_linear_fit_beats_uniform_baseline(seed, n, n_classes, scale):
    rng = np.random.default_rng(seed)
    inputs = np.hstack([scale * rng.random((n, 3)), np.ones((n, 1))])
    history = fit_model(
        inputs, rng.integers(n_classes, size=n), np.arange(n) >= max(n * 9 // 10, 1)
    ).history
    assert 6 <= len(history.passes) <= 100
    assert all(scores.loss < np.log(3) for scores in history.passes)


def test_fit_stops_early_on_constant_inputs():
    history = fit_model(
        np.full((33, 4), 0.1), np.arange(33) % 3, np.arange(33) >= 30
    ).history
    assert len(history.passes) == 6


def test_incremental_fit_approximates_full_fit():
    rng = np.random.default_rng(0)
    target = np.arange(3000) % 3
    is_val = np.zeros(3000, dtype=bool)
    inputs = np.hstack(
        [rng.normal(size=(3000, 3)) + np.eye(3)[target], np.ones((3000, 1))]
    )
    initial_coefs = fit_model(inputs[:2400], target[:2400], is_val[:2400]).best
    prior = Prior(
        initial_coefs,
        curvature(
            inputs[:2400], probabilities(initial_coefs, inputs[:2400]), np.ones(2400)
        ),
    )
    incremental_coefs = fit_model(
        inputs[2400:], target[2400:], is_val[2400:], prior
    ).best
    np.testing.assert_allclose(
        incremental_coefs, fit_model(inputs, target, is_val).best, atol=0.02
    )


@pytest.mark.parametrize(
    "reader", ["batches.read_parcels(None, [])", "blocks.unpack([])"]
)
def test_task_avoids_repeated_page_faults_for_temporary_arrays(reader):
    script = f"""
import resource, numpy as np
from wickline.models import batches, blocks
list({reader})
for _ in range(3):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    [np.ones(2**15) for _ in range(64)]
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)"""
    page_faults = int(
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
        )
    )
    assert page_faults < 400 or platform.libc_ver()[0] != "glibc"


@pytest.mark.parametrize(("n", "n_multiplied"), [(0, 1), (1, 1), (40, 3)])
def test_hessian_collapses_constant_inputs_into_one_column(
    monkeypatch, n, n_multiplied
):
    rng = np.random.default_rng(0)
    dense_hessian = linear._dense_curvature
    widths = []
    inputs = rng.random((n, 5))
    predicted = rng.dirichlet(np.ones(3), n)
    weight = rng.random(n)
    inputs[:, ::2] = 0, 0.5, 1
    monkeypatch.setattr(
        linear,
        "_dense_curvature",
        lambda *args: widths.append(args[0].shape[1]) or dense_hessian(*args),
    )
    np.testing.assert_allclose(
        curvature(inputs, predicted, weight),
        dense_hessian(inputs, predicted, weight),
        rtol=1e-12,
    )
    assert widths == [n_multiplied]


def test_scores_and_gradient_each_use_one_matmul_for_all_lags():
    class UfuncSpy(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *operands):
            ufunc_calls.append(ufunc)
            return ufunc(*map(np.asarray, operands))

    rng, ufunc_calls = np.random.default_rng(0), []
    block = Block(rng.random((30, 5)), pa.nulls(7), None)
    coefficients = rng.random((24, 5, 3))
    errors = rng.random((7, 3))
    values = block.values.view(UfuncSpy)
    scores = compute_sequence_scores(coefficients, values)
    gradient = compute_coefficient_gradient(errors, values)
    np.testing.assert_allclose(
        scores, np.einsum("srf,rfc->sc", block.windows, coefficients), rtol=1e-12
    )
    np.testing.assert_allclose(
        gradient, np.einsum("srf,sc->rfc", block.windows, errors), rtol=1e-12
    )
    assert ufunc_calls == [np.matmul, np.matmul]
