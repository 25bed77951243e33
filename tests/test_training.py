"""Fitted models have no exact expected output, so these tests check invariants and accuracy on held-out samples."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.brute_force import PROBABILITIES
from tests.market import (
    PERIODIC_BARS,
    bars_frame,
    replace_bar_values,
    edge_case_bars,
    random_walk_bars,
    periodic_bars,
    write_tables,
)
from tests.support import assert_rows_equal, to_pandas
from wickline.models.blocks import Blocks
from wickline.models.registry import load_model, load_scaler
from wickline.models.symbol_models import fit_symbol_models
from wickline.operators.features import FEATURES, build_features
from wickline.operators.samples import build_bar_samples
from wickline.plans import models

SAMPLE_COLUMNS = ["symbol", "ts", "split", "target"]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write price bars with a learnable trend, mixed with edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("waves"), price_bars=PERIODIC_BARS + edge_case_bars()
    )


@pytest.fixture(scope="module")
def wave_samples(spark):
    return build_bar_samples(bars_frame(spark, PERIODIC_BARS))


def assert_probabilities(scored):
    assert (scored[PROBABILITIES] >= 0).all(axis=None)
    np.testing.assert_allclose(scored[PROBABILITIES].sum(axis=1), 1, atol=1e-9)


def accuracy_on_periodic_bars(scored):
    periodic_rows = scored[scored.symbol.isin(["A", "B", "C"])]
    return np.mean(
        periodic_rows[PROBABILITIES].to_numpy().argmax(axis=1) == periodic_rows.target
    )


def test_roundtrip_excludes_test_period_from_saved_scaler(spark, tmp_path, monkeypatch):
    bars_with_outlier = [
        replace_bar_values(bar, high=500.0, close=400.0) if i == 680 else bar
        for i, bar in enumerate(PERIODIC_BARS)
    ]
    data_dir = write_tables(tmp_path / "in", price_bars=bars_with_outlier)
    monkeypatch.setattr(models, "scratch_folder", lambda *_: str(tmp_path))
    report = models.model_roundtrip(spark, data_dir)
    weights = load_model(spark, f"{tmp_path}/model").weights
    ranges = {
        row.symbol: row
        for row in load_scaler(spark, f"{tmp_path}/model").ranges.frame.collect()
    }
    assert ranges["A"].highest[FEATURES.index("close")] < 103

    scored = []
    for symbol, rows in brute_force.load_feature_table(data_dir).groupby("symbol"):
        rows = brute_force.label_rows(rows)
        features = list(FEATURES)
        end_indices = np.flatnonzero(rows.split == "test")
        pre_test_rows = rows[: end_indices[0]]
        expected_ranges = pre_test_rows[features].agg(["min", "max"])
        np.testing.assert_allclose(
            [ranges[symbol].lowest, ranges[symbol].highest],
            expected_ranges,
            rtol=1e-6,
            atol=1e-9,
        )
        scaled = brute_force.min_max_scale(rows, features, fitted_on=pre_test_rows)
        predictions = [
            brute_force.linear_prediction(weights, scaled[end - 23 : end + 1])
            for end in end_indices
        ]
        scored.append(rows.iloc[end_indices].assign(prediction=predictions))
    assert_rows_equal(report, brute_force.evaluation_report(pd.concat(scored)))


def test_fits_one_model_per_symbol_with_training_samples(spark, tables):
    scored = to_pandas(models.train_symbol_models(spark, tables))
    samples = brute_force.samples(brute_force.load_complete_bars(tables))
    assert_rows_equal(
        scored[SAMPLE_COLUMNS],
        samples[samples.symbol.isin(samples.symbol[samples.split == "train"])][
            SAMPLE_COLUMNS
        ],
    )
    assert_probabilities(scored)
    assert all(
        brute_force.weighted_train_loss(rows) < np.log(3)
        for _, rows in scored.groupby("symbol")
    )
    assert accuracy_on_periodic_bars(scored[scored.split == "test"]) > 0.75


def test_symbol_model_is_independent_of_task_count_and_other_symbols(large_scale):
    def fit_models(bars, **options):
        return fit_symbol_models(
            Blocks.scaled(build_bar_samples(bars_frame(large_scale, bars))), **options
        )

    long_series = random_walk_bars("X", 1200) + random_walk_bars("Y", 700, seed=5)
    distributed_models = fit_models(
        long_series + random_walk_bars("short", 40), local_fit_values=1000
    )
    assert distributed_models.count() == 3
    assert_rows_equal(
        distributed_models.where("symbol != 'short'").select("symbol", "weights"),
        fit_models(long_series)["symbol", "weights"],
    )


def test_walk_forward_has_no_lookahead_bias(spark, tmp_path):
    bars = periodic_bars("A", 500, step=timedelta(hours=15)) + random_walk_bars(
        "X", 150, step=timedelta(days=2)
    )
    bars[200] = replace_bar_values(bars[200], close=0.0)
    data_dir = write_tables(tmp_path / "true", price_bars=bars)
    scored = to_pandas(models.walk_forward_evaluation(spark, data_dir))

    samples = brute_force.samples(brute_force.load_complete_bars(data_dir))
    fold_starts = (
        samples.ts.dt.tz_localize(None)
        .dt.to_period("Q")
        .dt.start_time.dt.tz_localize("UTC")
    )
    samples = samples.assign(
        fold_start=fold_starts.dt.date,
        n_train=[(samples.label_ts < start).sum() for start in fold_starts],
    )
    columns = ["symbol", "ts", "fold_start", "n_train", "target"]
    assert_rows_equal(scored[columns], samples[samples.n_train > 0][columns])
    assert_probabilities(scored)
    assert accuracy_on_periodic_bars(scored) > 0.6

    cutoff = pd.Timestamp("2025-02-01", tz="UTC")
    altered_bars = [
        (
            replace_bar_values(bar, close=bar[5] * 50, volume=10**9)
            if bar[1] > cutoff
            else bar
        )
        for bar in bars
    ]
    rescored = to_pandas(
        models.walk_forward_evaluation(
            spark, write_tables(tmp_path / "altered", price_bars=altered_bars)
        )
    )
    columns = ["symbol", "ts", *PROBABILITIES]
    assert_rows_equal(
        rescored[rescored.ts <= cutoff][columns], scored[scored.ts <= cutoff][columns]
    )


def test_training_settings_are_compared_on_the_same_samples(spark, tiny_dir):
    comparison = to_pandas(models.compare_training_settings(spark, tiny_dir))
    features = brute_force.load_feature_table(tiny_dir)
    assert (comparison.train_loss < np.log(3)).all()
    for horizon, threshold in ((6, 0.002), (1, 0.0005)):
        rows = comparison[comparison.horizon == horizon]
        samples = brute_force.samples(features, horizon, threshold)
        split_sizes = samples.split.value_counts()
        test_targets = samples.target[samples.split == "test"]
        assert sorted(rows.feature_set) == ["all", "reduced"]
        assert (
            rows[["n_train", "n_val", "n_test"]].values.tolist()
            == [[split_sizes.train, split_sizes.val, split_sizes.test]] * 2
        )
        np.testing.assert_allclose(
            rows.majority_share, test_targets.value_counts(normalize=True).max()
        )
        assert rows.val_loss[rows.chosen].tolist() == [rows.val_loss.min()]
