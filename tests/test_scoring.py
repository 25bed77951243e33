"""Tests that saved networks match a brute-force reference implementation using the same weights."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, market
from tests.support import assert_rows_equal, run_sql, side_by_side, to_pandas
from wickline.plans import models
from wickline.plans.bars_sql import MERGED_BARS

QUERIES = (
    models.score_sequences,
    models.score_new_bars,
    models.evaluate_saved_model,
    models.compare_saved_models,
    models.feature_importance,
)


@pytest.fixture(
    scope="module",
    params=[("spark", "tiny_dir"), ("large_scale", "odd_dir")],
    ids=["samples", "odd rows"],
)
def scored_tables(request):
    """Yield the input tables directory and a future for each query's result."""
    spark, tables_dir = map(request.getfixturevalue, request.param)
    with side_by_side(
        lambda query: query(spark, tables_dir).toArrow(), QUERIES
    ) as futures:
        yield tables_dir, futures


def test_every_window_is_scored(scored_tables):
    tables_dir, futures = scored_tables
    network = brute_force.load_saved_networks(tables_dir)["bars5"]
    expected = []
    for _, rows in brute_force.load_complete_bars(tables_dir).groupby("symbol"):
        expected += brute_force.predict_signals(
            network,
            rows,
            brute_force.min_max_scale(rows, network["features"]),
            range(len(rows)),
        )
    assert_rows_equal(
        futures[models.score_sequences].result(), pd.DataFrame(expected), atol=1e-12
    )


def test_new_bars_are_scored_with_scaler_fitted_on_stored_bars(scored_tables):
    tables_dir, futures = scored_tables
    network = brute_force.load_saved_networks(tables_dir)["bars5"]
    expected = []
    merged = to_pandas(run_sql(MERGED_BARS, tables_dir), "ts")
    merged = merged[np.isfinite(merged[network["features"]]).all(axis=1)]
    for symbol, stored_bars in brute_force.load_complete_bars(tables_dir).groupby(
        "symbol"
    ):
        rows = merged[merged.symbol == symbol]
        scaled = brute_force.min_max_scale(
            rows, network["features"], fitted_on=stored_bars
        )
        expected += brute_force.predict_signals(
            network, rows, scaled, np.flatnonzero(rows.ts > stored_bars.ts.max())
        )
    assert expected
    assert_rows_equal(
        futures[models.score_new_bars].result(), pd.DataFrame(expected), atol=1e-12
    )


def test_evaluation_report(scored_tables):
    tables_dir, futures = scored_tables
    network = brute_force.load_saved_networks(tables_dir)["full81"]
    scored = brute_force.predict_test_signals(
        network, brute_force.load_feature_table(tables_dir), horizon=1, threshold=0.0005
    )
    assert_rows_equal(
        futures[models.evaluate_saved_model].result(),
        brute_force.evaluation_report(scored),
    )


def test_each_saved_model_is_evaluated_with_its_own_label_config(scored_tables):
    tables_dir, futures = scored_tables
    features = brute_force.load_feature_table(tables_dir)
    expected = []
    for name, network in brute_force.load_saved_networks(tables_dir).items():
        scored = brute_force.predict_test_signals(
            network, features, network["horizon"], network["threshold"]
        )
        is_correct = scored.target == scored.prediction
        expected.append(
            {"model_name": name, "n_test": len(scored), "n_right": is_correct.sum()}
        )
        if len(scored):
            loss = np.clip(
                brute_force.cross_entropy_losses(scored),
                -np.log(1 - 1e-7),
                -np.log(1e-7),
            ).mean()
            macro_f1 = np.mean(brute_force.f1_scores(scored))
            expected[-1] |= {
                "accuracy": is_correct.mean(),
                "macro_f1": macro_f1,
                "log_loss": loss,
            }
    assert_rows_equal(
        futures[models.compare_saved_models].result(), pd.DataFrame(expected)
    )


def test_feature_importance_ablates_each_group_with_per_symbol_means(scored_tables):
    tables_dir, futures = scored_tables
    network = brute_force.load_saved_networks(tables_dir)["full81"]
    table = brute_force.load_feature_table(tables_dir)
    samples, windows = brute_force.build_dataset(table, features := network["features"])
    test_samples = samples[samples.split == "test"]
    series = {
        symbol: brute_force.label_rows(table[table.symbol == symbol])
        for symbol in set(test_samples.symbol)
    }
    means = {
        symbol: brute_force.min_max_scale(rows, features).mean(axis=0)
        for symbol, rows in series.items()
    }

    expected = []
    for group in (
        "none",
        "prices",
        "volume",
        "sma",
        "ema",
        "rsi",
        "macd",
        "bb",
        "atr",
        "stoch",
        "cdl",
    ):
        mask = [
            name.startswith(
                ("open", "high", "low", "close") if group == "prices" else group
            )
            for name in features
        ]
        ablated_windows = (
            np.where(mask, means[symbol], windows[i])
            for i, symbol in test_samples.symbol.items()
        )
        probs = np.array(
            [brute_force.predict(network, window) for window in ablated_windows]
        )
        loss = -np.log(
            probs[np.arange(len(test_samples)), test_samples.target].clip(
                1e-7, 1 - 1e-7
            )
        ).mean()
        if group == "none":
            base_probs, base_loss = probs, loss
        accuracy = np.mean(probs.argmax(axis=1) == test_samples.target)
        expected.append(
            (
                group,
                sum(mask),
                len(test_samples),
                loss,
                accuracy,
                loss - base_loss,
                abs(probs - base_probs).mean(),
            )
        )
    result = futures[models.feature_importance].result()
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.column_names))


def test_feature_importance_is_null_without_test_samples(spark, tmp_path):
    saved_models = [market.network("full81", ["close", "macd", "macd_hist"])]
    tables_dir = market.write_tables(
        tmp_path, price_bars=market.random_walk_bars("X", 60), saved_models=saved_models
    )
    rows = {
        group: tuple(rest)
        for group, *rest in models.feature_importance(spark, tables_dir).collect()
    }
    assert len(rows) == 11 and rows["macd"] == (2, 0, None, None, None, None)
