from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.market import (
    NAN,
    bars_frame,
    bars_from_closes,
    bars_from_ohlc,
    random_walk_bars,
)
from tests.support import assert_rows_equal, settings, to_pandas
from wickline.errors import MissingColumnError
from wickline.operators.features import FEATURES, INDICATORS, build_features
from wickline.operators.indicators import (
    Atr,
    Bollinger,
    Ema,
    Macd,
    Rsi,
    Sma,
    Stochastic,
    with_indicators,
)
from wickline.operators.segments import SEGMENT_ROWS_SETTING

EXAMPLE_BARS = bars_from_ohlc(
    "X",
    [(10, 11, 9, 10), (10, 13, 10, 12), (12, 12, 10, 11), (11, 16, 11, 15)]
    + [(15, 15, 13, 14), (14, 14, 11, 12), (12, 17, 12, 16), (16, 19, 15, 18)],
)


def compute_indicators(spark, bars, *indicators):
    return to_pandas(
        with_indicators(bars_frame(spark, bars), indicators), "symbol", "ts"
    )


def assert_ends_with(actual, **expected_columns):
    for name, values in expected_columns.items():
        np.testing.assert_allclose(
            actual[name],
            [NAN] * (len(actual) - len(values)) + values,
            atol=1e-6,
            err_msg=name,
        )


def test_indicators_match_known_values(spark):
    indicators = (
        Sma(3),
        Ema(3),
        Rsi(3),
        Atr(3),
        Bollinger(3),
        Macd(2, 4, 2),
        Stochastic(3, 2, 2),
    )
    assert_ends_with(
        compute_indicators(spark, EXAMPLE_BARS, *indicators),
        sma_3=[11, 12.666667, 13.333333, 13.666667, 14, 15.333333],
        ema_3=[11, 13, 13.5, 12.75, 14.375, 16.1875],
        rsi_3=[88, 69.291339, 42.307692, 73.392461, 81.050138],
        atr_3=[3.631579, 2.953846, 2.971564, 3.712782, 3.814473],
        bb_upper=[12.632993, 16.066013, 16.732680, 16.161105, 17.265986, 20.322210],
        macd=[1.666667, 1.088889, 0.149630, 0.988543, 1.426048],
        macd_signal=[1.377778, 0.559012, 0.845366, 1.232487],
        stoch_k=[66.666667, 75, 43.333333, 51.666667, 85.416667],
        stoch_d=[70.833333, 59.166667, 47.5, 68.541667],
    )


def test_wilder_initialization_matches_known_values(spark):
    assert_ends_with(
        compute_indicators(
            spark, EXAMPLE_BARS, Rsi(3, wilder=True), Atr(3, wilder=True)
        ),
        rsi_3=[85.714286, 70.588235, 46.153846, 73.584906, 80.887372],
        atr_3=[3.333333, 2.888889, 2.925926, 3.617284, 3.744856],
    )


def test_indicators_with_constant_price(spark):
    last_row = compute_indicators(
        spark, bars_from_ohlc("X", [(0.1,) * 4] * 60), *INDICATORS, Rsi(5, wilder=True)
    ).iloc[-1]
    assert np.isnan(last_row.rsi_14)
    assert last_row.bb_lower == last_row.bb_upper
    assert (
        last_row.rsi_5,
        last_row.bb_width,
        last_row.bb_pct,
        last_row.stoch_k,
        last_row.atr_14,
    ) == (0, 0, 1, 0, 0)


def test_long_period_emas_carry_state_across_segments(spark):
    closes = [1e9] + [1.0 + i % 3 for i in range(1499)]
    with settings(spark, {SEGMENT_ROWS_SETTING: 1}):
        result = compute_indicators(
            spark, bars_from_closes("X", closes), Ema(120), Macd(100, 110, 10)
        )

    def compute_ema(values, n):
        return (
            pd.concat([values[:n].expanding().mean()[-1:], values[n:]])
            .ewm(span=n, adjust=False)
            .mean()
        )

    macd_line = (
        compute_ema(result.close, 100) - compute_ema(result.close, 110)
    ).dropna()
    np.testing.assert_allclose(
        result.ema_120.dropna(), compute_ema(result.close, 120), rtol=1e-11
    )
    # The signal line crosses zero, so it needs an absolute tolerance on the scale of the closes' rounding error.
    np.testing.assert_allclose(
        result.macd_signal.dropna(), compute_ema(macd_line, 10), rtol=1e-11, atol=1e-13
    )


@pytest.mark.parametrize("segment_rows", [3000, 100_000], ids=["cut", "uncut"])
def test_emas_match_sequential_reference_across_blocks_at_extreme_prices(
    spark, segment_rows
):
    closes = np.array([bar[5] for bar in random_walk_bars("X", 20_000)])
    closes[7000:] *= 1e-90
    closes[[5, 1023, 1024]] = 1e200, 1e150, 1e-100
    lengths = (1, 2, 9, 50, 200)
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        result = compute_indicators(
            spark,
            bars_from_closes("X", closes) + random_walk_bars("Y", 300),
            *map(Ema, lengths),
        )
    for n in lengths:
        initial_ema = closes[:n].mean()
        expected = list(
            accumulate(
                closes[n:],
                lambda ema, close: (2 * close + (n - 1) * ema) / (n + 1),
                initial=initial_ema,
            )
        )
        np.testing.assert_allclose(
            result[f"ema_{n}"][n - 1 : len(closes)],
            expected,
            rtol=1e-11,
            err_msg=f"length {n}",
        )


def test_rsi_is_unchanged_during_long_flat_price_period(spark):
    closes = [bar[5] for bar in random_walk_bars("X", 40)]
    with settings(spark, {SEGMENT_ROWS_SETTING: 11_000}):
        rsi = compute_indicators(
            spark, bars_from_closes("X", closes + closes[-1:] * 34_000 + [200.0]), Rsi()
        ).rsi_14
    np.testing.assert_allclose(rsi[39:-1], rsi[39], rtol=1e-12)
    assert rsi.iloc[-1] == 100


def test_indicators_are_independent_of_future_bars_and_other_symbols(spark):
    bars = random_walk_bars("X", 120)
    full_result = compute_indicators(
        spark, bars + random_walk_bars("Y", 70, seed=3), *INDICATORS
    )
    assert_rows_equal(
        compute_indicators(spark, bars[:80], *INDICATORS), full_result[:80], atol=0
    )


def test_downstream_filter_does_not_truncate_history(spark):
    bars = random_walk_bars("X", 120)
    filtered_df = (
        with_indicators(bars_frame(spark, bars), [Ema(), Rsi()])
        .where(F.col("ts") >= bars[100][1])
        .orderBy("volume")
    )
    assert_rows_equal(
        filtered_df, compute_indicators(spark, bars, Ema(), Rsi())[100:], atol=0
    )


def test_feature_table_excludes_warmup_rows(spark):
    features_df = build_features(
        bars_frame(spark, random_walk_bars("X", 60) + random_walk_bars("Y", 49))
    )
    assert features_df.columns == ["symbol", "ts", *FEATURES]
    assert len(FEATURES) == 81
    assert features_df.count() == 11


def test_rejects_invalid_arguments(spark):
    bars_df = bars_frame(spark, [])
    with pytest.raises(ValueError, match="rsi_14"):
        with_indicators(bars_df, [Rsi(), Rsi(wilder=True)])
    with pytest.raises(MissingColumnError, match="moon_phase"):
        build_features(bars_df, ["close", "moon_phase"])
    with pytest.raises(ValueError, match="fast"):
        Macd(fast=30)
