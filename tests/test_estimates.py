"""Check that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.brute_force import load_feature_table
from tests.market import bars_from_closes, write_tables
from tests.support import assert_rows_equal, run_sql, to_pandas
from wickline.plans import bars, indicators
from wickline.plans.indicators_sql import EXACT_LATEST_INDICATORS
from wickline.plans.samples_sql import KNOWN_LABELS


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, values, rank_error, **quantiles):
    sorted_values, n = np.sort(values), len(values)
    assert row.n == n
    for name, quantile in quantiles.items():
        min_rank, max_rank = np.clip(
            [
                math.floor((quantile - rank_error) * n),
                math.ceil((quantile + rank_error) * n) + 1,
            ],
            1,
            n,
        )
        assert (
            sorted_values[min_rank - 1] - 1e-9
            <= row[name]
            <= sorted_values[max_rank - 1] + 1e-9
        ), name


def test_indicator_drift(spark, tables):
    estimates = to_pandas(indicators.indicator_drift(spark, tables))
    features = load_feature_table(tables)
    ts_by_symbol = features.groupby("symbol").ts
    is_train = ts_by_symbol.cumcount() < ts_by_symbol.transform("size") * 4 // 5
    assert len(estimates) == 10
    for _, row in estimates.iterrows():
        values = features[row.feature][is_train == (row.split == "train")]
        assert_quantiles(
            row, values, 0.001, p01=0.01, p25=0.25, p50=0.5, p75=0.75, p99=0.99
        )


def test_tick_feed_profile(spark, tables):
    estimates = to_pandas(bars.tick_feed_profile(spark, tables)).set_index("day")
    ticks = to_pandas(run_sql("FROM price_ticks", tables)).dropna(
        subset=["symbol", "ts"]
    )
    ticks_by_day = ticks.groupby(ticks.ts.dt.date)
    assert len(estimates) == len(ticks_by_day)
    for day, day_ticks in ticks_by_day:
        delays = (day_ticks.received_at - day_ticks.ts).dt.total_seconds()
        n_symbols = day_ticks.symbol.nunique()
        assert_quantiles(
            estimates.loc[day],
            delays,
            0.0005,
            delay_p50=0.5,
            delay_p99=0.99,
            delay_p999=0.999,
        )
        assert abs(estimates.n_symbols[day] - n_symbols) <= 0.05 * n_symbols


def test_latest_indicators(spark, tables):
    assert_rows_equal(
        indicators.latest_indicators_approx(spark, tables),
        run_sql(EXACT_LATEST_INDICATORS, tables),
        atol=1e-6,
    )


def test_latest_indicators_stay_within_error_bound_after_price_crash(spark, tmp_path):
    crash_bars = [
        bar
        for bars_since_crash in range(300, 700, 25)
        for bar in bars_from_closes(
            str(bars_since_crash), [1.0] * 200 + [-1.0] * bars_since_crash
        )
    ]
    input_dir = write_tables(tmp_path, price_bars=crash_bars)
    assert_rows_equal(
        indicators.latest_indicators_approx(spark, input_dir),
        run_sql(EXACT_LATEST_INDICATORS, input_dir),
        atol=1e-8,
    )
