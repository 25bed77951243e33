"""Check backtests against a sequential reference implementation for different segment sizes."""

import numpy as np
import pytest

from tests import market
from wickline.operators.backtest import backtest, get_tradable_signals


def reference_equity_and_drawdown(positions, returns):
    equity = np.cumprod([1, *np.maximum(0, 1 + positions * returns)])
    return equity[-1], np.max(1 - equity / np.maximum.accumulate(equity))


@pytest.mark.parametrize("bars_per_stretch", [1, 7, 1000])
def test_equity_drawdown_and_trades(spark, bars_per_stretch):
    rng = np.random.default_rng(0)
    closes = np.exp(np.cumsum(rng.normal(0, 0.05, 120)))
    closes[60:] *= 3
    bars = market.bars_from_closes("X", closes)
    returns = np.diff(closes) / closes[:-1]
    positions = rng.integers(-1, 2, (2, len(bars)))
    # The first run is short when the price triples, so its equity drops to zero.
    positions[:, 59] = -1, 1
    scored_samples = [
        (run_id, "X", bar[1], "test", None, np.eye(3)[position + 1].tolist())
        for run_id in (0, 1)
        for bar, position in zip(bars, positions[run_id])
    ]
    scored_df = spark.createDataFrame(
        market.table("scored_samples", scored_samples * 2)
    )
    rows = sorted(
        backtest(
            get_tradable_signals(scored_df, market.bars_frame(spark, bars)),
            bars_per_stretch,
        ).collect()
    )

    for row, run_positions in zip(rows, positions[:, :-1], strict=True):
        assert (row.n_signals, row.n_trades) == (
            119,
            np.count_nonzero(np.diff(run_positions, prepend=0)),
        )
        assert row[4:] == pytest.approx(
            [
                *reference_equity_and_drawdown(run_positions, returns),
                *reference_equity_and_drawdown(1, returns),
            ],
            rel=1e-12,
        )
    assert (rows[0].final_equity, rows[0].max_drawdown) == (0, 1)
