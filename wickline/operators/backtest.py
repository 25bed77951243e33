"""Backtest logged signals against stored prices.

Equity is a cumulative product and drawdown needs a running maximum, but neither requires all of a run's signals in
one task. Each chunk of signals is summarized in log space by its total return, high, low and maximum drawdown,
and the summaries of a run are then combined in order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.bars import has_finite_prices
from wickline.functions.classes import HOLD, argmax_class
from wickline.operators.labels import return_ahead
from wickline.operators.runs import SAMPLE_KEY, deduplicate_samples
from wickline.operators.segments import ROW_INDEX, segment_series
from wickline.operators.splits import TEST

BARS_PER_CHUNK = 2**16

_RUN_KEY = ("run_id", "symbol")

# Strategy name -> (position expression, final equity column, maximum drawdown column).
_STRATEGIES = {
    "signals": ("position", "final_equity", "max_drawdown"),
    "holding": ("1", "long_equity", "long_drawdown"),
}


def get_tradable_signals(scored: DataFrame, bars: DataFrame) -> DataFrame:
    """Return tradable test signals with their `position` (-1, 0 or 1) and one-bar forward return (`change`)."""
    test_signals = scored.filter(F.col("split") == TEST).withColumn(
        "position", argmax_class(F.col("probability")) - HOLD
    )
    positions = deduplicate_samples(
        test_signals.select(*SAMPLE_KEY, "split", "position").dropna(subset="position")
    )
    series = segment_series(
        bars, has_finite_prices() & (F.col("close") > 0), lookahead=1
    )
    returns = (
        series.with_columns({"change": return_ahead(series, 1)})
        .own_rows()
        .filter("change IS NOT NULL")
    )
    return positions.drop("split").join(
        returns.select(*BAR_KEY, ROW_INDEX, "change"), list(BAR_KEY)
    )


def backtest(signals: DataFrame, bars_per_chunk: int = BARS_PER_CHUNK) -> DataFrame:
    """Compute signal and trade counts, final equity and maximum drawdown per run and symbol.

    Equity and drawdown are reported for both the signals and a buy-and-hold benchmark. Equity starts at 1 and stays
    at 0 after a total loss. Transaction costs are ignored.
    """
    chunks = _summarize_chunks(
        signals.withColumn("stretch", F.expr(f"{ROW_INDEX} DIV {bars_per_chunk}"))
    )
    chunk_window = Window.partitionBy(*_RUN_KEY).orderBy("stretch")
    preceding = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"{name}_start": F.coalesce(F.sum(f"{name}_total").over(preceding), F.lit(0.0))
        for name in _STRATEGIES
    }
    peaks = {
        f"{name}_peak": F.max(F.expr(f"{name}_start + {name}_high")).over(preceding)
        for name in _STRATEGIES
    }
    opens_with_trade = F.col("first_position") != F.lag(
        "last_position", default=0
    ).over(chunk_window)
    cumulative = chunks.withColumns(offsets).withColumns(
        peaks | {"opens_with_trade": opens_with_trade}
    )

    agg_exprs = [
        F.sum("n_signals").alias("n_signals"),
        F.expr("sum(n_trades) + count_if(opens_with_trade) AS n_trades"),
    ]
    for name, (_, equity_col, drawdown_col) in _STRATEGIES.items():
        log_drawdown = (
            f"least({name}_fall, {name}_start + {name}_low - greatest({name}_peak, 0))"
        )
        agg_exprs += [
            F.expr(f"exp(sum({name}_total)) AS {equity_col}"),
            F.expr(f"1 - exp(min({log_drawdown})) AS {drawdown_col}"),
        ]
    return cumulative.groupBy(*_RUN_KEY).agg(*agg_exprs)


def _log_growth(position: str) -> Column:
    return F.expr(f"coalesce(ln(1 + {position} * change), double('-inf'))")


def _summarize_chunks(signals: DataFrame) -> DataFrame:
    """Aggregate to one row per run, symbol and chunk, with log equity relative to the start of the chunk."""
    time_window = Window.partitionBy(*_RUN_KEY, "stretch").orderBy("ts")
    log_returns = {
        name: _log_growth(position) for name, (position, *_) in _STRATEGIES.items()
    }
    log_equity = {
        f"{name}_level": F.sum(log_return).over(time_window)
        for name, log_return in log_returns.items()
    }
    peaks = {
        f"{name}_peak": F.max(f"{name}_level").over(time_window) for name in _STRATEGIES
    }
    is_trade = F.col("position") != F.lag("position").over(time_window)
    equity_curves = signals.withColumns(
        log_equity | {"is_trade": is_trade}
    ).withColumns(peaks)

    agg_exprs = [
        "count(*) AS n_signals",
        "count_if(is_trade) AS n_trades",
        "min_by(position, ts) AS first_position",
        "max_by(position, ts) AS last_position",
    ]
    for name in _STRATEGIES:
        agg_exprs += [
            f"max_by({name}_level, ts) AS {name}_total",
            f"max({name}_level) AS {name}_high",
            f"min({name}_level) AS {name}_low",
            f"min({name}_level - greatest({name}_peak, 0)) AS {name}_fall",
        ]
    return equity_curves.groupBy(*_RUN_KEY, "stretch").agg(*map(F.expr, agg_exprs))
