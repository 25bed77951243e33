"""Indicator views for a trading desk: moving average comparisons, daily context and latest values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.bars import has_finite_prices
from wickline.functions.times import utc_day
from wickline.operators.bars import deduplicate_bars, tail
from wickline.operators.indicators import (
    Atr,
    Bollinger,
    Ema,
    Macd,
    Sma,
    apply_indicators,
    segment_for_indicators,
    with_indicators,
)
from wickline.operators.labels import TRAINING_LABELS, Labelling, with_labels
from wickline.operators.lookup import join_lookup
from wickline.operators.segments import ROW_INDEX, SERIES_ROWS, segment_whole_series


def compute_moving_average_sweep(
    bars: DataFrame, lengths: Sequence[int] = (10, 20, 50, 200)
) -> DataFrame:
    """Compute the SMA and EMA with one row per bar and window length, excluding warm-up rows."""
    averages_df = with_indicators(
        bars,
        [indicator_cls(length) for length in lengths for indicator_cls in (Sma, Ema)],
    )
    stack_args = ", ".join(
        f"{length}, sma_{length}, ema_{length}" for length in lengths
    )
    unpivoted_df = averages_df.selectExpr(
        *BAR_KEY, f"stack({len(lengths)}, {stack_args}) AS (n_bars, sma, ema)"
    )
    return unpivoted_df.filter("sma IS NOT NULL")


def compute_band_labels(
    bars: DataFrame, labelling: Labelling = TRAINING_LABELS
) -> DataFrame:
    """Return each close's position within its Bollinger Bands and its target class, for bars that have both."""
    bands = [Bollinger()]
    series = apply_indicators(
        with_labels(segment_for_indicators(bars, bands, labelling.horizon), labelling),
        bands,
    )
    valid_df = series.own_rows().filter("bb_mid IS NOT NULL AND target IS NOT NULL")
    return valid_df.select(
        *BAR_KEY,
        "close",
        "bb_lower",
        "bb_mid",
        "bb_upper",
        "bb_pct",
        "price_change",
        "target",
    )


def with_daily_context(bars: DataFrame) -> DataFrame:
    """Join each bar to the daily close and moving averages of the latest prior UTC day in its series."""
    valid_bars = bars.filter(has_finite_prices()).select(
        *BAR_KEY, "close", utc_day("ts").alias("day")
    )
    daily_closes = valid_bars.groupBy("symbol", "day").agg(
        F.max("ts").alias("ts"), F.max_by("close", "ts").alias("close")
    )
    # A daily series has at most one row per calendar day, so it is short enough to leave unsplit.
    daily_series = segment_whole_series(daily_closes)
    daily_series = apply_indicators(
        daily_series.with_formulas({"next_day": f"lead(day) {daily_series.over()}"}),
        [Sma(20), Ema(50)],
    )
    context_df = daily_series.frame.selectExpr(
        "symbol",
        "next_day AS day",
        "day AS context_day",
        "close AS daily_close",
        "sma_20 AS daily_sma_20",
        "ema_50 AS daily_ema_50",
    )
    return join_lookup(
        deduplicate_bars(valid_bars.drop("close")),
        context_df,
        ["symbol", "day"],
        "left",
    ).drop("day")


def compute_latest_indicators(bars: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Compute the latest EMA-50, MACD and ATR for each series with at least 50 bars, using only recent bars.

    Older bars have so little weight that each truncation error is below `tolerance` times the largest absolute price.
    In return, only a few hundred rows per symbol and input task are shuffled.
    """
    slowest_ema = Ema(50)
    (recurrence,) = slowest_ema.recurrences()
    n_rows = slowest_ema.length + math.ceil(
        math.log(tolerance / 2) / math.log(1 - recurrence.alpha)
    )
    recent_series = segment_whole_series(
        tail(bars.filter(has_finite_prices()), n_rows), longest=n_rows
    )
    series = apply_indicators(recent_series, [slowest_ema, Macd(), Atr()])
    latest_df = series.frame.filter(
        f"{ROW_INDEX} = {SERIES_ROWS} - 1 AND ema_50 IS NOT NULL"
    )
    return latest_df.select(*BAR_KEY, "close", "ema_50", "macd", "atr_14")
