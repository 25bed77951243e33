"""Streaming jobs for order-dependent time series operators. Bars may be out of order, late or duplicated.

Each micro-batch runs the batch operator on the new bars and their stored neighbours, then writes the rows that the
new bars may have affected. The output therefore matches the batch result regardless of micro-batch boundaries.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, PRICES
from wickline.functions.bars import has_finite_prices
from wickline.operators.bars import tail
from wickline.operators.candles import Candles, build_flag_array, explode_flag_array
from wickline.operators.indicators import (
    Atr,
    Ema,
    Macd,
    Rsi,
    apply_indicators,
    segment_for_indicators,
)
from wickline.operators.labels import TRAINING_LABELS, Labelling, with_labels
from wickline.operators.lookup import join_lookup
from wickline.operators.resume import resumed, state_of
from wickline.operators.segments import ROW_INDEX, Segments, segment_series
from wickline.sources.tables import PRICE_BARS
from wickline.storage import checkpoint
from wickline.streaming.log import AppendLog, Past, newest_per_bar
from wickline.streaming.runner import AVAILABLE_NOW, Pace, run_stream

RUNNING_INDICATORS = (Ema(50), Macd(12, 26, 9), Rsi(14), Atr(14))
RUNNING_COLUMNS = ("ema_50", "macd", "rsi_14", "atr_14")

_BAR_COLUMNS = (*BAR_KEY, *PRICES)


def stream_indicators(
    spark: SparkSession, bars: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update the indicators that depend on the full history of a series.

    Each stored row includes the moving average state, so a series is recomputed only from its earliest new bar.
    """
    results_log = replace(_open_results_log(spark, output), is_neighbour=F.lit(True))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(has_finite_prices()).select(*_BAR_COLUMNS)
        history = results_log.before(batch_id)
        segments = (
            segment_for_indicators(valid_df, RUNNING_INDICATORS)
            if history is None
            else _build_resumed_segments(valid_df, history)
        )
        indicators_df = apply_indicators(segments, RUNNING_INDICATORS).own_rows()
        results_log.append(
            batch_id,
            indicators_df.select(
                *_BAR_COLUMNS, ROW_INDEX, state_of(RUNNING_INDICATORS), *RUNNING_COLUMNS
            ),
        )

    run_stream(spark, PRICE_BARS, bars, output, pace, process_batch)
    return read_indicators(spark, output)


def read_indicators(spark: SparkSession, output: str) -> DataFrame:
    """Return the indicators written so far by `stream_indicators`, one row per bar."""
    return _open_results_log(spark, output).read().select(*BAR_KEY, *RUNNING_COLUMNS)


def stream_pattern_alerts(
    spark: SparkSession, bars: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Emit an alert for each candlestick pattern. A late bar can add or retract alerts on subsequent bars."""
    patterns = Candles()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments = segment_series(
            _load_new_bars_with_context(
                spark, output, batch_df, batch_id, patterns.lookback
            ),
            lookback=patterns.lookback,
        )
        segments = segments.with_formulas(
            {"changed": f"bool_or(is_new) {segments.over(patterns.lookback + 1)}"}
        )
        changed_df = apply_indicators(segments, [patterns]).own_rows().filter("changed")
        # All flags for a bar are stored in one row, so a newer row also retracts any alerts it no longer contains.
        _open_results_log(spark, output).append(
            batch_id, changed_df.select(*BAR_KEY, build_flag_array().alias("flags"))
        )

    run_stream(spark, PRICE_BARS, bars, output, pace, process_batch)
    return read_pattern_alerts(spark, output)


def read_pattern_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the active alerts from `stream_pattern_alerts`, one row per bar and pattern."""
    return explode_flag_array(_open_results_log(spark, output).read(), F.col("flags"))


def stream_trend_labels(
    spark: SparkSession,
    bars: str,
    output: str,
    labelling: Labelling = TRAINING_LABELS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Label each bar once the bar at its label horizon arrives. A late bar corrects the labels of preceding bars."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments = segment_series(
            _load_new_bars_with_context(
                spark, output, batch_df, batch_id, labelling.horizon
            ),
            lookahead=labelling.horizon,
        )
        lookahead_window = segments.window.rowsBetween(0, labelling.horizon)
        segments = segments.with_columns(
            {"changed": F.bool_or("is_new").over(lookahead_window)}
        )
        changed_df = (
            with_labels(segments, labelling)
            .own_rows()
            .filter("changed AND target IS NOT NULL")
        )
        _open_results_log(spark, output).append(
            batch_id, changed_df.select(*BAR_KEY, "label_ts", "price_change", "target")
        )

    run_stream(spark, PRICE_BARS, bars, output, pace, process_batch)
    return read_trend_labels(spark, output)


def read_trend_labels(spark: SparkSession, output: str) -> DataFrame:
    """Return the labels written so far by `stream_trend_labels`."""
    return _open_results_log(spark, output).read()


def _open_results_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/results", newest_per_bar)


def _load_new_bars_with_context(
    spark: SparkSession,
    output: str,
    batch_df: DataFrame,
    batch_id: int,
    context_size: int,
) -> DataFrame:
    """Return the batch's new bars, flagged `is_new`, plus at least `context_size` stored bars before and after each."""
    bars_log = AppendLog(spark, f"{output}/bars", is_neighbour=F.lit(True))
    new_df = bars_log.admit(
        batch_id, batch_df.filter(has_finite_prices()).select(*_BAR_COLUMNS), BAR_KEY
    ).withColumn("is_new", F.lit(True))
    history = bars_log.before(batch_id)
    if history is None:
        return new_df
    return checkpoint(
        new_df.unionByName(
            history.around(new_df, context_size).withColumn("is_new", F.lit(False))
        )
    )


def _build_resumed_segments(batch_df: DataFrame, history: Past) -> Segments:
    """Build segments starting at each symbol's earliest new bar, resuming from the state in the preceding stored row."""
    new_df = checkpoint(history.unseen(batch_df.dropDuplicates(list(BAR_KEY)), BAR_KEY))
    start_ts_df = new_df.groupBy("symbol").agg(F.min("ts").alias("_start"))
    stored_df = join_lookup(
        history.near(new_df, n_earlier=1, n_later=None), start_ts_df, ["symbol"]
    )
    state_df = tail(stored_df.filter("ts < _start"), 1)
    subsequent_df = stored_df.filter("ts > _start")
    return resumed(
        state_df,
        new_df.unionByName(subsequent_df.select(*_BAR_COLUMNS)),
        RUNNING_INDICATORS,
    )
