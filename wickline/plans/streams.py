"""Queries that run a streaming job until all available input is processed, and return its stored result."""

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.models import BAR_NETWORK, FULL_NETWORK
from wickline.sources.tables import (
    BAR_UPDATES,
    PRICE_BARS,
    PRICE_TICKS,
    SAVED_MODELS,
    SCORED_SAMPLES,
)
from wickline.storage import scratch_folder
from wickline.streaming import bars, features, monitoring, refresh, series, signals


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into hourly bars."""
    return bars.stream_hourly_bars(
        spark, PRICE_TICKS.path_in(data_dir), scratch_folder(spark, "stream")
    )


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into a copy of the bar store."""
    input_paths = PRICE_BARS.path_in(data_dir), BAR_UPDATES.path_in(data_dir)
    return bars.stream_bar_upserts(spark, *input_paths, scratch_folder(spark, "stream"))


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update EMA, MACD, RSI and ATR as bars arrive."""
    return series.stream_indicators(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "stream")
    )


def stream_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit candlestick alerts as bars arrive, and correct them for late-arriving bars."""
    return series.stream_pattern_alerts(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "stream")
    )


def stream_trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as soon as the sixth bar after it arrives."""
    return series.stream_trend_labels(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "stream")
    )


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest signal from the saved OHLCV network."""
    input_paths = PRICE_BARS.path_in(data_dir), SAVED_MODELS.path_in(data_dir)
    return signals.stream_latest_signals(
        spark, *input_paths, BAR_NETWORK, scratch_folder(spark, "stream")
    )


def stream_feature_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new feature rows produced by streamed updates with the saved full-feature network."""
    input_paths = (
        table.path_in(data_dir) for table in (PRICE_BARS, BAR_UPDATES, SAVED_MODELS)
    )
    return features.stream_feature_signals(
        spark, *input_paths, scratch_folder(spark, "stream"), FULL_NETWORK
    )


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed test predictions into confusion counts and accuracy per symbol and day."""
    return monitoring.stream_daily_confusion(
        spark, SCORED_SAMPLES.path_in(data_dir), scratch_folder(spark, "stream")
    )


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the model as streamed updates make new labels available, and return the saved versions."""
    input_paths = PRICE_BARS.path_in(data_dir), BAR_UPDATES.path_in(data_dir)
    return refresh.stream_model_refresh(
        spark, *input_paths, scratch_folder(spark, "stream")
    )
