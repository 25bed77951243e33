"""Queries for technical indicators. A series is a symbol's deduplicated bars whose OHLC prices are all finite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.jobs import store
from wickline.jobs.datasets import store_features, store_timeframe_features
from wickline.operators import features, screens, studies
from wickline.operators.indicators import (
    Atr,
    Bollinger,
    Ema,
    Indicator,
    Macd,
    Rsi,
    Sma,
    Stochastic,
    with_indicators,
)
from wickline.sources.tables import BAR_UPDATES, PRICE_BARS
from wickline.storage import scratch_folder


def _compute_indicators(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    indicator_columns = (name for indicator in indicators for name in indicator.names)
    return with_indicators(PRICE_BARS.load(spark, data_dir), indicators).select(
        *BAR_KEY, *indicator_columns
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar simple moving average of the close."""
    return _compute_indicators(spark, data_dir, Sma(20))


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar exponential moving average of the close."""
    return _compute_indicators(spark, data_dir, Ema(50))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return _compute_indicators(spark, data_dir, Rsi(14))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, histogram and signal line with periods 12, 26 and 9."""
    return _compute_indicators(spark, data_dir, Macd(12, 26, 9))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger bands at two standard deviations, with bandwidth and %B."""
    return _compute_indicators(spark, data_dir, Bollinger(20, 2.0))


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average true range."""
    return _compute_indicators(spark, data_dir, Atr(14))


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator with periods 14, 3 and 3."""
    return _compute_indicators(spark, data_dir, Stochastic(14, 3, 3))


def wilder_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, ATR and MACD, seeding each moving average with a simple mean."""
    return _compute_indicators(
        spark,
        data_dir,
        Rsi(14, wilder=True),
        Atr(14, wilder=True),
        Macd(12, 26, 9, aligned=True),
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: bars after the warm-up period, with 14 indicator values and 62 pattern flags."""
    return features.build_features(PRICE_BARS.load(spark, data_dir))


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV files with headers and read it back."""
    return store_features(
        spark,
        PRICE_BARS.path_in(data_dir),
        scratch_folder(spark, "export"),
        as_csv=True,
    )


def multi_timeframe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return features for four-hour, daily and weekly bars, with one series per symbol and timeframe."""
    features_df = store_timeframe_features(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "timeframes")
    )
    return features.with_flag_array(features_df)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored feature table with the pending bar updates; `is_new` marks newly inserted rows."""
    store_path = scratch_folder(spark, "features")
    previous_df = store.start_feature_store(
        spark, PRICE_BARS.path_in(data_dir), store_path
    )
    refreshed_df = features.with_flag_array(
        store.refresh_features(spark, BAR_UPDATES.path_in(data_dir), store_path)
    )
    existing_keys_df = previous_df.select(*BAR_KEY, F.lit(False).alias("is_new"))
    return refreshed_df.join(existing_keys_df, list(BAR_KEY), "left").fillna(
        {"is_new": True}
    )


def moving_average_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and exponential moving averages over 10, 20, 50 and 200 bars."""
    return screens.compute_moving_average_sweep(PRICE_BARS.load(spark, data_dir))


def daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the daily trend indicators available as of its timestamp."""
    return screens.with_daily_context(PRICE_BARS.load(spark, data_dir))


def latest_indicators_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each symbol's latest trend and range indicators for fast screening, with a small bounded error."""
    return screens.compute_latest_indicators(PRICE_BARS.load(spark, data_dir))


def indicator_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's correlation with the six-bar forward return, per symbol."""
    return studies.compute_indicator_return_correlation(
        PRICE_BARS.load(spark, data_dir)
    )


def indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the scale-invariant indicators for the training and test periods."""
    return studies.compute_indicator_drift(PRICE_BARS.load(spark, data_dir))
