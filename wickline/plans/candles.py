"""Queries for candlestick patterns: a flag table per family, and all occurrences as rows."""

from pyspark.sql import DataFrame, SparkSession

from wickline.columns import BAR_KEY
from wickline.functions.candle_rules import PATTERN_FAMILIES
from wickline.operators import studies
from wickline.operators.candles import (
    detect_candle_patterns,
    flag_column,
    unpivot_pattern_flags,
)
from wickline.sources.tables import PRICE_BARS


def _detect_pattern_family(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    patterns = list(PATTERN_FAMILIES[family])
    return detect_candle_patterns(PRICE_BARS.load(spark, data_dir), patterns).select(
        *BAR_KEY, *map(flag_column, patterns)
    )


def candle_dojis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the six single-bar doji patterns."""
    return _detect_pattern_family(spark, data_dir, "dojis")


def candle_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the seven single-bar patterns with long or short bodies."""
    return _detect_pattern_family(spark, data_dir, "bodies")


def candle_hammers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hammer, hanging man, shooting star, doji star and tristar patterns."""
    return _detect_pattern_family(spark, data_dir, "hammers")


def candle_engulfing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inside, engulfing and harami patterns and their three-bar confirmations."""
    return _detect_pattern_family(spark, data_dir, "engulfing")


def candle_piercing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the six two-bar patterns that retrace toward or into a preceding long body."""
    return _detect_pattern_family(spark, data_dir, "piercing")


def candle_kicking_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect kicking patterns and patterns with matching opens or closes."""
    return _detect_pattern_family(spark, data_dir, "kicking_matching")


def candle_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect morning star, evening star and abandoned baby patterns."""
    return _detect_pattern_family(spark, data_dir, "stars")


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gap continuation patterns and the three-line strike."""
    return _detect_pattern_family(spark, data_dir, "gaps")


def candle_crows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the four bearish crow patterns."""
    return _detect_pattern_family(spark, data_dir, "crows")


def candle_soldiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three white soldiers and its two weakening variants, advance block and stalled pattern."""
    return _detect_pattern_family(spark, data_dir, "soldiers")


def candle_bottoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect four rare bullish reversal patterns."""
    return _detect_pattern_family(spark, data_dir, "bottoms")


def candle_five_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the five-bar breakaway, mat hold and three-methods patterns."""
    return _detect_pattern_family(spark, data_dir, "five_bars")


def candle_hikkake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standard and modified hikkake setups and their confirmations."""
    return _detect_pattern_family(spark, data_dir, "hikkake")


def pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for all 62 patterns and return one row per occurrence."""
    return unpivot_pattern_flags(
        detect_candle_patterns(PRICE_BARS.load(spark, data_dir))
    )


def pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the six-bar forward returns after each pattern, across all symbols."""
    return studies.compute_pattern_outcomes(PRICE_BARS.load(spark, data_dir))
