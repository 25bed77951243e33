"""Resample ticks into bars and bars into longer intervals. Periods are in UTC, and empty periods produce no row."""

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, OHLCV
from wickline.functions.bars import has_finite_prices
from wickline.functions.numeric import is_finite
from wickline.functions.times import DAY, HOUR, WEEK, period_start
from wickline.operators.bars import deduplicate_bars

BAR_SIZES = {"4h": 4 * HOUR, "1d": DAY, "1wk": WEEK}
TICK_BAR_COLUMNS = (*BAR_KEY, *OHLCV, "n_ticks")

# `tick_id` alone identifies a tick. Including `symbol` lets Spark deduplicate with a hash aggregation instead of a sort.
TICK_KEY = ("tick_id", "symbol")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have a symbol, a timestamp and a finite price."""
    return ticks.dropna(subset=list(BAR_KEY)).filter(is_finite("price"))


def resample_ticks(ticks: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Aggregate valid, deduplicated ticks into one bar per symbol and period. `tick_id` breaks timestamp ties."""
    deduplicated = filter_valid_ticks(ticks).dropDuplicates(list(TICK_KEY))
    return merge_partial_bars(ticks_to_partial_bars(deduplicated, interval)).select(
        *TICK_BAR_COLUMNS
    )


def ticks_to_partial_bars(ticks: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Convert each tick to a partial bar with a sort key for its open and close.

    The key encodes timestamp, then tick ID, in one number. A struct key would make Spark sort all ticks to merge them.
    """
    start = period_start("ts", interval)
    offset_micros = (F.unix_micros("ts") - F.unix_micros(start)).cast("decimal(16, 0)")
    sort_key = offset_micros * F.lit(Decimal(2**64)) + F.col("tick_id")
    return ticks.select(
        "symbol",
        start.alias("ts"),
        *(F.col("price").alias(name) for name in ("open", "high", "low", "close")),
        F.coalesce("quantity", F.lit(0)).alias("volume"),
        F.lit(1).cast("long").alias("n_ticks"),
        sort_key.alias("first_tick"),
        sort_key.alias("last_tick"),
    )


def merge_partial_bars(parts: DataFrame) -> DataFrame:
    """Merge partial bars with the same bar key. The result can be merged again, in any order."""
    return parts.groupBy(*BAR_KEY).agg(
        *_ohlcv_aggregations("first_tick", "last_tick"),
        F.sum("n_ticks").alias("n_ticks"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )


def roll_up_bars(
    bars: DataFrame, sizes: Mapping[str, timedelta] = BAR_SIZES
) -> DataFrame:
    """Roll up deduplicated bars with finite prices to each interval in `sizes`, in a single aggregation."""
    periods = [
        F.struct(
            F.lit(name).alias("bar_size"), period_start("ts", interval).alias("period")
        )
        for name, interval in sizes.items()
    ]
    deduplicated = deduplicate_bars(bars.filter(has_finite_prices())).fillna(
        {"volume": 0}
    )
    return (
        deduplicated.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "bar_size", "period")
        .agg(*_ohlcv_aggregations("ts", "ts"), F.count("*").alias("n_bars"))
        .withColumnRenamed("period", "ts")
    )


def _ohlcv_aggregations(open_sort_key: str, close_sort_key: str) -> list[Column]:
    return [
        F.min_by("open", open_sort_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_sort_key).alias("close"),
        F.sum("volume").alias("volume"),
    ]
