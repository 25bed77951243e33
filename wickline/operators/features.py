"""Feature table for training the classifiers: OHLCV values, indicators and pattern flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, OHLCV, SERIES_KEY, quoted
from wickline.errors import MissingColumnError
from wickline.operators.candles import (
    ALL_PATTERNS,
    Candles,
    build_flag_array,
    flag_column,
)
from wickline.operators.indicators import (
    Atr,
    Bollinger,
    Ema,
    Macd,
    Rsi,
    Sma,
    Stochastic,
    apply_indicators,
    get_max_lookback,
    segment_for_indicators,
)
from wickline.operators.naming import NamedSeries
from wickline.operators.resume import STATE, resumed, state_of
from wickline.operators.segments import ROW_INDEX

# Feature table indicators with their standard periods, in column order.
INDICATORS = (
    Sma(20),
    Ema(50),
    Rsi(14),
    Macd(12, 26, 9),
    Bollinger(20, 2.0),
    Atr(14),
    Stochastic(14, 3, 3),
)
INDICATOR_COLUMNS = tuple(name for indicator in INDICATORS for name in indicator.names)
FLAG_COLUMNS = tuple(map(flag_column, ALL_PATTERNS))
FEATURES = (*OHLCV, *INDICATOR_COLUMNS, *FLAG_COLUMNS)

# The EMA has the longest warm-up and starts at this row index. From then on, only the features below can be
# missing: volume, the RSI until the close first changes, and the Bollinger bandwidth when the mean close is zero.
WARM_UP_ROWS = 49
_NULLABLE_FEATURES = ("volume", "rsi_14", "bb_width")

_ALL_INDICATORS = (*INDICATORS, Candles())
CONTEXT_ROWS = get_max_lookback(_ALL_INDICATORS)
"""Number of trailing rows per symbol that `build_feature_history` needs to resume incrementally."""


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (default: all). Infinite values are kept."""
    # Avoid `dropna`: it builds one predicate over all columns, which Catalyst copies for every subset of aliased ones.
    dtypes = dict(df.dtypes)
    names = df.columns if columns is None else columns
    conditions = [f"{quoted(name)} IS NOT NULL" for name in names]
    conditions += [
        f"NOT isnan({quoted(name)})"
        for name in names
        if dtypes[name] in ("float", "double")
    ]
    return df.filter(" AND ".join(conditions or ["true"]))


def has_all_features() -> Column:
    """Return a predicate that is true for rows with no missing features. Requires the row index column."""
    conditions = (
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in _NULLABLE_FEATURES
    )
    return F.expr(" AND ".join([f"{ROW_INDEX} >= {WARM_UP_ROWS}", *conditions]))


def build_features(
    bars: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Compute the requested features (default: all 81) for each bar that has a volume and all indicator values.

    Series are partitioned by `keys` and ordered by `ts`, and the first 49 bars of each are dropped as warm-up.
    Requesting fewer features reduces computation but returns the same rows.
    """
    unknown = [name for name in features if name not in FEATURES]
    if unknown:
        raise MissingColumnError(
            f"Missing from the feature table: {', '.join(unknown)}."
        )
    indicators = [
        indicator
        for indicator in INDICATORS
        if {*features, *_NULLABLE_FEATURES} & {*indicator.names}
    ]
    if patterns := tuple(
        pattern for pattern in ALL_PATTERNS if flag_column(pattern) in features
    ):
        indicators.append(Candles(patterns))
    aliased = NamedSeries.of(bars, keys, ts)
    features_df = apply_indicators(
        segment_for_indicators(aliased.rows, indicators, by=aliased.by), indicators
    ).own_rows()
    return aliased.restore(
        features_df.filter(has_all_features()).selectExpr(
            *aliased.by, "ts", *dict.fromkeys(features)
        )
    )


def build_feature_history(
    bars: DataFrame, context: DataFrame | None = None
) -> DataFrame:
    """Compute `row_idx`, moving average `state` and features (possibly null) for every bar with finite prices.

    To extend an existing history, pass each symbol's last `CONTEXT_ROWS` rows preceding `bars` as `context`.
    """
    bars = bars.select(*BAR_KEY, *OHLCV)
    series = (
        segment_for_indicators(bars, _ALL_INDICATORS)
        if context is None
        else resumed(context, bars, _ALL_INDICATORS)
    )
    features_df = apply_indicators(series, _ALL_INDICATORS).own_rows()
    return features_df.withColumn(STATE, state_of(_ALL_INDICATORS)).selectExpr(
        *BAR_KEY, *FEATURES, ROW_INDEX, STATE
    )


def features_from_history(history: DataFrame) -> DataFrame:
    """Convert the output of `build_feature_history` to the table that `build_features` returns."""
    return history.filter(has_all_features()).selectExpr(*BAR_KEY, *FEATURES)


def with_flag_array(features: DataFrame) -> DataFrame:
    """Replace the 62 pattern columns with a single `flags` array, preserving their order."""
    return features.withColumn("flags", build_flag_array()).drop(*FLAG_COLUMNS)
