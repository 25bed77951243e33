"""Technical indicators over many series at once.

    with_indicators(bars, [Sma(20), Rsi(14), Bollinger(20, 2.0)])
    with_indicators(rolled_up, [Ema(50)], keys=("symbol", "bar_size"), ts="period_start")

All indicators are implemented in Spark SQL and share one shuffle. Lengths are in rows, not hours, and gaps are not
filled. A value is null until its series has enough rows, and never depends on later bars or on other series.
"""

import math
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame

from wickline.columns import OHLCV, SERIES_KEY
from wickline.functions.bars import has_finite_prices
from wickline.operators.naming import NamedSeries, validate_unique_column_names
from wickline.operators.segments import ROW_INDEX, Formulas, Segments, segment_series
from wickline.operators.smoothing import (
    ExponentialAverage,
    LatchedAverage,
    Recurrence,
    apply_recurrences,
)

_MAX_DIRECT_SUM_LENGTH = 32


class Indicator:
    """Base class for indicators, computed in three stages: intermediate columns, recurrences and output columns."""

    lookback = 0
    """Number of preceding rows that the intermediate columns need, across all layers."""
    column = "close"
    """Input column, for indicators that can read columns other than OHLCV."""

    @property
    def names(self) -> tuple[str, ...]:
        """Names of the output columns."""
        return tuple(self.results())

    def layers(self, series: Segments) -> list[Formulas]:
        """Return layers of intermediate columns, mostly window expressions. Each layer may reference earlier ones.

        The layers of all indicators are merged, so Spark passes over the rows once per layer, not per indicator.
        """
        return []

    def recurrences(self) -> list[Recurrence]:
        """Return the recurrences for values that depend on the full history."""
        return []

    def results(self) -> Formulas:
        """Return the formulas for the output columns."""
        raise NotImplementedError


def with_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Return one row per distinct bar with finite OHLC prices, with the indicator columns appended.

    Series are partitioned by `keys` and ordered by `ts`, which can be a timestamp, date or integer column.
    """
    output_cols = [name for indicator in indicators for name in indicator.names]
    validate_unique_column_names([*bars.columns, *output_cols])
    aliased = NamedSeries.of(
        bars, keys, ts, read={*OHLCV, *(indicator.column for indicator in indicators)}
    )
    series = apply_indicators(
        segment_for_indicators(aliased.rows, indicators, by=aliased.by), indicators
    )
    return aliased.restore(
        series.own_rows().selectExpr(*aliased.rows.columns, *output_cols)
    )


def segment_for_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    lookahead: int = 0,
    by: tuple[str, ...] = SERIES_KEY,
) -> Segments:
    """Segment the bars that have finite prices, using the lookback and warm-up that the indicators require."""
    lookback = get_max_lookback(indicators)
    warm_ups = [recurrence.warm_up for recurrence in collect_recurrences(indicators)]
    return segment_series(
        bars,
        has_finite_prices(),
        lookback,
        lookahead,
        max(lookback + 1, *warm_ups) if warm_ups else 1,
        by,
    )


def get_max_lookback(indicators: Sequence[Indicator]) -> int:
    """Return the largest lookback among the indicators, in rows."""
    return max((indicator.lookback for indicator in indicators), default=0)


def collect_recurrences(indicators: Sequence[Indicator]) -> list[Recurrence]:
    """Return the indicators' recurrences in evaluation order."""
    return [
        recurrence for indicator in indicators for recurrence in indicator.recurrences()
    ]


def apply_indicators(series: Segments, indicators: Sequence[Indicator]) -> Segments:
    """Add the indicators' intermediate and output columns to already segmented series."""
    # Compute recurrences first, while the rows that their windows have to copy are still narrow.
    if recursive := [indicator for indicator in indicators if indicator.recurrences()]:
        series = apply_recurrences(
            _apply_formula_layers(series, recursive), collect_recurrences(recursive)
        )
    series = _apply_formula_layers(
        series, [indicator for indicator in indicators if indicator not in recursive]
    )
    return series.with_formulas(
        ChainMap(*(indicator.results() for indicator in indicators))
    )


def _apply_formula_layers(
    series: Segments, indicators: Sequence[Indicator]
) -> Segments:
    for layers in zip_longest(
        *(indicator.layers(series) for indicator in indicators), fillvalue={}
    ):
        series = series.with_formulas(ChainMap(*layers))
    return series


def _null_before_row(first_row: int, formula: str) -> str:
    return f"if({ROW_INDEX} >= {first_row}, {formula}, NULL)"


def _mean_expr(terms: Sequence[str]) -> str:
    return f"(({' + '.join(terms)}) / {len(terms)})"


def _previous_close_formulas(series: Segments) -> Formulas:
    return {"_previous_close": f"lag(close) {series.over()}"}


def _moving_sum_layers(series: Segments, column: str, length: int) -> list[Formulas]:
    """Build the two layers that compute the moving sum `_sum_<column>_<length>`.

    Spark recomputes a sliding window frame for every row, so long sums are built from shorter partial sums.
    Subtracting cumulative sums would be cheaper, but loses precision when small prices follow large ones.
    """
    if length <= _MAX_DIRECT_SUM_LENGTH:
        return [{f"_sum_{column}_{length}": f"sum({column}) {series.over(length)}"}, {}]
    chunk_size = math.isqrt(length)
    size_by_lag = {
        lag: min(chunk_size, length - lag) for lag in range(0, length, chunk_size)
    }
    total = " + ".join(
        f"lag(_part_{column}_{size}, {lag}) {series.over()}"
        for lag, size in size_by_lag.items()
    )
    partial_sums = {
        f"_part_{column}_{size}": f"sum({column}) {series.over(size)}"
        for size in size_by_lag.values()
    }
    return [partial_sums, {f"_sum_{column}_{length}": total}]


def _exponential_average(
    name: str, source: str, length: int, first_row: int = 0, minus: str | None = None
) -> ExponentialAverage:
    return ExponentialAverage(
        name, source, 2 / (length + 1), first_row, seed_rows=length, minus=minus
    )


def _smoothed_average(source: str, length: int, wilder: bool) -> ExponentialAverage:
    """Build the exponential average (alpha = 1/length) that RSI and ATR apply to bar-to-bar values."""
    return ExponentialAverage(
        f"{source}_{length}",
        source,
        1 / length,
        first_row=1,
        seed_rows=length if wilder else 0,
    )


@dataclass(frozen=True)
class Sma(Indicator):
    """Simple moving average: the mean of the last `length` values of a non-null column."""

    length: int = 20
    column: str = "close"

    @property
    def lookback(self) -> int:
        return self.length - 1

    def layers(self, series: Segments) -> list[Formulas]:
        return _moving_sum_layers(series, self.column, self.length)

    def results(self) -> Formulas:
        return {
            f"sma_{self.length}": _null_before_row(
                self.lookback, f"_sum_{self.column}_{self.length} / {self.length}"
            )
        }


@dataclass(frozen=True)
class Ema(Indicator):
    """Exponential moving average of a non-null column, seeded with the mean of its first `length` values."""

    length: int = 50
    column: str = "close"

    def recurrences(self) -> list[Recurrence]:
        return [_exponential_average(f"_ema_{self.length}", self.column, self.length)]

    def results(self) -> Formulas:
        return {
            f"ema_{self.length}": _null_before_row(
                self.length - 1, f"_ema_{self.length}"
            )
        }


@dataclass(frozen=True)
class Rsi(Indicator):
    """Relative strength index: the average gain as a percentage of the average absolute change, from 0 to 100.

    By default the averages are exponentially weighted over the full history, and the RSI is null until the close
    first changes. With `wilder` they are seeded with a simple mean, and the RSI is 0 until then.
    """

    length: int = 14
    wilder: bool = False
    lookback = 1

    def layers(self, series: Segments) -> list[Formulas]:
        change = "(close - _previous_close)"
        change_formulas = {
            "_change": change,
            "_gain": f"greatest({change}, 0)",
            "_loss": f"greatest(-{change}, 0)",
        }
        return [_previous_close_formulas(series), change_formulas]

    def recurrences(self) -> list[Recurrence]:
        # While the close is unchanged, both averages decay at the same rate and eventually underflow, so
        # their ratio is taken from the last bar where the close changed.
        averages = [
            _smoothed_average(source, self.length, self.wilder)
            for source in ("_gain", "_loss")
        ]
        latched = [
            LatchedAverage(f"{average.name}_held", average.name, "_change", self.length)
            for average in averages
        ]
        return [*averages, *latched]

    def results(self) -> Formulas:
        *_, gain, loss = (recurrence.name for recurrence in self.recurrences())
        rsi = f"if({gain} + {loss} > 0, 100 * ({gain} / ({gain} + {loss})), {0 if self.wilder else 'NULL'})"
        return {f"rsi_{self.length}": _null_before_row(self.length, rsi)}


@dataclass(frozen=True)
class Macd(Indicator):
    """Moving average convergence/divergence: the MACD line (fast EMA minus slow EMA), signal line and histogram.

    With `aligned` the fast EMA starts on the same row as the slow one, and all three columns start together.
    """

    fast: int = 12
    slow: int = 26
    signal: int = 9
    aligned: bool = False

    def __post_init__(self) -> None:
        if self.fast > self.slow:
            raise ValueError("The fast length must not exceed the slow one.")

    def recurrences(self) -> list[Recurrence]:
        return [
            _exponential_average(
                "_fast",
                "close",
                self.fast,
                first_row=self.slow - self.fast if self.aligned else 0,
            ),
            _exponential_average("_slow", "close", self.slow),
            _exponential_average(
                "_signal", "_fast", self.signal, first_row=self.slow - 1, minus="_slow"
            ),
        ]

    def results(self) -> Formulas:
        first_signal_row = self.slow + self.signal - 2
        return {
            "macd": _null_before_row(
                first_signal_row if self.aligned else self.slow - 1, "_fast - _slow"
            ),
            "macd_hist": _null_before_row(first_signal_row, "_fast - _slow - _signal"),
            "macd_signal": _null_before_row(first_signal_row, "_signal"),
        }


@dataclass(frozen=True)
class Bollinger(Indicator):
    """Bollinger Bands using the population standard deviation of the close, plus bandwidth (in percent) and %B.

    %B is 1 when the bands have zero width.
    """

    length: int = 20
    deviations: float = 2.0

    @property
    def lookback(self) -> int:
        return self.length - 1

    def layers(self, series: Segments) -> list[Formulas]:
        half_width = (
            f"{self.deviations}D * stddev_pop(close) {series.over(self.length)}"
        )
        first_layer, second_layer = _moving_sum_layers(series, "close", self.length)
        return [first_layer | {"_reach": half_width}, second_layer]

    def results(self) -> Formulas:
        mid = f"(_sum_close_{self.length} / {self.length})"
        formulas = {
            "bb_lower": f"{mid} - _reach",
            "bb_mid": mid,
            "bb_upper": f"{mid} + _reach",
            "bb_width": f"try_divide(200 * _reach, {mid})",
            "bb_pct": f"if(_reach = 0, 1, 0.5 + (close - {mid}) / (2 * _reach))",
        }
        return {
            name: _null_before_row(self.lookback, formula)
            for name, formula in formulas.items()
        }


@dataclass(frozen=True)
class Atr(Indicator):
    """Average true range: an exponentially weighted mean, seeded with a simple mean if `wilder` is set.

    The true range is a bar's high-low range, extended to include the previous close.
    """

    length: int = 14
    wilder: bool = False
    lookback = 1

    def layers(self, series: Segments) -> list[Formulas]:
        true_range = "greatest(high - low, abs(high - _previous_close), abs(low - _previous_close))"
        return [_previous_close_formulas(series), {"_true_range": true_range}]

    def recurrences(self) -> list[Recurrence]:
        return [_smoothed_average("_true_range", self.length, self.wilder)]

    def results(self) -> Formulas:
        (average,) = self.recurrences()
        total_weight = (
            "1" if self.wilder else f"(1 - pow({1 - average.alpha}D, {ROW_INDEX}))"
        )
        return {
            f"atr_{self.length}": _null_before_row(
                self.length, f"{average.name} / {total_weight}"
            )
        }


@dataclass(frozen=True)
class Stochastic(Indicator):
    """Stochastic oscillator: smoothed %K and %D over the last `k` bars. Raw %K is 0 when the range is zero."""

    k: int = 14
    d: int = 3
    smooth_k: int = 3

    @property
    def lookback(self) -> int:
        return self.k + self.smooth_k + self.d - 3

    def layers(self, series: Segments) -> list[Formulas]:
        raw_k = (
            "if(_highest = _lowest, 0, 100 * (close - _lowest) / (_highest - _lowest))"
        )
        lags = range(1, self.smooth_k + self.d - 1)
        return [
            {
                "_lowest": f"min(low) {series.over(self.k)}",
                "_highest": f"max(high) {series.over(self.k)}",
            },
            {"_place0": raw_k}
            | {f"_place{lag}": f"lag({raw_k}, {lag}) {series.over()}" for lag in lags},
        ]

    def results(self) -> Formulas:
        smoothed = [
            _mean_expr([f"_place{lag + offset}" for offset in range(self.smooth_k)])
            for lag in range(self.d)
        ]
        return {
            "stoch_k": _null_before_row(self.k + self.smooth_k - 2, smoothed[0]),
            "stoch_d": _null_before_row(self.lookback, _mean_expr(smoothed)),
        }
