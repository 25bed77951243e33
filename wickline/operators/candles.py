"""Candlestick pattern detection using only window functions and SQL conditions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, SERIES_KEY
from wickline.functions.candle_rules import (
    BAR_SIZES,
    CONFIRMATION_BARS,
    PATTERNS,
    PRICE_TERMS,
    SHAPE_TERMS,
    SIZE_THRESHOLDS,
    Pattern,
)
from wickline.operators.indicators import Indicator, with_indicators
from wickline.operators.segments import ROW_INDEX, Formulas, Segments

ALL_PATTERNS = tuple(PATTERNS)

_TERM_PATTERN = re.compile(r"\b([a-z_]+)(\d)\b")


def flag_column(pattern: str) -> str:
    """Return the name of a pattern's flag column."""
    return f"cdl_{pattern}"


@dataclass(frozen=True)
class Candles(Indicator):
    """Indicator that adds one signed flag per pattern: positive for bullish, negative for bearish, 0 for no match."""

    patterns: tuple[str, ...] = ALL_PATTERNS

    def __post_init__(self) -> None:
        if unknown := [name for name in self.patterns if name not in PATTERNS]:
            raise ValueError(f"Unknown candlestick patterns: {', '.join(unknown)}")

    @property
    def lookback(self) -> int:
        return max(PATTERNS[name].first_row for name in self.patterns)

    def layers(self, series: Segments) -> list[Formulas]:
        rolling_sums, base_terms = {}, dict(PRICE_TERMS)
        for term, threshold in SIZE_THRESHOLDS.items():
            sum_col = f"_{threshold.size}_{threshold.bars}_{threshold.skip}"
            rolling_sums[sum_col] = (
                f"sum({BAR_SIZES[threshold.size]}) {series.over(threshold.bars, threshold.skip)}"
            )
            # Divide once at the end so that floating-point rounding does not break exact ties.
            base_terms[term] = (
                f"{sum_col} * {threshold.percent} / {100 * threshold.bars}"
            )

        # Build layers backwards from the rules, so each defines only the terms that later layers reference.
        layers = [self.results()]
        for shape_terms in reversed(SHAPE_TERMS):
            layers.insert(0, _build_term_formulas(shape_terms, layers, _shift_formula))
        return [
            rolling_sums,
            _build_term_formulas(base_terms, layers, partial(_lag_expr, series)),
            *layers[:-1],
        ]

    def results(self) -> Formulas:
        return {
            flag_column(name): _build_flag_expr(PATTERNS[name])
            for name in self.patterns
        }


def detect_candle_patterns(
    bars: DataFrame,
    patterns: Sequence[str] = ALL_PATTERNS,
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Return one row per distinct bar with finite prices, adding a `cdl_` flag column for each pattern."""
    return with_indicators(bars, [Candles(tuple(patterns))], keys, ts)


def unpivot_pattern_flags(
    flags: DataFrame,
    patterns: Sequence[str] = ALL_PATTERNS,
    keep: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Unpivot the flag columns to one row per bar and pattern with a nonzero flag."""
    return explode_flag_array(flags, build_flag_array(patterns), patterns, keep)


def build_flag_array(patterns: Sequence[str] = ALL_PATTERNS) -> Column:
    """Combine the flag columns into a single array column."""
    return F.expr(f"array({', '.join(map(flag_column, patterns))})")


def explode_flag_array(
    df: DataFrame,
    flags: Column,
    patterns: Sequence[str] = ALL_PATTERNS,
    keep: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Explode a `build_flag_array` column to one row per bar and pattern with a nonzero flag."""
    pattern_name = F.get(F.split(F.lit(",".join(patterns)), ","), "position").alias(
        "pattern"
    )
    matches = df.select(*keep, F.posexplode(flags).alias("position", "flag")).filter(
        "flag != 0"
    )
    return matches.select(*keep, pattern_name, "flag")


def _build_term_formulas(
    terms: Formulas,
    downstream_layers: Sequence[Formulas],
    shift_fn: Callable[[str, int], str],
) -> Formulas:
    """Build formulas for the terms referenced in `downstream_layers`, each shifted by its lag suffix."""
    references = _TERM_PATTERN.findall(
        " ".join(formula for layer in downstream_layers for formula in layer.values())
    )
    return {
        term + lag: shift_fn(terms[term], int(lag))
        for term, lag in sorted(set(references))
        if term in terms
    }


def _lag_expr(series: Segments, formula: str, bars: int) -> str:
    """Return SQL that lags `formula` by `bars` rows, using 0 for missing values.

    This is safe because no rule reads before the start of a series, and avoiding nulls halves the generated code.
    """
    value = f"coalesce({formula}, 0D)"
    return f"lag({value}, {bars}, 0D) {series.over()}" if bars else value


def _shift_formula(formula: str, bars: int) -> str:
    """Shift `formula` back by `bars` rows by increasing the lag suffix of each term."""
    return _TERM_PATTERN.sub(lambda match: f"{match[1]}{int(match[2]) + bars}", formula)


def _build_flag_expr(pattern: Pattern) -> str:
    cases = [
        f"WHEN {ROW_INDEX} < {pattern.first_row} THEN 0",
        f"WHEN {pattern.rule} THEN {pattern.value}",
    ]
    if pattern.confirmable:
        cases += [
            _build_confirmation_case(pattern, bars_ago)
            for bars_ago in range(1, CONFIRMATION_BARS + 1)
        ]
    return f"CASE {' '.join(cases)} ELSE 0 END"


def _build_confirmation_case(pattern: Pattern, bars_ago: int) -> str:
    """Build the WHEN clause for a pattern last matched `bars_ago` bars ago. Only the first confirming close is flagged."""
    value = _shift_formula(pattern.value, bars_ago)
    high, low = f"h{bars_ago + 1}", f"l{bars_ago + 1}"
    breaks_up = " AND ".join(
        [f"c0 > {high}", *(f"c{lag} <= {high}" for lag in range(1, bars_ago))]
    )
    breaks_down = " AND ".join(
        [f"c0 < {low}", *(f"c{lag} >= {low}" for lag in range(1, bars_ago))]
    )
    return f"WHEN {_shift_formula(pattern.rule, bars_ago)} THEN if(if({value} > 0, {breaks_up}, {breaks_down}), 2 * {value}, 0)"
