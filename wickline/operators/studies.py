"""Summary statistics that guide feature selection and label configuration."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.bars import has_finite_prices
from wickline.functions.classes import class_counts
from wickline.functions.times import seconds_between, utc_day
from wickline.operators.bars import deduplicate_bars, tail
from wickline.operators.candles import Candles, unpivot_pattern_flags
from wickline.operators.features import INDICATOR_COLUMNS, build_features
from wickline.operators.indicators import apply_indicators, segment_for_indicators
from wickline.operators.labels import (
    TRAINING_LABELS,
    Labelling,
    compute_trend_labels,
    with_labels,
)
from wickline.operators.samples import SEQUENCE_LENGTH
from wickline.operators.segments import segment_series
from wickline.operators.splits import (
    DEFAULT_HOLDOUT,
    NO_VALIDATION,
    split_chronologically,
)
from wickline.storage import checkpoint, materialize

SCALE_FREE_INDICATORS = ("rsi_14", "bb_width", "bb_pct", "stoch_k", "stoch_d")

# A column is treated as constant if its range is at most this fraction of its largest absolute value.
_CONSTANT_TOLERANCE = 1e-9
# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def compute_pattern_outcomes(
    bars: DataFrame, labelling: Labelling = TRAINING_LABELS
) -> DataFrame:
    """Compute class counts and the mean forward return per candlestick pattern and flag value, across all symbols."""
    patterns = [Candles()]
    series = apply_indicators(
        with_labels(
            segment_for_indicators(bars, patterns, labelling.horizon), labelling
        ),
        patterns,
    )
    matches_df = unpivot_pattern_flags(
        series.own_rows().filter("target IS NOT NULL"),
        keep=["symbol", "target", "price_change"],
    )
    return matches_df.groupBy("pattern", "flag").agg(
        F.count("*").alias("n"),
        *class_counts(F.col("target"), "n"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.avg("price_change").alias("mean_return"),
    )


def compute_indicator_return_correlation(
    bars: DataFrame,
    features: Sequence[str] = INDICATOR_COLUMNS,
    labelling: Labelling = TRAINING_LABELS,
) -> DataFrame:
    """Compute each feature's Pearson correlation with the forward return, per symbol; null if either is constant."""
    features_df = materialize(build_features(bars, [*features, "close"]), "features")
    labelled_df = with_labels(
        segment_series(features_df, lookahead=labelling.horizon), labelling
    ).own_rows()
    unpivoted_df = _unpivot_features(
        labelled_df.filter("price_change IS NOT NULL"),
        features,
        "symbol",
        "price_change",
    )
    stddev_product = F.stddev_pop("value") * F.stddev_pop("price_change")
    correlation = F.try_divide(F.covar_pop("value", "price_change"), stddev_product)
    return unpivoted_df.groupBy("symbol", "feature").agg(
        F.count("*").alias("n"),
        F.when(
            _is_non_constant("value") & _is_non_constant("price_change"), correlation
        ).alias("correlation"),
    )


def compute_indicator_drift(
    bars: DataFrame, features: Sequence[str] = SCALE_FREE_INDICATORS
) -> DataFrame:
    """Compute approximate quantiles of each feature in the train and test splits, across all symbols."""
    split_df = split_chronologically(
        materialize(build_features(bars, features), "features"), holdout=NO_VALIDATION
    )
    probabilities = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    unpivoted_df = _unpivot_features(split_df, features, "split")
    return unpivoted_df.groupBy("feature", "split").agg(
        F.count("*").alias("n"), *_approx_quantiles("value", probabilities)
    )


def compute_return_quantiles(
    bars: DataFrame, labelling: Labelling = TRAINING_LABELS
) -> DataFrame:
    """Compute per-symbol forward return quantiles and the threshold that would label a third of the bars Hold."""
    returns_df = compute_trend_labels(bars, labelling).filter(
        "price_change IS NOT NULL"
    )
    return returns_df.groupBy("symbol").agg(
        F.count("*").alias("n"),
        *_approx_quantiles(
            "price_change", {"r_p05": 0.05, "r_p50": 0.5, "r_p95": 0.95}
        ),
        *_approx_quantiles("abs(price_change)", {"hold_threshold": 1 / 3}),
    )


def profile_tick_feed(ticks: DataFrame) -> DataFrame:
    """Compute the tick count, approximate distinct symbol count and latency quantiles in seconds, per UTC day."""
    valid_ticks = ticks.dropna(subset=list(BAR_KEY)).withColumn(
        "delay", seconds_between("ts", "received_at")
    )
    # Hash the symbols first, because the HLL sketch ignores empty strings.
    n_symbols = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("symbol"), _DISTINCT_PRECISION)
    )
    return valid_ticks.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("n"),
        n_symbols.alias("n_symbols"),
        *_approx_quantiles(
            "delay", {"delay_p50": 0.5, "delay_p99": 0.99, "delay_p999": 0.999}
        ),
    )


def compute_sample_funnel(
    bars: DataFrame, labelling: Labelling = TRAINING_LABELS
) -> DataFrame:
    """Count the rows left per symbol after cleaning, warm-up, labelling and sample windowing, and the size of each split."""
    deduplicated_bars = deduplicate_bars(
        bars.select(*BAR_KEY, has_finite_prices().alias("priced"))
    )
    closes = checkpoint(build_features(bars, ["close"]))
    nonzero_count = F.count_if(F.col("close") != 0)
    bar_counts = deduplicated_bars.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.count_if("priced").alias("n_priced")
    )
    feature_counts = closes.groupBy("symbol").agg(
        F.count("*").alias("n_features"), nonzero_count.alias("_nonzero")
    )
    tail_counts = (
        tail(closes, labelling.horizon)
        .groupBy("symbol")
        .agg(nonzero_count.alias("_too_recent"))
    )
    funnel_df = (
        bar_counts.join(feature_counts.join(tail_counts, "symbol"), "symbol", "left")
        .fillna(0)
        .withColumn("n_labelled", F.col("_nonzero") - F.col("_too_recent"))
        .withColumn(
            "n_samples", F.greatest(F.col("n_labelled") - SEQUENCE_LENGTH, F.lit(0))
        )
        .drop("_nonzero", "_too_recent")
    )
    val_start, test_start = DEFAULT_HOLDOUT.boundaries(F.col("n_samples"))
    split_sizes = {
        "n_train": val_start,
        "n_val": test_start - val_start,
        "n_test": F.col("n_samples") - test_start,
    }
    return funnel_df.withColumns(split_sizes)


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    return df.selectExpr(
        *id_cols, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def _is_non_constant(column: str) -> Column:
    return F.expr(
        f"max({column}) - min({column}) > {_CONSTANT_TOLERANCE} * max(abs({column}))"
    )


def _approx_quantiles(
    value_expr: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one column per named quantile, all computed from a single mergeable sketch."""
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    quantiles_expr = f"percentile_approx({value_expr}, array({probabilities_sql}), {_QUANTILE_ACCURACY})"
    return [
        F.expr(f"{quantiles_expr}[{i}] AS {name}")
        for i, name in enumerate(probabilities)
    ]
