"""Streaming inference on the full feature set: turn new and corrected bars into a stored signal history.

The job maintains three logs: bars, features with their moving-average state, and signals. Each step resumes from the
stored features just before each symbol's earliest change. A new bar therefore touches only a few rows regardless of
series length, while a correction to an old bar recomputes all subsequent rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.bars import has_finite_prices
from wickline.functions.classes import class_name
from wickline.models.registry import Model, load_model
from wickline.models.scoring import predict, require_fitted_scale, signals
from wickline.operators.bars import deduplicate_bars, tail
from wickline.operators.features import (
    CONTEXT_ROWS,
    build_feature_history,
    features_from_history,
    has_all_features,
)
from wickline.operators.lookup import Lookup
from wickline.operators.samples import SEQUENCE_LENGTH, build_scoring_samples
from wickline.operators.scaling import MinMaxScaler
from wickline.operators.segments import ROW_INDEX
from wickline.operators.upsert import (
    accepted_updates,
    rejected_updates,
    unversioned,
    winning_versions,
)
from wickline.sources.tables import BAR_UPDATES, PRICE_BARS
from wickline.storage import VersionedStore, checkpoint
from wickline.streaming.bars import open_rejected_updates_log
from wickline.streaming.log import AppendLog, newest_per_bar
from wickline.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_LOOKBACK_ROWS = max(SEQUENCE_LENGTH - 1, CONTEXT_ROWS)


def stream_feature_signals(
    spark: SparkSession,
    bars: str,
    updates: str,
    model: str,
    output: str,
    name: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a stream of updates into a copy of the bars and maintain a signal for each new feature row.

    The first run fits and saves per-symbol scaling ranges on the features of `bars`. Only rows after that fitting
    period count as new, and symbols with no initial features produce no signals. If a bar's features become invalid,
    its signal is retracted. Duplicates, arrival order and restarts do not affect the result. Updates that do not
    identify a bar are quarantined; see `read_rejected_updates`.
    """
    classifier = load_model(spark, model, name)
    require_fitted_scale(classifier)
    scaler = MinMaxScaler.load(spark, _start(spark, bars, classifier, output))
    bars_log = _open_bars_log(spark, output)
    features_log = _open_features_log(spark, output)

    def process_batch(batch_df: DataFrame, step: int) -> None:
        open_rejected_updates_log(spark, output).append(
            step, rejected_updates(batch_df)
        )
        bars_log.append(step, winning_versions(accepted_updates(batch_df)))
        earliest_changes = (
            bars_log.added_by(step).groupBy("symbol").agg(F.min("ts").alias("_start"))
        )
        start_lookup = Lookup.of(
            scaler.ranges.select("symbol", "fitted_until").join_to(
                earliest_changes, ["symbol"], salt_by=None
            )
        )
        anchors = start_lookup.frame.withColumnRenamed("_start", "ts")

        affected_bars = start_lookup.join_to(
            bars_log.before(step + 1).near(anchors, n_earlier=0, n_later=None),
            ["symbol"],
        )
        lookback_rows = start_lookup.join_to(
            features_log.before(step).near(anchors, _LOOKBACK_ROWS, n_later=0),
            ["symbol"],
        )
        affected_bars = checkpoint(affected_bars.filter("ts >= _start"))
        lookback_rows = checkpoint(lookback_rows.filter("ts < _start"))
        history = build_feature_history(
            affected_bars,
            tail(lookback_rows.filter(F.col(ROW_INDEX).isNotNull()), CONTEXT_ROWS),
        )
        # A key-only row is a tombstone: it invalidates the features previously stored for that bar.
        tombstones = affected_bars.filter(
            ~F.coalesce(has_finite_prices(), F.lit(False))
        ).select(*BAR_KEY)
        features_log.append(
            step, history.unionByName(tombstones, allowMissingColumns=True)
        )

        feature_rows = lookback_rows.unionByName(
            start_lookup.join_to(features_log.added_by(step), ["symbol"])
        )
        predictions = _score_new_rows(
            feature_rows.filter(has_all_features()), classifier, scaler
        )
        affected_keys = affected_bars.filter("ts > fitted_until").select(*BAR_KEY)
        _open_signals_log(spark, output).append(
            step, affected_keys.join(predictions, list(BAR_KEY), "left")
        )

    run_stream(spark, BAR_UPDATES, updates, output, pace, process_batch)
    return read_feature_signals(spark, output)


def read_feature_signals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current signals written by `stream_feature_signals`, excluding retracted ones."""
    signals_df = signals(
        _open_signals_log(spark, output).read().filter("probability IS NOT NULL")
    )
    return signals_df.withColumn("class_name", class_name("prediction")).drop(
        "prediction"
    )


def _open_bars_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(
        spark, f"{output}/store", winning_versions, is_neighbour=F.lit(True)
    )


def _open_features_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(
        spark,
        f"{output}/features",
        newest_per_bar,
        is_neighbour=has_all_features(),
        regroup=False,
    )


def _open_signals_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/signals", newest_per_bar)


def _start(spark: SparkSession, bars: str, model: Model, output: str) -> str:
    """Write the initial bars, features and scaler unless a previous run did, and return the scaler's path."""
    scaler_store = VersionedStore(spark, f"{output}/scaler")
    if scaler_store.newest() is None:
        initial_bars = PRICE_BARS.read(spark, bars)
        features_log = _open_features_log(spark, output)
        _open_bars_log(spark, output).append(
            0, unversioned(deduplicate_bars(initial_bars))
        )
        features_log.append(0, build_feature_history(initial_bars))
        _open_signals_log(spark, output).append(
            0, initial_bars.limit(0).selectExpr(*BAR_KEY, "array(0D) AS probability")
        )
        with scaler_store.writing() as version_dir:
            MinMaxScaler.fit(
                features_from_history(features_log.added_by(0)), model.features
            ).save(f"{version_dir}/ranges")
    return f"{scaler_store.current_path('scaler')}/ranges"


def _score_new_rows(df: DataFrame, model: Model, scaler: MinMaxScaler) -> DataFrame:
    """Score the changed feature rows after the scaler's fitting period. Other rows only provide lookback context."""
    df = df.selectExpr(
        *BAR_KEY, *model.features, "ts >= _start AND ts > fitted_until AS _is_wanted"
    )
    lookback_rows = tail(df.filter("NOT _is_wanted"), SEQUENCE_LENGTH - 1)
    samples = build_scoring_samples(
        checkpoint(df.filter("_is_wanted").unionByName(lookback_rows)), model.features
    )
    return predict(samples, model, scaler).select(*BAR_KEY, "probability")
