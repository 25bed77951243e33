"""Streaming inference that updates each symbol's latest signal using a saved network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.bars import is_complete
from wickline.functions.classes import CLASSES, class_name
from wickline.models.network import Network, predict_windows
from wickline.models.registry import load_model
from wickline.models.scoring import fit_bar_scaler, signals
from wickline.operators.arrow import matrix_to_list_array
from wickline.operators.bars import deduplicate_bars, tail
from wickline.operators.samples import SEQUENCE_LENGTH
from wickline.operators.scaling import (
    VECTOR_COLUMN,
    MinMaxScaler,
    assemble_feature_vector,
)
from wickline.sources.tables import PRICE_BARS
from wickline.storage import VersionedStore, checkpoint
from wickline.streaming.log import AppendLog, newest_per_bar, newest_per_symbol
from wickline.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_latest_signals(
    spark: SparkSession,
    bars: str,
    models: str,
    name: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score the latest 24 complete bars of each symbol in a micro-batch using the network `name`.

    The scaler is fitted on the bars available on the first run and saved for reuse. Bars for symbols missing from the
    scaler are quarantined; see `read_unscored_bars`. Only the latest 24 bars are stored per symbol; late and duplicate
    bars need no additional history.
    """
    network = load_model(spark, models, name)
    scaler = _load_or_fit_scaler(spark, bars, network, f"{output}/scaler")
    signals_log = _open_signals_log(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        complete_df = batch_df.filter(is_complete())
        unmatched_df = deduplicate_bars(
            scaler.ranges.select("symbol").join_to(complete_df, ["symbol"], "left_anti")
        )
        _open_unscored_log(spark, output).append(
            batch_id,
            unmatched_df.withColumn("reason", F.lit("the scaler lacks the symbol")),
        )

        vectors_df = assemble_feature_vector(complete_df, network.features, BAR_KEY)
        latest_df = scaler.transform(tail(vectors_df, SEQUENCE_LENGTH))
        if (history := signals_log.before(batch_id)) is not None:
            latest_df = checkpoint(latest_df)
            stored_df = history.of_symbols(latest_df).select("symbol", F.inline("bars"))
            latest_df = tail(latest_df.unionByName(stored_df), SEQUENCE_LENGTH)
        windows_df = latest_df.groupBy("symbol").agg(
            F.max("ts").alias("ts"),
            F.sort_array(F.collect_list(F.struct("ts", VECTOR_COLUMN))).alias("bars"),
        )
        signals_log.append(
            batch_id,
            windows_df.withColumn(
                "probability",
                _predict_probability(network, F.flatten(f"bars.{VECTOR_COLUMN}")),
            ),
        )

    run_stream(spark, PRICE_BARS, bars, output, pace, process_batch)
    return read_latest_signals(spark, output)


def read_latest_signals(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest signal for each symbol that has 24 complete bars."""
    signals_df = signals(
        _open_signals_log(spark, output)
        .read()
        .filter(F.size("bars") == SEQUENCE_LENGTH)
    )
    return signals_df.withColumn("class_name", class_name("prediction")).drop(
        "prediction"
    )


def read_unscored_bars(spark: SparkSession, output: str) -> DataFrame:
    """Return the complete bars quarantined by `stream_latest_signals`, with the reason for each."""
    return _open_unscored_log(spark, output).read()


def _open_unscored_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/unscored", newest_per_bar)


def _open_signals_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/signals", newest_per_symbol)


def _load_or_fit_scaler(
    spark: SparkSession, bars: str, network: Network, path: str
) -> MinMaxScaler:
    store = VersionedStore(spark, path)
    if store.newest() is not None:
        return MinMaxScaler.load(spark, f"{store.current_path('scaler')}/ranges")
    scaler = fit_bar_scaler(PRICE_BARS.read(spark, bars), network)
    with store.writing() as version_dir:
        scaler.save(f"{version_dir}/ranges")
    return scaler


def _predict_probability(network: Network, window: Column) -> Column:
    """Return the network's class probabilities for a flattened window, or NaNs if the window is incomplete."""
    window_shape = (SEQUENCE_LENGTH, len(network.features))

    @F.arrow_udf("array<double>")
    def predict_udf(windows: pa.Array) -> pa.Array:
        is_full = windows.value_lengths().to_numpy() == np.prod(window_shape)
        probabilities = np.full((len(windows), len(CLASSES)), np.nan)
        full_windows = (
            windows.filter(is_full).flatten().to_numpy().reshape(-1, *window_shape)
        )
        probabilities[is_full] = predict_windows(network.matrices, full_windows)
        return matrix_to_list_array(probabilities)

    return predict_udf(window)
