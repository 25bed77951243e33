"""Streaming jobs that maintain bar tables. Each job returns its stored result after the stream terminates."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.bars import deduplicate_bars
from wickline.operators.resample import (
    TICK_BAR_COLUMNS,
    TICK_KEY,
    merge_partial_bars,
    ticks_to_partial_bars,
    filter_valid_ticks,
)
from wickline.operators.upsert import (
    accepted_updates,
    rejected_updates,
    unversioned,
    winning_versions,
)
from wickline.sources.tables import BAR_UPDATES, PRICE_BARS, PRICE_TICKS
from wickline.streaming.log import AppendLog
from wickline.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_hourly_bars(
    spark: SparkSession, ticks: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Aggregate a tick stream into hourly bars. Each tick is counted exactly once, even if duplicated or late."""
    ticks_log = AppendLog(spark, f"{output}/ticks")

    def process_batch(batch_df: DataFrame, step: int) -> None:
        new_ticks = ticks_log.admit(
            step, filter_valid_ticks(batch_df).drop("received_at"), TICK_KEY
        )
        _open_hourly_bars_log(spark, output).append(
            step, merge_partial_bars(ticks_to_partial_bars(new_ticks))
        )

    run_stream(spark, PRICE_TICKS, ticks, output, pace, process_batch)
    return read_hourly_bars(spark, output)


def read_hourly_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written so far by `stream_hourly_bars`, including the most recent hours."""
    return _open_hourly_bars_log(spark, output).read().select(*TICK_BAR_COLUMNS)


def stream_bar_upserts(
    spark: SparkSession,
    bars: str,
    updates: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a stream of updates into a copy of the bars. Stale versions that arrive out of order are ignored.

    Updates that do not identify a bar are quarantined; see `read_rejected_updates`.
    """
    bars_log = _open_bar_store_log(spark, output)
    bars_log.append(0, unversioned(deduplicate_bars(PRICE_BARS.read(spark, bars))))

    def process_batch(batch_df: DataFrame, step: int) -> None:
        open_rejected_updates_log(spark, output).append(
            step, rejected_updates(batch_df)
        )
        bars_log.append(step, winning_versions(accepted_updates(batch_df)))

    run_stream(spark, BAR_UPDATES, updates, output, pace, process_batch)
    return read_bar_store(spark, output)


def read_bar_store(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars maintained by `stream_bar_upserts`. `update_id` is null for bars that were never updated."""
    return _open_bar_store_log(spark, output).read().drop("received_at")


def read_rejected_updates(spark: SparkSession, output: str) -> DataFrame:
    """Read the updates quarantined by a streaming job, with their rejection reasons."""
    return open_rejected_updates_log(spark, output).read()


def _open_hourly_bars_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/bars", merge_partial_bars)


def _open_bar_store_log(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/store", winning_versions)


def open_rejected_updates_log(spark: SparkSession, output: str) -> AppendLog:
    """Open the quarantine log for updates that do not identify a bar."""
    return AppendLog(
        spark, f"{output}/rejected", lambda df: df.dropDuplicates(["update_id"])
    )
