"""Run streaming jobs as micro-batches with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. Without an `interval`, such as "1 minute", the job stops once caught up."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    spark: SparkSession,
    table: Table,
    path: str,
    output: str,
    trigger: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch of the table and its 1-based step number until the stream terminates.

    The streaming checkpoint is stored under `output`, so a job restarted with the same output resumes where it stopped.
    """
    writer = table.stream(spark, path, trigger.files_per_batch).writeStream
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    query = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
