"""Monitor model performance on a stream of logged test predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.times import DAY, period_start, utc_day
from wickline.operators.metrics import with_outcome
from wickline.operators.runs import SAMPLE_KEY
from wickline.operators.splits import TEST
from wickline.sources.tables import SCORED_SAMPLES
from wickline.streaming.log import AppendLog
from wickline.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_CONFUSION_KEY = ("target", "prediction")


def stream_daily_confusion(
    spark: SparkSession, scored: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a confusion matrix of deduplicated test samples per symbol and UTC day, across all runs."""
    samples_log = AppendLog(spark, f"{output}/samples")

    def process_batch(batch_df: DataFrame, step: int) -> None:
        outcomes = with_outcome(batch_df.filter(F.col("split") == TEST)).select(
            *SAMPLE_KEY, *_CONFUSION_KEY
        )
        new_samples = samples_log.admit(step, outcomes, SAMPLE_KEY)
        _counts(spark, output).append(
            step,
            _sum_counts(
                new_samples.withColumns({"ts": period_start("ts", DAY), "n": F.lit(1)})
            ),
        )

    run_stream(spark, SCORED_SAMPLES, scored, output, pace, process_batch)
    return read_daily_confusion(spark, output)


def read_daily_confusion(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written so far by `stream_daily_confusion` and add each symbol's daily accuracy."""
    daily_window = Window.partitionBy(*BAR_KEY)
    accuracy = F.sum(F.expr("if(target = prediction, n, 0)")).over(
        daily_window
    ) / F.sum("n").over(daily_window)
    counts = _counts(spark, output).read()
    return counts.select(
        "symbol",
        utc_day("ts").alias("day"),
        *_CONFUSION_KEY,
        "n",
        accuracy.alias("day_accuracy"),
    )


def _counts(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/counts", _sum_counts)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*BAR_KEY, *_CONFUSION_KEY).agg(F.sum("n").alias("n"))
