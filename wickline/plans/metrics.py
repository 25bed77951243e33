"""Queries on the logs and stored scores of earlier training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.classes import class_name
from wickline.operators import backtest, metrics, runs
from wickline.operators.splits import TEST
from wickline.sources.tables import (
    EPOCH_LOGS,
    PRICE_BARS,
    SCORED_SAMPLES,
    TRAINING_RUNS,
)

_RUN_KEY = ["run_id"]


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.deduplicate_samples(
        metrics.with_outcome(SCORED_SAMPLES.load(spark, data_dir))
    )


def _load_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_outcomes(spark, data_dir).filter(F.col("split") == TEST)


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, class name and confidence for each scored sample."""
    predictions_df = metrics.with_prediction(SCORED_SAMPLES.load(spark, data_dir))
    deduplicated_df = runs.deduplicate_samples(
        predictions_df.select(*runs.SAMPLE_KEY, "split", "prediction", "confidence")
    )
    return deduplicated_df.select(
        *runs.SAMPLE_KEY,
        "prediction",
        class_name("prediction").alias("class_name"),
        "confidence"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction accuracy per run and split."""
    return metrics.accuracy(_load_outcomes(spark, data_dir), [*_RUN_KEY, "split"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class on test samples."""
    return metrics.with_class_names(
        metrics.classification_report(_load_test_outcomes(spark, data_dir), _RUN_KEY)
    )


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro and support-weighted precision, recall and F1 per run on test samples."""
    return metrics.compute_report_averages(
        classification_report(spark, data_dir), _RUN_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted classes per run on test samples."""
    return metrics.with_class_names(
        metrics.confusion_matrix(_load_test_outcomes(spark, data_dir), _RUN_KEY)
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy per run and split, with balanced class weights on the training samples."""
    return metrics.log_loss(_load_outcomes(spark, data_dir), _RUN_KEY)


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's early stopping epoch and best epoch, using a patience of five."""
    return runs.compute_early_stopping(EPOCH_LOGS.load(spark, data_dir))


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run and epoch for each symbol and label configuration."""
    return runs.select_best_runs(
        TRAINING_RUNS.load(spark, data_dir), EPOCH_LOGS.load(spark, data_dir)
    )


def realized_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged test predictions with outcomes from stored prices, using each run's label configuration."""
    input_dfs = (
        table.load(spark, data_dir)
        for table in (SCORED_SAMPLES, TRAINING_RUNS, PRICE_BARS)
    )
    return runs.compute_realized_outcomes(*input_dfs)


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run's test signals, reporting return and risk alongside a buy-and-hold benchmark."""
    signals_df = backtest.get_tradable_signals(
        SCORED_SAMPLES.load(spark, data_dir), PRICE_BARS.load(spark, data_dir)
    )
    return backtest.backtest(signals_df)
