"""Analysis of past training runs from their logs and stored scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.bars import has_finite_prices
from wickline.functions.classes import argmax_class, forward_return, trend_class
from wickline.functions.numeric import finite_or_null
from wickline.operators.lookup import join_lookup
from wickline.operators.segments import ROW_INDEX, segment_series
from wickline.operators.splits import TEST
from wickline.storage import checkpoint

EARLY_STOPPING_PATIENCE = 5
SAMPLE_KEY = ("run_id", *BAR_KEY)


def deduplicate_samples(scored: DataFrame) -> DataFrame:
    """Return one row per run and sample."""
    # Duplicates are identical in every column. Including `split` keeps this a hash aggregation rather than a sort.
    return scored.dropDuplicates([*SAMPLE_KEY, "split"])


def compute_early_stopping(
    logs: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find each run's early stopping step, reached after `patience` logged steps without a lower validation loss,
    and the best step up to that point.

    Logs are first deduplicated to the latest entry per step, so each window partition holds only one row per step.
    """
    steps = logs.groupBy("run_id", "step").agg(
        finite_or_null(F.max_by("val_loss", "logged_at")).alias("val_loss")
    )
    run_window = Window.partitionBy("run_id").orderBy("step")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_best_loss = F.coalesce(
        F.min("val_loss").over(preceding_window), F.lit(float("inf"))
    )
    last_improvement = F.max(
        F.when(F.col("improves"), F.col("position")).otherwise(0)
    ).over(run_window)
    steps_until_stop = (
        steps.withColumns(
            {
                "improves": F.col("val_loss") < previous_best_loss,
                "position": F.row_number().over(run_window),
            }
        )
        .withColumn("exhausted", F.col("position") - last_improvement >= patience)
        .withColumn("stopped_before", F.bool_or("exhausted").over(preceding_window))
        .filter("stopped_before IS NOT TRUE")
    )
    return steps_until_stop.groupBy("run_id").agg(
        F.max("step").alias("stop_step"),
        F.bool_or("exhausted").alias("stopped_early"),
        F.max(F.when(F.col("improves"), F.col("step"))).alias("best_step"),
        F.min("val_loss").alias("best_val_loss"),
    )


def select_best_runs(
    runs: DataFrame, logs: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Select the run with the lowest validation loss under early stopping for each symbol and label config."""
    group_keys = ("symbol", "horizon", "threshold")
    candidates = runs.join(
        compute_early_stopping(logs, patience).filter("best_step IS NOT NULL"), "run_id"
    )
    best = F.min(F.struct("best_val_loss", "run_id", "best_step")).alias("best")
    best_runs = candidates.groupBy(*group_keys).agg(
        best, F.count("*").alias("n_candidates")
    )
    return best_runs.select(
        "best.run_id",
        *group_keys,
        "best.best_step",
        "best.best_val_loss",
        "n_candidates"
    )


def compute_realized_outcomes(
    scored: DataFrame, runs: DataFrame, bars: DataFrame
) -> DataFrame:
    """Evaluate test predictions per run and predicted class, using each run's own horizon and threshold.

    Horizons differ between runs, so the future bar is found by joining on row index instead of using a window.
    """
    test_scores = scored.filter(F.col("split") == TEST).withColumn(
        "prediction", argmax_class(F.col("probability"))
    )
    predictions = deduplicate_samples(
        test_scores.select(*SAMPLE_KEY, "split", "prediction").dropna(
            subset="prediction"
        )
    )
    label_configs = runs.filter("horizon >= 1").select("run_id", "horizon", "threshold")
    closes = checkpoint(
        segment_series(bars, has_finite_prices())
        .own_rows()
        .select(*BAR_KEY, ROW_INDEX, "close")
    )
    future_closes = closes.select(
        "symbol",
        F.col(ROW_INDEX).alias("later_row"),
        F.col("close").alias("future_close"),
    )
    realized = (
        join_lookup(predictions, label_configs, ["run_id"])
        .join(closes, list(BAR_KEY))
        .withColumn("later_row", F.col(ROW_INDEX) + F.col("horizon"))
        .join(future_closes, ["symbol", "later_row"])
        .withColumn("change", forward_return(F.col("close"), F.col("future_close")))
        .filter("change IS NOT NULL")
    )
    return realized.groupBy("run_id", "prediction").agg(
        F.count("*").alias("n"),
        F.count_if(
            trend_class(F.col("change"), F.col("threshold")) == F.col("prediction")
        ).alias("n_right"),
        F.avg("change").alias("mean_return"),
    )
