"""Deterministic, chronological train/validation/test splits and the class weights derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.columns import SERIES_KEY
from wickline.functions.bars import has_finite_prices
from wickline.operators.labels import TRAINING_LABELS, Labelling, with_labels
from wickline.operators.naming import NamedSeries
from wickline.operators.segments import ROW_INDEX, SERIES_ROWS, segment_series

TRAIN, VAL, TEST = "train", "val", "test"


def _percent_of(count: Column, percent: int) -> Column:
    # Use integer arithmetic so that the boundary is exact for any count.
    return F.call_function("div", count * percent, F.lit(100))


@dataclass(frozen=True)
class Holdout:
    """Holdout sizes: the last `test_percent` of a series for testing, and the last `val_percent` of the rest for validation."""

    test_percent: int = 20
    val_percent: int = 10

    @property
    def train_share(self) -> float:
        """The approximate fraction of a series used for training."""
        return (100 - self.test_percent) * (100 - self.val_percent) / 100**2

    def boundaries(self, row_count: Column) -> tuple[Column, Column]:
        """Return the start indices of the validation and test splits in a series of `row_count` rows."""
        test_start = _percent_of(row_count, 100 - self.test_percent)
        return _percent_of(test_start, 100 - self.val_percent), test_start

    def split(self, row_index: Column, row_count: Column) -> Column:
        """Return the split name for the zero-based `row_index` in a series of `row_count` rows."""
        val_start, test_start = self.boundaries(row_count)
        return (
            F.when(row_index < val_start, TRAIN)
            .when(row_index < test_start, VAL)
            .otherwise(TEST)
        )


DEFAULT_HOLDOUT = Holdout()
NO_VALIDATION = Holdout(val_percent=0)


def with_split(indexed_df: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT) -> DataFrame:
    """Add a `split` column based on `row_idx` and `series_rows`."""
    return indexed_df.withColumn(
        "split", holdout.split(F.col(ROW_INDEX), F.col(SERIES_ROWS))
    )


def split_chronologically(
    rows: DataFrame,
    keep: Column | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Deduplicate the rows matching `keep`, and add each row's index within its series and its split."""
    named_series = NamedSeries.of(
        rows if keep is None else rows.filter(keep), keys, ts, read=()
    )
    split_df = with_split(
        segment_series(named_series.rows, by=named_series.by).own_rows(), holdout
    )
    return named_series.restore(
        split_df.select(*named_series.rows.columns, ROW_INDEX, "split")
    )


def split_with_purging(
    bars: DataFrame,
    labelling: Labelling = TRAINING_LABELS,
    holdout: Holdout = DEFAULT_HOLDOUT,
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Split the labelled bars, and flag as `purged` those whose label leaks information from a later split.

    A bar is flagged if its index plus the number of labelled bars in its horizon reaches the start of the next split.
    """
    named_series = NamedSeries.of(bars, keys, ts)
    series = segment_series(
        named_series.rows,
        has_finite_prices(),
        lookahead=labelling.horizon,
        by=named_series.by,
    )
    lookahead_count = F.count_if(F.col("close") != 0).over(
        series.window.rowsBetween(1, labelling.horizon)
    )
    labelled_df = with_labels(
        series.with_columns({"_looked_at": lookahead_count}), labelling
    ).renumbered("target IS NOT NULL")
    val_start, test_start = holdout.boundaries(F.col(SERIES_ROWS))
    horizon_end = F.col(ROW_INDEX) + F.col("_looked_at")
    split = F.col("split")
    is_purged = ((split == TRAIN) & (horizon_end >= val_start)) | (
        (split == VAL) & (horizon_end >= test_start)
    )
    flagged_df = with_split(labelled_df, holdout).select(
        *named_series.by, "ts", "label_ts", "split", is_purged.alias("purged")
    )
    return named_series.restore(flagged_df)


def class_weights(labelled_df: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute class counts and balanced class weights per group, excluding the test split.

    Each weight is total / (classes present * count), so that every class has the same total weight.
    """
    counts_df = (
        labelled_df.filter(F.col("split") != TEST)
        .groupBy(*by, "target")
        .agg(F.count("*").alias("n"))
    )
    group_window = Window.partitionBy(*by)
    return counts_df.withColumn(
        "weight",
        F.sum("n").over(group_window) / (F.count("*").over(group_window) * F.col("n")),
    )
