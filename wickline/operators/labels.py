"""Sell, Hold and Buy labels derived from forward returns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.columns import SERIES_KEY
from wickline.functions.bars import has_finite_prices
from wickline.functions.classes import (
    CLASSES,
    class_counts,
    class_name,
    forward_return,
    trend_class,
)
from wickline.operators.naming import NamedSeries
from wickline.operators.segments import ROW_INDEX, SERIES_ROWS, Segments, segment_series


@dataclass(frozen=True)
class Labelling:
    """Label settings: the lookahead horizon in rows and the return threshold for a Buy or Sell."""

    horizon: int
    threshold: float

    def __post_init__(self) -> None:
        _validate_horizon(self.horizon)

    def classify(self, price_change: Column) -> Column:
        """Classify a return as Sell, Hold or Buy; null if the return is null."""
        return trend_class(price_change, self.threshold)


@dataclass(frozen=True)
class ReturnBands:
    """Multiclass label settings that bucket returns by the ascending `bounds`.

    A return equal to a bound falls in the class closer to zero. Class codes are 0, 1, ... unless `codes` is set.
    """

    horizon: int
    bounds: tuple[float, ...]
    codes: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        _validate_horizon(self.horizon)
        if not self.bounds or sorted(set(self.bounds)) != list(self.bounds):
            raise ValueError(
                f"The bounds must ascend, and be at least one: {self.bounds}."
            )
        if not len(self.classes) == len(set(self.classes)) == len(self.bounds) + 1:
            raise ValueError(
                f"{len(self.bounds)} bounds need {len(self.bounds) + 1} distinct codes: {self.codes}."
            )

    @property
    def classes(self) -> tuple[int, ...]:
        """The class codes, ordered from the lowest return band to the highest."""
        return tuple(self.codes or range(len(self.bounds) + 1))

    def classify(self, price_change: Column) -> Column:
        """Map a return to its class code; null if the return is null."""
        bounds_exceeded = (
            (price_change >= bound if bound < 0 else price_change > bound).cast("int")
            for bound in self.bounds
        )
        return F.get(F.lit(list(self.classes)), sum(bounds_exceeded))


def _validate_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"A label must look at least one row ahead, not {horizon}.")


# Training uses a 0.2% threshold over six bars. The staged evaluation uses 0.05% over one bar instead.
TRAINING_LABELS = Labelling(horizon=6, threshold=0.002)
EVALUATION_LABELS = Labelling(horizon=1, threshold=0.0005)
# Combine both thresholds to distinguish strong moves from weak ones.
FIVE_BANDS = ReturnBands(horizon=6, bounds=(-0.002, -0.0005, 0.0005, 0.002))


def return_ahead(segments: Segments, horizon: int) -> Column:
    """Compute the forward return over `horizon` rows; null at the end of a series or if the close is zero."""
    return forward_return(
        F.col("close"), F.lead("close", horizon).over(segments.window)
    )


def with_labels(segments: Segments, labelling: Labelling | ReturnBands) -> Segments:
    """Add `future_close`, `price_change`, `target` and `label_ts`, the time at which the target became known."""
    with_leads = segments.with_formulas(
        {
            "future_close": f"lead(close, {labelling.horizon}) {segments.over()}",
            "label_ts": f"lead(ts, {labelling.horizon}) {segments.over()}",
        }
    )
    price_change = forward_return(F.col("close"), F.col("future_close"))
    return with_leads.with_columns(
        {"price_change": price_change, "target": labelling.classify(price_change)}
    )


def compute_trend_labels(
    bars: DataFrame,
    labelling: Labelling = TRAINING_LABELS,
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Label the deduplicated bars with finite prices. The label is null where the forward return is unknown."""
    series = NamedSeries.of(bars, keys, ts)
    segments = segment_series(
        series.rows, has_finite_prices(), lookahead=labelling.horizon, by=series.by
    )
    label_columns = (
        "close",
        "future_close",
        "price_change",
        "target",
        class_name("target").alias("class_name"),
    )
    return series.restore(
        with_labels(segments, labelling)
        .own_rows()
        .select(*series.by, "ts", *label_columns)
    )


def select_labelled_rows(
    df: DataFrame,
    labelling: Labelling = TRAINING_LABELS,
    predicate: Column | None = None,
) -> DataFrame:
    """Return deduplicated rows that match `predicate` and have a label, recomputing `row_idx` and `series_rows`."""
    segments = with_labels(
        segment_series(df, predicate, lookahead=labelling.horizon), labelling
    )
    labelled = segments.renumbered("target IS NOT NULL")
    return labelled.selectExpr(
        *df.columns, "label_ts", "price_change", "target", ROW_INDEX, SERIES_ROWS
    )


def compute_label_mismatch(
    bars: DataFrame,
    training: Labelling = TRAINING_LABELS,
    evaluation: Labelling = EVALUATION_LABELS,
) -> DataFrame:
    """Cross-tabulate training labels against evaluation labels per symbol, as bar counts and shares."""
    segments = segment_series(
        bars, has_finite_prices(), lookahead=max(training.horizon, evaluation.horizon)
    )
    targets = {
        "train": trend_class(
            return_ahead(segments, training.horizon), training.threshold
        ),
        "eval": trend_class(
            return_ahead(segments, evaluation.horizon), evaluation.threshold
        ),
    }
    labelled = segments.with_columns(targets).own_rows().dropna(subset=list(targets))
    cells = ", ".join(
        f"struct({train_code} AS train_target, {eval_code} AS eval_target, count_if(train = {train_code} AND eval = {eval_code}) AS n)"
        for train_code, eval_code in product(CLASSES, CLASSES)
    )
    counts = labelled.groupBy("symbol").agg(
        F.expr(f"array({cells})").alias("cells"), F.count("*").alias("total")
    )
    return (
        counts.select("symbol", F.inline("cells"), "total")
        .withColumn("share", F.expr("n / total"))
        .drop("total")
    )


def compute_label_balance(
    bars: DataFrame,
    horizons: Sequence[int] = (1, 3, 6, 12, 24),
    thresholds_bp: Sequence[int] = (5, 10, 20, 50),
) -> DataFrame:
    """Compute class counts per symbol, horizon and threshold (in basis points)."""
    segments = segment_series(bars, has_finite_prices(), lookahead=max(horizons))
    returns = segments.with_columns(
        {f"return_{horizon}": return_ahead(segments, horizon) for horizon in horizons}
    )
    stack_args = ", ".join(f"{horizon}, return_{horizon}" for horizon in horizons)
    grid = (
        returns.own_rows()
        .selectExpr(
            "symbol", f"stack({len(horizons)}, {stack_args}) AS (horizon, change)"
        )
        .withColumn("threshold_bp", F.explode(F.lit(list(thresholds_bp))))
    )
    target = trend_class(F.col("change"), F.col("threshold_bp") / 10_000)
    return grid.groupBy("symbol", "horizon", "threshold_bp").agg(
        *class_counts(target, "n")
    )
