"""Training samples: overlapping sequences of scaled feature rows, labelled and split by time.

Materializing every sequence multiplies the data size by the sequence length. `Samples` therefore stores each row once
and only marks the rows that end a sequence; `collect_sequences` expands them as an optional final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.checks import require_columns
from wickline.columns import BAR_KEY, OHLCV
from wickline.functions.bars import is_complete
from wickline.operators.arrow import ColumnValues, map_groups, sort_table_by, to_matrix
from wickline.operators.features import FEATURES, FLAG_COLUMNS, build_features
from wickline.operators.labels import (
    TRAINING_LABELS,
    Labelling,
    ReturnBands,
    with_labels,
)
from wickline.operators.lookup import join_lookup
from wickline.operators.scaling import (
    VECTOR_COLUMN,
    MinMaxScaler,
    assemble_compact_vector,
    widen_vectors,
    with_rolling_minmax_scale,
)
from wickline.operators.segments import (
    IS_OWNED,
    ROW_INDEX,
    SEGMENT_ID,
    SERIES_ROWS,
    Segments,
    segment_series,
    segment_indexed_rows,
    compute_task_count,
)
from wickline.operators.splits import DEFAULT_HOLDOUT, TEST, Holdout
from wickline.storage import checkpoint, checkpoint_with_metrics, materialize

SEQUENCE_LENGTH = 24
ROWS_PER_BLOCK = 512

_CHECKSUM_COLUMNS = ("first_sum", "last_sum", "total_sum")
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Samples:
    """Indexed rows with a feature vector. Rows that end a sample have a `seq_idx`; the others are only context.

    Samples are consecutive within each series. `n_rows` is the approximate row count.
    """

    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int
    length: int = SEQUENCE_LENGTH
    labelling: Labelling | ReturnBands | None = None

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Samples":
        """Reconstruct samples from a DataFrame produced by `to_frame`."""
        metadata = (
            require_columns(df, ["seq_idx", VECTOR_COLUMN], "the windows")
            .schema["seq_idx"]
            .metadata
        )
        labelling = (
            Labelling(metadata["horizon"], metadata["threshold"])
            if "threshold" in metadata
            else None
        )
        rows = df.withMetadata("seq_idx", {})
        return cls(
            rows,
            tuple(metadata["features"]),
            metadata["n_rows"],
            metadata["length"],
            labelling,
        )

    def to_frame(self) -> DataFrame:
        """Return the rows, with the remaining fields stored as column metadata on `seq_idx`."""
        metadata = {
            "features": self.features,
            "n_rows": self.n_rows,
            "length": self.length,
        }
        return self.rows.withMetadata(
            "seq_idx", metadata | (vars(self.labelling) if self.labelling else {})
        )

    @property
    def sample_columns(self) -> list[str]:
        """The sample-level columns other than `symbol`, such as timestamp, target and split."""
        return [
            name
            for name in self.rows.columns
            if name
            not in ("symbol", VECTOR_COLUMN, ROW_INDEX, SERIES_ROWS, "_test_row")
        ]

    @property
    def n_tasks(self) -> int:
        """The number of Spark tasks used to process the samples."""
        return compute_task_count(self.rows.sparkSession, self.n_rows, _ROWS_PER_TASK)

    @property
    def precedes_test(self) -> Column:
        """Whether a row comes before the end of its series' first test sample."""
        return F.col(ROW_INDEX) < F.col("_test_row")

    def fit_scaler(self, train_only: bool = False) -> MinMaxScaler:
        """Fit a per-symbol min-max scaler. With `train_only`, use only rows before the test period."""
        return MinMaxScaler.fit(
            self.rows.filter(self.precedes_test) if train_only else self.rows,
            self.features,
        )

    def scaled(self, train_only: bool = False) -> tuple["Samples", MinMaxScaler]:
        """Scale the samples to 0..1 using `fit_scaler` and return them with the fitted scaler."""
        checkpointed = replace(self, rows=checkpoint(self.rows))
        scaler = checkpointed.fit_scaler(train_only)
        return replace(self, rows=scaler.transform(checkpointed.rows)), scaler

    def ending_where(self, predicate: Column) -> "Samples":
        """Keep samples whose last row matches `predicate`, which must select a contiguous range per series."""
        return replace(
            self,
            rows=self.rows.withColumn("seq_idx", F.when(predicate, F.col("seq_idx"))),
        )

    def in_blocks(self, as_doubles: bool = True) -> Segments:
        """Partition the rows into short, evenly distributed segments, each with the lookback rows its samples need.

        This is the final shuffle. With `as_doubles`, features are widened to doubles only afterwards.
        """
        blocks = segment_indexed_rows(
            self.rows, self.n_rows, ROWS_PER_BLOCK, self.length - 1, self.n_tasks
        )
        return (
            replace(blocks, frame=widen_vectors(blocks.frame)) if as_doubles else blocks
        )


def materialize_feature_table(
    bars: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize the requested features and `close` so they are computed only once.

    Storage is columnar, so pattern flags take a few bits each and labelling alone reads only the close prices.
    """
    table = materialize(build_features(bars, [*features, "close"]), "features")
    downcast_exprs = (
        f"smallint({name}) AS {name}" if name in FLAG_COLUMNS else name
        for name in table.columns
    )
    return table.selectExpr(*downcast_exprs)


def to_feature_vectors(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the `features` columns of a stored feature table into vectors for `build_labelled_samples`."""
    return assemble_compact_vector(table, features, [*BAR_KEY, "close"])


def build_labelled_samples(
    vectors: DataFrame,
    features: Sequence[str],
    labelling: Labelling | ReturnBands = TRAINING_LABELS,
    length: int = SEQUENCE_LENGTH,
    holdout: Holdout = DEFAULT_HOLDOUT,
    keep_last: bool = False,
) -> Samples:
    """Build unscaled samples from rows with a label. Each sample takes the timestamp and target of its last row.

    The final complete window of each series is excluded unless `keep_last` is set.
    """
    segments = segment_series(vectors, lookahead=labelling.horizon)
    return _build_samples(segments, features, labelling, length, holdout, keep_last)


def build_test_samples(
    table: DataFrame, features: Sequence[str], labelling: Labelling | ReturnBands
) -> tuple[Samples, DataFrame]:
    """Return a feature table's test split from `build_labelled_samples`, and all labelled rows for fitting a scaler.

    Rows are labelled and indexed using only close prices. Vectors are then assembled only for the rows that test
    samples need, and those rows are deduplicated only if a count shows that duplicates exist.
    """
    require_columns(table, features, "the feature table")
    label_only_samples = build_labelled_samples(
        table.select(*BAR_KEY, "close", F.lit(None).alias(VECTOR_COLUMN)),
        features,
        labelling,
    )
    test_samples = label_only_samples.ending_where(F.col("split") == TEST)
    required_rows = test_samples.rows.filter(
        F.col(ROW_INDEX) > F.col("_test_row") - test_samples.length
    ).drop(VECTOR_COLUMN)
    required_rows, metrics = checkpoint_with_metrics(required_rows, n="count(*)")
    time_ranges = required_rows.groupBy("symbol").agg(
        F.min("ts").alias("_first_needed"), F.max("ts").alias("_last_labelled")
    )
    labelled = join_lookup(table, time_ranges, ["symbol"]).filter(
        "ts <= _last_labelled AND close != 0"
    )

    feature_rows = labelled.filter("ts >= _first_needed")
    if feature_rows.count() > (metrics["n"] or 0):
        feature_rows = feature_rows.dropDuplicates(list(BAR_KEY))
    return (
        replace(
            test_samples,
            rows=required_rows.join(
                assemble_compact_vector(feature_rows, features, BAR_KEY), list(BAR_KEY)
            ),
        ),
        labelled,
    )


def build_bar_samples(
    bars: DataFrame, labelling: Labelling = TRAINING_LABELS
) -> Samples:
    """Build unscaled samples from the raw OHLCV values of complete bars."""
    return build_labelled_samples(
        to_feature_vectors(bars.filter(is_complete()), OHLCV), OHLCV, labelling
    )


def build_causal_bar_samples(
    bars: DataFrame, labelling: Labelling = TRAINING_LABELS, keep_last: bool = False
) -> Samples:
    """Build the same samples as `build_bar_samples`, with each bar min-max scaled over its trailing window."""
    segments = segment_series(
        bars, is_complete(), lookback=SEQUENCE_LENGTH - 1, lookahead=labelling.horizon
    )
    scaled = with_rolling_minmax_scale(segments, OHLCV, SEQUENCE_LENGTH)
    return _build_samples(
        scaled, OHLCV, labelling, SEQUENCE_LENGTH, DEFAULT_HOLDOUT, keep_last
    )


def build_scoring_samples(
    df: DataFrame,
    features: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    trailing_scale: bool = False,
) -> Samples:
    """Build unlabelled samples for scoring from every sliding window, including the final one.

    Samples are unscaled by default; `trailing_scale` applies the same scaling as `build_causal_bar_samples`.
    """
    if trailing_scale:
        segments = with_rolling_minmax_scale(
            segment_series(df, lookback=length - 1), features, length
        )
    else:
        segments = segment_series(assemble_compact_vector(df, features, BAR_KEY))
    seq_idx = F.when(
        F.col(ROW_INDEX) >= length - 1, F.col(ROW_INDEX) - (length - 1)
    ).alias("seq_idx")
    windows = segments.own_rows().select(
        *BAR_KEY, VECTOR_COLUMN, ROW_INDEX, SERIES_ROWS, seq_idx
    )
    return Samples(windows, tuple(features), segments.n_rows, length)


def collect_sequences(samples: Samples, packed: bool = False) -> DataFrame:
    """Return one row per sample, with its vectors in `x`, oldest first. No shuffle follows the expansion.

    `first_sum`, `last_sum` and `total_sum` are the sums of the oldest vector, the newest vector and all vectors.
    They serve as checksums for validating and comparing stored samples without reading the matrices.

    If `packed`, `x` holds the same values as a buffer of little-endian doubles, for `numpy.frombuffer`. Spark then
    handles one binary value per sample instead of individual array elements.
    """
    if packed:
        return _collect_packed_sequences(samples)
    blocks = samples.in_blocks().with_formulas(
        {"last_sum": f"aggregate({VECTOR_COLUMN}, 0D, (total, x) -> total + x)"}
    )
    windows = blocks.with_formulas(
        {
            "x": f"collect_list({VECTOR_COLUMN}) {blocks.over(samples.length)}",
            "first_sum": f"first(last_sum) {blocks.over(samples.length)}",
            "total_sum": f"sum(last_sum) {blocks.over(samples.length)}",
        }
    )
    return (
        windows.own_rows()
        .filter("seq_idx IS NOT NULL")
        .select("symbol", *samples.sample_columns, "x", *_CHECKSUM_COLUMNS)
    )


def _collect_packed_sequences(samples: Samples) -> DataFrame:
    columns = ["symbol", *samples.sample_columns]
    length = samples.length
    blocks = samples.in_blocks()

    def pack_sequences(table: pa.Table) -> ColumnValues | None:
        table = sort_table_by(table, ROW_INDEX)
        if not len(ends := np.flatnonzero(table["_ends_sample"])):
            return None
        values = to_matrix(table[VECTOR_COLUMN]).astype("<f8", copy=False)
        starts = ends - (length - 1)
        sums = values.sum(axis=1)
        return {
            **dict(zip(columns, table.select(columns).take(ends).columns)),
            "x": [values[start : start + length].tobytes() for start in starts],
            **dict(
                zip(
                    _CHECKSUM_COLUMNS,
                    (
                        sums[starts],
                        sums[ends],
                        sliding_window_view(sums, length)[starts].sum(axis=1),
                    ),
                )
            ),
        }

    rows = blocks.frame.select(
        *columns,
        SEGMENT_ID,
        ROW_INDEX,
        VECTOR_COLUMN,
        F.expr(f"{IS_OWNED} AND seq_idx IS NOT NULL AS _ends_sample"),
    )
    sequence_schema = StructType.fromDDL(
        ", ".join(["x binary", *(f"{name} double" for name in _CHECKSUM_COLUMNS)])
    )
    return map_groups(
        rows,
        blocks.keys,
        pack_sequences,
        StructType([*(rows.schema[name] for name in columns), *sequence_schema]),
    )


def _build_samples(
    segments: Segments,
    features: Sequence[str],
    labelling: Labelling | ReturnBands,
    length: int,
    holdout: Holdout,
    keep_last: bool,
) -> Samples:
    labelled = with_labels(segments, labelling).renumbered("target IS NOT NULL")
    seq_idx = F.col(ROW_INDEX) - (length - 1)
    n_samples = F.col(SERIES_ROWS) - (length - 1 if keep_last else length)
    is_sample_end = seq_idx.between(0, n_samples - 1)
    _, first_test_idx = holdout.boundaries(n_samples)
    rows = labelled.select(
        *BAR_KEY,
        VECTOR_COLUMN,
        ROW_INDEX,
        SERIES_ROWS,
        F.when(is_sample_end, seq_idx).alias("seq_idx"),
        "target",
        F.when(is_sample_end, holdout.split(seq_idx, n_samples)).alias("split"),
        "label_ts",
        (first_test_idx + (length - 1)).alias("_test_row"),
    )
    return Samples(rows, tuple(features), segments.n_rows, length, labelling)
