"""Partition time series so that ordered, row-based windows never process a long series in a single task.

A window partitioned by symbol suffers from skew: it is as slow as the largest symbol. `segment_series` therefore
counts the rows per series and splits long series into segments of consecutive rows. Each segment also receives overlap
rows, copies of the neighbouring rows that its windows need, and every row carries its index in the full series.
Results are identical to those of one window per series, and the rows are shuffled once. The series key is the symbol
by default, but can be any set of columns.

To find segment boundaries without sorting a series, its time range is divided into small buckets and the distinct rows
in each are counted. A cumulative sum over these few counts determines which segments need each bucket.
"""

import math
import operator
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.columns import SERIES_KEY
from wickline.errors import WicklineError
from wickline.operators.lookup import join_lookup
from wickline.storage import checkpoint_with_metrics

SEGMENT_ROWS_SETTING = "spark.wickline.segmentRows"

ROW_INDEX = "row_idx"
SERIES_ROWS = "series_rows"
SEGMENT_ID = "_segment"
IS_OWNED = "_own"

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

Formulas = dict[str, str]
"""Spark SQL expressions keyed by column name."""

_UNSPLIT_SEGMENT_ID = -1
_MIN_SPLIT_THRESHOLD_ROWS = 2**14
_MIN_SEGMENT_ROWS = 2**12
_MAX_SEGMENT_ROWS = 2**18
_SEGMENTS_PER_TASK = 4
_BUCKETS_PER_SEGMENT = 16
_ROWS_PER_TASK = 100_000
_MAX_IN_LIST_KEYS = 256

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
# SQL expression that converts `ts` to an integer, for each supported data type.
_NUMERIC_TIME_EXPRS = {
    "timestamp": "unix_micros(ts)",
    "timestamp_ntz": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)",
    "date": "bigint(unix_date(ts))",
    **dict.fromkeys(_INTEGRAL_TYPES, "bigint(ts)"),
}


@dataclass(frozen=True)
class Segments:
    """Deduplicated rows of multiple series, partitioned by `keys`, with a zero-based `row_idx` and `series_rows`.

    A segment owns `size` consecutive rows, or a whole series if `size` is None. The `IS_OWNED` column is false for
    overlap rows copied from neighbouring segments. `n_rows` is an approximate row count, used to size later stages.
    """

    frame: DataFrame
    size: int | None
    n_rows: int
    may_be_long: Column | None = None
    """Pushdown predicate on the series key that matches all split series and lets a scan skip most others."""
    by: tuple[str, ...] = SERIES_KEY
    """The columns that identify one series."""
    order: tuple[str, ...] = ("ts",)
    """Sort columns within a segment. The resulting order is always chronological."""
    most_rows: int = sys.maxsize
    """Upper bound on the rows per segment, including overlap rows."""

    @property
    def is_cut(self) -> bool:
        """Whether a series may have more than one segment."""
        return self.size is not None

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify one segment."""
        return (*self.by, SEGMENT_ID) if self.is_cut else self.by

    @property
    def window(self) -> WindowSpec:
        """Window partitioned by segment and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def over(self, window_size: int | None = None, offset: int = 0) -> str:
        """Return `window` as an OVER clause, optionally limited to `window_size` rows ending `offset` rows before the current row."""
        frame = (
            ""
            if window_size is None
            else f"ROWS BETWEEN {window_size + offset - 1} PRECEDING AND {offset} PRECEDING"
        )
        return over(self.keys, self.order, frame)

    def with_formulas(self, formulas: Mapping[str, str]) -> "Segments":
        """Add columns from SQL expressions, preserving the partitioning."""
        exprs = [f"{sql} AS {name}" for name, sql in formulas.items()]
        return (
            replace(self, frame=self.frame.selectExpr("*", *exprs)) if exprs else self
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "Segments":
        """Add or replace columns, preserving the partitioning."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def with_facts(self, lookup_df: DataFrame) -> "Segments":
        """Left-join a lookup with one row per segment. Only the lookup is shuffled, preserving partitioning and sort order."""
        return replace(
            self,
            frame=self.frame.join(
                lookup_df.hint("shuffle_hash"), list(self.keys), "left"
            ),
        )

    def own_rows(self) -> DataFrame:
        """Return each row once, excluding overlap rows."""
        return self.frame.filter(IS_OWNED)

    def has_successor(self) -> Column:
        """Whether a row's segment is followed by another. Filtering on this skips short series before the shuffle."""
        return self.may_be_long & F.expr(
            f"{SEGMENT_ID} != {_UNSPLIT_SEGMENT_ID} AND {SERIES_ROWS} > ({SEGMENT_ID} + 1) * {self.size}"
        )

    def renumbered(self, keep: Column | str) -> DataFrame:
        """Filter the owned rows by `keep` and recompute `row_idx` and `series_rows` over the result."""
        filtered_df = (
            self.own_rows().filter(keep).drop(ROW_INDEX, SERIES_ROWS, IS_OWNED)
        )
        if not self.is_cut:
            return segment_whole_series(filtered_df, by=self.by).frame
        counts_df = filtered_df.groupBy(*self.keys).agg(F.expr("count(*) AS _n"))
        joined = replace(self, frame=filtered_df).with_facts(
            _with_offsets(counts_df, self.by, SEGMENT_ID).drop("_n")
        )
        return joined.frame.withColumn(
            ROW_INDEX, F.expr(f"_offset + row_number() {self.over()} - 1")
        ).drop("_offset")


def segment_series(
    df: DataFrame,
    keep: Column | None = None,
    lookback: int = 0,
    lookahead: int = 0,
    min_rows: int = 1,
    by: tuple[str, ...] = SERIES_KEY,
) -> Segments:
    """Deduplicate and segment the rows matching `keep`, for windows spanning `lookback` and `lookahead` rows.

    Rows are deduplicated on the `by` columns and `ts`, and rows with a null in any of these are dropped.
    Every segment but the last in its series owns at least `min_rows` rows. Eagerly runs a Spark job that reads
    only keys and timestamps.
    """
    df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*by, "ts")))
    series_stats, metrics = checkpoint_with_metrics(
        _compute_group_stats(df, by, "count(*)"), total="sum(_n)", longest="max(_n)"
    )
    total_rows = metrics["total"] or 0
    max_series_rows = metrics["longest"] or 1
    n_tasks = compute_task_count(df.sparkSession, total_rows)
    split_threshold, segment_size = (
        max(limit, min_rows)
        for limit in _compute_size_limits(df.sparkSession, total_rows, n_tasks)
    )
    filtered_df = df if keep is None else df.filter(keep)
    if max_series_rows <= split_threshold:
        return segment_whole_series(
            _repartition_and_deduplicate(filtered_df, by, n_tasks),
            total_rows,
            by,
            max_series_rows,
        )

    long_series = series_stats.filter(f"_n > {segment_size}")
    keys = (*by, SEGMENT_ID)
    long_series_filter = reduce(
        operator.and_,
        (_build_pushdown_filter(long_series.select(key).distinct()) for key in by),
    )
    bucketed_df, bucket_counts = _assign_time_buckets(
        filtered_df, series_stats, by, segment_size, long_series_filter
    )
    segment_ids = _explode_segment_ids(
        "_offset", "_offset + _n - 1", segment_size, lookback, lookahead
    )
    bucket_segments = (
        _with_offsets(bucket_counts, by, "_slot")
        .withColumn(SEGMENT_ID, segment_ids)
        .drop("_n")
    )
    segmented_df = join_lookup(
        bucketed_df, bucket_segments, [*by, "_slot"], "left", salt_by=None
    ).fillna({SEGMENT_ID: _UNSPLIT_SEGMENT_ID, "_offset": 0})
    ordered_window = over(keys)
    unbounded_window = over(keys, frame=UNBOUNDED_FRAME)
    indexed_df = _repartition_and_deduplicate(segmented_df, keys, n_tasks).selectExpr(
        *df.columns,
        SEGMENT_ID,
        f"min(_offset) {unbounded_window} + row_number() {ordered_window} - 1 AS {ROW_INDEX}",
        f"coalesce({SERIES_ROWS}, count(*) {unbounded_window}) AS {SERIES_ROWS}",
    )
    # Overlap is copied in whole buckets, and the bucket at either end may hold up to `segment_size` rows.
    return _mark_owned_rows(
        Segments(
            indexed_df,
            segment_size,
            total_rows,
            long_series_filter,
            by,
            most_rows=3 * segment_size + lookback + lookahead,
        )
    )


def segment_whole_series(
    df: DataFrame,
    n_rows: int = 0,
    by: tuple[str, ...] = SERIES_KEY,
    longest: int = sys.maxsize,
) -> Segments:
    """Build one segment per series from already deduplicated rows. Use only for series known to be short."""
    index_exprs = {
        ROW_INDEX: f"row_number() {over(by)} - 1L",
        SERIES_ROWS: f"count(*) {over(by, frame=UNBOUNDED_FRAME)}",
        IS_OWNED: "true",
    }
    return Segments(df, None, n_rows, by=by, most_rows=longest).with_formulas(
        index_exprs
    )


def segment_indexed_rows(
    df: DataFrame, n_rows: int, segment_size: int, lookback: int, n_tasks: int
) -> Segments:
    """Split each symbol's rows into segments of `segment_size` rows, using the existing `row_idx` and `series_rows`."""
    segmented_df = df.withColumn(
        SEGMENT_ID,
        _explode_segment_ids(ROW_INDEX, ROW_INDEX, segment_size, lookback, 0),
    )
    return _mark_owned_rows(
        Segments(
            segmented_df.repartition(n_tasks, *SERIES_KEY, SEGMENT_ID),
            segment_size,
            n_rows,
        )
    )


def over(keys: Sequence[str], order: Sequence[str] = ("ts",), frame: str = "") -> str:
    """Build a SQL OVER clause."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def compute_task_count(
    spark: SparkSession, total_rows: int, rows_per_task: int = _ROWS_PER_TASK
) -> int:
    """Return the task count for a compute-heavy stage, rounded up to a multiple of the core count and capped.

    Adaptive query execution sizes tasks by bytes, which would leave most cores idle on such stages.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(total_rows / rows_per_task / cores))
    return min(
        waves * cores,
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * cores),
    )


def _compute_size_limits(
    spark: SparkSession, total_rows: int, n_tasks: int
) -> tuple[int, int]:
    """Return the series length above which splitting starts, and the segment size to use in that case.

    Splitting costs extra passes, so it only starts when a series exceeds one core's share of the rows or a task's memory.
    """
    configured_size = spark.conf.get(SEGMENT_ROWS_SETTING, None)
    if configured_size is not None:
        return int(configured_size), int(configured_size)
    split_threshold = max(
        total_rows // spark.sparkContext.defaultParallelism, _MIN_SPLIT_THRESHOLD_ROWS
    )
    segment_size = max(total_rows // (n_tasks * _SEGMENTS_PER_TASK), _MIN_SEGMENT_ROWS)
    return min(split_threshold, _MAX_SEGMENT_ROWS), min(segment_size, _MAX_SEGMENT_ROWS)


def _get_numeric_time_expr(df: DataFrame) -> str:
    dtype = df.schema["ts"].dataType.simpleString()
    if dtype not in _NUMERIC_TIME_EXPRS:
        raise WicklineError(
            f"A time is a timestamp, a date or a whole number, not a {dtype}."
        )
    return _NUMERIC_TIME_EXPRS[dtype]


def _compute_group_stats(
    df: DataFrame, keys: Sequence[str], count_expr: str
) -> DataFrame:
    """Compute each group's `count_expr` as `_n`, its row count including duplicates, and its numeric time range."""
    time_expr = _get_numeric_time_expr(df)
    agg_exprs = (
        f"{count_expr} AS _n",
        "count(*) AS _all",
        f"min({time_expr}) AS _first",
        f"max({time_expr}) AS _last",
    )
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate covering a key column's values: a range check, plus an IN list if there are few."""
    ((key, dtype),) = keys_df.dtypes
    if dtype not in ("string", *_INTEGRAL_TYPES):
        return F.lit(True)
    key_values = sorted(value for (value,) in keys_df.take(_MAX_IN_LIST_KEYS + 1))
    if len(key_values) > _MAX_IN_LIST_KEYS:
        return F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return F.col(key).between(key_values[0], key_values[-1]) & F.col(key).isin(
        key_values
    )


def _assign_time_buckets(
    df: DataFrame,
    series_stats: DataFrame,
    by: Sequence[str],
    segment_size: int,
    long_series_filter: Column,
) -> tuple[DataFrame, DataFrame]:
    """Divide the time range of each long series into buckets of at most `segment_size` distinct rows.

    Bucket width is estimated from the series' row density, and oversized buckets are subdivided to handle bursts.
    Returns the rows with their bucket in `_slot` (null for short series), and the row count per bucket.
    """
    width_expr = f"ceil((_last - _first + 1) / (_n * {_BUCKETS_PER_SEGMENT} / {segment_size})) AS _width"
    bucket_start = F.expr(
        f"coalesce({_get_numeric_time_expr(df)} - ({_get_numeric_time_expr(df)} - _first) % _width, _slot)"
    )
    df = df.selectExpr("*", "bigint(NULL) AS _slot")
    bucket_stats = series_stats
    keys = [*by]
    while True:
        oversized_buckets = bucket_stats.filter(f"_n > {segment_size}").selectExpr(
            *keys, "_first", width_expr
        )
        df = (
            join_lookup(df, oversized_buckets, keys, "left")
            .withColumn("_slot", bucket_start)
            .drop("_first", "_width")
        )
        keys = [*by, "_slot"]
        updated_stats = _compute_group_stats(
            df.filter(long_series_filter).filter("_slot IS NOT NULL"),
            keys,
            "count(DISTINCT ts)",
        )
        bucket_stats, max_counts = checkpoint_with_metrics(
            updated_stats, distinct="max(_n)", with_copies="max(_all)"
        )
        if (max_counts["distinct"] or 0) <= segment_size:
            break
    if (max_counts["with_copies"] or 0) > segment_size:
        # Time buckets cannot separate duplicates of one timestamp, so deduplicate before they skew a single task.
        df = df.dropDuplicates([*by, "ts"])
    return df, bucket_stats.select(*keys, "_n")


def _with_offsets(counts_df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Given the row count `_n` of each bucket or segment, add its starting row offset and the series' total row count."""
    running_window = over(by, [order_col], CUMULATIVE_FRAME)
    unbounded_window = over(by, [order_col], UNBOUNDED_FRAME)
    return counts_df.selectExpr(
        "*",
        f"sum(_n) {running_window} - _n AS _offset",
        f"sum(_n) {unbounded_window} AS {SERIES_ROWS}",
    )


def _explode_segment_ids(
    first_row: str, last_row: str, segment_size: int, lookback: int, lookahead: int
) -> Column:
    """Explode to one row per segment that needs any row in the given range, as an owned or overlap row."""
    start_index = f"greatest({first_row} - {lookahead}, 0)"
    end_index = f"least({last_row} + {lookback}, {SERIES_ROWS} - 1)"
    return F.expr(
        f"explode(sequence({start_index} DIV {segment_size}, {end_index} DIV {segment_size}))"
    )


def _mark_owned_rows(series: Segments) -> Segments:
    return series.with_formulas(
        {
            IS_OWNED: f"{SEGMENT_ID} IN ({_UNSPLIT_SEGMENT_ID}, {ROW_INDEX} DIV {series.size})"
        }
    )


def _repartition_and_deduplicate(
    df: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Repartition by `keys` and keep one row per key and timestamp, reusing the sort that later windows need."""
    flagged_df = df.repartition(n_tasks, *keys).selectExpr(
        "*", f"lag(ts) {over(keys)} <=> ts AS _copy"
    )
    return flagged_df.filter("NOT _copy").drop("_copy")
