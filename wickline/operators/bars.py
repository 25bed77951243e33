"""Cleaning, filtering and data quality checks for stored bars."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, OHLCV, PRICES
from wickline.functions.bars import is_complete, has_invalid_prices, has_finite_prices
from wickline.functions.numeric import nan_to_null
from wickline.functions.times import HOUR, to_micros, utc_day
from wickline.operators.lookup import join_lookup
from wickline.operators.segments import segment_series

_DAYS_PER_BUCKET = 32
_NUM_SALT_BUCKETS = 4096


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase a provider's Open, High, Low, Close and Volume column names. Other columns are unchanged."""
    rename_map = {name.capitalize(): name for name in OHLCV}
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))


def select_ohlcv(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the bar columns in standard order, followed by `extra_cols`, converting NaN prices to null."""
    return bars.select(
        *BAR_KEY,
        *(nan_to_null(price).alias(price) for price in PRICES),
        "volume",
        *extra_cols,
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one row per symbol and timestamp. Rows with the same key are assumed to be identical."""
    return bars.dropDuplicates(list(BAR_KEY))


def select_bars(
    bars: DataFrame, symbols: DataFrame | Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Return deduplicated bars for `symbols` from `start` (inclusive) to `end` (exclusive)."""
    in_period = bars.filter((F.col("ts") >= start) & (F.col("ts") < end))
    if isinstance(symbols, DataFrame):
        selected = join_lookup(
            in_period, symbols.select("symbol").distinct(), ["symbol"], "left_semi"
        )
    else:
        selected = in_period.filter(F.col("symbol").isin(list(symbols)))
    return select_ohlcv(deduplicate_bars(selected))


def get_earliest_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` earliest distinct bars per symbol, numbered from 1 in `row_no`."""
    return top_n_bars_by_time(bars, n, "ASC")


def tail(bars: DataFrame, n: int) -> DataFrame:
    """Return the `n` latest distinct bars per symbol."""
    return top_n_bars_by_time(bars, n, "DESC").drop("row_no")


def top_n_bars_by_time(
    bars: DataFrame, n: int, direction: str, by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the first `n` distinct bars per group by timestamp (ASC or DESC), with their rank in `row_no`.

    Spark pushes the rank limit down to each input task, so only a few rows per group and task are shuffled.
    A skewed symbol appears in every input task, so candidates are first ranked and deduplicated per salt bucket.
    """

    def keep_top_n(df: DataFrame, *keys: str) -> DataFrame:
        rank = F.expr(
            f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY ts {direction})"
        )
        return (
            df.withColumn("row_no", rank)
            .filter(f"row_no <= {n}")
            .dropDuplicates([*keys, "ts"])
        )

    salted = bars.withColumn(
        "_lane", F.expr(f"spark_partition_id() % {_NUM_SALT_BUCKETS}")
    )
    return keep_top_n(keep_top_n(salted, *by, "_lane").drop("_lane"), *by)


def select_requested_bars(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Return distinct bars covered by `requests` (symbol, start_date, end_date), with the match count in `n_requests`.

    Bars are not joined to requests directly. Each symbol's requests are first converted to disjoint date intervals
    with a constant request count, so each bar matches at most one interval no matter how many requests overlap.
    """
    bars_with_day = bars.withColumn("_day", F.unix_date(utc_day("ts")))
    first_day, last_day = bars_with_day.agg(F.min("_day"), F.max("_day")).first()
    intervals = _build_coverage_intervals(requests, first_day or 0, last_day or 0)
    buckets = F.sequence(
        F.floor(F.col("_from") / _DAYS_PER_BUCKET),
        F.floor((F.col("_until") - 1) / _DAYS_PER_BUCKET),
    )
    candidates = join_lookup(
        bars_with_day.withColumn("_bucket", F.floor(F.col("_day") / _DAYS_PER_BUCKET)),
        intervals.withColumn("_bucket", F.explode(buckets)),
        ["symbol", "_bucket"],
    )
    return deduplicate_bars(
        select_ohlcv(candidates.filter("_day >= _from AND _day < _until"), "n_requests")
    )


def _build_coverage_intervals(
    requests: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Build disjoint date intervals per symbol, clipped to the given range, with a constant nonzero request count."""
    clipped = requests.selectExpr(
        "symbol",
        f"greatest(unix_date(start_date), {first_day}) AS opens",
        f"least(unix_date(end_date), {last_day + 1}) AS closes",
    ).filter("opens < closes")
    deltas = clipped.selectExpr(
        "symbol", "stack(2, opens, 1, closes, -1) AS (_from, change)"
    )
    daily_deltas = deltas.groupBy("symbol", "_from").agg(
        F.sum("change").alias("change")
    )
    window = Window.partitionBy("symbol").orderBy("_from")
    intervals = daily_deltas.withColumns(
        {
            "_until": F.lead("_from").over(window),
            "n_requests": F.sum("change").over(window),
        }
    )
    return intervals.filter("n_requests > 0").drop("change")


def audit(bars: DataFrame) -> DataFrame:
    """Report each symbol's time range, gap count and counts of distinct, duplicate, incomplete, invalid and flat bars."""
    series = segment_series(bars, lookback=1)
    time_deltas = series.with_formulas(
        {"step": f"unix_micros(ts) - unix_micros(lag(ts) {series.over()})"}
    ).own_rows()
    metrics = time_deltas.groupBy("symbol").agg(
        F.count("*").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.count("*") - F.count_if(is_complete())).alias("n_incomplete"),
        F.count_if(has_finite_prices() & has_invalid_prices()).alias("n_impossible"),
        F.count_if(has_finite_prices() & (F.col("high") == F.col("low"))).alias(
            "n_flat"
        ),
        F.count_if(F.col("step") > to_micros(HOUR)).alias("n_gaps"),
        F.expr("max(step) DIV 1000000").alias("longest_step_seconds"),
    )
    raw_counts = bars.groupBy("symbol").agg(F.count("*").alias("n_stored"))
    n_duplicates = (F.col("n_stored") - F.col("n_bars")).alias("n_repeats")
    return metrics.join(raw_counts, "symbol").select(
        "symbol", "n_bars", n_duplicates, *metrics.columns[2:]
    )
